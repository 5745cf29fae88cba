"""A number for each document row, so that rows without doc_id or with the same one stay apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_activity.session import new_work_dir


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, row and text of documents."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), "text")


def stored(frame: DataFrame, label: str, settings: dict[str, str] | None = None) -> DataFrame:
    """The same rows from a Parquet table in the shared folder, so that later steps don't compute them again.

    ``settings`` of the session hold only while the rows are computed."""
    folder, conf = new_work_dir(frame.sparkSession, label), frame.sparkSession.conf
    before = {name: conf.get(name) for name in settings or {}}
    try:
        for name, value in (settings or {}).items():
            conf.set(name, value)
        frame.write.parquet(folder)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
