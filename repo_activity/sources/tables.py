"""Scans of the feed tables and of exported event snapshots.

All reads declare their schema, so nothing is inferred from the files and
Parquet column pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.sources.schema import EVENT_FIELDS, SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def scan_feed_pages(
    spark: SparkSession,
    path: str,
    repos: Iterable[str] | DataFrame | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read landed feed responses with the declared page schema.

    ``repos`` limits the scan to the listed ``owner/name`` sources, compared
    as exact text.  A Python list becomes an ``IN`` filter that Parquet
    pushes into the scan; a DataFrame of ``source_repo`` values (such as the
    source list table) becomes a left-semi join.
    """
    reader = spark.read.schema(SCHEMAS["feed_pages"])
    pages = reader.format(file_format).load(path)
    if repos is None:
        return pages
    if isinstance(repos, DataFrame):
        names = repos.select("source_repo").where(F.col("source_repo").isNotNull())
        return pages.join(names.distinct(), "source_repo", "left_semi").select(pages.columns)
    return pages.where(F.col("source_repo").isin(list(repos)))


def listed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured source list (rank and ``owner/name``)."""
    return read_table(spark, tables_dir, "feed_sources")


def scan_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every Parquet file matching ``pattern`` (such as ``prefix/*.parquet``)
    as one event table with the declared ten-column schema."""
    return spark.read.schema(EVENT_FIELDS).parquet(pattern)
