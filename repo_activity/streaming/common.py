"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repo_activity.session import use_utc
from repo_activity.sources.event_table import event_table_exists
from repo_activity.sources.schema import FEED_PAGES, REPO_EVENTS


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored event files as a stream, in the order the files landed."""
    use_utc(spark)
    reader = spark.readStream.schema(REPO_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed pages as a stream, in the order the files landed, each with its ``file``."""
    use_utc(spark)
    reader = spark.readStream.schema(FEED_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select("*", F.col("_metadata.file_path").alias("file"))


def run_available(writer) -> StreamingQuery:
    """Process everything available now, then stop; waits for the end."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's output under its own ``batch_id`` partition.

    A replay of the same batch after a failure replaces that partition, so
    the folder holds each batch's output exactly once.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def previous_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows the previous micro-batch wrote under ``path`` with ``overwrite_batch``.

    Normally that is the ``batch_id - 1`` partition, read directly, so the
    cost does not grow with the stream's history; if it is missing, the
    newest earlier partition is used.  None when no earlier batch wrote any.
    """
    direct = f"{path}/batch_id={batch_id - 1}"
    if event_table_exists(spark, direct):
        return spark.read.parquet(direct)
    if not event_table_exists(spark, path):
        return None
    earlier = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    newest = earlier.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return earlier.where(F.col("batch_id") == newest).drop("batch_id")
