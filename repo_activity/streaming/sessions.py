"""Activity sessions per actor: a new session starts after 30 silent minutes.

Two event times in one 30-minute tumbling bucket are less than 30 minutes
apart, so they always share a session; a session can only end between
buckets.  The stream therefore keeps, per actor and bucket, the first and
last event time and the row count: a built-in streaming aggregation in the
JVM, whose state grows with active (actor, bucket) pairs, not with rows.
Late events simply update their bucket.  Each micro-batch writes the
buckets it changed (update mode) to its own version folder; sessions are
cut when read: consecutive non-empty buckets of an actor belong to one
session while the next bucket's first event is less than 30 minutes after
the previous bucket's last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repo_activity.streaming.common import overwrite_batch, run_available

SESSION_GAP = "30 minutes"
SESSION_GAP_SECONDS = 30 * 60


def stream_actor_sessions(spark: SparkSession, events: DataFrame, out_path: str,
                          checkpoint: str) -> None:
    """Keep each actor's per-bucket first and last event times and counts current."""
    rows = events.where(F.col("actor").isNotNull() & F.col("created_at").isNotNull())
    buckets = (rows.groupBy("actor", F.window("created_at", SESSION_GAP).alias("bucket"))
               .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                    F.count(F.lit(1)).alias("events"))
               .select("actor", F.col("bucket.start").alias("bucket_start"), "first_at", "last_at",
                       "events"))

    def write(df: DataFrame, batch_id: int) -> None:
        overwrite_batch(df, out_path, batch_id)

    run_available(buckets.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint).foreachBatch(write))


def sessions_from_buckets(buckets: DataFrame) -> DataFrame:
    """Cut sessions from (actor, bucket_start, first_at, last_at, events) rows."""
    order = Window.partitionBy("actor").orderBy("bucket_start")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    starts = buckets.withColumn(
        "_new", F.when(gap.isNull() | (gap >= F.lit(SESSION_GAP_SECONDS * 1_000_000)), 1).otherwise(0))
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("actor", "_session")
            .agg(F.min("first_at").alias("session_start"), F.max("last_at").alias("_last"),
                 F.sum("events").cast("long").alias("events"))
            .select("actor", "session_start",
                    (F.col("_last") + F.make_dt_interval(mins=F.lit(30))).alias("session_end"),
                    "events"))


def current_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """Each actor's sessions from the buckets the stream has written.

    A bucket's later versions only extend it (earlier first, later last,
    more rows), so the final bucket is the min, max and greatest count over
    its versions.
    """
    versions = spark.read.parquet(out_path)
    final = versions.groupBy("actor", "bucket_start").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.max("events").alias("events"))
    return sessions_from_buckets(final)
