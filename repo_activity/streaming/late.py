"""An exact event-time watermark over stored batches: late rows and the
one-minute counts of the rows it keeps.

Rows arrive in groups of equal ``inserted_at`` (one stored batch each), in
ascending order.  A row's watermark is the newest event time among all
strictly earlier groups minus the delay, and a row older than its watermark
is late.  Spark's own watermark only promises to keep rows newer than the
watermark (older ones may or may not be dropped) and moves only between
micro-batches, so it cannot report exactly which rows are late.  This
operator applies the rule itself in ``foreachBatch``, for any micro-batch
split, with constant-size progress: per micro-batch, its last group and the
newest event time before and through that group.  A group split across
micro-batches is handled by the "before" value.

Outputs are written per micro-batch (a replay overwrites its own output):
the late rows, and the kept rows' counts per minute, which are summed when
read.  Nothing per minute is held as state, so the state stays bounded
whatever the event-time range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repo_activity.functions.intervals import seconds_floor
from repo_activity.session import use_utc
from repo_activity.sources.event_table import read_written
from repo_activity.streaming.common import overwrite_batch, previous_batch, run_available

DEFAULT_DELAY = dt.timedelta(minutes=10)
LATE_COLUMNS = ["id", "repo", "created_at", "inserted_at", "watermark", "lateness_seconds"]
LATE_SCHEMA = T.StructType([T.StructField(name, kind()) for name, kind in zip(LATE_COLUMNS, [
    T.StringType, T.StringType, T.TimestampType, T.TimestampType, T.TimestampType, T.LongType])])
PROGRESS = "last_group timestamp, max_before_last timestamp, max_through_last timestamp"


def _micros_lit(value: int | None):
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(value))


def split_late(batch: DataFrame, previous: tuple | None,
               delay: dt.timedelta = DEFAULT_DELAY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a micro-batch into late rows and kept rows; return the new progress.

    ``previous`` is the previous micro-batch's progress as epoch microseconds
    ``(last_group, max_before_last, max_through_last)``, or None.  Returns
    ``(late, kept, progress)``; ``late`` has the report columns.
    """
    rows = batch.where(F.col("created_at").isNotNull())
    prev = previous or (None, None, None)
    groups = (rows.groupBy("inserted_at").agg(F.max("created_at").alias("group_max"))
              .withColumn("last_group", _micros_lit(prev[0]))
              .withColumn("max_before_last", _micros_lit(prev[1]))
              .withColumn("max_through_last", _micros_lit(prev[2])))
    earlier_in_batch = Window.orderBy("inserted_at").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.when(F.col("inserted_at") == F.col("last_group"), F.col("max_before_last")) \
        .otherwise(F.col("max_through_last"))
    marked = (groups.withColumn("_in_batch", F.max("group_max").over(earlier_in_batch))
              .withColumn("seen_before", F.when(F.col("_in_batch").isNull(), carried)
                          .otherwise(F.greatest(F.col("max_through_last"), F.col("_in_batch"))))
              .withColumn("watermark", F.col("seen_before")
                          - F.make_dt_interval(secs=F.lit(delay.total_seconds()))))
    joined = rows.join(marked.select("inserted_at", "watermark"), "inserted_at")
    is_late = F.col("watermark").isNotNull() & (F.col("created_at") < F.col("watermark"))
    late = (joined.where(is_late)
            .withColumn("lateness_seconds", seconds_floor("created_at", "watermark"))
            .select(LATE_COLUMNS))
    kept = joined.where(~is_late).drop("watermark")
    last = marked.orderBy(F.col("inserted_at").desc()).limit(1)
    progress = last.select(
        F.col("inserted_at").alias("last_group"),
        F.col("seen_before").alias("max_before_last"),
        F.greatest(F.col("seen_before"), F.col("group_max")).alias("max_through_last"))
    return late, kept, progress


def _previous(spark: SparkSession, progress_path: str, batch_id: int) -> tuple | None:
    """The previous micro-batch's progress, as three epoch-microsecond values."""
    earlier = previous_batch(spark, progress_path, batch_id)
    if earlier is None:
        return None
    row = earlier.select(F.unix_micros("last_group").alias("g"), F.unix_micros("max_before_last").alias("b"),
                         F.unix_micros("max_through_last").alias("t")).first()
    return None if row is None else (row["g"], row["b"], row["t"])


def _carry(spark: SparkSession, progress_path: str, batch_id: int) -> None:
    """A micro-batch without event times keeps the previous progress."""
    earlier = previous_batch(spark, progress_path, batch_id)
    if earlier is not None:
        overwrite_batch(earlier.select("last_group", "max_before_last", "max_through_last"),
                        progress_path, batch_id)


def stream_watermark(spark: SparkSession, events: DataFrame, checkpoint: str, progress_path: str,
                     late_path: str | None = None, minutes_path: str | None = None,
                     delay: dt.timedelta = DEFAULT_DELAY) -> None:
    """Run the exact watermark over a stream, writing late rows and/or kept
    per-minute counts per micro-batch."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        late, kept, progress = split_late(batch, _previous(spark, progress_path, batch_id), delay)
        if late_path:
            overwrite_batch(late, late_path, batch_id)
        if minutes_path:
            counts = (kept.groupBy(F.date_trunc("minute", "created_at").alias("minute"))
                      .agg(F.count(F.lit(1)).alias("count")))
            overwrite_batch(counts, minutes_path, batch_id)
        if progress.count():
            overwrite_batch(progress, progress_path, batch_id)
        else:
            _carry(spark, progress_path, batch_id)
        batch.unpersist()

    run_available(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))


def stream_late_events(spark: SparkSession, events: DataFrame, out_path: str, progress_path: str,
                       checkpoint: str, delay: dt.timedelta = DEFAULT_DELAY) -> None:
    """Write the rows the watermark would drop, with their watermark and lateness."""
    stream_watermark(spark, events, checkpoint, progress_path, late_path=out_path, delay=delay)


def late_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The late rows written so far; none when every row came in time."""
    return read_written(spark, out_path, LATE_SCHEMA).select(LATE_COLUMNS)


def stream_watermarked_minutes(spark: SparkSession, events: DataFrame, out_path: str,
                               progress_path: str, checkpoint: str,
                               delay: dt.timedelta = DEFAULT_DELAY) -> None:
    """Keep one-minute counts of the rows the watermark keeps."""
    stream_watermark(spark, events, checkpoint, progress_path, minutes_path=out_path, delay=delay)


def watermarked_minute_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Final per-minute counts: the micro-batches' partial counts summed."""
    return (spark.read.parquet(out_path).groupBy("minute")
            .agg(F.sum("count").cast("long").alias("count")))
