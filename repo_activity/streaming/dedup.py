"""Drop repeated copies of an event as they arrive, keeping its first stored copy.

Each id's first copy is the minimum of a struct ordered by storage time,
run and the event fields (NULLs first), kept by a streaming aggregation in
Spark's checkpointed state store: one small row per id, updated only for
the ids of the current micro-batch, all in the JVM.

In update mode the aggregation re-emits an id whenever a later copy
arrives, with its first copy so far.  Copies arrive in storage order, so a
first copy is final once a newer stored batch has begun.  First copies of
the newest stored batch are held back until then, because the rest of that
batch, in the next micro-batch, may hold a copy that comes before them.
Held rows are bounded by the size of one stored batch; each micro-batch
reads only those of the previous one, and readers see them beside the
final rows.  Rows without an id are never grouped (they would all share
one key); a second, stateless query passes them through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.session import shared_dir
from repo_activity.sources.event_table import read_written
from repo_activity.sources.schema import COPY_TIE_COLUMNS, REPO_EVENTS, STORED_COLUMNS
from repo_activity.streaming.common import overwrite_batch, previous_batch, run_available

# Above every micro-batch's number.
LAST_BATCH = 1 << 62
_ORDER = ["inserted_at", "run_id", *COPY_TIE_COLUMNS]


def stream_dedup_events(spark: SparkSession, events: DataFrame, out_path: str,
                        checkpoint: str) -> None:
    """Write each id's first stored copy once, and every row without an id."""
    shared_dir(spark)
    order = [F.col(c).alias(f"_o{i}") for i, c in enumerate(_ORDER)]
    payload = F.struct(*order, *[F.col(c).alias(c) for c in STORED_COLUMNS])
    firsts = (events.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min(payload).alias("first"), F.max("inserted_at").alias("latest_inserted_at")))
    held_path = f"{out_path}/held"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Materialise the emitted rows once (to the shared checkpoint folder);
        # the sink reads them several times.
        batch = batch.select("id", "first", "latest_inserted_at").checkpoint()
        first_at = F.col("first.inserted_at")
        newest = batch.agg(F.unix_micros(F.max("latest_inserted_at"))).first()[0]
        previous = previous_batch(spark, held_path, batch_id)
        firsts_now = batch.select("id", "first")
        if previous is not None:
            newest_before = previous.select(F.unix_micros(F.max("latest_inserted_at"))).first()[0]
            newest = max(t for t in (newest, newest_before) if t is not None)
            held = previous.where(F.col("id").isNotNull()).select("id", "first")
            # An id seen before the held rows' stored batch is final and already written.
            current = (firsts_now.join(held.select("id", F.lit(True).alias("_held")), "id", "left")
                       .where((first_at >= F.timestamp_micros(F.lit(newest_before))) | F.col("_held")).drop("_held"))
            firsts_now = current.unionByName(held.join(current, "id", "left_anti"))
        if newest is None:
            edge = F.lit(None).cast("timestamp")
            waits = F.lit(False)
        else:
            edge = F.timestamp_micros(F.lit(newest))
            waits = F.coalesce(first_at == edge, F.lit(False))
        overwrite_batch(firsts_now.where(~waits).select(*[F.col(f"first.{c}").alias(c) for c in STORED_COLUMNS]),
                        f"{out_path}/keyed", batch_id)
        if newest is not None:
            # One row without an id keeps the time when nothing waits.
            marker = spark.range(1).select(F.lit(None).cast("string").alias("id"))
            held_now = firsts_now.where(waits).unionByName(marker, allowMissingColumns=True)
            overwrite_batch(held_now.withColumn("latest_inserted_at", edge), held_path, batch_id)

    run_available(firsts.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{checkpoint}/keyed").foreachBatch(sink))
    run_available(events.where(F.col("id").isNull()).select(STORED_COLUMNS).writeStream
                  .format("parquet").option("path", f"{out_path}/unkeyed")
                  .option("checkpointLocation", f"{checkpoint}/unkeyed").outputMode("append"))


def deduplicated(spark: SparkSession, out_path: str) -> DataFrame:
    """The stream's output: first copies and the rows without an id."""
    keyed = read_written(spark, f"{out_path}/keyed", REPO_EVENTS).select(STORED_COLUMNS)
    unkeyed = read_written(spark, f"{out_path}/unkeyed", REPO_EVENTS).select(STORED_COLUMNS)
    rows = keyed.unionByName(unkeyed)
    held = previous_batch(spark, f"{out_path}/held", LAST_BATCH)
    if held is None:
        return rows
    return rows.unionByName(held.where(F.col("id").isNotNull()).select(*[F.col(f"first.{c}").alias(c) for c in STORED_COLUMNS]))
