"""Sketch-based and sampled reports for tables too large to scan exactly
on every dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SAMPLE_SEED = 20260901
# Slots that sampled rows are dealt to; a type's sample is exact to one slot.
SAMPLE_SLOTS = 1 << 24


def approx_distinct_actors(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct actors per repository (HyperLogLog++, mergeable
    partial sketches, so a hot repository is sketched on every executor)."""
    return (events.where(F.col("repo").isNotNull() & F.col("actor").isNotNull())
            .groupBy("repo")
            .agg(F.approx_count_distinct("actor", rsd).cast("double").alias("actors_estimate")))


def approx_lag_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per organisation: exact row count and approximate median and 95th
    percentile of the storage lag in seconds (each an actual lag)."""
    lagged = events.where(F.col("org").isNotNull() & F.col("created_at").isNotNull()).select(
        "org", (F.unix_micros("inserted_at") - F.unix_micros("created_at")).alias("lag_us"))
    q = F.percentile_approx("lag_us", [0.5, 0.95], accuracy)
    return (lagged.groupBy("org").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("org", "rows", (F.col("_q")[0] / 1e6).alias("p50_lag"),
                    (F.col("_q")[1] / 1e6).alias("p95_lag")))


def approx_top_repos(events: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Repositories holding at least ``share`` of all rows, NULL a group.

    Counts come from a partial-plus-final aggregate, which on a cluster is
    as cheap as a sketch and exact; the threshold needs the table's row
    count, one scalar computed from Parquet metadata where possible.
    """
    total = events.count()
    counts = events.groupBy("repo").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.where(F.col("count_estimate") >= F.lit(share * total))


def sample_events_by_type(events: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION,
                          seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of stored rows, the same fraction in every event type.

    Each row gets a slot from the seed and its place in the files, so the
    choice depends neither on its values nor on how the files are split into
    tasks.  A type (NULL included) gives its lowest slots, up to its share of
    rows.  Slots are counted before the shuffle; no type is gathered in one
    task.  ``events`` must come straight from files.
    """
    # A share is always reached below four times its expected slot, bar those of a few rows.
    cut = min(SAMPLE_SLOTS, int(4 * fraction * SAMPLE_SLOTS) + 1)
    place = F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index")
    placed = events.withColumn("_slot", F.pmod(place, F.lit(SAMPLE_SLOTS)))
    counts = (placed.groupBy("type", F.least("_slot", F.lit(cut)).alias("_slot"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    of_type = Window.partitionBy("type")
    share = (counts.withColumn("_all", F.sum("_rows").over(of_type))
             .withColumn("_upto", F.sum("_rows").over(of_type.orderBy("_slot")))
             .where((F.col("_slot") < cut) & (F.col("_upto") <= fraction * F.col("_all") + 0.5))
             .groupBy(F.col("type").alias("_type")).agg(F.max("_slot").alias("_last")))
    return (placed.where(F.col("_slot") < cut)
            .join(share, F.col("type").eqNullSafe(F.col("_type")) & (F.col("_slot") <= F.col("_last")))
            .select(*events.columns))
