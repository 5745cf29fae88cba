"""Per-source event counts and the per-run record budget.

The poller walks its source list in a fixed order and stops a run once the
events gathered so far reach the record budget; the source that crosses the
budget is kept whole.  That is a cumulative sum in source order, computed
here over the small per-source count table (one row per run and source),
never over event rows, so the window is tiny however large the pages are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_activity.operators.feed import FAILED_OUTCOMES

DEFAULT_BUDGET = 300

SOURCE_ROW = ["run_id", "source_rank", "source_repo"]


def source_stats(marked: DataFrame) -> DataFrame:
    """One row per run and polled source that landed a page.

    ``marked`` is the output of ``mark_accepted``.  Besides ``event_count``
    (events on kept pages, 0 when none is kept) the row carries page-level
    health figures.  The grouping keys contain the window's partition keys,
    so this aggregation reuses its shuffle.
    """
    aggs = [
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_events"))), F.lit(0)).cast("long")
        .alias("event_count"),
        F.count(F.lit(1)).alias("pages_landed"),
        F.count(F.when(F.col("kept"), 1)).alias("pages_kept"),
        F.count(F.when(F.col("outcome").isin(*FAILED_OUTCOMES), 1)).alias("failed_pages"),
        F.countDistinct("attempt").alias("attempts"),
    ]
    if "has_malformed" in marked.columns:
        aggs.append(F.max("has_malformed").alias("has_malformed"))
    return marked.groupBy(*SOURCE_ROW).agg(*aggs)


def source_event_counts(marked: DataFrame) -> DataFrame:
    """Events fetched per run and polled source, zero included."""
    return source_stats(marked).select(*SOURCE_ROW, "event_count")


def running_total(counts: DataFrame) -> DataFrame:
    """Cumulative ``event_count`` in source order, reset for each run."""
    w = (Window.partitionBy("run_id").orderBy("source_rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("running_total", F.sum("event_count").over(w).cast("long"))


def record_budget(counts: DataFrame, budget: int | None = DEFAULT_BUDGET) -> DataFrame:
    """Admit sources in order while the run's total before them is under ``budget``.

    ``total_before`` sums the run's lower ranks (0 for the first).  With
    ``budget=None`` every source is admitted.  Admitted sources always form
    a prefix of the run's sources.  This is not a row limit: the source that
    crosses the budget is admitted whole.
    """
    if budget is not None and budget < 1:
        raise ValueError("budget must be at least 1, or None for no budget")
    w = (Window.partitionBy("run_id").orderBy("source_rank")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("event_count").over(w), F.lit(0)).cast("long")
    df = counts.withColumn("total_before", before)
    admitted = F.lit(True) if budget is None else F.col("total_before") < F.lit(budget)
    return df.withColumn("admitted", admitted)


def source_starvation(counts: DataFrame, sources: DataFrame,
                      budget: int | None = DEFAULT_BUDGET) -> DataFrame:
    """How often each listed source is polled and admitted across runs."""
    assessed = record_budget(counts, budget)
    per_source = assessed.groupBy("source_rank", "source_repo").agg(
        F.count(F.lit(1)).alias("runs_polled"),
        F.count(F.when(F.col("admitted"), 1)).alias("runs_admitted"),
        F.sum("event_count").alias("events_fetched"),
        F.sum(F.when(F.col("admitted"), F.col("event_count"))).alias("events_admitted"),
    )
    out = sources.join(per_source, ["source_rank", "source_repo"], "left")
    return out.select(
        "source_rank", "source_repo",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("runs_polled", "runs_admitted", "events_fetched", "events_admitted")],
    )
