"""Ingest health: per-run page, failure, restart and event figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.operators.budget import DEFAULT_BUDGET, record_budget, source_stats
from repo_activity.operators.feed import DEFAULT_MAX_PAGES, mark_page_counts

HEALTH_COLUMNS = [
    "run_id", "started_at", "finished_at", "sources_polled", "pages_landed", "pages_kept",
    "failed_pages", "restarts", "events_fetched", "events_admitted",
]


def run_health_from_stats(assessed: DataFrame, runs: DataFrame) -> DataFrame:
    """Roll the per-source table (with ``admitted``) up to one row per run."""
    per_run = assessed.groupBy("run_id").agg(
        F.countDistinct("source_repo").alias("sources_polled"),
        F.sum("pages_landed").cast("long").alias("pages_landed"),
        F.sum("pages_kept").cast("long").alias("pages_kept"),
        F.sum("failed_pages").cast("long").alias("failed_pages"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("restarts"),
        F.sum("event_count").cast("long").alias("events_fetched"),
        F.coalesce(F.sum(F.when(F.col("admitted"), F.col("event_count"))), F.lit(0))
        .cast("long").alias("events_admitted"),
    )
    return runs.select("run_id", "started_at", "finished_at").join(per_run, "run_id").select(HEALTH_COLUMNS)


def run_health_report(pages: DataFrame, runs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                      budget: int | None = DEFAULT_BUDGET) -> DataFrame:
    """Per run with landed pages: pages landed and kept, failures, restarts,
    events fetched and admitted, and the run's start and finish times."""
    assessed = record_budget(source_stats(mark_page_counts(pages, max_pages)), budget)
    return run_health_from_stats(assessed, runs)
