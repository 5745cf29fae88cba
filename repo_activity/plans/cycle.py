"""One whole cycle of the dashboard's data: ingest, export, results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.operators.budget import DEFAULT_BUDGET
from repo_activity.operators.dashboard import DEFAULT_K, DEFAULT_LOOKBACK, utc_datetime
from repo_activity.operators.feed import DEFAULT_MAX_PAGES
from repo_activity.plans.dashboard import dashboard_refresh
from repo_activity.plans.ingest import store_runs
from repo_activity.sources import event_table


def ingest_to_dashboard(spark: SparkSession, pages: DataFrame, runs: DataFrame, table_path: str, snapshot_path: str, results_path: str,
                        max_pages: int = DEFAULT_MAX_PAGES, budget: int | None = DEFAULT_BUDGET, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                        k: int = DEFAULT_K) -> DataFrame:
    """Ingest the landed runs into the table, export it, and publish the dashboard's results from the exported files.

    What these runs had in the table is replaced, so a cycle that runs again gives the same results. They
    are as of the newest exported row.
    """
    store_runs(spark, pages, runs, table_path, max_pages=max_pages, budget=budget)
    exported = event_table.export_snapshot(spark, table_path, snapshot_path)
    newest = exported.agg(F.unix_micros(F.max("inserted_at"))).first()[0]
    return dashboard_refresh(spark, exported, results_path, utc_datetime(newest), lookback, k)
