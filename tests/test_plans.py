"""Physical plans: pushdown, pruning, top-k, no Python in batch jobs, and the
single page shuffle of the ingest."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from repo_activity.operators import copies
from repo_activity.plans import catalog, ingest
from repo_activity.plans import dashboard as refresh
from repo_activity.sources.schema import REPO_EVENTS
from tests.conftest import data_dir, plan_text

def _tree(plan: str) -> str:
    """The operator tree at the top of a formatted plan."""
    return plan.split("\n\n")[0]


BATCH_JOBS = [
    "event_type_counts", "top_orgs", "top_repos", "ref_type_counts", "events_per_minute",
    "latest_event_time", "action_counts", "bot_activity_share", "branch_push_counts",
    "daily_org_activity", "top_actors", "ingest_lag_by_repo", "new_actors_per_week",
    "repo_name_variants", "repo_type_rollup", "stored_run_summary", "dedup_events",
    "duplicate_event_report", "tag_release_gaps", "rolling_hourly_counts", "hourly_spikes",
    "approx_distinct_actors", "approx_lag_quantiles", "classify_pages", "accepted_pages",
    "explode_pages", "malformed_events", "flatten_events", "run_health_report",
    "release_activity", "feed_coverage_gaps", "actor_retention", "issue_lifecycle", "commit_log",
    "source_starvation", "raw_event_keys", "repo_mismatch_by_source",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_chart_reads_one_column_with_pushed_filter(spark):
    plan = plan_text(catalog.event_type_counts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<type:string>" in plan
    assert "PushedFilters: [IsNotNull(type)]" in plan
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", _tree(plan))) == 2


def test_top_k_is_a_top_k_sort(spark):
    plan = plan_text(catalog.top_repos(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<repo:string>" in plan


def test_time_window_reaches_the_scan(spark):
    plan = plan_text(catalog.events_per_minute(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[IsNotNull\(created_at\), GreaterThanOrEqual\(created_at,", plan)


def test_jobs_take_their_time_and_size(spark):
    folder, as_of = data_dir("sf0.01"), dt.datetime(2026, 10, 1)
    first = catalog.events_per_minute(spark, folder, as_of=as_of).first()
    assert as_of - dt.timedelta(days=2) <= first.minute < as_of
    assert catalog.top_repos(spark, folder, k=3).count() == 3


def test_ingest_shuffles_pages_once(spark):
    folder = data_dir("sf0.01")
    frames = ingest.ingest_frames(catalog._pages(spark, folder), catalog._runs(spark, folder))
    plan = plan_text(frames.rows)
    tree = _tree(plan)
    assert tree.count("Scan parquet") == 2
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", tree)) == 1
    assert re.search(r"Arguments: hashpartitioning\(run_id#\d+L, \d+\), REPARTITION_BY_COL", plan)
    assert "SortMergeJoin" not in tree


def test_dashboard_refresh_scans_once(spark):
    events = catalog._events(spark, data_dir("sf0.01"))
    df = refresh.dashboard_results(events, catalog.default_as_of(events))
    df.write.format("noop").mode("overwrite").save()
    tree = _tree(plan_text(df))
    assert tree.count("Scan parquet") == 0


def test_dashboard_refresh_reads_each_row_once(spark, scratch):
    events, read = catalog._events(spark, data_dir("sf0.01")).limit(500), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda _: read.add(1) or True, "boolean").asNondeterministic()
    refresh.dashboard_refresh(spark, events.where(counted("run_id")), f"{scratch}/results").count()
    assert read.value == 500


@pytest.mark.parametrize("name", ["accepted_pages", "source_event_counts", "running_total", "record_budget",
                                  "source_starvation", "run_health_report"])
def test_counts_shuffle_no_bodies(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, data_dir("sf0.01")))
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    assert moved and not any(re.search(r"\b_?(body|trimmed)#", columns) for columns in moved)


def test_duplicate_report_deals_rows_by_id_before_it_groups_them(spark):
    at = dt.datetime(2026, 11, 2)
    rows = [("7", "PushEvent", "acme/tool", None, "acme", at, None, None, None, at, 1)] * 2  # made-up events
    rows += [("7", "PushEvent", "acme/tool", "ann", "acme", at, None, None, None, at, run) for run in (1, 2)]
    report = copies.duplicate_event_report(spark.createDataFrame([*rows, ("8", *rows[0][1:]), (None, *rows[0][1:])], REPO_EVENTS))
    assert [tuple(r) for r in report.collect()] == [("7", 4, 2, at, at, 2)]
    plan = plan_text(copies.duplicate_event_report(catalog._events(spark, data_dir("sf0.01"))))
    tree = _tree(plan)
    assert "Expand" not in tree and len(re.findall(r"(?<!Broadcast)Exchange \(", tree)) == 1
    assert "Aggregate" not in tree[tree.index("Exchange ("):]
