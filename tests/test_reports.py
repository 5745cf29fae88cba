"""Every report with a stated SQL result, compared with DuckDB over the same
tables, on a regular and on an odd (nulls, repeats, repeated keys) folder."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from repo_activity.operators import activity, copies, dashboard, history, timeseries
from repo_activity.plans import catalog
from tests.conftest import data_dir

CASES = {
    "event_type_counts": (catalog.event_type_counts, dashboard.EVENT_TYPE_COUNTS_SQL),
    "top_orgs": (catalog.top_orgs, dashboard.TOP_ORGS_SQL),
    "top_repos": (catalog.top_repos, dashboard.TOP_REPOS_SQL),
    "ref_type_counts": (catalog.ref_type_counts, dashboard.REF_TYPE_COUNTS_SQL),
    "events_per_minute": (catalog.events_per_minute, dashboard.EVENTS_PER_MINUTE_SQL),
    "latest_event_time": (catalog.latest_event_time, dashboard.LATEST_EVENT_TIME_SQL),
    "filter_not_null": (catalog.filter_not_null, dashboard.FILTER_NOT_NULL_SQL),
    "filter_trailing_window": (catalog.filter_trailing_window, dashboard.FILTER_TRAILING_WINDOW_SQL),
    "truncate_minute": (catalog.truncate_minute, dashboard.TRUNCATE_MINUTE_SQL),
    "parse_org": (catalog.parse_org, dashboard.PARSE_ORG_SQL),
    "action_counts": (catalog.action_counts, activity.ACTION_COUNTS_SQL),
    "bot_activity_share": (catalog.bot_activity_share, activity.BOT_ACTIVITY_SHARE_SQL),
    "branch_push_counts": (catalog.branch_push_counts, activity.BRANCH_PUSH_COUNTS_SQL),
    "daily_org_activity": (catalog.daily_org_activity, activity.DAILY_ORG_ACTIVITY_SQL),
    "top_actors": (catalog.top_actors, activity.TOP_ACTORS_SQL),
    "repo_freshness": (catalog.repo_freshness, activity.REPO_FRESHNESS_SQL),
    "ingest_lag_by_repo": (catalog.ingest_lag_by_repo, activity.INGEST_LAG_BY_REPO_SQL),
    "new_actors_per_week": (catalog.new_actors_per_week, activity.NEW_ACTORS_PER_WEEK_SQL),
    "repo_name_variants": (catalog.repo_name_variants, activity.REPO_NAME_VARIANTS_SQL),
    "repo_type_rollup": (catalog.repo_type_rollup, activity.REPO_TYPE_ROLLUP_SQL),
    "stored_run_summary": (catalog.stored_run_summary, activity.STORED_RUN_SUMMARY_SQL),
    "distinct_event_type_counts": (catalog.distinct_event_type_counts,
                                   activity.DISTINCT_EVENT_TYPE_COUNTS_SQL),
    "dedup_events": (catalog.dedup_events, copies.DEDUP_EVENTS_SQL),
    "duplicate_event_report": (catalog.duplicate_event_report, copies.DUPLICATE_EVENT_REPORT_SQL),
    "tag_release_gaps": (catalog.tag_release_gaps, copies.TAG_RELEASE_GAPS_SQL),
    "rolling_hourly_counts": (catalog.rolling_hourly_counts, timeseries.ROLLING_HOURLY_COUNTS_SQL),
    "hourly_spikes": (catalog.hourly_spikes, timeseries.HOURLY_SPIKES_SQL),
    "release_activity": (catalog.release_activity, history.RELEASE_ACTIVITY_SQL),
    "feed_coverage_gaps": (catalog.feed_coverage_gaps, history.FEED_COVERAGE_GAPS_SQL),
    "actor_retention": (catalog.actor_retention, history.ACTOR_RETENTION_SQL),
    "minute_gap_fill": (catalog.minute_gap_fill, timeseries.MINUTE_GAP_FILL_SQL),
}
ORDERED = {"event_type_counts", "top_orgs", "top_repos", "ref_type_counts", "events_per_minute",
           "distinct_event_type_counts", "minute_gap_fill", "top_actors"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["feed_sources", "feed_runs", "feed_pages", "repo_events"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, duck, name):
    folder, con = duck
    job, sql = CASES[name]
    df = job(spark, folder)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    result = con.execute(sql)
    assert [d[0] for d in result.description] == df.columns
    want = [tuple(_norm(v) for v in r) for r in result.fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_sort_key) == sorted(want, key=_sort_key)


def test_dashboard_refresh_equals_the_six_results(spark, duck):
    folder, con = duck
    rows = catalog.dashboard_refresh(spark, folder).collect()
    by_chart = {}
    for r in rows:
        by_chart.setdefault(r.chart, []).append(r)
    expected = {
        "event_types": dashboard.EVENT_TYPE_COUNTS_SQL, "top_orgs": dashboard.TOP_ORGS_SQL,
        "ref_types": dashboard.REF_TYPE_COUNTS_SQL, "top_repos": dashboard.TOP_REPOS_SQL,
    }
    for chart, sql in expected.items():
        want = sorted(con.execute(sql).fetchall(), key=_sort_key)
        got = sorted(((r.key_text, r["count"]) for r in by_chart.get(chart, [])), key=_sort_key)
        assert got == want, chart
    minutes = sorted((r.minute, r["count"]) for r in by_chart.get("events_per_minute", []))
    assert minutes == [(_norm(m), c) for m, c in con.execute(dashboard.EVENTS_PER_MINUTE_SQL).fetchall()]
    latest = con.execute(dashboard.LATEST_EVENT_TIME_SQL).fetchone()[0]
    assert [r.latest_event_time for r in by_chart["latest"]] == [_norm(latest)]


def test_empty_table_results(spark):
    from repo_activity.sources.schema import REPO_EVENTS

    empty = spark.createDataFrame([], REPO_EVENTS)
    assert dashboard.event_type_counts(empty).count() == 0
    assert dashboard.top_repos(empty).count() == 0
    assert dashboard.events_per_minute(empty, dt.datetime(2026, 12, 1)).count() == 0
    assert [tuple(r) for r in dashboard.latest_event_time(empty).collect()] == [(None,)]


def test_trailing_window_bounds(spark):
    from repo_activity.sources.schema import REPO_EVENTS

    as_of = dt.datetime(2026, 12, 1, 12, 0)
    cut = as_of - dt.timedelta(days=2)
    times = [cut, cut - dt.timedelta(microseconds=1), as_of + dt.timedelta(days=300),
             dt.datetime(2026, 11, 30, 12, 0, 0), dt.datetime(2026, 11, 30, 12, 0, 59),
             dt.datetime(2026, 11, 30, 12, 2, 0), None]
    rows = [(str(i), "PushEvent", "a/b", "u", "a", t, None, None, None, as_of, 1) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, REPO_EVENTS)
    kept = {r.id for r in dashboard.filter_trailing_window(df, as_of).collect()}
    assert kept == {"0", "2", "3", "4", "5"}
    minutes = {(r.minute, r["count"]) for r in dashboard.events_per_minute(df, as_of).collect()}
    assert (dt.datetime(2026, 11, 30, 12, 0), 2) in minutes
    assert all(m != dt.datetime(2026, 11, 30, 12, 1) for m, _ in minutes)


def test_top_k_ties_take_smaller_keys(spark):
    from repo_activity.sources.schema import REPO_EVENTS

    rows = [(str(i), "T", f"k{i:02d}/r", None, f"k{i:02d}", None, None, None, None,
             dt.datetime(2026, 1, 1), 1) for i in range(11)]
    rows.append(("x", "T", None, None, None, None, None, None, None, dt.datetime(2026, 1, 1), 1))
    df = spark.createDataFrame(rows, REPO_EVENTS)
    assert [r.org for r in dashboard.top_orgs(df).collect()] == [f"k{i:02d}" for i in range(10)]
    top = [r.repo for r in dashboard.top_repos(df, k=12).collect()]
    assert top[-1] is None and len(top) == 12


def test_forecast_matches_seasonal_mean(spark):
    import pandas as pd

    folder = data_dir("sf0.01")
    got = {(r.org, r.hour): r.forecast_events for r in catalog.hourly_activity_forecast(spark, folder).collect()}
    events = pd.read_parquet(f"{folder}/repo_events.parquet")
    as_of = events["inserted_at"].max().tz_convert("UTC").tz_localize(None).floor("min")
    day0 = as_of.normalize()
    start = day0 - pd.Timedelta(days=28)
    ev = events.dropna(subset=["org", "created_at"]).copy()
    ev["t"] = ev["created_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    ev = ev[(ev["t"] >= start) & (ev["t"] < day0)]
    counts = ev.groupby(["org", ev["t"].dt.hour]).size()
    for (org, hour), value in got.items():
        h = hour.hour
        assert math.isclose(value, counts.get((org, h), 0) / 28.0, abs_tol=1e-9)
    assert {org for org, _ in got} == set(ev["org"].unique())
