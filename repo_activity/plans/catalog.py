"""Jobs that read a folder of tables and return one report each.

The folder holds ``feed_sources``, ``feed_runs``, ``feed_pages`` and
``repo_events`` as Parquet (``<name>.parquet``).  Every job takes
``(spark, tables_dir)``, pins the session to UTC, reads what it needs with a
declared schema and returns a lazily planned DataFrame.  Jobs that write
(ingest, replay, merge, export) place their output under a fresh folder in
the session's shared ``spark.checkpoint.dir`` and return what they wrote.

Reports that depend on "now" take it as ``as_of``.  Without one they use the
minute of the newest stored row, the current time as of the last ingest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.operators import activity, approximate, budget, clusters, copies, dashboard
from repo_activity.operators import events as ev
from repo_activity.operators import feed, graph, history, timeseries, work_items
from repo_activity.plans import health, ingest, keyed
from repo_activity.plans import dashboard as refresh
from repo_activity.session import new_work_dir, use_utc
from repo_activity.sources import event_table
from repo_activity.sources.tables import read_table, scan_feed_pages, scan_parquet_glob, table_path

PAGE_COLUMNS = ["run_id", "source_rank", "source_repo", "attempt", "page", "status",
                "rate_limit_reset", "poll_interval", "body"]
EVENT_REF = ["run_id", "source_repo", "page", "position"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "repo_events")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feed_pages")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_runs")


def default_as_of(events: DataFrame) -> dt.datetime:
    """The minute of the newest stored row (one scalar aggregate)."""
    micros = events.agg(F.unix_micros(F.date_trunc("minute", F.max("inserted_at")))).first()[0]
    return dashboard.utc_datetime(micros) or dt.datetime(1970, 1, 1)


def _exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.explode_pages(feed.accepted_pages(_pages(spark, tables_dir)))


# Dashboard results and their filters.

def event_type_counts(spark, tables_dir):
    """Stored rows per non-NULL event type, largest first (the event-type chart)."""
    return dashboard.event_type_counts(_events(spark, tables_dir))


def top_orgs(spark, tables_dir, k=dashboard.DEFAULT_K):
    """The ``k`` organisations with most stored rows."""
    return dashboard.top_orgs(_events(spark, tables_dir), k)


def top_repos(spark, tables_dir, k=dashboard.DEFAULT_K):
    """The ``k`` repositories with most stored rows; NULL counts as a repository."""
    return dashboard.top_repos(_events(spark, tables_dir), k)


def ref_type_counts(spark, tables_dir):
    """Stored rows per non-NULL ref type, largest first (the ref-type chart)."""
    return dashboard.ref_type_counts(_events(spark, tables_dir))


def events_per_minute(spark, tables_dir, as_of=None):
    """Rows per minute over the two days before the as-of time, oldest first."""
    events = _events(spark, tables_dir)
    return dashboard.events_per_minute(events, as_of or default_as_of(events))


def latest_event_time(spark, tables_dir):
    """The newest stored event time: the dashboard's freshness signal."""
    return dashboard.latest_event_time(_events(spark, tables_dir))


def filter_not_null(spark, tables_dir):
    """Stored rows with a non-NULL organisation."""
    return dashboard.filter_not_null(_events(spark, tables_dir), "org")


def filter_trailing_window(spark, tables_dir, as_of=None):
    """Stored rows from the two days before the as-of time on, future rows included."""
    events = _events(spark, tables_dir)
    return dashboard.filter_trailing_window(events, as_of or default_as_of(events))


def truncate_minute(spark, tables_dir):
    """Each stored row's id and event time, with the time floored to its minute."""
    return dashboard.truncate_minute(_events(spark, tables_dir))


def parse_org(spark, tables_dir):
    """Each distinct repository name with the organisation derived from it."""
    return dashboard.parse_org(_events(spark, tables_dir))


def dashboard_refresh(spark, tables_dir):
    """All six dashboard results from one scan, written together as one set."""
    return refresh.dashboard_refresh(spark, _events(spark, tables_dir), new_work_dir(spark, "dashboard"))


# Activity reports.

def action_counts(spark, tables_dir):
    """Rows and distinct events per repository, type and action."""
    return activity.action_counts(_events(spark, tables_dir))


def bot_activity_share(spark, tables_dir):
    """Per UTC day, the share of stored rows made by bot accounts."""
    return activity.bot_activity_share(_events(spark, tables_dir))


def branch_push_counts(spark, tables_dir):
    """Pushes, distinct pushers and the last push per repository and ref."""
    return activity.branch_push_counts(_events(spark, tables_dir))


def daily_org_activity(spark, tables_dir):
    """Per UTC day and organisation: rows, distinct actors, distinct repositories."""
    return activity.daily_org_activity(_events(spark, tables_dir))


def top_actors(spark, tables_dir):
    """The ten most active actors, with the repositories they touched."""
    return activity.top_actors(_events(spark, tables_dir))


def repo_freshness(spark, tables_dir, as_of=None):
    """Per repository: newest event and stored times, and staleness at the as-of time."""
    events = _events(spark, tables_dir)
    return activity.repo_freshness(events, as_of or default_as_of(events))


def ingest_lag_by_repo(spark, tables_dir):
    """Exact distribution of the delay from event time to storage, per repository."""
    return activity.ingest_lag_by_repo(_events(spark, tables_dir))


def new_actors_per_week(spark, tables_dir):
    """Per repository and week, actors seen there for the first time."""
    return activity.new_actors_per_week(_events(spark, tables_dir))


def repo_name_variants(spark, tables_dir):
    """Repository names stored under spellings that differ only in letter case."""
    return activity.repo_name_variants(_events(spark, tables_dir))


def repo_type_rollup(spark, tables_dir):
    """Row counts rolled up from (org, repo, type) to organisation and grand total."""
    return activity.repo_type_rollup(_events(spark, tables_dir))


def stored_run_summary(spark, tables_dir):
    """Per stored run: rows, distinct ids and repositories, store times, the run log."""
    return activity.stored_run_summary(_events(spark, tables_dir), _runs(spark, tables_dir))


def distinct_event_type_counts(spark, tables_dir):
    """Distinct events per type, so copies stored by several runs count once."""
    return activity.distinct_event_type_counts(_events(spark, tables_dir))


def dedup_events(spark, tables_dir):
    """One row per event: its first stored copy; rows without an id all kept."""
    return copies.dedup_events(_events(spark, tables_dir))


def duplicate_event_report(spark, tables_dir):
    """Event ids stored more than once, with copies, runs, store times and versions."""
    return copies.duplicate_event_report(_events(spark, tables_dir))


def tag_release_gaps(spark, tables_dir):
    """Each repository's tag creations in time order, with the gap since the last tag."""
    return copies.tag_release_gaps(_events(spark, tables_dir))


# Histories.

def release_activity(spark, tables_dir):
    """Per tag: the pushes, closed pull requests and contributors since the repository's previous tag."""
    return history.release_activity(_events(spark, tables_dir))


def feed_coverage_gaps(spark, tables_dir):
    """Per source and run: the events shared with the run before, and what may have been missed between them."""
    return history.feed_coverage_gaps(_events(spark, tables_dir), read_table(spark, tables_dir, "feed_sources"))


def actor_retention(spark, tables_dir):
    """Per organisation and week: how many of that week's new actors are active in later weeks."""
    return history.actor_retention(_events(spark, tables_dir))


def issue_lifecycle(spark, tables_dir):
    """When each issue and pull request was opened, reopened and closed, and how long it was open."""
    return work_items.issue_lifecycle(_exploded(spark, tables_dir))


def commit_log(spark, tables_dir):
    """Each commit pushed to a repository once, with author, message and first push."""
    return work_items.commit_log(_exploded(spark, tables_dir))


# Time series.

def rolling_hourly_counts(spark, tables_dir):
    """Hourly rows per repository with the trailing 24-hour total."""
    return timeseries.rolling_hourly_counts(_events(spark, tables_dir))


def hourly_spikes(spark, tables_dir):
    """Repository-hours far above the repository's mean over the previous day."""
    return timeseries.hourly_spikes(_events(spark, tables_dir))


def minute_gap_fill(spark, tables_dir, as_of=None):
    """A dense per-minute series over the two days before the as-of time."""
    events = _events(spark, tables_dir)
    return timeseries.minute_gap_fill(spark, events, as_of or default_as_of(events))


def hourly_activity_forecast(spark, tables_dir, as_of=None):
    """Each organisation's expected hourly rows for the next day (seasonal mean)."""
    events = _events(spark, tables_dir)
    return timeseries.hourly_activity_forecast(events, as_of or default_as_of(events))


# Approximate and sampled reports.

def approx_distinct_actors(spark, tables_dir):
    """Estimated distinct actors per repository (HyperLogLog++)."""
    return approximate.approx_distinct_actors(_events(spark, tables_dir))


def approx_lag_quantiles(spark, tables_dir):
    """Approximate median and 95th percentile storage lag per organisation."""
    return approximate.approx_lag_quantiles(_events(spark, tables_dir))


def approx_top_repos(spark, tables_dir):
    """Repositories holding at least 1% of stored rows, with their counts."""
    return approximate.approx_top_repos(_events(spark, tables_dir))


def sample_events_by_type(spark, tables_dir):
    """A reproducible one-percent sample of stored rows, equal in every event type."""
    return approximate.sample_events_by_type(_events(spark, tables_dir))


# Repository graphs and clusters.

def repo_actor_components(spark, tables_dir):
    """Repositories grouped into clusters linked by shared actors."""
    return graph.repo_actor_components(_events(spark, tables_dir))


def repo_rank(spark, tables_dir):
    """PageRank of repositories in the graph of shared non-bot actors."""
    return graph.repo_rank(_events(spark, tables_dir))


def repo_activity_clusters(spark, tables_dir):
    """Repositories clustered by event-type mix and hour-of-day rhythm."""
    return clusters.repo_activity_clusters(_events(spark, tables_dir))


# Feed assembly.

def scan_feed_pages_job(spark, tables_dir):
    """The landed responses of the listed sources, with the declared schema."""
    use_utc(spark)
    sources = read_table(spark, tables_dir, "feed_sources")
    return scan_feed_pages(spark, table_path(tables_dir, "feed_pages"), sources)


def cap_pages(spark, tables_dir):
    """Landed pages numbered 1 to the page cap, all attempts."""
    return feed.cap_pages(_pages(spark, tables_dir)).select(PAGE_COLUMNS)


def classify_pages(spark, tables_dir):
    """Each landed response with the outcome that decides paging."""
    return feed.classify_pages(_pages(spark, tables_dir)).select(
        "run_id", "source_rank", "source_repo", "attempt", "page", "status", "outcome")


def latest_attempt(spark, tables_dir):
    """Only the last attempt of each source in each run."""
    return feed.latest_attempt(_pages(spark, tables_dir)).select(
        "run_id", "source_rank", "source_repo", "attempt", "page", "status", "body")


def accepted_pages(spark, tables_dir):
    """The pages the poller would have gathered, with their event counts."""
    return _marked(spark, tables_dir).where("kept").select(
        "run_id", "source_rank", "source_repo", "attempt", "page", "n_events")


def explode_pages(spark, tables_dir):
    """One row per raw event of the accepted pages, with page and position."""
    return _exploded(spark, tables_dir).select(
        "run_id", "source_rank", "source_repo", "page", "position", "event_json")


def page_outcome_counts(spark, tables_dir):
    """Landed responses per source and outcome, and the runs they came from."""
    return feed.page_outcome_counts(feed.classify_pages(_pages(spark, tables_dir)))


def _marked(spark, tables_dir):
    return feed.mark_page_counts(_pages(spark, tables_dir))


def source_event_counts(spark, tables_dir):
    """Events fetched per run and polled source, zero included."""
    return budget.source_event_counts(_marked(spark, tables_dir))


def running_total(spark, tables_dir):
    """Cumulative fetched events per run in source order."""
    return budget.running_total(budget.source_event_counts(_marked(spark, tables_dir)))


def record_budget(spark, tables_dir):
    """Which sources each run admits under the record budget."""
    return budget.record_budget(budget.source_event_counts(_marked(spark, tables_dir)))


def source_starvation(spark, tables_dir):
    """How often each listed source is polled and admitted across runs."""
    counts = budget.source_event_counts(_marked(spark, tables_dir))
    return budget.source_starvation(counts, read_table(spark, tables_dir, "feed_sources"))


def run_health_report(spark, tables_dir):
    """Per run: pages landed and kept, failures, restarts, events fetched and admitted."""
    return health.run_health_report(_pages(spark, tables_dir), _runs(spark, tables_dir))


# Raw events to stored rows.

def malformed_events(spark, tables_dir):
    """Raw events that would fail their batch, with the reason."""
    return ev.malformed_events(_exploded(spark, tables_dir)).select(
        "run_id", "source_repo", "page", "position", "reason", "event_json")


def repo_fallback(spark, tables_dir):
    """Each well-formed event's repository, falling back to the polled name."""
    events = ev.well_formed_events(_exploded(spark, tables_dir))
    return events.select(*EVENT_REF, ev.resolved_repo("event").alias("repo"))


def stamp_inserted_at(spark, tables_dir):
    """Each well-formed event with its run's start time as storage time."""
    events = ev.well_formed_events(_exploded(spark, tables_dir))
    return ev.stamp_inserted_at(events, _runs(spark, tables_dir)).select(*EVENT_REF, "inserted_at")


def flatten_events(spark, tables_dir, strict=False):
    """Well-formed raw events as typed rows of the stored table; ``strict`` fails at a malformed one."""
    return ev.flatten_events(_exploded(spark, tables_dir), _runs(spark, tables_dir), strict)


def conform_types(spark, tables_dir):
    """Flattened rows ordered and cast to the stored table schema."""
    events = ev.well_formed_events(_exploded(spark, tables_dir))
    untyped = ev.flatten_untyped(ev.stamp_inserted_at(events, _runs(spark, tables_dir)))
    return ev.conform_types(untyped)


def raw_event_keys(spark, tables_dir):
    """How many raw events carry each top-level key."""
    return ev.raw_event_keys(_exploded(spark, tables_dir))


def repo_mismatch_by_source(spark, tables_dir):
    """Repository names inside a source's events that differ from the polled name."""
    return ev.repo_mismatch_by_source(_exploded(spark, tables_dir))


# Ingest and the keyed table.

def ingest_run(spark, tables_dir, strict=False):
    """Ingest every landed run into a new event table, with quarantine, report and snapshot."""
    work = new_work_dir(spark, "ingest")
    return ingest.ingest_run(
        spark, _pages(spark, tables_dir), _runs(spark, tables_dir), f"{work}/repo_events",
        snapshot_path=f"{work}/snapshot", quarantine_path=f"{work}/quarantine",
        report_path=f"{work}/report", strict=strict)


def ingest_source_report(spark, tables_dir):
    """Per run and source: events fetched, admitted, stored, and whether it stopped the run."""
    return ingest.ingest_frames(_pages(spark, tables_dir), _runs(spark, tables_dir)).report


def ingest_quarantine(spark, tables_dir):
    """The raw events of each run's stopping batch, with their reason."""
    return ingest.ingest_frames(_pages(spark, tables_dir), _runs(spark, tables_dir)).quarantine


def upsert_events_by_id(spark, tables_dir):
    """A keyed table, one row per event id, merged from the stored table and a new ingest."""
    work = new_work_dir(spark, "keyed")
    history = _events(spark, tables_dir)
    new_rows = ingest.ingest_frames(_pages(spark, tables_dir), _runs(spark, tables_dir)).rows
    keyed.merge_events_by_id(spark, f"{work}/events_by_id", history)
    return keyed.merge_events_by_id(spark, f"{work}/events_by_id", new_rows)


def scan_snapshot(spark, prefix):
    """Read an exported snapshot folder (``prefix/*.parquet``)."""
    use_utc(spark)
    return scan_parquet_glob(spark, f"{prefix.rstrip('/')}/*.parquet")


def read_stored_table(spark, path):
    """Read a run-partitioned event table with its declared schema."""
    use_utc(spark)
    return event_table.read_event_table(spark, path)
