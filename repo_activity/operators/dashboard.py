"""The dashboard's six results and the filters they are built from.

Each chart is a filter, a partial-plus-final hash aggregate (one shuffle of
the small partial results, which absorbs hot keys map-side), and a sort or
top-k.  Ties are broken by the key ascending in binary order, NULL last, so
results are deterministic.  The SQL constants state the same results for
DuckDB over the same tables; timestamps there are given as UTC wall time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_activity.functions.text import org_of

DEFAULT_K = 10
DEFAULT_LOOKBACK = dt.timedelta(days=2)
NULLABLE_GROUPS = ("type", "org", "ref_type", "created_at")


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_timestamp(value) -> Column:
    """A column, or a literal UTC timestamp independent of the driver's zone.

    A naive ``datetime`` is read as UTC; text must carry its zone or is read
    in the session zone.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit((value - _EPOCH) // dt.timedelta(microseconds=1)))
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    raise TypeError(f"cannot use {value!r} as a timestamp")


def utc_datetime(micros: int | None) -> dt.datetime | None:
    """A naive UTC ``datetime`` from epoch microseconds."""
    if micros is None:
        return None
    return (_EPOCH + dt.timedelta(microseconds=micros)).replace(tzinfo=None)


def filter_not_null(events: DataFrame, column: str = "org") -> DataFrame:
    """Rows whose grouping column is not NULL; '' and white space stay."""
    if column not in NULLABLE_GROUPS:
        raise ValueError(f"column must be one of {NULLABLE_GROUPS}")
    return events.where(F.col(column).isNotNull())


def filter_trailing_window(events: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Rows from ``as_of - lookback`` on; the bound is inclusive and future rows pass.

    The cutoff folds to a literal, so Parquet row groups wholly before it are
    skipped when the timestamps carry statistics.
    """
    cutoff = as_timestamp(as_of) - F.make_dt_interval(secs=F.lit(lookback.total_seconds()))
    return events.where(F.col("created_at").isNotNull() & (F.col("created_at") >= cutoff))


def truncate_minute(events: DataFrame) -> DataFrame:
    """Each row's id and event time with the time floored to its minute (UTC)."""
    return events.select("id", "created_at",
                         F.date_trunc("minute", "created_at").alias("minute"))


def parse_org(events: DataFrame) -> DataFrame:
    """One row per distinct repository name, NULL included, with its organisation."""
    return events.select("repo").distinct().select("repo", org_of("repo").alias("org"))


def _counts(events: DataFrame, key: str) -> DataFrame:
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def _ranked(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("count").desc(), F.col(key).asc_nulls_last())


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per non-NULL event type, largest first."""
    return _ranked(_counts(filter_not_null(events, "type"), "type"), "type")


def ref_type_counts(events: DataFrame) -> DataFrame:
    """Rows per non-NULL ref type, largest first."""
    return _ranked(_counts(filter_not_null(events, "ref_type"), "ref_type"), "ref_type")


def top_orgs(events: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` organisations with most rows; '' is an organisation."""
    return _ranked(_counts(filter_not_null(events, "org"), "org"), "org").limit(k)


def top_repos(events: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` repositories with most rows; NULL forms a group and ranks last on ties."""
    return _ranked(_counts(events, "repo"), "repo").limit(k)


def events_per_minute(events: DataFrame, as_of, lookback=DEFAULT_LOOKBACK) -> DataFrame:
    """Events per minute from ``as_of - lookback`` on, oldest first.

    The window is applied before flooring, so the first minute can be
    partial; empty minutes are omitted.
    """
    recent = filter_trailing_window(events, as_of, lookback)
    return (recent.groupBy(F.date_trunc("minute", "created_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("minute"))


def latest_event_time(events: DataFrame) -> DataFrame:
    """Exactly one row: the greatest non-NULL event time, NULL when there is none."""
    return events.agg(F.max("created_at").alias("latest_event_time"))


# The as-of time the table-folder jobs use: the minute of the newest
# stored row, i.e. "now" as of the last ingest.
AS_OF_SQL = "(SELECT date_trunc('minute', max(inserted_at)) FROM repo_events)"

EVENT_TYPE_COUNTS_SQL = """
SELECT type, count(*) AS count FROM repo_events WHERE type IS NOT NULL
GROUP BY type ORDER BY count DESC, type
"""

TOP_ORGS_SQL = """
SELECT org, count(*) AS count FROM repo_events WHERE org IS NOT NULL
GROUP BY org ORDER BY count DESC, org LIMIT 10
"""

TOP_REPOS_SQL = """
SELECT repo, count(*) AS count FROM repo_events
GROUP BY repo ORDER BY count DESC, repo NULLS LAST LIMIT 10
"""

REF_TYPE_COUNTS_SQL = """
SELECT ref_type, count(*) AS count FROM repo_events WHERE ref_type IS NOT NULL
GROUP BY ref_type ORDER BY count DESC, ref_type
"""

EVENTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', created_at) AT TIME ZONE 'UTC' AS minute, count(*) AS count
FROM repo_events
WHERE created_at IS NOT NULL AND created_at >= {AS_OF_SQL} - INTERVAL 2 DAY
GROUP BY 1 ORDER BY 1
"""

LATEST_EVENT_TIME_SQL = """
SELECT max(created_at) AT TIME ZONE 'UTC' AS latest_event_time FROM repo_events
"""

FILTER_NOT_NULL_SQL = """
SELECT id, type, repo, actor, org, created_at AT TIME ZONE 'UTC' AS created_at, action, ref,
       ref_type, inserted_at AT TIME ZONE 'UTC' AS inserted_at, run_id
FROM repo_events WHERE org IS NOT NULL
"""

FILTER_TRAILING_WINDOW_SQL = f"""
SELECT id, type, repo, actor, org, created_at AT TIME ZONE 'UTC' AS created_at, action, ref,
       ref_type, inserted_at AT TIME ZONE 'UTC' AS inserted_at, run_id
FROM repo_events
WHERE created_at IS NOT NULL AND created_at >= {AS_OF_SQL} - INTERVAL 2 DAY
"""

TRUNCATE_MINUTE_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at,
       date_trunc('minute', created_at AT TIME ZONE 'UTC') AS minute
FROM repo_events
"""

PARSE_ORG_SQL = """
SELECT repo, CASE WHEN contains(repo, '/') THEN split_part(repo, '/', 1) END AS org
FROM (SELECT DISTINCT repo FROM repo_events)
"""
