"""Declared schemas of the feed tables and the stored event table.

Every read in the library uses one of these, so no job depends on schema
inference and a drifted file fails loudly instead of silently changing
column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SOURCES = T.StructType([
    T.StructField("source_rank", T.IntegerType(), False),
    T.StructField("source_repo", T.StringType(), False),
])

FEED_RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
])

# One row per landed HTTP response of the events feed.
FEED_PAGES = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("source_rank", T.IntegerType(), False),
    T.StructField("source_repo", T.StringType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("page", T.IntegerType(), False),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("rate_limit_reset", T.StringType(), True),
    T.StructField("poll_interval", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), False),
])

PAGE_KEY = ["run_id", "source_repo", "attempt", "page"]

# The ten event columns in stored order; the insert is by position.
EVENT_COLUMNS = [
    "id", "type", "repo", "actor", "org", "created_at",
    "action", "ref", "ref_type", "inserted_at",
]

EVENT_FIELDS = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("repo", T.StringType(), True),
    T.StructField("actor", T.StringType(), True),
    T.StructField("org", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("action", T.StringType(), True),
    T.StructField("ref", T.StringType(), True),
    T.StructField("ref_type", T.StringType(), True),
    T.StructField("inserted_at", T.TimestampType(), True),
])

# The stored table: the ten event columns plus the run_id partition column.
STORED_COLUMNS = EVENT_COLUMNS + ["run_id"]
REPO_EVENTS = T.StructType(
    EVENT_FIELDS.fields + [T.StructField("run_id", T.LongType(), True)]
)

# The event fields after the storing row's own columns, used to break ties
# between copies of one event id deterministically (nulls first).
COPY_TIE_COLUMNS = ["type", "repo", "actor", "created_at", "action", "ref", "ref_type"]

SCHEMAS = {
    "feed_sources": FEED_SOURCES,
    "feed_runs": FEED_RUNS,
    "feed_pages": FEED_PAGES,
    "repo_events": REPO_EVENTS,
}
