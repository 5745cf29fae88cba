"""Repeated copies of one event id: pick one, report them, key by them.

The feed hands out the same event to several runs (and sometimes twice to
one run), and the table keeps every copy.  Picking one copy per id is a
grouped ``min`` (or ``max``) over a struct whose fields are the ordering
keys, so Spark pre-aggregates on each executor and shuffles one candidate
per id and partition, instead of sorting every copy in a window.  Rows with
a NULL id are never grouped (they would all share one key); they bypass the
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repo_activity.functions.intervals import seconds_truncated
from repo_activity.sources.schema import COPY_TIE_COLUMNS, STORED_COLUMNS

_REST = [c for c in STORED_COLUMNS if c not in ("id", "inserted_at", "run_id", *COPY_TIE_COLUMNS)]


def _pick(df: DataFrame, order: list[Column], reducer) -> DataFrame:
    payload = F.struct(*order, *[F.col(c).alias(c) for c in STORED_COLUMNS])
    picked = df.groupBy("id").agg(reducer(payload).alias("_pick"))
    return picked.select(*[F.col(f"_pick.{c}").alias(c) for c in STORED_COLUMNS])


def first_copies(events: DataFrame) -> DataFrame:
    """For each non-NULL id, its copy with the smallest ``inserted_at``, then
    ``run_id``, then the smallest event fields in column order, NULLs first."""
    keyed = events.where(F.col("id").isNotNull())
    order = [F.col(c).alias(f"_o{i}") for i, c in
             enumerate(["inserted_at", "run_id", *COPY_TIE_COLUMNS, *_REST])]
    return _pick(keyed, order, F.min)


def latest_copies(events: DataFrame) -> DataFrame:
    """For each non-NULL id, its copy with the latest ``inserted_at``, then the
    greatest ``run_id``, then the smallest event fields, NULLs first."""
    keyed = events.where(F.col("id").isNotNull())
    order = [(-F.unix_micros("inserted_at")).alias("_o0"), (-F.col("run_id")).alias("_o1")]
    order += [F.col(c).alias(f"_o{i + 2}") for i, c in enumerate([*COPY_TIE_COLUMNS, *_REST])]
    return _pick(keyed, order, F.min)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per stored event: its first stored copy; NULL-id rows all kept."""
    unkeyed = events.where(F.col("id").isNull()).select(STORED_COLUMNS)
    return first_copies(events).unionByName(unkeyed)


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids stored more than once, with copies, runs, store times and versions.

    A version is a distinct tuple of the event fields; NULLs compare equal.
    """
    # Dealt by id first: a task then holds its share of the ids, not all that one large file unpacks to.
    versions = (events.where(F.col("id").isNotNull()).repartition("id").groupBy("id", *COPY_TIE_COLUMNS)
                .agg(F.count(F.lit(1)).alias("copies"), F.collect_set("run_id").alias("runs"),
                     F.min("inserted_at").alias("first_inserted_at"),
                     F.max("inserted_at").alias("last_inserted_at")))
    return (versions.groupBy("id")
            .agg(F.sum("copies").alias("copies"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("runs")))).cast("long").alias("runs"),
                 F.min("first_inserted_at").alias("first_inserted_at"),
                 F.max("last_inserted_at").alias("last_inserted_at"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


def tag_release_gaps(events: DataFrame) -> DataFrame:
    """Each repository's tag creations in time order, with the previous tag and gap.

    Each tag event counts once (its first stored copy).  The ordering window
    runs per repository over tag events only.
    """
    tags = events.where((F.col("type") == "CreateEvent") & (F.col("ref_type") == "tag")
                        & F.col("id").isNotNull() & F.col("repo").isNotNull()
                        & F.col("created_at").isNotNull())
    once = first_copies(tags)
    w = Window.partitionBy("repo").orderBy("created_at", "id")
    return (once.select("id", "repo", "ref", "created_at",
                        F.lag("ref").over(w).alias("previous_ref"),
                        F.lag("created_at").over(w).alias("_prev_at"))
            .withColumn("gap_seconds", seconds_truncated("_prev_at", "created_at"))
            .drop("_prev_at"))


_STORED = ("id, type, repo, actor, org, created_at AT TIME ZONE 'UTC' AS created_at, action, ref, "
           "ref_type, inserted_at AT TIME ZONE 'UTC' AS inserted_at, run_id")

DEDUP_EVENTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY inserted_at, run_id,
    type NULLS FIRST, repo NULLS FIRST, actor NULLS FIRST, created_at NULLS FIRST,
    action NULLS FIRST, ref NULLS FIRST, ref_type NULLS FIRST, org NULLS FIRST) AS rn
  FROM repo_events WHERE id IS NOT NULL)
SELECT {_STORED} FROM ranked WHERE rn = 1
UNION ALL
SELECT {_STORED} FROM repo_events WHERE id IS NULL
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT run_id) AS runs,
       min(inserted_at) AT TIME ZONE 'UTC' AS first_inserted_at,
       max(inserted_at) AT TIME ZONE 'UTC' AS last_inserted_at,
       count(DISTINCT (type, repo, actor, created_at, action, ref, ref_type)) AS versions
FROM repo_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

TAG_RELEASE_GAPS_SQL = """
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY inserted_at, run_id,
    type NULLS FIRST, repo NULLS FIRST, actor NULLS FIRST, created_at NULLS FIRST,
    action NULLS FIRST, ref NULLS FIRST, ref_type NULLS FIRST, org NULLS FIRST) AS rn
  FROM repo_events
  WHERE type = 'CreateEvent' AND ref_type = 'tag' AND id IS NOT NULL AND repo IS NOT NULL
    AND created_at IS NOT NULL)
SELECT id, repo, ref, created_at AT TIME ZONE 'UTC' AS created_at,
       lag(ref) OVER w AS previous_ref,
       CAST(trunc((epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 1000000) AS BIGINT)
         AS gap_seconds
FROM t WHERE rn = 1
WINDOW w AS (PARTITION BY repo ORDER BY created_at, id)
"""
