"""Activity reports over the stored event table.

Each report is a filter and a grouped aggregate.  Plain counts use Spark's
partial aggregation, so a hot repository or actor is pre-aggregated on every
executor before the shuffle; exact distinct counts use Spark's distinct
aggregation rewrite, which shuffles on (group, value) pairs rather than
gathering a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.functions.intervals import seconds_floor, seconds_truncated
from repo_activity.functions.text import is_bot
from repo_activity.operators.dashboard import DEFAULT_K, as_timestamp

PUSH_EVENT = "PushEvent"


def _n():
    return F.count(F.lit(1))


def action_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct events per repository, type and action."""
    return (events.where(F.col("repo").isNotNull() & F.col("type").isNotNull()
                         & F.col("action").isNotNull())
            .groupBy("repo", "type", "action")
            .agg(_n().alias("count"), F.countDistinct("id").alias("events")))


def bot_activity_share(events: DataFrame) -> DataFrame:
    """Per UTC day, the share of rows made by bot accounts."""
    return (events.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(_n().alias("events"),
                 F.count(F.when(is_bot("actor"), 1)).alias("bot_events"))
            .withColumn("bot_share", F.col("bot_events") / F.col("events")))


def branch_push_counts(events: DataFrame) -> DataFrame:
    """Pushes, distinct pushers and the last push time per repository and ref."""
    return (events.where((F.col("type") == PUSH_EVENT) & F.col("repo").isNotNull()
                         & F.col("ref").isNotNull())
            .groupBy("repo", "ref")
            .agg(_n().alias("pushes"), F.countDistinct("actor").alias("pushers"),
                 F.max("created_at").alias("last_push_at")))


def daily_org_activity(events: DataFrame) -> DataFrame:
    """Rows, distinct actors and distinct repositories per UTC day and organisation."""
    return (events.where(F.col("org").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"), "org")
            .agg(_n().alias("events"), F.countDistinct("actor").alias("actors"),
                 F.countDistinct("repo").alias("repos")))


def top_actors(events: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most active actors, with the distinct repositories they touched."""
    return (events.where(F.col("actor").isNotNull()).groupBy("actor")
            .agg(_n().alias("count"), F.countDistinct("repo").alias("repos"))
            .orderBy(F.col("count").desc(), F.col("actor").asc()).limit(k))


def repo_freshness(events: DataFrame, as_of) -> DataFrame:
    """Per repository: rows, newest event and stored times, and staleness at ``as_of``."""
    ref = as_timestamp(as_of)
    return (events.where(F.col("repo").isNotNull()).groupBy("repo")
            .agg(_n().alias("events"), F.max("created_at").alias("latest_created_at"),
                 F.max("inserted_at").alias("latest_inserted_at"))
            .withColumn("staleness_seconds", seconds_floor("latest_created_at", ref)))


def storage_lag(events: DataFrame) -> DataFrame:
    """Adds ``lag``, whole seconds from event time to storage time (truncated)."""
    return events.withColumn("lag", seconds_truncated("created_at", "inserted_at"))


def ingest_lag_by_repo(events: DataFrame) -> DataFrame:
    """Exact lag distribution per repository (nearest-rank percentiles).

    ``percentile_disc`` keeps a count per distinct lag value, so a hot
    repository costs memory in its distinct lags, not in its rows.
    """
    lagged = storage_lag(events.where(F.col("repo").isNotNull() & F.col("created_at").isNotNull()))
    return (lagged.groupBy("repo")
            .agg(_n().alias("rows"), F.min("lag").alias("min_lag"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("long").alias("p50_lag"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY lag)").cast("long").alias("p95_lag"),
                 F.max("lag").alias("max_lag")))


def new_actors_per_week(events: DataFrame) -> DataFrame:
    """Per repository and Monday-based week, actors seen there for the first time."""
    firsts = (events.where(F.col("repo").isNotNull() & F.col("actor").isNotNull()
                           & F.col("created_at").isNotNull())
              .groupBy("repo", "actor").agg(F.min("created_at").alias("first_seen")))
    return (firsts.groupBy("repo", F.to_date(F.date_trunc("week", "first_seen")).alias("week_start"))
            .agg(_n().alias("new_actors")))


def repo_name_variants(events: DataFrame) -> DataFrame:
    """Repository names stored under several spellings differing only in case.

    Rows are first counted per exact spelling, so each name group collects
    only its distinct spellings, never its rows.
    """
    spellings = (events.where(F.col("repo").isNotNull()).groupBy("repo").agg(_n().alias("n"))
                 .withColumn("name_key", F.lower("repo")))
    return (spellings.groupBy("name_key")
            .agg(F.sort_array(F.collect_list("repo")).alias("spellings"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.size("spellings") >= 2))


def repo_type_rollup(events: DataFrame) -> DataFrame:
    """Counts per (org, repo, type), rolled up to (org, repo), org and the total.

    ``level`` tells a rolled-up NULL from a NULL in the data.
    """
    rolled = events.rollup("org", "repo", "type").agg(
        _n().alias("count"), F.grouping_id().alias("_gid"))
    # grouping_id bits: org=4, repo=2, type=1; each rolled-up column lowers the level.
    level = (F.lit(3) - F.bit_count("_gid")).cast("int")
    return rolled.select(level.alias("level"), "org", "repo", "type", "count")


def stored_run_summary(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per stored run: rows, distinct ids and repositories, store times and the run log."""
    stored = events.groupBy("run_id").agg(
        _n().alias("rows"), F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct("repo").alias("repos"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"))
    log = runs.select("run_id", "started_at", "finished_at")
    return stored.join(log, "run_id", "left")


def distinct_event_type_counts(events: DataFrame) -> DataFrame:
    """Distinct event ids per type, so an event stored by several runs counts once."""
    return (events.where(F.col("type").isNotNull()).groupBy("type")
            .agg(F.countDistinct("id").alias("events"))
            .orderBy(F.col("events").desc(), F.col("type").asc()))


ACTION_COUNTS_SQL = """
SELECT repo, type, action, count(*) AS count, count(DISTINCT id) AS events
FROM repo_events WHERE repo IS NOT NULL AND type IS NOT NULL AND action IS NOT NULL
GROUP BY repo, type, action
"""

BOT_ACTIVITY_SHARE_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE ends_with(actor, '[bot]')) AS bot_events,
       count(*) FILTER (WHERE ends_with(actor, '[bot]')) / count(*) AS bot_share
FROM repo_events WHERE created_at IS NOT NULL GROUP BY 1
"""

BRANCH_PUSH_COUNTS_SQL = """
SELECT repo, ref, count(*) AS pushes, count(DISTINCT actor) AS pushers,
       max(created_at) AT TIME ZONE 'UTC' AS last_push_at
FROM repo_events WHERE type = 'PushEvent' AND repo IS NOT NULL AND ref IS NOT NULL
GROUP BY repo, ref
"""

DAILY_ORG_ACTIVITY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, org, count(*) AS events,
       count(DISTINCT actor) AS actors, count(DISTINCT repo) AS repos
FROM repo_events WHERE org IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""

TOP_ACTORS_SQL = """
SELECT actor, count(*) AS count, count(DISTINCT repo) AS repos
FROM repo_events WHERE actor IS NOT NULL GROUP BY actor
ORDER BY count DESC, actor LIMIT 10
"""

REPO_FRESHNESS_SQL = """
WITH p AS (SELECT date_trunc('minute', max(inserted_at)) AS as_of FROM repo_events)
SELECT repo, count(*) AS events, max(created_at) AT TIME ZONE 'UTC' AS latest_created_at,
       max(inserted_at) AT TIME ZONE 'UTC' AS latest_inserted_at,
       CAST(floor(epoch_us(any_value(p.as_of)) / 1e6 - epoch_us(max(created_at)) / 1e6) AS BIGINT)
         AS staleness_seconds
FROM repo_events, p WHERE repo IS NOT NULL GROUP BY repo
"""

INGEST_LAG_BY_REPO_SQL = """
WITH l AS (
  SELECT repo, CAST(trunc((epoch_us(inserted_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag
  FROM repo_events WHERE repo IS NOT NULL AND created_at IS NOT NULL)
SELECT repo, count(*) AS rows, min(lag) AS min_lag,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_lag,
       CAST(quantile_disc(lag, 0.95) AS BIGINT) AS p95_lag, max(lag) AS max_lag
FROM l GROUP BY repo
"""

NEW_ACTORS_PER_WEEK_SQL = """
WITH f AS (
  SELECT repo, actor, min(created_at) AS first_seen FROM repo_events
  WHERE repo IS NOT NULL AND actor IS NOT NULL AND created_at IS NOT NULL GROUP BY repo, actor)
SELECT repo, CAST(date_trunc('week', first_seen AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS new_actors
FROM f GROUP BY 1, 2
"""

REPO_NAME_VARIANTS_SQL = """
WITH s AS (SELECT repo, count(*) AS n FROM repo_events WHERE repo IS NOT NULL GROUP BY repo)
SELECT lower(repo) AS name_key, list_sort(list(repo)) AS spellings, CAST(sum(n) AS BIGINT) AS rows
FROM s GROUP BY 1 HAVING count(*) >= 2
"""

REPO_TYPE_ROLLUP_SQL = """
SELECT CAST(3 - (grouping(org) + grouping(repo) + grouping(type)) AS INTEGER) AS level,
       org, repo, type, count(*) AS count
FROM repo_events GROUP BY ROLLUP (org, repo, type)
"""

STORED_RUN_SUMMARY_SQL = """
SELECT e.run_id, count(*) AS rows, count(DISTINCT e.id) AS distinct_ids,
       count(DISTINCT e.repo) AS repos,
       min(e.inserted_at) AT TIME ZONE 'UTC' AS first_inserted_at,
       max(e.inserted_at) AT TIME ZONE 'UTC' AS last_inserted_at,
       any_value(r.started_at) AT TIME ZONE 'UTC' AS started_at,
       any_value(r.finished_at) AT TIME ZONE 'UTC' AS finished_at
FROM repo_events e LEFT JOIN feed_runs r ON e.run_id = r.run_id
GROUP BY e.run_id
"""

DISTINCT_EVENT_TYPE_COUNTS_SQL = """
SELECT type, count(DISTINCT id) AS events FROM repo_events WHERE type IS NOT NULL
GROUP BY type ORDER BY events DESC, type
"""
