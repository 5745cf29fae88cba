"""What happened between two points of a repository's, source's or organisation's history.

Each report orders rows in time without putting a busy repository into one task: events meet the
releases of their own day, and only days, runs or weeks are ordered over a whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_activity.operators.copies import DEDUP_EVENTS_SQL, first_copies


def release_activity(events: DataFrame) -> DataFrame:
    """Pushes, closed pull requests and their contributors since each repository's previous tag.

    An event belongs to the first release at its own time or later. That release is looked for within
    the event's day. Events after a day's last release go to the first one of a later day, which is
    found in a table with one row for each repository and day.
    """
    once = first_copies(events).where(F.col("repo").isNotNull() & F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))
    pushed = F.col("type") == "PushEvent"
    merged = (F.col("type") == "PullRequestEvent") & (F.col("action") == "closed")
    tagged = (F.col("type") == "CreateEvent") & (F.col("ref_type") == "tag")
    work = (once.select("id", "repo", "actor", "ref", "created_at", "day", *(F.coalesce(c, F.lit(False)).alias(n) for c, n in (
        (pushed, "pushed"), (merged, "merged"), (tagged, "tagged")))).where("pushed OR merged OR tagged"))

    # Backwards in time, the last release passed is the next one; a release comes before work of the same time.
    release = F.when(F.col("tagged"), F.struct("created_at", "id"))
    backwards = Window.partitionBy("repo", "day").orderBy(F.desc("created_at"), F.desc("tagged"), F.desc("id"))
    placed = work.withColumn("release", F.last(release, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    days = work.groupBy("repo", "day").agg(F.min(release).alias("first"))
    later = Window.partitionBy("repo").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    following = days.select("repo", "day", F.last("first", ignorenulls=True).over(later).alias("following"))
    counted = (placed.where("NOT tagged").join(following, ["repo", "day"])
               .groupBy(F.coalesce("release", "following")["id"].alias("id"))
               .agg(F.count(F.when(F.col("pushed"), 1)).alias("pushes"), F.count(F.when(F.col("merged"), 1)).alias("pull_requests_closed"),
                    F.count_distinct("actor").alias("contributors")))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("pushes", "pull_requests_closed", "contributors")]
    return work.where("tagged").join(counted, "id", "left").select("id", "repo", "ref", "created_at", *counts)


def feed_coverage_gaps(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Whether each run of a source shares events with the run before it, and the time that a gap leaves unseen.

    Runs are numbered in the order of their first stored row. An event's runs are then compared with
    each other, so two runs meet only in the events that both have.
    """
    names = sources.select(F.col("source_repo").alias("repo")).distinct()
    rows = events.select("repo", "run_id", "id", "created_at", "inserted_at").join(names, "repo")
    seen = F.max(F.when(F.col("created_at") <= F.col("inserted_at"), F.col("created_at")))
    runs = rows.groupBy("repo", "run_id").agg(F.min("inserted_at").alias("started"), seen.alias("seen"))
    order = Window.partitionBy("repo").orderBy("started", "run_id")
    runs = runs.select("repo", "run_id", F.row_number().over(order).alias("number"), F.lag("run_id").over(order).alias("previous_run_id"),
                       F.lag("seen").over(order).alias("unseen_from"))

    copies = rows.where(F.col("id").isNotNull()).select("repo", "run_id", "id").distinct().join(runs.select("repo", "run_id", "number"), ["repo", "run_id"])
    again = F.lag("number").over(Window.partitionBy("repo", "id").orderBy("number")) == F.col("number") - 1
    shared = copies.withColumn("again", again).where("again").groupBy("repo", "run_id").agg(F.count(F.lit(1)).alias("shared_events"))
    pairs = (runs.where("number > 1").join(shared, ["repo", "run_id"], "left").drop("number")
             .withColumn("shared_events", F.coalesce("shared_events", F.lit(0)).cast("long")).withColumn("gap", F.col("shared_events") == 0)
             .withColumn("unseen_from", F.when(F.col("gap"), F.col("unseen_from"))))

    ends = (rows.select("repo", "run_id", "created_at").join(pairs.where("gap").select("repo", "run_id", "unseen_from"), ["repo", "run_id"])
            .where("created_at > unseen_from").groupBy("repo", "run_id").agg(F.min("created_at").alias("unseen_until")))
    return pairs.join(ends, ["repo", "run_id"], "left").select(
        F.col("repo").alias("source_repo"), "run_id", "previous_run_id", "shared_events", "gap", "unseen_from", "unseen_until")


def actor_retention(events: DataFrame) -> DataFrame:
    """The share of each organisation's new actors of a week that are active in it in later weeks.

    One shuffle by organisation and actor gathers the weeks of each actor; the first is the cohort.
    """
    week = F.to_date(F.date_trunc("week", "created_at"))
    known = events.where(F.col("org").isNotNull() & F.col("actor").isNotNull() & F.col("created_at").isNotNull())
    weeks = known.groupBy("org", "actor").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select("org", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = (active.groupBy("org", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_actors")))
    whole = F.max(F.when(F.col("weeks_later") == 0, F.col("active_actors"))).over(Window.partitionBy("org", "cohort_week"))
    return counts.withColumn("cohort_size", whole).withColumn("retention", F.col("active_actors") / F.col("cohort_size"))


RELEASE_ACTIVITY_SQL = f"""
WITH e AS (SELECT * FROM ({DEDUP_EVENTS_SQL}) WHERE id IS NOT NULL AND repo IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT * FROM e WHERE type = 'CreateEvent' AND ref_type = 'tag'),
n AS (SELECT repo, created_at, min(id) AS release FROM r GROUP BY repo, created_at),
w AS (SELECT n.release, e.type, e.actor FROM e ASOF JOIN n ON e.repo = n.repo AND e.created_at <= n.created_at
      WHERE e.type = 'PushEvent' OR e.type = 'PullRequestEvent' AND e.action = 'closed')
SELECT r.id, r.repo, r.ref, r.created_at, count(*) FILTER (w.type = 'PushEvent') AS pushes,
       count(*) FILTER (w.type = 'PullRequestEvent') AS pull_requests_closed, count(DISTINCT w.actor) AS contributors
FROM r LEFT JOIN w ON w.release = r.id GROUP BY ALL
"""

FEED_COVERAGE_GAPS_SQL = """
WITH e AS (SELECT DISTINCT repo, run_id, id, created_at, inserted_at FROM repo_events WHERE repo IN (SELECT source_repo FROM feed_sources)),
o AS (SELECT repo, run_id, row_number() OVER (PARTITION BY repo ORDER BY min(inserted_at), run_id) AS n FROM e GROUP BY repo, run_id),
p AS (SELECT b.repo, b.run_id, a.run_id AS previous_run_id,
        (SELECT count(DISTINCT x.id) FROM e x JOIN e y ON x.repo = y.repo AND x.id = y.id
         WHERE x.repo = b.repo AND x.run_id = b.run_id AND y.run_id = a.run_id) AS shared_events
      FROM o a JOIN o b ON a.repo = b.repo AND b.n = a.n + 1),
f AS (SELECT *, shared_events = 0 AS gap, CASE WHEN shared_events = 0 THEN
        (SELECT max(created_at) FROM e WHERE e.repo = p.repo AND e.run_id = p.previous_run_id AND created_at <= inserted_at) END AS unseen_from FROM p)
SELECT repo AS source_repo, run_id, previous_run_id, shared_events, gap, unseen_from AT TIME ZONE 'UTC' AS unseen_from,
       (SELECT min(created_at) FROM e WHERE e.repo = f.repo AND e.run_id = f.run_id AND created_at > f.unseen_from) AT TIME ZONE 'UTC' AS unseen_until
FROM f
"""

ACTOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT org, actor, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week FROM repo_events
           WHERE org IS NOT NULL AND actor IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT org, actor, min(week) AS cohort_week FROM a GROUP BY org, actor),
s AS (SELECT org, cohort_week, count(*) AS cohort_size FROM c GROUP BY org, cohort_week)
SELECT org, cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS active_actors, cohort_size, count(*) / cohort_size AS retention
FROM a JOIN c USING (org, actor) JOIN s USING (org, cohort_week) GROUP BY org, cohort_week, week, cohort_size
"""
