"""Issues, pull requests and commits, followed through the raw events of a feed.

The stored event table leaves out most of an event's payload, so these reports read the exploded
feed pages. Events come repeatedly and in any order; every column is an aggregate that repeats and
order don't change, taken in part on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_activity.functions.intervals import seconds_floor
from repo_activity.functions.json import is_json_string, json_text
from repo_activity.operators.events import resolved_repo, well_formed_events


def _text(v: Column, path: str) -> Column:
    """The JSON string at a path; NULL for a value of any other kind."""
    member = F.variant_get(v, path, "variant")
    return F.when(is_json_string(member), F.variant_get(member, "$", "string"))


def _integer(v: Column, path: str) -> Column:
    """The JSON integer at a path; NULL for a value of any other kind."""
    member = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "long"))


def issue_lifecycle(events: DataFrame) -> DataFrame:
    """When each issue and pull request was opened, reopened and closed, from exploded events."""
    v = F.col("event")
    kinds = {"IssuesEvent": ("issue", "$.payload.issue.number"), "PullRequestEvent": ("pull_request", "$.payload.pull_request.number")}
    steps = (well_formed_events(events).withColumn("type", json_text(v, "$.type")).where(F.col("type").isin(*kinds))
             .select(resolved_repo(v).alias("repo"), json_text(v, "$.payload.action").alias("action"), F.col("_created_at").alias("at"),
                     F.when(F.col("type") == "IssuesEvent", "issue").otherwise("pull_request").alias("kind"),
                     F.when(F.col("type") == "IssuesEvent", _integer(v, kinds["IssuesEvent"][1]))
                     .otherwise(_integer(v, kinds["PullRequestEvent"][1])).alias("number"))
             .where(F.col("action").isin("opened", "reopened", "closed") & F.col("at").isNotNull() & F.col("number").isNotNull()))
    when = lambda *actions: F.when(F.col("action").isin(*actions), F.col("at"))
    found = steps.groupBy("repo", "kind", "number").agg(
        F.min(when("opened")).alias("opened_at"), F.max(when("closed")).alias("closed"), F.max(when("opened", "reopened")).alias("open"),
        F.size(F.collect_set(when("reopened"))).cast("long").alias("reopens"))
    closed = F.when(F.col("open").isNull() | (F.col("open") <= F.col("closed")), F.col("closed"))
    return (found.withColumn("closed_at", closed).withColumn("open_seconds", seconds_floor("opened_at", "closed_at"))
            .select("repo", "kind", "number", "opened_at", "closed_at", "reopens", "open_seconds"))


def commit_log(events: DataFrame) -> DataFrame:
    """Each commit pushed to a repository once, as it was first pushed, from exploded events."""
    v, commit = F.col("event"), F.col("commit")
    pushes = well_formed_events(events).where(json_text(v, "$.type") == "PushEvent")
    commits = pushes.select(resolved_repo(v).alias("repo"), F.col("_created_at").alias("pushed_at"),
                            F.explode(F.try_variant_get(v, "$.payload.commits", "array<variant>")).alias("commit"))
    columns = ["pushed_at", "author_name", "author_email", "message"]
    named = commits.select("repo", _text(commit, "$.sha").alias("sha"), "pushed_at", _text(commit, "$.author.name").alias("author_name"),
                           _text(commit, "$.author.email").alias("author_email"), _text(commit, "$.message").alias("message"))
    # NULLs sort first in a struct, so a flag in front of each value sends them to the end.
    order = F.struct(*(x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    return (named.where(F.col("sha").isNotNull()).groupBy("repo", "sha").agg(F.min(order).alias("first"))
            .select("repo", "sha", *(F.col(f"first.{c}").alias(c) for c in columns)))
