"""Repository graphs induced by shared actors.

Two repositories are linked when some actor has rows in both.  Building the
repository-to-repository edge list would emit every pair of repositories an
actor touched, which explodes for busy bots, so both algorithms here work on
the bipartite repository-actor edge list instead: one distinct row per
(repo, actor).  Iterations cut their lineage with ``checkpoint()`` (which writes
to the shared ``spark.checkpoint.dir``), so a lost executor recomputes at
most one iteration and the plans do not grow with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.functions.text import is_bot
from repo_activity.session import shared_dir

DAMPING = 0.85
RANK_TOLERANCE = 1e-12


def repo_actor_edges(events: DataFrame, skip_bots: bool = False) -> DataFrame:
    """Distinct (repo, actor) pairs with both non-NULL."""
    edges = events.where(F.col("repo").isNotNull() & F.col("actor").isNotNull())
    if skip_bots:
        edges = edges.where(~is_bot("actor"))
    return edges.select("repo", "actor").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, component.

    ``edges`` holds pairs of comparable values in its first two columns, in any direction and
    number. Alternates the large-star and small-star steps, which halve long chains: every node
    hands its larger neighbours, then its smaller ones, to the smallest node it knows. Ends when a
    round changes nothing, whatever the graph's diameter.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    nodes = edges.select(a.alias("node")).union(edges.select(b)).where("node is not null").distinct()
    links = (edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.select("high", "least")).distinct())
        links = small.checkpoint()
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return (nodes.join(links.withColumnRenamed("high", "node"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def repo_actor_components(events: DataFrame) -> DataFrame:
    """Label each repository with the smallest repository name reachable through shared actors.

    Each actor links its repositories to the smallest one of them, which joins the same
    repositories as all their pairs would.
    """
    edges = repo_actor_edges(events)
    first = edges.groupBy("actor").agg(F.min("repo").alias("first"))
    links = edges.join(first, "actor").select("repo", "first").distinct()
    return connected_components(links).select(F.col("node").alias("repo"), "component")


def repo_rank(events: DataFrame, damping: float = DAMPING,
              tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """PageRank over the repository graph weighted by shared non-bot actors.

    With w(a, b) the number of actors shared by repositories a != b and W(a)
    its row sum, the rank solves r(b) = (1 - d)/N + d * (sum_a r(a) w(a, b) / W(a)
    + D / N), where D is the rank of repositories with W = 0.  Summing over
    actors instead of pairs: sum_a r(a) w(a, b) / W(a) = sum over b's actors x
    of S(x) - deg(b) r(b) / W(b), with S(x) = sum of r(a) / W(a) over x's
    repositories, and W(a) = sum over a's actors of (repos(x) - 1).
    """
    shared_dir(events.sparkSession)
    edges = repo_actor_edges(events, skip_bots=True).checkpoint()
    actor_size = edges.groupBy("actor").agg(F.count(F.lit(1)).alias("repos_of_actor"))
    repos = (edges.join(actor_size, "actor").groupBy("repo")
             .agg(F.count(F.lit(1)).alias("deg"),
                  F.sum(F.col("repos_of_actor") - 1).alias("weight"))
             .checkpoint())
    n = repos.count()
    if n == 0:
        return repos.select("repo", F.lit(0.0).alias("rank"))
    ranks = repos.select("repo", "deg", "weight", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(F.col("weight") == 0).agg(F.sum("rank")).first()[0] or 0.0
    change = float("inf")
    while True:
        share = F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).otherwise(0.0)
        per_actor = (edges.join(ranks.select("repo", share.alias("s")), "repo")
                     .groupBy("actor").agg(F.sum("s").alias("S")))
        inflow = (edges.join(per_actor, "actor").groupBy("repo")
                  .agg(F.sum("S").alias("inflow")))
        new_rank = (F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0))
                                        - F.col("deg") * share + F.lit(dangling / n)))
        updated = (ranks.join(inflow, "repo", "left")
                   .select("repo", "deg", "weight", new_rank.alias("rank"),
                           F.abs(new_rank - F.col("rank")).alias("_delta"))
                   .checkpoint())
        # One action per iteration: the change, and the next dangling mass.
        stats = updated.agg(F.sum("_delta").alias("delta"),
                            F.sum(F.when(F.col("weight") == 0, F.col("rank"))).alias("dangling")).first()
        ranks = updated.drop("_delta")
        dangling = stats["dangling"] or 0.0
        # Each round shrinks the change, until only the rounding of large sums is left.
        before, change = change, stats["delta"] or 0.0
        if change < tolerance or change >= before:
            break
    return ranks.select("repo", "rank")
