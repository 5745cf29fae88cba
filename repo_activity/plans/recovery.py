"""Events that landed in a response but that no run stored, and putting them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.operators.budget import DEFAULT_BUDGET
from repo_activity.operators.events import flatten_untyped, stamp_inserted_at, well_formed_events
from repo_activity.operators.feed import DEFAULT_MAX_PAGES, OK, OK_LAST, explode_pages
from repo_activity.plans.ingest import assess_pages
from repo_activity.session import new_work_dir
from repo_activity.sources import event_table
from repo_activity.sources.schema import STORED_COLUMNS

#: An event's occurrences in the order in which they landed.
LANDED_ORDER = ["fetched_at", "run_id", "source_rank", "attempt", "page", "position"]


def lost_events(events: DataFrame, pages: DataFrame, runs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                budget: int | None = DEFAULT_BUDGET) -> DataFrame:
    """Well-formed landed events whose id neither ``events`` nor an ingest of ``pages`` has, each once.

    The row is the event's first occurrence, as its run would have stored it, and ``lost_by`` says why that
    run didn't: ``paging`` (its page wasn't kept), ``budget`` (its source wasn't admitted) or ``stop`` (a
    malformed event had stopped the run).
    """
    assessed = assess_pages(pages, max_pages, budget)
    reason = F.when(~F.col("kept"), "paging").when(~F.col("admitted"), "budget").otherwise("stop")
    read = explode_pages(assessed.where(F.col("outcome").isin(OK, OK_LAST)).select(
        *LANDED_ORDER[:-1], "source_repo", "body", reason.alias("lost_by"), (F.col("kept") & F.col("stored")).alias("stored")))
    flat = flatten_untyped(stamp_inserted_at(well_formed_events(read), runs)).drop("created_at").withColumnRenamed("_created_at", "created_at")
    place = [F.col(c).alias(f"at_{i}") for i, c in enumerate(LANDED_ORDER)]
    first = F.min(F.struct(*place, *STORED_COLUMNS, "lost_by")).alias("first")
    once = flat.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("stored").alias("stored"), first).where("NOT stored")
    known = events.where(F.col("id").isNotNull()).select("id")
    return once.join(known, "id", "left_anti").select("first.*").select(*STORED_COLUMNS, "lost_by")


def recover_lost_events(spark: SparkSession, table_path: str, pages: DataFrame, runs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                        budget: int | None = DEFAULT_BUDGET) -> DataFrame:
    """Append the lost events of landed pages to the event table; returns what was appended, with the reasons.

    The rows are written down first, because a recovered event is no longer lost. A second run finds none.
    """
    report = new_work_dir(spark, "recovered")
    lost_events(event_table.read_event_table(spark, table_path), pages, runs, max_pages, budget).write.parquet(report)
    found = spark.read.parquet(report)
    event_table.append_events(spark, table_path, found.select(STORED_COLUMNS))
    return found
