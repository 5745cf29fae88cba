"""The ingest job: landed feed pages in, stored event rows out.

Per run: pages are accepted as the poller would have gathered them, sources
are counted and admitted under the record budget in list order, and the
first admitted source batch holding a malformed event stops the run (that
batch and later ones store nothing; earlier ones stay stored).  Every other
admitted event becomes one stored row stamped with its run's start time.

The plan shuffles the page rows once, by ``run_id``.  The page walk,
the per-source counts, the budget and the stop rule are windows whose keys
all contain ``run_id``, so they run on that one partitioning without joining
anything back, and exploding, validating and flattening then run where the
pages already are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repo_activity.operators.budget import DEFAULT_BUDGET, SOURCE_ROW
from repo_activity.functions.json import json_elements
from repo_activity.operators.events import check_events, flatten_events, malformed_reason
from repo_activity.operators.feed import (
    DEFAULT_MAX_PAGES,
    classify_pages,
    explode_pages,
    mark_accepted,
)
from repo_activity.sources import event_table
from repo_activity.sources.schema import STORED_COLUMNS


@dataclass
class IngestFrames:
    """The lazily planned outputs of one ingest."""

    rows: DataFrame        # stored-table rows, one per admitted event copy
    quarantine: DataFrame  # every raw event of the stopping batches; reason NULL if well-formed
    report: DataFrame      # per run and source: fetched, admitted and stored counts


def assess_pages(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                budget: int | None = DEFAULT_BUDGET) -> DataFrame:
    """Mark every capped page with its source's verdict.

    Pages are hash-partitioned by ``run_id`` once; a run's pages are bounded
    by its source list and its attempts.  Every later step is a window
    whose partition keys contain ``run_id``, so it runs on that one
    partitioning: the page walk per source, the source's event count, the
    events of lower-ranked sources (a range frame over ``source_rank``),
    admission, and the run's first admitted source with a malformed event.
    Only admitted pages are validated.  Adds ``kept``, ``n_events``, ``has_malformed``, ``event_count``,
    ``total_before``, ``admitted``, ``stored`` and ``stops_run``.
    """
    if budget is not None and budget < 1:
        raise ValueError("budget must be at least 1, or None for no budget")
    marked = mark_accepted(classify_pages(pages.repartition("run_id")), max_pages)
    elements = json_elements("body")
    page_bad = F.when(F.col("kept") & F.col("admitted"), F.exists(elements, lambda e: malformed_reason(e).isNotNull()))
    source = Window.partitionBy("run_id", "source_repo")
    lower = (Window.partitionBy("run_id").orderBy("source_rank")
             .rangeBetween(Window.unboundedPreceding, -1))
    run = Window.partitionBy("run_id")
    kept_events = F.when(F.col("kept"), F.col("n_events")).otherwise(F.lit(0))
    assessed = (marked
              .withColumn("event_count", F.sum(kept_events).over(source).cast("long"))
              .withColumn("total_before", F.coalesce(F.sum(kept_events).over(lower), F.lit(0)).cast("long")))
    admitted = F.lit(True) if budget is None else F.col("total_before") < F.lit(budget)
    assessed = (assessed.withColumn("admitted", admitted)
                .withColumn("has_malformed", F.coalesce(page_bad, F.lit(False))))
    first_bad = F.min(F.when(F.col("has_malformed"), F.col("source_rank"))).over(run)
    return (assessed.withColumn("_first_bad", first_bad)
            .withColumn("stored", F.col("admitted") & (F.col("_first_bad").isNull()
                                                      | (F.col("source_rank") < F.col("_first_bad"))))
            .withColumn("stops_run", F.coalesce(F.col("source_rank") == F.col("_first_bad"), F.lit(False)))
            .drop("_first_bad"))


def ingest_frames(pages: DataFrame, runs: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                  budget: int | None = DEFAULT_BUDGET) -> IngestFrames:
    """Plan an ingest of ``pages`` (any number of runs) without writing anything.

    All three outputs derive from one assessed page frame; a job that writes
    them all should persist it (``ingest_run`` does).
    """
    return _frames(assess_pages(pages, max_pages, budget), runs)


def _frames(assessed: DataFrame, runs: DataFrame, strict: bool = False) -> IngestFrames:
    kept = assessed.where("kept")
    rows = flatten_events(explode_pages(kept.where("admitted" if strict else "stored")), runs, strict)
    quarantine = check_events(explode_pages(kept.where("stops_run"))).select(
        "run_id", "source_rank", "source_repo", "page", "position", "reason", "event_json")
    report = assessed.groupBy(*SOURCE_ROW).agg(
        F.first("event_count").alias("fetched"),
        F.first(F.when(F.col("admitted"), F.col("event_count")).otherwise(0)).alias("admitted"),
        F.first(F.when(F.col("stored"), F.col("event_count")).otherwise(0)).alias("stored"),
        F.first("stops_run").alias("stops_run"))
    return IngestFrames(rows=rows, quarantine=quarantine, report=report)


def store_runs(spark: SparkSession, pages: DataFrame, runs: DataFrame, table_path: str,
               quarantine_path: str | None = None, report_path: str | None = None,
               max_pages: int = DEFAULT_MAX_PAGES, budget: int | None = DEFAULT_BUDGET,
               strict: bool = False) -> None:
    """Ingest every run in ``pages``; what each of them had in the table, the
    quarantine and the report before is replaced, also by nothing.

    With ``strict``, a malformed event in any admitted batch fails the whole
    ingest, and table, quarantine and report stay as they were.
    """
    assessed = assess_pages(pages, max_pages, budget).persist()
    frames = _frames(assessed, runs, strict)
    outcome = assessed.groupBy("run_id").agg(
        F.max(F.coalesce(F.col("stored") & (F.col("event_count") > 0), F.lit(False))).alias("stores"),
        F.max("stops_run").alias("stops"))
    event_table.create_event_table(spark, table_path)
    event_table.write_runs(spark, table_path, frames.rows, outcome.where("NOT stores"))
    if quarantine_path:
        event_table.replace_runs(spark, quarantine_path, frames.quarantine, outcome.where("NOT stops"))
    if report_path:
        event_table.replace_runs(spark, report_path, frames.report)
    assessed.unpersist()


def ingest_run(spark: SparkSession, pages: DataFrame, runs: DataFrame, table_path: str,
               snapshot_path: str | None = None, quarantine_path: str | None = None,
               report_path: str | None = None, max_pages: int = DEFAULT_MAX_PAGES,
               budget: int | None = DEFAULT_BUDGET, strict: bool = False) -> DataFrame:
    """Ingest every run in ``pages`` into the event table at ``table_path``.

    The rows of all runs appear in the table in one step and replace what
    these runs had, so re-ingesting a run never adds to it.  The quarantine and the per-source report are written per
    run the same way, and the whole table is then exported as a snapshot.
    Returns the rows stored for the ingested runs, read back from the table.
    """
    store_runs(spark, pages, runs, table_path, quarantine_path, report_path, max_pages, budget, strict)
    if snapshot_path:
        event_table.export_snapshot(spark, table_path, snapshot_path)
    ingested = pages.select("run_id").distinct()
    return (event_table.read_event_table(spark, table_path)
            .join(ingested, "run_id", "left_semi").select(STORED_COLUMNS))


def replay_run(spark: SparkSession, pages: DataFrame, runs: DataFrame, table_path: str,
               run_id: int, max_pages: int = DEFAULT_MAX_PAGES,
               budget: int | None = DEFAULT_BUDGET) -> DataFrame:
    """Re-ingest one run; its partition is replaced and other runs are untouched.

    The run's pages are selected with a filter that reaches the scan.  The
    result is the whole table afterwards.
    """
    one = pages.where(F.col("run_id") == F.lit(run_id))
    store_runs(spark, one, runs.where(F.col("run_id") == F.lit(run_id)), table_path, max_pages=max_pages, budget=budget)
    return event_table.read_event_table(spark, table_path)
