"""Streams of landed feed pages, processed one complete run at a time.

A run's pages must all be present before its pages can be accepted, its
budget applied and its events stored, because a later page or attempt can
change what an earlier page means.  Pages land in ``fetched_at`` order, and
every page of a finished run was fetched before the run's ``finished_at``,
so a run is complete once a page fetched after its finish has arrived; runs
still open when the stream ends are completed at the end.

Each micro-batch notes which landed files hold pages of which run, in an
index with a folder for each run (a replayed batch overwrites its own
entries). It hands the pages of newly complete runs to the job's handler,
read from these runs' files alone, and records its progress last: the
newest fetch time and the runs still open.  Pages are never copied, so
landed files must stay until their run is stored.  Handlers replace what a
run has, so a failure at any point is repaired by replaying the batch.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repo_activity.operators.events import malformed_events
from repo_activity.operators.feed import DEFAULT_MAX_PAGES, accepted_pages, explode_pages
from repo_activity.plans.health import HEALTH_COLUMNS, run_health_report
from repo_activity.plans.ingest import store_runs
from repo_activity.sources import event_table
from repo_activity.sources.event_table import event_table_exists
from repo_activity.sources.schema import FEED_PAGES, STORED_COLUMNS
from repo_activity.streaming.common import overwrite_batch, previous_batch, run_available

RunHandler = Callable[[DataFrame], None]
MALFORMED = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("source_repo", T.StringType()),
    T.StructField("page", T.IntegerType()), T.StructField("position", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("event_json", T.StringType())])


class CompleteRuns:
    """``foreachBatch`` handler that releases each landed run once it is complete.

    Progress per micro-batch is the newest fetch time seen so far and the runs
    landed but not yet released; each micro-batch reads only the previous
    one's, so the cost per micro-batch does not grow with the stream's history.
    """

    def __init__(self, spark: SparkSession, runs: DataFrame, work_dir: str, handler: RunHandler):
        self.spark = spark
        self.runs = runs.select("run_id", "finished_at")
        self.index = f"{work_dir}/files"
        self.progress = f"{work_dir}/progress"
        self.handler = handler

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed = batch.groupBy("run_id", "file").agg(F.max("fetched_at").alias("fetched_at")).persist()
        (landed.select("run_id", "file", F.lit(batch_id).cast("long").alias("batch_id")).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch_id").parquet(self.index))
        seen = landed.groupBy("run_id").agg(F.max("fetched_at").alias("fetched_at"))
        previous = previous_batch(self.spark, self.progress, batch_id)
        if previous is not None:
            seen = seen.unionByName(previous.select("run_id", "fetched_at"))
        seen = seen.persist()
        newest = seen.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
        open_runs = seen.where(F.col("run_id").isNotNull()).select("run_id").distinct()
        ready = []
        if newest is not None:
            finished = self.runs.where(F.col("finished_at").isNotNull()
                                       & (F.col("finished_at") < F.timestamp_micros(F.lit(newest))))
            ready = self._release(open_runs.join(finished, "run_id", "left_semi"))
        still_open = open_runs.where(~F.col("run_id").isin(ready)) if ready else open_runs
        # One row per open run, plus one row keeping the newest fetch time.
        marker = self.spark.range(1).select(
            F.lit(None).cast("long").alias("run_id"),
            (F.lit(None).cast("timestamp") if newest is None else F.timestamp_micros(F.lit(newest)))
            .alias("fetched_at"))
        progress = still_open.withColumn("fetched_at", F.lit(None).cast("timestamp")).unionByName(marker)
        overwrite_batch(progress, self.progress, batch_id)
        seen.unpersist()
        landed.unpersist()

    def finish(self) -> None:
        """Release every landed run still open (the stream has ended)."""
        if not event_table_exists(self.spark, self.progress):
            return
        newest_batch = self.spark.read.parquet(self.progress).agg(F.max("batch_id")).first()[0]
        if newest_batch is None:
            return
        last = previous_batch(self.spark, self.progress, newest_batch + 1)
        self._release(last.where(F.col("run_id").isNotNull()).select("run_id").distinct())

    def _release(self, candidates: DataFrame) -> list[int]:
        run_ids = sorted({r[0] for r in candidates.collect()})
        if run_ids:
            entries = (self.spark.read.schema("file string").option("basePath", self.index)
                       .parquet(*(f"{self.index}/run_id={run}" for run in run_ids)))
            files = [unquote(row.file) for row in entries.select("file").distinct().collect()]
            self.handler(self.spark.read.schema(FEED_PAGES).parquet(*files).where(F.col("run_id").isin(run_ids)))
        return run_ids


def run_page_stream(spark: SparkSession, pages: DataFrame, runs: DataFrame, work_dir: str,
                    handler: RunHandler) -> None:
    """Drive ``handler`` over complete runs of a page stream, then flush."""
    complete = CompleteRuns(spark, runs, work_dir, handler)
    run_available(pages.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
                  .foreachBatch(complete))
    complete.finish()


def ingest_stream(spark: SparkSession, pages: DataFrame, runs: DataFrame, table_path: str,
                  work_dir: str, quarantine_path: str | None = None,
                  max_pages: int = DEFAULT_MAX_PAGES, budget: int | None = 300) -> DataFrame:
    """Ingest runs as their pages land; each complete run is processed exactly
    as the batch ingest processes it, into its own ``run_id`` partition."""
    event_table.create_event_table(spark, table_path)
    quarantine_path = quarantine_path or f"{work_dir}/quarantine"

    def handle(run_pages: DataFrame) -> None:
        store_runs(spark, run_pages, runs, table_path, quarantine_path, max_pages=max_pages, budget=budget)

    run_page_stream(spark, pages, runs, work_dir, handle)
    return event_table.read_event_table(spark, table_path).select(STORED_COLUMNS)


def stream_malformed_quarantine(spark: SparkSession, pages: DataFrame, runs: DataFrame,
                                quarantine_path: str, work_dir: str,
                                max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Route every malformed raw event of the accepted pages to a quarantine table."""
    def handle(run_pages: DataFrame) -> None:
        bad = malformed_events(explode_pages(accepted_pages(run_pages, max_pages))).select(MALFORMED.names).persist()
        event_table.replace_runs(spark, quarantine_path, bad, run_pages.join(bad, "run_id", "left_anti"))
        bad.unpersist()

    run_page_stream(spark, pages, runs, work_dir, handle)
    return event_table.read_written(spark, quarantine_path, MALFORMED).select(MALFORMED.names)


def stream_run_health(spark: SparkSession, pages: DataFrame, runs: DataFrame, health_path: str,
                      work_dir: str, max_pages: int = DEFAULT_MAX_PAGES,
                      budget: int | None = 300) -> DataFrame:
    """Maintain the per-run health report as runs complete."""
    def handle(run_pages: DataFrame) -> None:
        event_table.replace_runs(spark, health_path, run_health_report(run_pages, runs, max_pages, budget))

    run_page_stream(spark, pages, runs, work_dir, handle)
    schema = run_health_report(spark.createDataFrame([], FEED_PAGES), runs).schema
    return event_table.read_written(spark, health_path, schema).select(HEALTH_COLUMNS)
