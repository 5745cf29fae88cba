"""Ingests that store nothing, stop, or run again."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repo_activity.plans import catalog, cycle, ingest
from repo_activity.session import use_utc
from repo_activity.sources import event_table
from repo_activity.sources.schema import FEED_PAGES
from repo_activity.streaming import feed
from repo_activity.streaming.common import page_stream, run_available
from tests.conftest import data_dir

T = dt.datetime(2026, 11, 2, 8)
# Feed events made up for the tests; the last one is broken on purpose.
GOOD = [{"id": str(i), "type": "PushEvent", "repo": {"name": "acme/tool"}} for i in range(3)]
BROKEN = [*GOOD, {"id": "9", "repo": None}]


def _pages(spark, *pages):
    """Pages (run_id, attempt, page, status, events) of one source, a second apart."""
    use_utc(spark)
    rows = [{"run_id": run, "source_rank": 0, "source_repo": "acme/tool", "attempt": attempt, "page": page,
             "status": status, "rate_limit_reset": None, "poll_interval": "60", "body": json.dumps(events),
             "fetched_at": T + dt.timedelta(seconds=i)} for i, (run, attempt, page, status, events) in enumerate(pages)]
    names = [f.name for f in FEED_PAGES.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], FEED_PAGES)


def _runs(spark, *ids):
    return spark.createDataFrame([(i, T, None) for i in ids], "run_id long, started_at timestamp, finished_at timestamp")


def test_a_run_that_stores_nothing_now_replaces_what_it_stored(spark, scratch):
    table, quarantine, runs = f"{scratch}/events", f"{scratch}/quarantine", _runs(spark, 1, 2)
    both = _pages(spark, (1, 1, 1, 200, GOOD), (2, 1, 1, 200, GOOD))
    assert ingest.ingest_run(spark, both, runs, table, quarantine_path=quarantine).count() == 6
    stopped = _pages(spark, (1, 1, 1, 200, BROKEN))
    assert ingest.ingest_run(spark, stopped, runs, table, quarantine_path=quarantine).count() == 0
    assert {r.run_id for r in event_table.read_event_table(spark, table).collect()} == {2}
    assert spark.read.parquet(quarantine).count() == len(BROKEN)
    ingest.ingest_run(spark, both, runs, table, quarantine_path=quarantine)
    assert spark.read.parquet(quarantine).count() == 0
    left = ingest.replay_run(spark, stopped, runs, table, 1)
    assert Counter(r.run_id for r in left.collect()) == {2: 3}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_quarantine_holds_the_whole_stopping_batch(spark, folder):
    frames = ingest.ingest_frames(catalog._pages(spark, data_dir(folder)), catalog._runs(spark, data_dir(folder)))
    held = Counter((r.run_id, r.source_repo) for r in frames.quarantine.collect())
    assert held == {(r.run_id, r.source_repo): r.fetched for r in frames.report.where("stops_run").collect()}


def test_a_stream_stopped_inside_a_run_ends_as_the_batch_does(spark, scratch):
    source, table, runs = f"{scratch}/pages", f"{scratch}/events", _runs(spark, 1)
    pages = _pages(spark, (1, 1, 1, 200, GOOD), (1, 1, 2, 403, []))
    counts = []
    for page in (1, 2):
        pages.where(f"page = {page}").coalesce(1).write.mode("append").parquet(source)
        counts.append(feed.ingest_stream(spark, page_stream(spark, source), runs, table, f"{scratch}/work").count())
    assert counts == [3, 0]


def test_a_stream_reads_only_the_files_of_the_runs_it_releases(spark, scratch):
    source, runs = f"{scratch}/landed pages", _runs(spark, 1, 2).withColumn("finished_at", F.lit(T) + F.make_dt_interval(secs=F.col("run_id")))
    read = []
    complete = feed.CompleteRuns(spark, runs, f"{scratch}/work", lambda pages: read.append((len(pages.inputFiles()), {r.run_id for r in pages.collect()})))
    for i in range(4):  # each run lands two pages; the third fetch shows that run 1 has ended
        page = _pages(spark, *[(i // 2 + 1, 1, i % 2 + 1, 200, GOOD)]).withColumn("fetched_at", F.lit(T) + F.make_dt_interval(secs=F.lit(i * 0.7)))
        page.coalesce(1).write.mode("append").parquet(source)
        run_available(page_stream(spark, source).writeStream.option("checkpointLocation", f"{scratch}/c").foreachBatch(complete))
    assert read == [(2, {1}), (2, {2})]


def test_streams_with_nothing_to_report_give_no_rows(spark, scratch):
    source, runs = f"{scratch}/pages", _runs(spark, 1)
    _pages(spark, (1, 1, 1, 200, GOOD)).write.parquet(source)
    found = feed.stream_malformed_quarantine(spark, page_stream(spark, source), runs, f"{scratch}/bad", f"{scratch}/w1")
    assert found.count() == 0
    health = feed.stream_run_health(spark, page_stream(spark, source), runs, f"{scratch}/health", f"{scratch}/w2")
    assert dict(health.dtypes)["run_id"] == "bigint" and health.count() == 1


def test_a_strict_ingest_stores_all_or_nothing(spark, scratch):
    table, quarantine, runs = f"{scratch}/events", f"{scratch}/quarantine", _runs(spark, 1, 2, 3)
    good = _pages(spark, (1, 1, 1, 200, GOOD), (2, 1, 1, 200, GOOD))
    assert ingest.ingest_run(spark, good, runs, table, quarantine_path=quarantine, strict=True).count() == 6
    broken = _pages(spark, (1, 1, 1, 200, GOOD[:1]), (2, 1, 1, 200, BROKEN), (3, 1, 1, 200, GOOD))
    with pytest.raises(Exception, match=r"malformed event \(bad_repo\) in run 2, acme/tool, page 1, position 3"):
        ingest.ingest_run(spark, broken, runs, table, quarantine_path=quarantine, strict=True)
    assert Counter(r.run_id for r in event_table.read_event_table(spark, table).collect()) == {1: 3, 2: 3}
    assert spark.read.schema("reason string").parquet(quarantine).count() == 0
    # An event beyond the budget is never read, so it stops nothing.
    beyond = _pages(spark, (3, 1, 1, 200, GOOD)).union(
        _pages(spark, (3, 1, 1, 200, BROKEN)).withColumn("source_rank", F.lit(1)).withColumn("source_repo", F.lit("acme/more")))
    assert ingest.ingest_run(spark, beyond, runs, table, budget=3, strict=True).count() == 3


def test_a_cycle_ends_the_same_when_it_runs_again(spark, scratch):
    runs = _runs(spark, 1, 2).withColumn("started_at", F.lit(T) + F.make_dt_interval(days=F.col("run_id").cast("int"), secs=F.lit(7.5)))
    at = lambda seconds: f"2026-11-02T08:00:{seconds:02d}Z"
    events = [{"id": str(i), "type": "PushEvent", "created_at": at(s), "repo": {"name": "acme/tool"}} for i, s in enumerate((7, 8, 9))]
    old = _pages(spark, (1, 1, 1, 200, events), (2, 1, 1, 200, GOOD))
    ingest.ingest_run(spark, old, runs, f"{scratch}/events")
    new = _pages(spark, (2, 1, 1, 200, events[:1]))
    results = [sorted(map(str, cycle.ingest_to_dashboard(spark, new, runs, f"{scratch}/events", f"{scratch}/snapshot", f"{scratch}/results").collect()))
               for _ in range(2)]
    assert results[0] == results[1]
    rows = spark.read.parquet(f"{scratch}/results").collect()
    assert {r.key_text: r["count"] for r in rows if r.chart == "top_repos"} == {"acme/tool": 4}
    # The window opens two days before the newest stored row, in the middle of the minute.
    assert [(r.minute, r["count"]) for r in rows if r.chart == "events_per_minute"] == [(T, 2)]
    assert spark.read.parquet(f"{scratch}/snapshot").count() == 4
