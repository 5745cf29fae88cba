"""The event table: create, append, replace a run, export, compact, keyed merge."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repo_activity.plans import keyed
from repo_activity.sources import event_table
from repo_activity.sources.schema import EVENT_COLUMNS, REPO_EVENTS, STORED_COLUMNS
from repo_activity.sources.tables import scan_parquet_glob

T = dt.datetime(2026, 11, 2, 8, 30)


def _rows(run_id, n, start=0, inserted=T):
    return [(str(start + i), "PushEvent", "acme/tool", f"user{i % 3}", "acme",
             T - dt.timedelta(minutes=i), None, "refs/heads/main", None, inserted, run_id)
            for i in range(n)]


def _bag(df):
    return Counter(tuple(r) for r in df.select(STORED_COLUMNS).collect())


def test_create_is_idempotent_and_keeps_rows(spark, scratch):
    path = f"{scratch}/events"
    assert event_table.create_event_table(spark, path).count() == 0
    assert event_table.create_event_table(spark, path).columns == STORED_COLUMNS
    event_table.append_events(spark, path, spark.createDataFrame(_rows(1, 3), REPO_EVENTS))
    assert event_table.create_event_table(spark, path).count() == 3


def test_append_is_positional_and_keeps_duplicates(spark, scratch):
    path = f"{scratch}/events"
    event_table.create_event_table(spark, path)
    batch = spark.createDataFrame(_rows(7, 4), REPO_EVENTS).drop("run_id")
    renamed = batch.toDF(*[f"c{i}" for i in range(len(EVENT_COLUMNS))])
    event_table.append_events(spark, path, renamed, run_id=7)
    event_table.append_events(spark, path, renamed, run_id=7)
    table = event_table.read_event_table(spark, path)
    assert _bag(table) == Counter({tuple(r): 2 for r in _rows(7, 4)})
    assert os.path.isdir(f"{path}/run_id=7")


def test_write_runs_replaces_only_its_runs(spark, scratch):
    path = f"{scratch}/events"
    event_table.create_event_table(spark, path)
    event_table.write_runs(spark, path, spark.createDataFrame(_rows(1, 3) + _rows(2, 2), REPO_EVENTS))
    event_table.write_runs(spark, path, spark.createDataFrame(_rows(2, 5, start=10), REPO_EVENTS))
    event_table.write_runs(spark, path, spark.createDataFrame(_rows(2, 5, start=10), REPO_EVENTS))
    assert _bag(event_table.read_event_table(spark, path)) == Counter(
        tuple(r) for r in _rows(1, 3) + _rows(2, 5, start=10))


def test_export_replaces_and_rejects_overlap(spark, scratch):
    path, dest = f"{scratch}/events", f"{scratch}/snapshot"
    event_table.create_event_table(spark, path)
    event_table.write_runs(spark, path, spark.createDataFrame(_rows(1, 3) + _rows(1, 3), REPO_EVENTS))
    event_table.export_snapshot(spark, path, dest)
    snap = event_table.export_snapshot(spark, path, dest)
    assert snap.columns == EVENT_COLUMNS
    assert Counter(map(tuple, snap.collect())) == Counter(tuple(r[:-1]) for r in _rows(1, 3) * 2)
    assert not any(name.startswith("run_id=") for name in os.listdir(dest))
    glob = scan_parquet_glob(spark, f"{dest}/*.parquet")
    assert glob.count() == 6
    with pytest.raises(ValueError):
        event_table.export_snapshot(spark, path, f"{path}/export")
    with pytest.raises(ValueError):
        event_table.export_snapshot(spark, path, scratch)


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    path = f"{scratch}/events"
    event_table.create_event_table(spark, path)
    rows = _rows(1, 40) + _rows(2, 30) + _rows(2, 30)
    spark.createDataFrame(rows, REPO_EVENTS).repartition(12).write.mode("append").partitionBy("run_id").parquet(path)

    def files(run):
        return [f for f in event_table.read_event_table(spark, path).inputFiles() if f"/run_id={run}/" in f]

    before = {run: len(files(run)) for run in (1, 2)}
    compacted = event_table.compact_event_table(spark, path, rows_per_file=1000)
    assert _bag(compacted) == Counter(tuple(r) for r in rows)
    assert all(len(files(run)) == 1 < before[run] for run in (1, 2))


def test_keyed_merge_latest_copy_wins_and_is_idempotent(spark, scratch):
    path = f"{scratch}/keyed"
    old = _rows(1, 5, inserted=T)
    new = [(r[0], "WatchEvent", *r[2:9], T + dt.timedelta(hours=1), 2) for r in old[:3]]
    unkeyed = [(None, "PushEvent", "acme/tool", "u", "acme", T, None, None, None, T, 2)]
    keyed.merge_events_by_id(spark, path, spark.createDataFrame(old, REPO_EVENTS))
    first = keyed.merge_events_by_id(spark, path, spark.createDataFrame(new + unkeyed, REPO_EVENTS))
    first_rows = _bag(first)
    result = {r[0]: r[1] for r in first_rows}
    assert result == {"0": "WatchEvent", "1": "WatchEvent", "2": "WatchEvent",
                      "3": "PushEvent", "4": "PushEvent"}
    again = keyed.merge_events_by_id(spark, path, spark.createDataFrame(new + unkeyed, REPO_EVENTS))
    assert _bag(again) == first_rows


def test_feed_pages_scan_json_landing_equals_parquet(spark, scratch):
    from repo_activity.sources.tables import scan_feed_pages, table_path
    from tests.conftest import data_dir

    folder = data_dir("sf0.01")
    parquet = scan_feed_pages(spark, table_path(folder, "feed_pages"))
    parquet.write.json(f"{scratch}/landed_json")
    landed = scan_feed_pages(spark, f"{scratch}/landed_json", file_format="json")
    assert landed.schema == parquet.schema
    assert Counter(map(tuple, landed.collect())) == Counter(map(tuple, parquet.collect()))


def test_export_knows_its_table_in_every_spelling(spark, scratch):
    table = f"{scratch}/events"
    for other in (table.replace("/events", "//events"), f"{scratch}/x/../events", f"file://{table}", f"file:{table}/",
                  f"{table}/inside", scratch):
        assert event_table.paths_overlap(spark, table, other), other
    assert not event_table.paths_overlap(spark, table, f"{scratch}/events2")


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/events"
    event_table.append_events(spark, path, spark.createDataFrame(_rows(1, 3), REPO_EVENTS))
    fails = F.when(F.col("id") == "7", F.raise_error(F.lit("stop"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="stop"):
        event_table.write_runs(spark, path, spark.createDataFrame(_rows(1, 9), REPO_EVENTS).repartition(9).withColumn("id", fails))
    assert _bag(event_table.read_event_table(spark, path)) == Counter(map(tuple, _rows(1, 3)))
