"""Streams equal their batch counterparts, across micro-batch splits and a
restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from repo_activity.operators import copies, dashboard
from repo_activity.plans import catalog, ingest
from repo_activity.sources.schema import FEED_PAGES, REPO_EVENTS
from repo_activity.streaming import aggregates, dedup, feed, late, sessions
from repo_activity.streaming.common import event_stream, page_stream
from tests.conftest import data_dir

T = dt.datetime(2026, 11, 2, 8, 0)


def land(df, group_col, order_col, dest, groups=None):
    """Write one folder per group with file times in group order; optionally
    only the given groups.  Returns the ordered group values."""
    firsts = {r[0]: r[1] for r in df.groupBy(group_col).agg(F.min(order_col)).collect()}
    ordered = sorted(firsts, key=lambda g: (firsts[g], g))
    chosen = ordered if groups is None else groups
    part = df.where(F.col(group_col).isin(chosen))
    part.repartition(group_col).write.mode("append").partitionBy(group_col).parquet(dest)
    for g in chosen:
        folder = os.path.join(dest, f"{group_col}={g}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                stamp = 1_000_000_000 + ordered.index(g)
                os.utime(os.path.join(folder, name), (stamp, stamp))
    return ordered


def _landed_events(spark, folder, dest, half=None):
    events = catalog._events(spark, folder).withColumn(
        "landing_batch", F.date_format("inserted_at", "yyyyMMddHHmmssSSSSSS"))
    ordered = None
    if half is None:
        ordered = land(events, "landing_batch", "inserted_at", dest)
    else:
        firsts = {r[0]: r[1] for r in events.groupBy("landing_batch").agg(F.min("inserted_at")).collect()}
        ordered = sorted(firsts, key=lambda g: (firsts[g], g))
        cut = len(ordered) // 2
        chosen = ordered[:cut] if half == "first" else ordered[cut:]
        land(events, "landing_batch", "inserted_at", dest, groups=chosen)
    return ordered


def test_dashboard_counts_survive_restart(spark, scratch):
    folder = data_dir("sf0.01")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _landed_events(spark, folder, src, half="first")
    aggregates.stream_dashboard_counts(spark, event_stream(spark, src, 20), out, ck)
    _landed_events(spark, folder, src, half="second")
    aggregates.stream_dashboard_counts(spark, event_stream(spark, src, 20), out, ck)
    view = aggregates.dashboard_view(spark, out).collect()
    events = catalog._events(spark, folder)
    expect = {
        "event_types": dashboard.event_type_counts(events), "top_orgs": dashboard.top_orgs(events),
        "ref_types": dashboard.ref_type_counts(events), "top_repos": dashboard.top_repos(events),
    }
    for chart, df in expect.items():
        got = sorted(((r.key_text, r["count"]) for r in view if r.chart == chart), key=str)
        assert got == sorted((tuple(r) for r in df.collect()), key=str), chart
    latest = [r.latest_event_time for r in view if r.chart == "latest"]
    assert latest == [dashboard.latest_event_time(events).first()[0]]


def test_minutes_and_sliding_windows_equal_batch(spark, scratch):
    folder = data_dir("sf0.01")
    src = f"{scratch}/src"
    _landed_events(spark, folder, src)
    aggregates.stream_events_per_minute(spark, event_stream(spark, src, 30), f"{scratch}/m", f"{scratch}/ck1")
    aggregates.stream_sliding_type_counts(spark, event_stream(spark, src, 30), f"{scratch}/s", f"{scratch}/ck2")
    events = catalog._events(spark, folder).where(F.col("created_at").isNotNull())
    minutes = events.groupBy(F.date_trunc("minute", "created_at").alias("minute")).count()
    got = Counter(map(tuple, spark.read.parquet(f"{scratch}/m").select("minute", "count").collect()))
    assert got == Counter(map(tuple, minutes.collect()))
    as_of = catalog.default_as_of(catalog._events(spark, folder))
    cut = as_of - dt.timedelta(days=2)
    recent = sorted((m, c) for (m, c) in got if m >= cut)
    assert recent == [tuple(r) for r in dashboard.events_per_minute(catalog._events(spark, folder), as_of).collect()]
    sliding = spark.read.parquet(f"{scratch}/s")
    typed = events.where(F.col("type").isNotNull())
    assert sliding.agg(F.sum("count")).first()[0] == 2 * typed.count()
    brute = (typed.select("type", F.explode(F.array(
        F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 300) * 300),
        F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 300) * 300 - 300))).alias("ws"))
        .groupBy("ws", "type").count())
    assert Counter(map(tuple, sliding.select("window_start", "type", "count").collect())) == \
        Counter(map(tuple, brute.collect()))


def test_dedup_stream_equals_batch(spark, scratch):
    folder = data_dir("odd")
    src = f"{scratch}/src"
    _landed_events(spark, folder, src)
    dedup.stream_dedup_events(spark, event_stream(spark, src, 40), f"{scratch}/out", f"{scratch}/ck")
    got = Counter(map(tuple, dedup.deduplicated(spark, f"{scratch}/out").collect()))
    want = Counter(map(tuple, copies.dedup_events(catalog._events(spark, folder)).collect()))
    assert got == want


def test_dedup_and_late_streams_over_a_split_stored_batch(spark, scratch):
    """The first copy by type arrives in the second run of the stream, stored at the same time."""
    at, src, out = dt.datetime(2026, 11, 2, 8), f"{scratch}/src", f"{scratch}/out"

    def copy(number, kind, stored):
        return number, kind, "acme/tool", "user", "acme", at, None, None, None, stored, 1

    later = at + dt.timedelta(hours=1)
    for rows in ([copy("1", "WatchEvent", at), copy("2", "PushEvent", at)], [copy("1", "CreateEvent", at)],
                 [copy("1", "AddEvent", later), copy("3", "PushEvent", later)]):
        spark.createDataFrame(rows, REPO_EVENTS).coalesce(1).write.mode("append").parquet(src)
        dedup.stream_dedup_events(spark, event_stream(spark, src), out, f"{scratch}/ck")
        got = Counter((r.id, r.type) for r in dedup.deduplicated(spark, out).collect())
        if len(rows) == 1:
            assert got == Counter([("1", "CreateEvent"), ("2", "PushEvent")])
    assert got == Counter([("1", "CreateEvent"), ("2", "PushEvent"), ("3", "PushEvent")])
    one = f"{scratch}/one"
    spark.createDataFrame([copy("1", "WatchEvent", at)], REPO_EVENTS).write.parquet(one)
    late.stream_late_events(spark, event_stream(spark, one), f"{scratch}/late", f"{scratch}/progress", f"{scratch}/ck2")
    assert late.late_events(spark, f"{scratch}/late").count() == 0


def _brute_sessions(pdf):
    out = []
    for actor, g in pdf.groupby("actor"):
        times = sorted(g["created_at"])
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev >= pd.Timedelta(minutes=30):
                out.append((actor, start, prev + pd.Timedelta(minutes=30), n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((actor, start, prev + pd.Timedelta(minutes=30), n))
    return Counter((a, s.to_pydatetime(), e.to_pydatetime(), n) for a, s, e, n in out)


def test_actor_sessions_equal_brute_force(spark, scratch):
    folder = data_dir("sf0.01")
    src = f"{scratch}/src"
    _landed_events(spark, folder, src)
    sessions.stream_actor_sessions(spark, event_stream(spark, src, 40), f"{scratch}/out", f"{scratch}/ck")
    got = Counter(map(tuple, sessions.current_sessions(spark, f"{scratch}/out").collect()))
    pdf = pd.read_parquet(f"{folder}/repo_events.parquet").dropna(subset=["actor", "created_at"])
    pdf["created_at"] = pdf["created_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    assert got == _brute_sessions(pdf)


def _watermark_model(rows, delay=dt.timedelta(minutes=10)):
    """(kept minute counts, late rows) by the group rule."""
    groups = sorted({r[1] for r in rows})
    seen = None
    kept, lates = Counter(), []
    for g in groups:
        mark = None if seen is None else seen - delay
        members = [r for r in rows if r[1] == g]
        for r in members:
            if mark is not None and r[0] < mark:
                lates.append((r[2], r[0], g, mark))
            else:
                kept[r[0].replace(second=0, microsecond=0)] += 1
        top = max(r[0] for r in members)
        seen = top if seen is None else max(seen, top)
    return kept, lates


def _late_fixture(spark, scratch):
    # Made-up stored batches: on time, a late row, a far-future row, then rows it makes late.
    specs = [
        (T, [T, T + dt.timedelta(minutes=1)]),
        (T + dt.timedelta(hours=1), [T + dt.timedelta(minutes=30), T - dt.timedelta(minutes=15),
                                     T - dt.timedelta(minutes=9)]),
        (T + dt.timedelta(hours=2), [T + dt.timedelta(days=365)]),
        (T + dt.timedelta(hours=3), [T + dt.timedelta(hours=2), T + dt.timedelta(days=365, minutes=-5)]),
    ]
    rows = []
    for gi, (inserted, times) in enumerate(specs):
        for i, t in enumerate(times):
            rows.append((f"{gi}-{i}", "PushEvent", "acme/tool", "u", "acme", t, None, None, None, inserted, 1))
    df = spark.createDataFrame(rows, REPO_EVENTS).withColumn(
        "landing_batch", F.date_format("inserted_at", "yyyyMMddHHmmss"))
    land(df, "landing_batch", "inserted_at", f"{scratch}/src")
    return [(r[5], r[9], r[0]) for r in rows]


def test_watermarked_minutes_and_late_events_follow_the_group_rule(spark, scratch):
    model_rows = _late_fixture(spark, scratch)
    kept, lates = _watermark_model(model_rows)
    late.stream_watermarked_minutes(spark, event_stream(spark, f"{scratch}/src", 1),
                                    f"{scratch}/wm", f"{scratch}/p1", f"{scratch}/ck1")
    got = dict(map(tuple, late.watermarked_minute_counts(spark, f"{scratch}/wm").collect()))
    assert got == dict(kept)
    late.stream_late_events(spark, event_stream(spark, f"{scratch}/src", 3), f"{scratch}/late",
                            f"{scratch}/progress", f"{scratch}/ck2")
    rows = spark.read.parquet(f"{scratch}/late").collect()
    assert sorted((r.id, r.created_at, r.inserted_at, r.watermark) for r in rows) == sorted(lates)
    assert all(r.lateness_seconds == int((r.watermark - r.created_at).total_seconds()) for r in rows)


def test_ingest_stream_equals_batch_ingest_after_restart(spark, scratch):
    folder = data_dir("sf0.1")
    pages = catalog._pages(spark, folder).withColumn(
        "landing_batch", F.date_format("fetched_at", "yyyyMMddHHmmss"))
    firsts = {r[0]: r[1] for r in pages.groupBy("landing_batch").agg(F.min("fetched_at")).collect()}
    ordered = sorted(firsts, key=lambda g: (firsts[g], g))
    cut = len(ordered) // 3
    src, work, table = f"{scratch}/src", f"{scratch}/work", f"{scratch}/events"
    runs = catalog._runs(spark, folder)
    land(pages, "landing_batch", "fetched_at", src, groups=ordered[:cut])
    complete = feed.CompleteRuns(spark, runs, work, lambda p: None)
    from repo_activity.streaming.common import run_available

    def handle(run_pages):
        frames = ingest.ingest_frames(run_pages, runs)
        from repo_activity.sources import event_table

        event_table.create_event_table(spark, table)
        event_table.write_runs(spark, table, frames.rows)

    complete.handler = handle
    run_available(page_stream(spark, src, 50).writeStream
                  .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(complete))
    land(pages, "landing_batch", "fetched_at", src, groups=ordered[cut:])
    got = feed.ingest_stream(spark, page_stream(spark, src, 50), runs, table, work)
    want = ingest.ingest_frames(catalog._pages(spark, folder), runs).rows
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_runs_that_complete_together_are_released_together(spark, scratch):
    """Made-up pages of three runs; the third one's page shows that the first two have ended."""
    hours = [T + dt.timedelta(hours=i) for i in range(3)]
    pages = [(i, 0, "acme/tool", 1, page, 200, None, None, "[]", at) for i, at in enumerate(hours) for page in (1, 2)]
    spark.createDataFrame(pages, FEED_PAGES).coalesce(1).write.parquet(f"{scratch}/src")
    runs = spark.createDataFrame([(i, at, at + dt.timedelta(minutes=5)) for i, at in enumerate(hours)], "run_id long, started_at timestamp, finished_at timestamp")
    released = []
    feed.run_page_stream(spark, page_stream(spark, f"{scratch}/src"), runs, f"{scratch}/work",
                         lambda pages: released.append(sorted((r.run_id, r.page) for r in pages.collect())))
    assert released == [[(0, 1), (0, 2), (1, 1), (1, 2)], [(2, 1), (2, 2)]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watermark_on_tables_matches_model(spark, scratch, folder):
    events = catalog._events(spark, data_dir(folder))
    src = f"{scratch}/src"
    _landed_events(spark, data_dir(folder), src)
    rows = [(r.created_at, r.inserted_at, r.id) for r in events.where(F.col("created_at").isNotNull())
            .select("created_at", "inserted_at", "id").collect()]
    kept, lates = _watermark_model(rows)
    late.stream_watermark(spark, event_stream(spark, src, 7), f"{scratch}/ck", f"{scratch}/p",
                          late_path=f"{scratch}/late", minutes_path=f"{scratch}/m")
    got = dict(map(tuple, late.watermarked_minute_counts(spark, f"{scratch}/m").collect()))
    assert got == dict(kept)
    got_late = Counter((r.id, r.created_at, r.inserted_at, r.watermark)
                       for r in spark.read.parquet(f"{scratch}/late").collect())
    assert got_late == Counter(lates)
