"""Sessions cut from 30-minute buckets equal the row-by-row gap rule."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from repo_activity.streaming.sessions import SESSION_GAP, sessions_from_buckets

T0 = dt.datetime(2026, 11, 1)
GAP = dt.timedelta(minutes=30)


def _rule(times):
    times = sorted(times)
    out, start, prev, n = [], times[0], times[0], 1
    for t in times[1:]:
        if t - prev >= GAP:
            out.append((start, prev + GAP, n))
            start, n = t, 0
        prev = t
        n += 1
    out.append((start, prev + GAP, n))
    return out


def test_bucket_sessions_equal_rule(spark):
    rng = random.Random(11)
    rows, want = [], Counter()
    for a in range(300):
        actor = f"actor{a}"
        # Made-up activity: bursts, exact 30-minute gaps, repeats and sparse days.
        steps = [rng.choice([0, 1, 29 * 60, 30 * 60, 30 * 60 - 1, 31 * 60, 3600 * 5])
                 for _ in range(rng.randint(1, 25))]
        t = T0 + dt.timedelta(seconds=rng.randint(0, 3600))
        times = []
        for s in steps:
            t = t + dt.timedelta(seconds=s)
            times.append(t)
        rows += [(actor, x) for x in times]
        want.update((actor, s, e, n) for s, e, n in _rule(times))
    events = spark.createDataFrame(rows, "actor string, created_at timestamp")
    buckets = (events.groupBy("actor", F.window("created_at", SESSION_GAP).alias("b"))
               .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                    F.count(F.lit(1)).alias("events"))
               .select("actor", F.col("b.start").alias("bucket_start"), "first_at", "last_at", "events"))
    got = Counter(map(tuple, sessions_from_buckets(buckets).collect()))
    assert got == want
