"""Column expressions: strict JSON kinds, ISO instants, organisations, bots."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from repo_activity.functions import is_bot, json_kind, org_of, parse_iso_instant
from repo_activity.session import use_utc
from tests import feed_model as model

# Event times made up for the test, valid and deliberately malformed.
TIMES = [
    "2024-01-01T00:00:00Z", "2024-01-01T00:00:00.5Z", "2024-01-01T00:00:00.123456789Z",
    "2024-01-01T00:00:00+05:30", "2024-01-01T00:00:00-23:59", "2024-01-01T00:00:00+24:00",
    "2024-01-01T00:00:00-00:60", "2024-02-29T12:00:00Z", "2023-02-29T12:00:00Z",
    "2024-02-30T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T23:59:60Z", "2024-01-01T00:00:00",
    "2024-01-01 00:00:00Z", "2024-1-01T00:00:00Z", "+2024-01-01T00:00:00Z", "2024-01-01T00:00:00.Z",
    "2024-01-01T00:00:00+0530", "2024-01-01T00:00:00Z\n", " 2024-01-01T00:00:00Z", "", "nope",
    "0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999Z", "2024-12-31T23:00:00-19:30",
    "2024-06-30T10:11:12.000001+18:00", "2024-06-30T10:11:12.1234567-18:01",
]


def test_iso_instants_match_model(spark):
    rng = random.Random(7)
    cases = list(TIMES)
    for _ in range(300):
        y, mo, d = rng.randint(1990, 2030), rng.randint(1, 13), rng.randint(1, 32)
        h, mi, se = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        frac = rng.choice(["", ".1", ".123", ".999999", ".1234567890"])
        zone = rng.choice(["Z", f"+{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}",
                           f"-{rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}"])
        cases.append(f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{se:02d}{frac}{zone}")
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: r.us for r in df.select("t", F.unix_micros(parse_iso_instant("t")).alias("us")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for c in cases:
        want = model.parse_instant(c)
        assert got[c] == (None if want is None else (want - epoch) // dt.timedelta(microseconds=1)), c


def test_json_kinds(spark):
    use_utc(spark)
    # JSON texts made up for the test; several are deliberately broken.
    bodies = {
        "[1]": "array", " [ ] ": "array", "[1] x": None, "[1,]": None, "NaN": None, "{}": "object",
        '{"a":1}': "object", '"s"': "string", "0": "number", "-1.5e3": "number", "01": None,
        "true": "boolean", "false": "boolean", "null": "null", "": None, "   ": None,
        "<html></html>": None, '[{"a": [1, 2]}]': "array", '{"a":1} {"b":2}': None,
        "[1]],[[2]": None, "1,2": None, "1],[2": None, '{"a":1,"a":2}': "object",
    }
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = {r.b: r.k for r in df.select("b", json_kind("b").alias("k")).collect()}
    assert got == bodies


def test_org_and_bot_rules(spark):
    df = spark.createDataFrame([("a/b/c", "dep[bot]"), ("solo", "Dep[Bot]"), ("/x", None),
                                ("", "x[bot] "), (None, "user")], "repo string, actor string")
    rows = df.select(org_of("repo").alias("o"), is_bot("actor").alias("b")).collect()
    assert [(r.o, r.b) for r in rows] == [("a", True), (None, False), ("", False),
                                          (None, False), (None, False)]
