"""Refresh all six dashboard results from a snapshot in one job.

The snapshot is scanned once: every row is expanded into its chart keys
(type, organisation, ref type, repository, minute and the freshness row),
partially aggregated per executor and shuffled once.  The aggregate is
checkpointed to the shared checkpoint folder, the six results are cut from
it, and they are written together into one folder, so readers always see a
consistent set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.operators.dashboard import DEFAULT_K, DEFAULT_LOOKBACK, as_timestamp
from repo_activity.session import shared_dir

REFRESH_COLUMNS = ["chart", "key_text", "minute", "count", "latest_event_time"]


def dashboard_results(events: DataFrame, as_of=None, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                      k: int = DEFAULT_K) -> DataFrame:
    """The six results as one tagged DataFrame (unused columns NULL).

    Without ``as_of``, the events per minute end at the minute of the newest stored row. The same scan
    finds it: all minutes are counted, and those before the window are cut afterwards.
    """
    back = F.make_dt_interval(secs=F.lit(lookback.total_seconds()))
    recent = F.col("created_at").isNotNull()
    if as_of is not None:
        recent &= F.col("created_at") >= as_timestamp(as_of) - back
    elif lookback % dt.timedelta(minutes=1):
        raise ValueError("without as_of, the lookback must be whole minutes")
    null_text = F.lit(None).cast("string")
    null_ts = F.lit(None).cast("timestamp")
    def key(chart_name, text, minute, use):
        return F.struct(F.lit(chart_name).alias("chart"), text.alias("key_text"),
                        minute.alias("minute"), use.alias("use"))

    keys = F.array(
        key("event_types", F.col("type"), null_ts, F.col("type").isNotNull()),
        key("top_orgs", F.col("org"), null_ts, F.col("org").isNotNull()),
        key("ref_types", F.col("ref_type"), null_ts, F.col("ref_type").isNotNull()),
        key("top_repos", F.col("repo"), null_ts, F.lit(True)),
        key("events_per_minute", null_text, F.date_trunc("minute", "created_at"),
            F.coalesce(recent, F.lit(False))),
        key("latest", null_text, null_ts, F.lit(True)),
    )
    expanded = (events.select("created_at", "inserted_at", F.inline(keys))
                .where("use").drop("use"))
    # The aggregate holds one row per chart key, far fewer than the input.  It
    # is checkpointed so that the six cuts below read it, not the table: left
    # lazy, the optimizer would push each cut's filter into its own scan.
    shared_dir(events.sparkSession)
    agg = expanded.groupBy("chart", "key_text", "minute").agg(
        F.count(F.lit(1)).alias("count"), F.max("created_at").alias("latest_event_time"),
        F.max("inserted_at").alias("stored")).checkpoint()

    def chart(name: str) -> DataFrame:
        return agg.where(F.col("chart") == name)

    def top(name: str) -> DataFrame:
        return chart(name).orderBy(F.col("count").desc(), F.col("key_text").asc_nulls_last()).limit(k)

    minutes = chart("events_per_minute")
    if as_of is None:
        newest = chart("latest").select(F.unix_micros(F.date_trunc("minute", F.max("stored")))).first()[0]
        minutes = minutes.where(F.col("minute") >= F.timestamp_micros(F.lit(newest)) - back)
    parts = [chart("event_types"), top("top_orgs"), chart("ref_types"), top("top_repos"), minutes]
    out = None
    for p in parts:
        p = p.select("chart", "key_text", "minute", "count", null_ts.alias("latest_event_time"))
        out = p if out is None else out.unionByName(p)
    # A global aggregate always yields one row, NULL for an empty table.
    latest = chart("latest").agg(F.max("latest_event_time").alias("latest_event_time")).select(
        F.lit("latest").alias("chart"), null_text.alias("key_text"), null_ts.alias("minute"),
        F.lit(None).cast("long").alias("count"), "latest_event_time")
    return out.unionByName(latest)


def dashboard_refresh(spark: SparkSession, events: DataFrame, dest: str, as_of=None,
                      lookback: dt.timedelta = DEFAULT_LOOKBACK, k: int = DEFAULT_K) -> DataFrame:
    """Compute the six results and publish them together at ``dest``."""
    dashboard_results(events, as_of, lookback, k).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest).select(REFRESH_COLUMNS)
