"""Streaming aggregates that keep the dashboard current as stored events land.

These are Spark's stateful streaming aggregations: the per-key counts live
in the state store and are checkpointed, so a restart resumes without
double counting.  Counts per window go out in complete mode: the whole,
small result each micro-batch, replacing the previous one.  The dashboard's
keys are many, so of these each micro-batch writes only those it has
changed, as a new version beside the older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repo_activity.operators.dashboard import DEFAULT_K
from repo_activity.sources import manifest
from repo_activity.streaming.common import run_available

VERSIONS = T.StructType([
    T.StructField("chart", T.StringType()), T.StructField("key_text", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("latest_event_time", T.TimestampType()), T.StructField("version", T.LongType())])

def _complete_to(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def dashboard_keys(events: DataFrame) -> DataFrame:
    """Expand each event into the chart keys it counts under."""
    null_text = F.lit(None).cast("string")

    def key(chart, text, use):
        return F.struct(F.lit(chart).alias("chart"), text.alias("key_text"), use.alias("use"))

    keys = F.array(
        key("event_types", F.col("type"), F.col("type").isNotNull()),
        key("top_orgs", F.col("org"), F.col("org").isNotNull()),
        key("ref_types", F.col("ref_type"), F.col("ref_type").isNotNull()),
        key("top_repos", F.col("repo"), F.lit(True)),
        key("latest", null_text, F.lit(True)),
    )
    return events.select("created_at", F.inline(keys)).where("use").drop("use")


def current_counts(versions: DataFrame) -> DataFrame:
    """Each chart key's last count. Counts and newest times only grow, so the last ones are the greatest,
    also when a micro-batch was written twice."""
    return versions.groupBy("chart", "key_text").agg(F.max("count").alias("count"), F.max("latest_event_time").alias("latest_event_time"))


def add_version(spark: SparkSession, path: str, counts: DataFrame, version: int) -> None:
    """Write changed keys, and merge them with older versions that hold no more rows than the newer ones together.

    Each merge at least doubles a version, so a key is rewritten a few times at most, and readers find few versions.
    """
    manifest.change(spark, path, counts.withColumn("version", F.lit(version).cast("long")), "version", lambda files, added: set())
    table = manifest.read(spark, path, VERSIONS)
    rows = {r.version: r["count"] for r in table.groupBy("version").count().collect()}
    merged, total = [], 0
    for number in sorted(rows, reverse=True):
        if merged and rows[number] > total:
            break
        merged.append(number)
        total += rows[number]
    if len(merged) > 1:
        old = table.where(F.col("version").isin(merged))
        files = {f for f in manifest.files_of(table) if int(f.split("/")[0].split("=")[1]) in merged}
        manifest.change(spark, path, current_counts(old).withColumn("version", F.lit(merged[0])), "version", lambda now, added: files)


def stream_dashboard_counts(spark: SparkSession, events: DataFrame, out_path: str,
                            checkpoint: str) -> None:
    """Keep every chart key's count and the newest event time current."""
    counts = dashboard_keys(events).groupBy("chart", "key_text").agg(
        F.count(F.lit(1)).alias("count"), F.max("created_at").alias("latest_event_time"))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda changed, batch_id: add_version(spark, out_path, changed, batch_id)))


def dashboard_view(spark: SparkSession, out_path: str, k: int = DEFAULT_K) -> DataFrame:
    """The tagged dashboard rows read from the running counts (top-k cut here,
    with a top-k sort per chart rather than one window over a chart's keys)."""
    state = current_counts(manifest.read(spark, out_path, VERSIONS))
    null_ts = F.lit(None).cast("timestamp")

    def chart(name: str) -> DataFrame:
        return state.where(F.col("chart") == name)

    def top(name: str) -> DataFrame:
        return chart(name).orderBy(F.col("count").desc(), F.col("key_text").asc_nulls_last()).limit(k)

    out = None
    for part in (chart("event_types"), top("top_orgs"), chart("ref_types"), top("top_repos")):
        part = part.select("chart", "key_text", "count", null_ts.alias("latest_event_time"))
        out = part if out is None else out.unionByName(part)
    latest = chart("latest").agg(F.max("latest_event_time").alias("latest_event_time")).select(
        F.lit("latest").alias("chart"), F.lit(None).cast("string").alias("key_text"),
        F.lit(None).cast("long").alias("count"), "latest_event_time")
    return out.unionByName(latest)


def stream_events_per_minute(spark: SparkSession, events: DataFrame, out_path: str,
                             checkpoint: str) -> None:
    """One-minute tumbling counts of all events; late events still count."""
    counts = (events.where(F.col("created_at").isNotNull())
              .groupBy(F.window("created_at", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("minute"), "count"))
    run_available(counts.writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint).foreachBatch(_complete_to(out_path)))


def stream_sliding_type_counts(spark: SparkSession, events: DataFrame, out_path: str,
                               checkpoint: str) -> None:
    """Counts per type in ten-minute windows sliding every five minutes."""
    counts = (events.where(F.col("type").isNotNull() & F.col("created_at").isNotNull())
              .groupBy(F.window("created_at", "10 minutes", "5 minutes").alias("w"), "type")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "type", "count"))
    run_available(counts.writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint).foreachBatch(_complete_to(out_path)))
