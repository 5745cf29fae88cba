"""Time series over event time: rolling hourly totals, spikes, a dense
per-minute series and a next-day hourly forecast.

Rows are first counted per (key, hour) or per minute, and the windows run
over those counts, so a window partition holds one row per hour of a
repository's history, not its events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repo_activity.operators.dashboard import DEFAULT_LOOKBACK, as_timestamp

HOUR = 3600
SPIKE_MIN_EVENTS = 20
SPIKE_FACTOR = 3.0


def hourly_counts(events: DataFrame, key: str = "repo") -> DataFrame:
    """Rows per key and UTC hour of event time."""
    return (events.where(F.col(key).isNotNull() & F.col("created_at").isNotNull())
            .groupBy(key, F.date_trunc("hour", "created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events")))


def _hour_range(key: str, start_hours: int, end_hours: int) -> Window:
    return (Window.partitionBy(key).orderBy(F.unix_seconds("hour"))
            .rangeBetween(start_hours * HOUR, end_hours * HOUR))


def rolling_hourly_counts(events: DataFrame) -> DataFrame:
    """Hourly rows per repository with the total of the trailing 24 hours (this
    hour and the 23 before it); hours without rows add 0."""
    hourly = hourly_counts(events, "repo")
    return hourly.withColumn(
        "rolling_24h", F.sum("events").over(_hour_range("repo", -23, 0)).cast("long"))


def hourly_spikes(events: DataFrame, min_events: int = SPIKE_MIN_EVENTS,
                  factor: float = SPIKE_FACTOR) -> DataFrame:
    """Repository-hours with at least ``min_events`` rows and more than ``factor``
    times the repository's mean hourly rows over the previous 24 hours."""
    hourly = hourly_counts(events, "repo")
    prior = F.coalesce(F.sum("events").over(_hour_range("repo", -24, -1)), F.lit(0))
    return (hourly.withColumn("baseline", prior / F.lit(24.0))
            .where((F.col("events") >= min_events) & (F.col("events") > factor * F.col("baseline")))
            .select("repo", "hour", "events", "baseline"))


def minute_gap_fill(spark: SparkSession, events: DataFrame, as_of: dt.datetime,
                    lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """One row per minute in ``[as_of - lookback, as_of)`` with its row count, 0 when empty.

    ``as_of`` must lie on a minute boundary.  The minute grid has a fixed
    size set by ``lookback``, not by the data; the counts are aggregated
    first and joined onto it.
    """
    if as_of.second or as_of.microsecond:
        raise ValueError("as_of must lie on a minute boundary")
    minutes = int(lookback.total_seconds() // 60)
    start = as_of - lookback
    grid = spark.range(minutes).select(
        F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()))
                            + F.col("id") * 60).alias("minute"))
    counts = (events.where((F.col("created_at") >= as_timestamp(start))
                           & (F.col("created_at") < as_timestamp(as_of)))
              .groupBy(F.date_trunc("minute", "created_at").alias("minute"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, "minute", "left")
            .select("minute", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("minute"))


def hourly_activity_forecast(events: DataFrame, as_of: dt.datetime,
                             history_days: int = 28) -> DataFrame:
    """Forecast each organisation's hourly rows for the 24 hours after ``as_of``.

    A seasonal mean: the forecast for an hour of the day is the organisation's
    mean row count at that hour over the ``history_days`` whole UTC days
    before ``as_of``'s day, counting hours without rows as 0.  Also reports
    the same hour's count on the last day and the spread, so a chart can
    draw a band.
    """
    day0 = dt.datetime(as_of.year, as_of.month, as_of.day)
    start = day0 - dt.timedelta(days=history_days)
    recent = events.where(F.col("org").isNotNull() & (F.col("created_at") >= as_timestamp(start))
                          & (F.col("created_at") < as_timestamp(day0)))
    per_hour = (recent.groupBy("org", F.to_date("created_at").alias("day"),
                               F.hour("created_at").alias("hour_of_day"))
                .agg(F.count(F.lit(1)).alias("n")))
    days = float(history_days)
    stats = per_hour.groupBy("org", "hour_of_day").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("total_sq"),
        F.sum(F.when(F.col("day") == F.date_sub(F.lit(day0.date()), 1), F.col("n"))).alias("last_day"))
    orgs = per_hour.select("org").distinct()
    hours = orgs.select("org", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    mean = F.coalesce(F.col("total"), F.lit(0)) / F.lit(days)
    var = F.coalesce(F.col("total_sq"), F.lit(0)) / F.lit(days) - mean * mean
    forecast_day = F.lit(day0.date())
    return (hours.join(stats, ["org", "hour_of_day"], "left")
            .select("org",
                    F.timestamp_seconds(F.unix_seconds(F.to_timestamp(forecast_day))
                                        + F.lit(86400) + F.col("hour_of_day") * HOUR).alias("hour"),
                    mean.alias("forecast_events"),
                    F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev_events"),
                    F.coalesce(F.col("last_day"), F.lit(0)).cast("long").alias("last_day_events"),
                    F.lit(history_days).alias("history_days")))


ROLLING_HOURLY_COUNTS_SQL = """
WITH h AS (
  SELECT repo, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS events
  FROM repo_events WHERE repo IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT repo, hour, events,
       CAST(sum(events) OVER (PARTITION BY repo ORDER BY hour
            RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_24h
FROM h
"""

HOURLY_SPIKES_SQL = """
WITH h AS (
  SELECT repo, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS events
  FROM repo_events WHERE repo IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT repo, hour, events,
         coalesce(sum(events) OVER (PARTITION BY repo ORDER BY hour
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) / 24.0
           AS baseline
  FROM h)
SELECT repo, hour, events, baseline FROM b WHERE events >= 20 AND events > 3 * baseline
"""

MINUTE_GAP_FILL_SQL = """
WITH p AS (SELECT date_trunc('minute', max(inserted_at)) AT TIME ZONE 'UTC' AS as_of FROM repo_events),
g AS (SELECT unnest(generate_series(p.as_of - INTERVAL 2 DAY, p.as_of - INTERVAL 1 MINUTE,
                                    INTERVAL 1 MINUTE)) AS minute FROM p),
c AS (
  SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS minute, count(*) AS n
  FROM repo_events, p
  WHERE created_at AT TIME ZONE 'UTC' >= p.as_of - INTERVAL 2 DAY
    AND created_at AT TIME ZONE 'UTC' < p.as_of
  GROUP BY 1)
SELECT g.minute, coalesce(c.n, 0) AS count FROM g LEFT JOIN c USING (minute) ORDER BY 1
"""
