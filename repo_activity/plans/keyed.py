"""A keyed copy of the event table: one row per event id, latest copy wins.

The keyed table is Parquet partitioned by ``bucket``, a hash of the id.  A
merge reads only the buckets its new rows fall into (the semi join on the
partition column lets Spark prune the others), reduces the old and new
copies per id with a grouped ``min`` over the ordering struct, and replaces
exactly those buckets with dynamic partition overwrite.  Re-running a merge
with the same rows changes nothing, because the reduction is deterministic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repo_activity.operators.copies import latest_copies
from repo_activity.sources.event_table import _writer_settings, event_table_exists
from repo_activity.sources.schema import REPO_EVENTS, STORED_COLUMNS

DEFAULT_BUCKETS = 64
log = logging.getLogger(__name__)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(REPO_EVENTS.fields + [T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


def merge_events_by_id(spark: SparkSession, path: str, new_rows: DataFrame,
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge stored-table rows into the keyed table at ``path``.

    Rows with a NULL id cannot be keyed; they are left out and their number
    is logged.  Returns the keyed table afterwards (without the bucket).
    """
    _writer_settings(spark)
    rows = new_rows.select(STORED_COLUMNS)
    left_out = rows.where(F.col("id").isNull()).count()
    if left_out:
        log.warning("merge left out %d rows with a NULL id", left_out)
    incoming = rows.where(F.col("id").isNotNull()).withColumn("bucket", _bucket(buckets))
    if event_table_exists(spark, path):
        touched = incoming.select("bucket").distinct()
        current = read_keyed(spark, path).join(touched, "bucket", "left_semi")
        candidates = current.select(*STORED_COLUMNS).unionByName(incoming.select(*STORED_COLUMNS))
    else:
        candidates = incoming.select(*STORED_COLUMNS)
    merged = latest_copies(candidates).withColumn("bucket", _bucket(buckets))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return read_keyed(spark, path).select(STORED_COLUMNS)
