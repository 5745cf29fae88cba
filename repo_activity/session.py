"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and let JSON objects repeat a key (the last one counts).

    Day, hour and minute boundaries in every report are UTC boundaries, and
    the stored timestamps are UTC instants, so the jobs must not follow the
    host's zone.  Repeated keys are valid JSON, which Spark's parser rejects
    unless told otherwise.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need scratch tables or streaming checkpoints place them here,
    because this folder is visible to every executor and survives the loss
    of any of them.  A machine-local temporary folder would not.  When the
    session names none, a ``_checkpoints`` folder inside the warehouse
    directory (shared storage on a cluster) becomes the checkpoint folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
