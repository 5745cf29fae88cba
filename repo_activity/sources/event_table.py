"""The stored event table: a Parquet folder partitioned by ``run_id``.

Every change goes through the table's manifest (``sources.manifest``): appends, runs that replace
what they stored before, and compactions become visible in one step, so a reader sees the rows before
or after a change, never a mix. Read the table with ``read_event_table``; files that no longer count
stay in its folder until someone clears them. Snapshots are flat, unpartitioned exports of the ten
event columns for readers that glob ``*.parquet``.

Timestamps are written as ``TIMESTAMP_MICROS``, whose Parquet statistics
let time filters skip row groups.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repo_activity.sources import manifest
from repo_activity.sources.schema import (
    EVENT_COLUMNS,
    REPO_EVENTS,
    STORED_COLUMNS,
)

# Target size of a compacted file, in rows.
COMPACT_ROWS_PER_FILE = 2_000_000


def _writer_settings(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def _qualified(spark: SparkSession, path: str) -> str:
    """The path's full URI as its file system knows it, ending in a slash.

    Relative paths, ``..``, doubled slashes and the spellings of a scheme
    all come out alike.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = store.makeQualified(hadoop).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}/"


def paths_overlap(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    na, nb = _qualified(spark, a), _qualified(spark, b)
    return na.startswith(nb) or nb.startswith(na)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its declared schema; ``run_id`` from the folders.

    The result stays what the table is now, whatever is written to it later.
    """
    return manifest.read(spark, path, REPO_EVENTS)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a job wrote at ``path``: no rows when it had nothing to write."""
    if not event_table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def event_table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table (possibly empty) has been created at ``path``."""
    try:
        spark.read.schema(REPO_EVENTS).parquet(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return False
        raise


def create_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the empty event table at ``path`` unless one exists there.

    Returns the table's rows afterwards: none for a new table, and the
    existing rows, untouched, otherwise.  Running it twice changes nothing.
    """
    if not event_table_exists(spark, path):
        _writer_settings(spark)
        (spark.createDataFrame([], REPO_EVENTS).write.mode("errorifexists")
         .partitionBy("run_id").parquet(path))
    return read_event_table(spark, path)


def conform_batch(batch: DataFrame, run_id: int | None = None) -> DataFrame:
    """Match a batch to the table by column position and cast to its types.

    The first ten columns are the event columns in table order, whatever
    their names; ``run_id`` is the eleventh column or the given value.
    """
    cols = batch.columns
    if run_id is None and len(cols) < len(STORED_COLUMNS):
        raise ValueError("the batch has no run_id column and no run_id was given")
    positional = [F.col(f"`{c}`").cast(REPO_EVENTS[name].dataType).alias(name)
                  for c, name in zip(cols, EVENT_COLUMNS)]
    run = (F.lit(run_id) if run_id is not None else F.col(f"`{cols[len(EVENT_COLUMNS)]}`"))
    return batch.select(*positional, run.cast("long").alias("run_id"))


def append_events(spark: SparkSession, path: str, batch: DataFrame,
                  run_id: int | None = None) -> None:
    """Append a batch to its run's partition, keeping duplicates."""
    _writer_settings(spark)
    manifest.change(spark, path, conform_batch(batch, run_id), "run_id", lambda files, added: set())


def replace_runs(spark: SparkSession, path: str, rows: DataFrame, without_rows: DataFrame | None = None) -> None:
    """Write rows of whole runs to a folder partitioned by ``run_id``, replacing those runs' partitions.

    Only partitions present in ``rows`` are replaced (dynamic partition
    overwrite); a run written again replaces itself instead of adding to
    itself, and other runs are untouched.  Spark stages the output and swaps
    each partition folder in at commit.  No shuffle is added: each task
    writes the runs it holds.

    A dynamic overwrite leaves alone the partition of a run that has no rows
    any more.  ``without_rows`` names such runs (``run_id``); partitions they
    have from an earlier write are overwritten with no rows.
    """
    _writer_settings(spark)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
    if without_rows is None:
        return
    nothing = spark.createDataFrame([], rows.drop("run_id").schema)
    for run in without_rows.where("run_id IS NOT NULL").select("run_id").distinct().toLocalIterator():
        partition = f"{path}/run_id={run.run_id}"
        if event_table_exists(spark, partition):
            nothing.coalesce(1).write.mode("overwrite").parquet(partition)


def write_runs(spark: SparkSession, path: str, rows: DataFrame, without_rows: DataFrame | None = None) -> None:
    """Store event rows of whole runs in place of all that these runs had; other runs are untouched.

    ``without_rows`` names runs (``run_id``) that have no rows any more. A job that fails leaves the table as it was.
    """
    _writer_settings(spark)
    empty = {f"run_id={r.run_id}" for r in without_rows.select("run_id").distinct().collect()} if without_rows is not None else set()

    def replaced(files: set[str], added: set[str]) -> set[str]:
        runs = empty | {file.split("/")[0] for file in added}
        return {file for file in files if file.split("/")[0] in runs}

    manifest.change(spark, path, rows.select(STORED_COLUMNS), "run_id", replaced)


def export_snapshot(spark: SparkSession, table_path: str, dest: str) -> DataFrame:
    """Export the whole table as flat Parquet at ``dest``, replacing the last export.

    The new export is written beside the last one, to ``<dest>-spare``, and the two folders then change
    places, so no reader finds half an export. The spare folder keeps the one before.  ``run_id`` is not
    exported.  A destination overlapping the table is rejected before anything is written.
    """
    dest = dest.rstrip("/")
    spare = f"{dest}-spare"
    if paths_overlap(spark, table_path, dest) or paths_overlap(spark, table_path, spare):
        raise ValueError(f"export destination {dest!r} overlaps the table at {table_path!r}")
    _writer_settings(spark)
    read_event_table(spark, table_path).select(EVENT_COLUMNS).write.mode("overwrite").parquet(spare)
    manifest.swap_folders(spark, spare, dest)
    return spark.read.schema(REPO_EVENTS).parquet(dest).select(EVENT_COLUMNS)


def compact_event_table(spark: SparkSession, path: str,
                        rows_per_file: int = COMPACT_ROWS_PER_FILE) -> DataFrame:
    """Rewrite each run partition into fewer, larger files, rows unchanged.

    All partitions are rewritten in one job.  Each run gets
    ceil(rows / rows_per_file) file slots, and every row goes to the slot its
    content hashes to, so a run's rows spread over that many tasks (a huge
    run is not funnelled through one task) and leave as one file per slot.
    Raises ``manifest.TableChanged``, with the table as the other writer left
    it, when a run was replaced meanwhile; rows appended meanwhile are kept.
    """
    _writer_settings(spark)
    table = read_event_table(spark, path)
    old = manifest.files_of(table)
    slots = (table.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"))
             .select("run_id", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file)))
                     .alias("_slots")))
    slot = F.pmod(F.xxhash64(*STORED_COLUMNS), F.col("_slots"))
    spread = (table.join(slots, "run_id").withColumn("_slot", slot)
              .repartition("run_id", "_slot").drop("_slots", "_slot"))
    manifest.change(spark, path, spread.select(STORED_COLUMNS), "run_id", lambda files, added: old, maxRecordsPerFile=rows_per_file)
    return read_event_table(spark, path)
