"""Prepares a corpus of documents for training a language model, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.llm import leaks, pieces, quality, secret_scan, set_join
from repo_activity.llm.queries import table, tokenizer_file
from repo_activity.llm.rows import row_key
from repo_activity.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = "doc_id", "text", "lang", "source", "n_chars"


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rejected = quality.judge(docs).where(~F.col("kept")).select("row").distinct()
    return docs.withColumn("row", row_key()).join(rejected, "row", "left_anti").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest number of each group of near duplicates. Documents that share a number are told apart."""
    spare = set_join.link_documents(docs, n=5, percent=80).where("NOT stands").select("row").distinct()
    return docs.withColumn("row", row_key()).join(spare, "row", "left_anti").dropDuplicates(["row"]).select(*COLUMNS)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = leaks.find_leaks(docs, table(spark, tables_dir, "benchmark")).select("row").distinct()
    return docs.withColumn("row", row_key()).join(found, "row", "left_anti").select(*COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes [secret] for each secret; every document stays."""
    cleaned = secret_scan.scan(docs, redacted=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, and digests of the ids and of the text they decode to."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model").read_bytes())


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_items),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; each stage's rows are written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
