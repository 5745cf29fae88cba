"""Each operator over a folder of tables, with its production settings.

Every function takes (spark, tables_dir), reads all rows of its tables and returns one row per
document or page unless its own text says otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repo_activity.llm import html_text, language_model, leaks, packing, pieces, quality, secret_scan, set_join, token_alignment, token_files, toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """A tokenizer's file in the folder that TOKENIZER_DIR names, read on Spark's driver only."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """The part of a document, from the checksum of its number; null for a document without one."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = html_text.extract(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures, and whether the fixed rules and the adaptive thresholds keep it."""
    judged = quality.judge(table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", *quality.BASE[1:], "base_failed", "kept", *quality.MEASURES)


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of SentencePiece ids, and digests of the ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return pieces.encode_documents(table(spark, tables_dir, "documents"), model, keep_ids=False)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts by fixed kind, a digest of those spans, and all spans."""
    found = secret_scan.scan(table(spark, tables_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(fixed), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance to be toxic, from labels outside the held-out quarter of documents."""
    docs, held_out = table(spark, tables_dir, "documents"), F.coalesce(_fold(4) == 2, F.lit(False))
    model = toxicity.fit(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the token files, its number of ids and their checksum, read back from the files."""
    return token_files.tokenise(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text())


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a language model learned outside the held-out seventh of documents."""
    docs = table(spark, tables_dir, "documents")
    return language_model.score_documents(docs.withColumn("held_out", F.coalesce(_fold(7) == 2, F.lit(False))))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of documents that share 90 percent of their three-word shingles."""
    return set_join.link_documents(table(spark, tables_dir, "documents"), n=3, percent=90).drop("class", "row", "stands")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the alignment's score and its place."""
    return leaks.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("row")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 1024 tokens."""
    docs, model = table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text()
    return packing.pack_documents(docs, model, keep_ids=False)


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's byte-level and SentencePiece tokens line up, and how usual its links are in all documents."""
    byte_model, piece_model = tokenizer_file("byte_bpe_50k.json").read_text(), tokenizer_file("piece_bpe_32k.model").read_bytes()
    return token_alignment.align_documents(table(spark, tables_dir, "documents"), byte_model, piece_model)
