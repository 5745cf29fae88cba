"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, word pairs and pairs with one word between, hashed to
FEATURES places. The learner takes one text at a time; each coordinate has its own learning rate,
and the L1 term keeps weights at zero until the evidence outweighs it. What remains is a short list
of weights, at most FEATURES, that every scoring task gets.

The classifier is fitted on at most ``max_rows`` labelled texts, chosen by a hash of doc_id; all
texts are scored.

Defined cases: a null or empty text has the score of the intercept alone. Labels without doc_id or
mark are left out, and a doc_id labelled twice counts as toxic if any label says so. Without
labelled texts every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.words import NON_ALPHANUMERIC, mix, ngrams, steps, word_hashes

FEATURES = 1 << 22
INTERCEPT = 0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of all texts, and the text of each; repeated as often as they occur."""
    words, offsets = word_hashes(texts, NON_ALPHANUMERIC)
    pairs, pair_offsets = ngrams(words, offsets, 2)
    wide, wide_offsets = ngrams(words, offsets, 3)
    ends = np.repeat(offsets[:-1] - wide_offsets[:-1], np.diff(wide_offsets)) + np.arange(len(wide))
    skips = mix(words[ends] ^ mix(words[ends + 2] + np.uint64(1)))
    kinds = (words, offsets), (pairs, pair_offsets), (skips, wide_offsets)
    found = np.concatenate([k for k, _ in kinds]) % np.uint64(FEATURES - 1) + np.uint64(1)
    return found.astype(np.int64), np.concatenate([np.repeat(np.arange(len(texts)), np.diff(o)) for _, o in kinds])


def ftrl(rows: list[np.ndarray], labels: list[int], alpha: float, beta: float, l1: float, l2: float,
         updates: int, least_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Learns from sets of features one by one, over and again for ``updates`` sets in all; returns the features with a weight, and the weights.
    Features of fewer than ``least_texts`` sets get none."""
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0)
    names, flat, texts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    rows = np.split(flat, np.cumsum([len(r) for r in rows])[:-1])
    kept = (texts >= least_texts) | (names == INTERCEPT)
    rows = [r[kept[r]] for r in rows]
    z, n = np.zeros(len(names)), np.zeros(len(names))
    penalty = np.where(names == INTERCEPT, 0.0, l1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        slack = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * slack / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(math.ceil(updates / len(rows))):
        for row, label in zip(rows, labels):
            w = weights(row)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = np.sqrt(n[row])
            n[row] += error * error
            z[row] += error - (np.sqrt(n[row]) - before) / alpha * w
    w = weights(slice(None))
    return names[w != 0], w[w != 0]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 8.0, l2: float = 0.01, updates: int = 48_000, least_texts: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Learns ``labels.toxic`` from the texts of ``docs``; returns the features with a weight, and the weights."""
    marked = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("doc_id", "toxic", "text")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found, text = features(batch["text"])
            sets = [np.unique(np.r_[INTERCEPT, found[text == i]]) for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"].cast(pa.int32()), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, marks = [], []
        for batch in batches:
            offsets, values = batch["features"].offsets.to_numpy(), batch["features"].values.to_numpy()
            sets += [values[a:b].astype(np.int32) for a, b in zip(offsets, offsets[1:])]
            marks += batch["toxic"].to_pylist()
        names, weights = ftrl(sets, marks, alpha, beta, l1, l2, updates, least_texts)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.int64()), "weight": weights})

    sets = rows.mapInArrow(prepare, "doc_id long, toxic int, features array<long>").dropDuplicates(["doc_id"])
    found = (sets.repartition(1).sortWithinPartitions(F.xxhash64("doc_id")).mapInArrow(learn, "feature long, weight double")
             .toPandas())
    return found["feature"].to_numpy(np.int64), found["weight"].to_numpy(float)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The chance that a text is toxic: doc_id, score."""
    names, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES, np.float32)
        table[names] = weights
        for batch in steps(batches):
            found, text = features(batch["text"])
            hit = np.flatnonzero(table[found])
            hits = np.unique(text[hit] * FEATURES + found[hit])
            total = table[INTERCEPT] + np.bincount(hits // FEATURES, table[hits % FEATURES], len(batch))
            chance = 1 / (1 + np.exp(-np.clip(total, -35, 35))) if len(names) else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
