"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Vectors are turned by one random rotation and kept as one-bit codes: the signs of their components,
with the alignment, the inner product of vector and code. What a code misses gets a code of its own,
so a few bits a component tell a vector up to a small residual. An anchor's inner product with all
codes of a block comes from counts of common bits. By Cauchy and Schwarz it is off by the residual's
length times the anchor's at most, which gives each pair an interval that holds its score for
certain. Only pairs whose interval reaches the results are scored, with integers, so the results are
exact.

Anchors are a small share of all vectors. Each block of anchors meets each block of vectors once, and
keeps its best few there.

Defined cases: rows without vec_id, label or embedding, or with a component that is null or not
finite, take no part. Shorter vectors count as filled up with zeros. Ties go to the smaller vec_id.
Rows with the same vec_id and score count once, and no vector is a partner of its own vec_id. Scores
must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repo_activity.llm.rows import stored

#: Codes of a vector, each for what those before it miss.
CODES = 5
#: Bits of an anchor's rotated components.
ANCHOR_BITS = 8
#: Vectors and anchors in a block.
VECTORS, ANCHORS = 4096, 512


@cache
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors, filled up to whole words of 64 components, after the rotation."""
    size = -(-vectors.shape[1] // 64) * 64
    return vectors @ rotation(size)[: vectors.shape[1]]


def _bits(signs: np.ndarray) -> np.ndarray:
    return np.packbits(signs, axis=-1, bitorder="little").view(np.uint64)


@dataclass
class Block:
    """Integer vectors with their codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray  # by code, vector and word
    alignments: np.ndarray  # by code and vector
    missed: np.ndarray  # length of what all codes miss
    lengths: np.ndarray
    distinct: bool  # no id repeats

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
        left = _rotated(vectors.astype(float))
        lengths, side = np.linalg.norm(left, axis=1), np.sqrt(left.shape[1])
        codes, alignments = [], []
        for _ in range(CODES):
            signs = left > 0
            alignments.append(np.abs(left).sum(axis=1) / side)
            left = left - np.where(signs, 1, -1) * (alignments[-1] / side)[:, None]
            codes.append(_bits(signs))
        return cls(ids, labels, vectors, np.array(codes), np.array(alignments), np.linalg.norm(left, axis=1), lengths, len(np.unique(ids)) == len(ids))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and vector, an interval that holds their inner product: its middle and half its width."""
        turned = _rotated(anchors.astype(float))
        side = np.sqrt(turned.shape[1])
        low = turned.min(axis=1)
        step = (turned.max(axis=1) - low) / (2**ANCHOR_BITS - 1) + 1e-300
        levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
        rounded = low[:, None] + step[:, None] * levels
        planes = [_bits(levels >> k & 1 == 1) for k in range(ANCHOR_BITS)]
        middle = np.zeros((len(anchors), len(self.ids)))
        for code, alignment in zip(self.codes, self.alignments):
            common = np.zeros(middle.shape, np.int32)
            for k, plane in enumerate(planes):
                for word in range(plane.shape[1]):
                    common += np.bitwise_count(plane[:, word, None] & code[:, word]).astype(np.int32) << k
            positive = low[:, None] * np.bitwise_count(code).sum(axis=1) + step[:, None] * common
            middle += (2 * positive - rounded.sum(axis=1)[:, None]) * (alignment / side)
        off = np.linalg.norm(turned - rounded, axis=1)[:, None] * (self.lengths + self.missed)
        width = off + np.linalg.norm(turned, axis=1)[:, None] * self.missed
        return middle, width + 1e-9 * np.linalg.norm(turned, axis=1)[:, None] * self.lengths + 1e-6

    def best(self, vector: np.ndarray, middle: np.ndarray, width: np.ndarray, allowed: np.ndarray, k: int,
             least: float = -np.inf, most: float = np.inf) -> list[tuple[int, int]]:
        """The k highest scores between two bounds among allowed vectors, as (score, id); ties by smaller id."""
        allowed = allowed & (middle + width >= least) & (middle - width <= most)
        sure = (middle - width)[allowed & (middle - width >= least) & (middle + width <= most)]
        if self.distinct and len(sure) > k:
            allowed &= middle + width >= np.partition(sure, -k)[-k]
        at = np.flatnonzero(allowed)
        scores = self.vectors[at] @ vector
        inside = (scores >= least) & (scores <= most)
        return sorted(set(zip(scores[inside].tolist(), self.ids[at[inside]].tolist())), key=lambda x: (-x[0], x[1]))[:k]


def _packed(rows: DataFrame, columns: list[str], size: int) -> DataFrame:
    """Rows in blocks of ``size`` at most: one row a block, with an array of each column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                arrays = [pa.concat_arrays([part[c]]) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), x) for x in arrays], columns)

    kinds = dict(rows.dtypes)
    return rows.select(columns).mapInArrow(run, ", ".join(f"{c} array<{kinds[c]}>" for c in columns))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Equally long rows from lists of integers; shorter ones end in zeros."""
    out, lengths = np.zeros((len(vectors), size), np.int64), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _met(vectors: DataFrame, anchors: DataFrame, size: int, search, schema: str) -> DataFrame:
    """The rows of ``search(block, anchors)`` for each block of vectors and each block of anchors."""
    lanes = max(1, vectors.count())
    lane = F.pmod(F.xxhash64(F.col("vec_id")), F.lit(lanes)).cast("int")
    copies = anchors.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part = lambda c: batch[c].slice(i, 1).flatten()
                block = Block.of(part("vec_id").to_numpy(), part("label").to_numpy(), _matrix(part("vector"), size))
                yield from search(block, part)

    # The copies outgrow what the planner expects of them, so they are never broadcast.
    return vectors.withColumn("lane", lane).join(copies.hint("merge"), "lane").drop("lane").mapInArrow(run, schema)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of vectors (vec_id, label, embedding) for those that are anchors.

    Components count as floor(scale * x). An anchor's ``positives`` are the vectors of its label with the highest scores; for each
    of them this returns the ``negatives`` best vectors of other labels that score no more, and ``least_percent`` of it at least:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor")))
    blocks = stored(_packed(rows, ["vec_id", "label", "vector"], VECTORS), "vectors")
    anchors = stored(rows.where("is_anchor").withColumn("anchor", F.xxhash64("vec_id", "label", "vector")).dropDuplicates(["anchor"])
                     .select("anchor", F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector")), "anchors")
    size = max(1, blocks.agg(F.max(F.array_max(F.transform("vector", lambda v: F.size(v))))).first()[0] or 1)

    def find_positives(block: Block, part) -> Iterator[pa.RecordBatch]:
        keys, ids, labels, own = part("anchor"), part("anchor_id").to_numpy(), part("anchor_label").to_numpy(), _matrix(part("anchor_vector"), size)
        middle, width = block.intervals(own)
        found = [(i, *x) for i in range(len(own)) for x in block.best(
            own[i], middle[i], width[i], (block.labels == labels[i]) & (block.ids != ids[i]), positives)]
        of, scores, partners = (pa.array(x, pa.int64()) for x in (zip(*found) if found else [()] * 3))
        yield pa.RecordBatch.from_arrays([keys.take(of), partners, scores], ["anchor", "positive_id", "positive_score"])

    columns = ["anchor", "anchor_id", "anchor_label", "anchor_vector"]
    closest = _met(blocks, _packed(anchors, columns, ANCHORS), size, find_positives, "anchor long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    chosen = stored(closest.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= positives).dropDuplicates(["anchor", "place"]), "positives")

    def find_negatives(block: Block, part) -> Iterator[pa.RecordBatch]:
        keys, ids, labels, own = part("anchor"), part("anchor_id").to_numpy(), part("anchor_label").to_numpy(), _matrix(part("anchor_vector"), size)
        middle, width = block.intervals(own)
        found = [(i, place, score, *x) for i, scores in enumerate(part("scores").to_pylist()) for place, score in enumerate(scores, 1) for x in block.best(
            own[i], middle[i], width[i], (block.labels != labels[i]) & (block.ids != ids[i]), negatives, -(-least_percent * score // 100), score)]
        of, place, _, scores, partners = (pa.array(x, pa.int64()) for x in (zip(*found) if found else [()] * 5))
        yield pa.RecordBatch.from_arrays([keys.take(of), place, partners, scores], ["anchor", "place", "negative_id", "negative_score"])

    ranked = F.sort_array(F.collect_list(F.struct("place", "positive_score")))  # a few for each anchor
    scores = chosen.groupBy("anchor").agg(F.transform(ranked, lambda x: x["positive_score"]).alias("scores"))
    near = _met(blocks, _packed(anchors.join(scores, "anchor"), [*columns, "scores"], ANCHORS), size, find_negatives,
                "anchor long, place long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    best = near.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= negatives).dropDuplicates(["anchor", "place", "rank"])
    return (best.join(chosen, ["anchor", "place"]).join(anchors.select("anchor", "anchor_id"), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
