"""Benchmark items inside training texts, copied, edited or paraphrased.

Every run of SEED words of an item is a seed. Documents are read once; a bit table of fixed size
holds all seeds, so only places with a seed leave the scan, with as many words around them as the
longest item could cover. Spark joins these places to the items on all seeds, however often the
corpus has them: an edited copy may have no other seeds than those of a thousand more like it. Each
pair of place and item is aligned once, with the Smith-Waterman recurrence over words. The score is
the best local alignment over that of the whole item with itself.

Defined cases: null and empty texts and items match nothing, and neither do items shorter than a
seed: so few words stand in many clean texts. Documents without doc_id, and rows that repeat, are searched like others; each document and
item give one row at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.rows import keyed
from repo_activity.llm.words import NON_ALPHANUMERIC, ngrams, steps, word_hashes
from repo_activity.session import shared_dir

SEED = 4
#: Bits of the table of seeds; it has this size for any benchmark.
TABLE_BITS = 1 << 24
MISMATCH = GAP = 0.5


def align(item: np.ndarray, place: np.ndarray) -> tuple[float, int]:
    """The best local alignment of two runs of words: its score, and where it ends in ``place``.

    A match counts 1; a changed, missing or added word costs 0.5.
    """
    row, best, end = np.zeros(len(place) + 1), 0.0, 0
    ramp = GAP * np.arange(len(place) + 1)
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(place == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(new + ramp) - ramp  # words added in the place
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def _seeds(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and seeds of each text."""
    words, offsets = word_hashes(texts, NON_ALPHANUMERIC)
    seeds, ends = ngrams(words, offsets, SEED)
    for i in range(len(texts)):
        own = words[offsets[i] : offsets[i + 1]]
        yield own, seeds[ends[i] : ends[i + 1]]


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents that hold an item (item_id, text): doc_id, row, item_id, score, start_word, end_word."""
    shared_dir(docs.sparkSession)

    def read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = list(_seeds(batch["text"]))
            yield pa.RecordBatch.from_arrays([
                batch["item_id"], pa.array([w.tobytes() for w, _ in found], pa.binary()), pa.array([len(w) for w, _ in found], pa.int64()),
                pa.array([np.unique(s).view(np.int64) for _, s in found], pa.list_(pa.int64()))], ["item_id", "item", "n", "seeds"])

    known = (items.select(F.col("item_id").cast("long"), "text")
             .mapInArrow(read_items, "item_id long, item binary, n long, seeds array<long>").checkpoint())
    seeds = known.select("item_id", F.explode("seeds").alias("seed"))
    longest = known.agg(F.max("n")).first()[0] or 0
    bits = seeds.select(F.pmod("seed", F.lit(TABLE_BITS)).cast("int").alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE_BITS, bool)
        table[bits] = True
        for batch in steps(batches):
            out: dict[str, list] = {k: [] for k in ("doc_id", "row", "start", "words", "seeds")}
            for doc_id, row, (words, own) in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), _seeds(batch["text"])):
                hits = np.flatnonzero(table[own & np.uint64(TABLE_BITS - 1)])
                for run in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1) if len(hits) else ():
                    start = max(0, int(run[0]) - longest)
                    for k, v in zip(out, (doc_id, row, start, words[start : run[-1] + SEED + longest].tobytes(), np.unique(own[run]).view(np.int64))):
                        out[k].append(v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))], list(out))

    places = keyed(docs).mapInArrow(search, "doc_id long, row long, start long, words binary, seeds array<long>").checkpoint()
    hits = places.select("row", "start", F.explode("seeds").alias("seed"))
    pairs = hits.join(seeds, "seed").select("row", "start", "item_id").distinct()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, starts, ends = [], [], []
            for item, place, start in zip(batch["item"], batch["words"], batch["start"].to_pylist()):
                item, place = (np.frombuffer(x.as_buffer(), np.uint64) for x in (item, place))
                best, end = align(item, place)
                scores.append(best / len(item))
                ends.append(start + end)
                # The same alignment read backwards ends where it starts.
                starts.append(start + end - align(item[::-1], place[:end][::-1])[1] if scores[-1] >= least_score else start)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], batch["item_id"], pa.array(scores, pa.float64()),
                                              pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                             ["doc_id", "row", "item_id", "score", "start_word", "end_word"])

    aligned = (pairs.join(places.drop("seeds"), ["row", "start"]).join(known.select("item_id", "item"), "item_id")
               .select("doc_id", "row", "item_id", "item", "words", "start")
               .mapInArrow(score, "doc_id long, row long, item_id long, score double, start_word long, end_word long"))
    best = F.max(F.struct("score", "start_word", "end_word")).alias("best")
    return aligned.where(F.col("score") >= least_score).groupBy("doc_id", "row", "item_id").agg(best).select("doc_id", "row", "item_id", "best.*")
