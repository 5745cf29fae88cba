"""Near-duplicate texts by an exact similarity join on their sets of word n-grams.

Two texts link when the Jaccard similarity of their sets reaches a threshold. Texts with equal sets
are one class, whatever their number, and only classes are joined. Two ways find a class's partners,
chosen by its size where their costs cross:

* A small set lists its subsets of the sizes that a partner must share. An equal subset is a link.
* A large set is cut into more segments, by hash range, than a partner can differ in elements, so
  partners agree on a whole segment. Each segment is looked up in inverted lists.

Long lists never become all their pairs. First every class is compared with the most central class
of its lists, which joins groups of near copies in one round. Then only classes in different
components meet, and a parity sketch (each bit holds whether an odd number of elements fall there,
so two sketches never differ in more bits than the sets do in elements) turns away almost all
pairs that don't link. What is left is compared in full. No link between different components is
lost.

Defined cases: a text with fewer words than an n-gram is one element, the whole sequence; a null
text or one without words has an empty set and links with nothing. Documents that share a doc_id
are nodes of their own. A document without doc_id can link others and gets their component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import ceil, comb, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.rows import keyed, stored
from repo_activity.llm.words import mix, ngrams, steps, word_hashes
from repo_activity.operators.graph import connected_components

#: Entries read from an inverted list for each key, against one for writing a key; sets the boundary
#: between small and large sets.
SCAN_COST = 8
SKETCH_WORDS = 8
#: A short sketch of a larger set is full and tells little; such a set has a wide one too.
LARGE_SET, WIDE_SKETCH_WORDS = 256, 64
#: Text bytes whose sets a worker makes at a time.
SET_BYTES = 1 << 20
#: Workers hold few bytes of rows at a time, and a step's shuffle files go once its rows are stored.
SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: The keys of all texts are many more rows than the texts, so their shuffle has so many times the usual partitions.
KEY_PARTITIONS = 4
#: The sizes of a band differ by this factor at most.
BAND = 1.5


def _first(band: int) -> int:
    """The smallest size in a band."""
    return ceil(BAND**band)


def text_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct n-grams."""
    words, offsets = word_hashes(texts)
    grams, ends = ngrams(words, offsets, n)
    for i in range(len(texts)):
        own = grams[ends[i] : ends[i + 1]]
        if not len(own) and offsets[i + 1] > offsets[i]:
            count = int(offsets[i + 1] - offsets[i])
            own = ngrams(words[offsets[i] : offsets[i + 1]], np.array([0, count]), count)[0]
        yield np.unique(own)


def class_of(own: np.ndarray) -> int:
    """A number for a set; equal sets have equal numbers."""
    parts = np.array([np.add.reduce(mix(own)), np.add.reduce(own), len(own)], np.uint64)
    return int(mix(np.add.reduce(mix(parts + np.arange(3, dtype=np.uint64)), keepdims=True)).view(np.int64)[0])


class Keys:
    """The keys under which a set meets its partners, for a threshold in percent."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.overlaps, self.segments = cache(self._overlaps), cache(self._segments)
        self.boundary = 0
        while self.boundary < 1000:
            n = self.boundary + 1
            subsets = sum(comb(n, o) for o in self.overlaps(n))
            if subsets > SCAN_COST * sum(self.segments(b)[0] for b in self.bands(n)):
                break
            self.boundary = n

    def needed(self, n: int, m: int) -> int:
        """Elements that sets of n and m must share: percent of the union at least."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def _overlaps(self, n: int) -> list[int]:
        """The numbers of shared elements that partners of a set of n need."""
        sizes = range(-(-self.percent * n // 100), 100 * n // self.percent + 1)
        return sorted({o for m in sizes if (o := self.needed(n, m)) <= min(n, m)})

    def bands(self, n: int) -> list[int]:
        """The bands of sizes in which a set of n meets its partners: the smaller set's own one."""
        own = int(log(n) / log(BAND) + 1e-9)
        own += (n >= _first(own + 1)) - (n < _first(own))
        return [own - 1, own] if 100 * (_first(own) - 1) >= self.percent * n else [own]

    def _segments(self, band: int) -> tuple[int, int]:
        """Segments for the pairs of a band, and how many of them may be left out when empty."""
        smallest, largest = _first(band), 100 * (_first(band + 1) - 1) // self.percent
        differ = 2 * largest * (100 - self.percent) // (100 + self.percent) + 1
        mean = differ * exp(-smallest / differ)
        spare = ceil(mean + 5 * sqrt(mean)) + 1
        return differ + spare, spare

    def of(self, own: np.ndarray) -> np.ndarray:
        """All keys of a set."""
        n, out = len(own), []
        if n <= self.boundary:
            mixed = mix(own)
            total = np.add.reduce(mixed)
            for overlap in self.overlaps(n):
                left_out = [np.add.reduce(mixed[list(c)]) if c else np.uint64(0) for c in combinations(range(n), n - overlap)]
                out.append(mix((total - np.array(left_out, np.uint64)) ^ np.uint64(overlap)))
        if 100 * n >= self.percent * (self.boundary + 1):
            for band in self.bands(n):
                segments, spare = self.segments(band)
                place = (own >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
                starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
                label = place[starts] + np.uint64(band << 40)
                out.append(mix(np.add.reduceat(mix(own), starts) ^ mix(label)))
                if segments - len(starts) > spare:
                    empty = np.setdiff1d(np.arange(segments), place[starts].astype(np.int64)).astype(np.uint64)
                    out.append(mix(mix(empty + np.uint64(band << 40))))
        return np.unique(np.concatenate(out)).view(np.int64)


def sketch(own: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    bits = np.bincount((own & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs of classes (a, b) whose sets link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in steps([whole], most=SET_BYTES):
                keep = []
                for x, y in zip(text_sets(batch["text"], n), text_sets(batch["other"], n)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.select(F.col("class").alias("a"), "text"), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("other")), "b"))
    return both.select("a", "b", "text", "other").mapInArrow(run, "a long, b long")


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Each document's near-duplicate component: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach, its own included), class (equal for equal sets, null for an empty set), row (``rows.row_key``) and stands (for
    one row of each component, the first by doc_id and row, and for each row with an empty set)."""
    rows = keyed(docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, most=SET_BYTES):
            sets = list(text_sets(batch["text"], n))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["row"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([class_of(s) if len(s) else None for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                pa.array([sketch(s, WIDE_SKETCH_WORDS) if len(s) > LARGE_SET else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "row", "n", "class", "sketch", "wide"])

    def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = Keys(percent)
        for batch in steps(batches, most=SET_BYTES):
            own = {class_of(s): keys.of(s) for s in text_sets(batch["text"], n) if len(s)}
            if own:
                classes = np.repeat(np.fromiter(own, np.int64), [len(k) for k in own.values()])
                yield pa.RecordBatch.from_pydict({"class": classes, "key": np.concatenate(list(own.values()))})

    measured = stored(rows.mapInArrow(measure, "doc_id long, row long, n long, class long, sketch array<long>, wide array<long>"), "sets", SETTINGS)
    # The keys take more room than the texts, so they are made for the shuffle alone, which both uses of the
    # entries read. A key that one class alone has finds nothing.
    partitions = KEY_PARTITIONS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = rows.select("text").mapInArrow(find_keys, "class long, key long").repartition(partitions, "key")
    shared = (entries.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
              .where("low != high").select("key"))
    lists = stored(entries.join(shared, "key").distinct(), "lists", SETTINGS)

    degree = lists.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    central = lists.join(degree, "key").groupBy("class").agg(F.sum("n").alias("weight"))
    hubs = lists.join(central, "class").groupBy("key").agg(F.max(F.struct("weight", "class")).alias("hub"))
    stars = (lists.join(hubs, "key").where("class != hub.class").groupBy("class").agg(F.max("hub")["class"].alias("b"))
             .select(F.col("class").alias("a"), "b"))

    chosen = (measured.join(central, "class", "left_semi").groupBy("class").agg(F.min("row").alias("row")))
    texts = stored(rows.select("row", "text").join(chosen, "row").dropDuplicates(["row"]).select("class", "text"), "texts", SETTINGS)
    links = stored(_verified(stars, texts, n, percent), "links", SETTINGS)
    grouped = connected_components(links).withColumnsRenamed({"node": "class"})

    facts = measured.groupBy("class").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    open_keys = (lists.join(grouped, "class", "left").select("key", "class", F.coalesce("component", "class").alias("component")))
    mixed = open_keys.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("key")
    members = open_keys.join(mixed, "key").join(facts, "class").select("key", "class", "component", "n", *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)))
    a, b = members.alias("a"), members.alias("b")
    differing = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.col("a.n") + F.col("b.n")
    near = ((F.col("a.key") == F.col("b.key")) & (F.col("a.class") < F.col("b.class")) & (F.col("a.component") != F.col("b.component"))
            & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & ((100 + percent) * differing <= (100 - percent) * sizes))
    pairs = a.join(b, near).select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()
    # Texts are long, so pairs of large sets pass their wide sketches before they get them.
    wide = measured.where("wide is not null").select("class", "n", "wide").dropDuplicates(["class"])
    for side in "a", "b":
        pairs = pairs.join(wide.toDF(side, f"n_{side}", f"wide_{side}"), side, "left")
    differing = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    apart = (100 + percent) * differing > (100 - percent) * (F.col("n_a") + F.col("n_b"))
    pairs = pairs.where(~F.coalesce(apart, F.lit(False))).select("a", "b")
    more = stored(_verified(stored(pairs, "pairs", SETTINGS), texts, n, percent), "links", SETTINGS)

    whole = connected_components(links.union(more)).withColumnsRenamed({"node": "class"})
    joined = (measured.select("class", "doc_id", "row", "n").join(whole, "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    smallest = joined.where("class is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(place).alias("first"))
    return joined.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "class", "row",
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("stands"))
