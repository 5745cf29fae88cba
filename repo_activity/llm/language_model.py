"""Scores of texts under a word-pair language model with deleted interpolation.

The chance of a word mixes three estimates: how often it followed the word before it, how often it
occurs at all, and an equal share for every known word and one unknown. The weights depend on how
often the word before it occurs, in buckets of doubling frequency, and are learned by expectation
maximisation on held-out counts: each training token is judged by the counts of all the others.

Counting without moving every token: the corpus is packed into blocks of whole documents. A block
asks for the counts of its distinct words and pairs; the requests are dealt by hash range, so a
frequent word costs one entry a block and no task gets a hot key. The answers go back to the
blocks, which score their documents. Blocks and answers are checkpointed, so a lost executor costs
its own tasks only.

Defined cases: a null or empty text is its end token alone. Documents without doc_id are kept and
scored. With no training text the score is that of the equal share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.words import mix, steps, word_hashes
from repo_activity.session import shared_dir

#: Bytes of text in a block, besides a longer single text.
BLOCK_BYTES = 8 << 20
START, END = np.uint64(1), np.uint64(2)
WORDS, PAIRS = 1, 2
#: Estimates are put into this many bins for each halving when the weights are learned.
BINS = 2
#: Bins and buckets reach down to 2 ** -LOWEST.
LOWEST = 50


def _packed(values: np.ndarray) -> bytes:
    """Integers, compressed with their first bytes together, then their second bytes."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Packs doc_id, held_out and text of documents into blocks: block, docs (a compressed Arrow stream)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held, size, number = [], 0, TaskContext.get().partitionId() << 32

        def close() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.RecordBatch.from_pydict({"block": [number], "docs": [sink.getvalue().to_pybytes()]})

        for batch in steps(batches):
            held.append(batch)
            size += batch["text"].get_total_buffer_size() if len(batch) == 1 else batch.nbytes
            if size >= BLOCK_BYTES:
                yield close()
                held, size, number = [], 0, number + 1
        if held:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(run, "block long, docs binary")


class Block:
    """The tokens of a block: START, the words and END of each document, with distinct words and pairs."""

    def __init__(self, data: bytes) -> None:
        self.docs = pa.ipc.open_stream(data).read_all()
        found = [word_hashes(b["text"]) for b in steps(self.docs.to_batches())]
        words = np.concatenate([w for w, _ in found])
        counts = np.concatenate([np.diff(o) for _, o in found])
        ends = np.cumsum(counts + 2)
        self.tokens = np.zeros(int(ends[-1]), np.uint64)
        self.doc = np.repeat(np.arange(len(counts)), counts + 2)
        edge = np.zeros(len(self.tokens), bool)
        edge[ends - 1] = edge[ends - counts - 2] = True
        self.tokens[~edge] = words
        self.tokens[ends - counts - 2], self.tokens[ends - 1] = START, END
        self.second = np.ones(len(self.tokens), bool)
        self.second[ends - counts - 2] = False  # every token but START is predicted
        at = np.flatnonzero(self.second)
        self.held_out = self.docs["held_out"].to_numpy().astype(bool)[self.doc]
        self.words, self.word = np.unique(self.tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(self.tokens[at - 1] * np.uint64(0x9E3779B97F4A7C15) + self.tokens[at]), return_inverse=True)
        self.at = at

    def requests(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """kind, distinct hashes in order, and how often each occurs in the block's training texts."""
        yield WORDS, self.words, np.bincount(self.word[~self.held_out], minlength=len(self.words))
        yield PAIRS, self.pairs, np.bincount(self.pair[~self.held_out[self.at]], minlength=len(self.pairs))

    def counts(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each predicted token: how often its pair, the word before it and the token itself occur."""
        total = {kind: np.concatenate([_unpacked(a["totals"], a["n"], np.int64) for a in sorted(answers, key=lambda a: a["part"]) if a["kind"] == kind])
                 for kind in (WORDS, PAIRS)}
        words = total[WORDS][self.word]
        return total[PAIRS][self.pair], words[self.at - 1], words[self.at]


def count_ngrams(blocks: DataFrame, parts: int) -> DataFrame:
    """Answers each block's requests: block, kind, part, totals, and in ``distinct`` and ``tokens`` of one
    row per kind and part how many hashes and occurrences the training texts have there."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["block"].to_pylist(), batch["docs"]):
                for kind, keys, counts in Block(data.as_py()).requests():
                    edges = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
                    for part, (k, c) in enumerate(zip(np.split(keys, edges), np.split(counts, edges))):
                        if len(k):
                            yield pa.RecordBatch.from_pydict({
                                "kind": pa.array([kind], pa.int32()), "part": pa.array([part], pa.int32()), "block": [number],
                                "n": [len(k)],
                                "keys": [_packed(np.diff(k, prepend=np.uint64(0)))], "counts": [_packed(c.astype(np.uint32))]})

    def answer(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k.as_py(), n.as_py(), np.uint64), dtype=np.uint64) for k, n in zip(rows["keys"], rows["n"])]
        counts = np.concatenate([_unpacked(c.as_py(), n.as_py(), np.uint32) for c, n in zip(rows["counts"], rows["n"])])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts).astype(np.int64)
        totals = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
        first = [1] + [0] * (len(keys) - 1)
        return pa.table({"block": rows["block"], "kind": rows["kind"], "part": rows["part"], "n": rows["n"], "totals": [_packed(t) for t in totals],
                         "distinct": [f * int((total > 0).sum()) for f in first], "tokens": [f * int(total.sum()) for f in first]})

    asked = blocks.mapInArrow(ask, "kind int, part int, block long, n long, keys binary, counts binary")
    return asked.groupBy("kind", "part").applyInArrow(answer, "block long, kind int, part int, n long, totals binary, distinct long, tokens long")


def bucket(count: np.ndarray) -> np.ndarray:
    """0 for a word never seen before, else one more than the logarithm of its count."""
    return np.frexp(count.astype(float))[1]


def learn_weights(cells: np.ndarray, share: float, tolerance: float = 1e-5) -> np.ndarray:
    """The weights of pair, word and equal share for each bucket, by expectation maximisation.

    cells: rows of bucket, bin of the pair's estimate, bin of the word's estimate, tokens.
    """
    weights = np.tile([0.3, 0.6, 0.1], (LOWEST + 15, 1))
    weights[0] = 0, 0.9, 0.1
    for b in np.unique(cells[:, 0]):
        own = cells[cells[:, 0] == b]
        estimates = np.column_stack([np.where(own[:, k] < 0, 0, 2.0 ** (-own[:, k] / BINS)) for k in (1, 2)] + [np.full(len(own), share)])
        w, tokens = weights[b], own[:, 3] / own[:, 3].sum()
        while True:
            parts = w * estimates
            new = tokens @ (parts / parts.sum(axis=1, keepdims=True))
            done = np.abs(new - w).max() < tolerance
            w = new
            if done:
                break
        w = np.maximum(w, [0, 1e-6, 1e-6])  # a word not met in training must stay possible
        weights[b] = w / w.sum()
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores all documents with what those that are not ``held_out`` teach.

    docs: doc_id, text, held_out. Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    (words alone with add-one smoothing) and score, both decimal logarithms.
    """
    shared_dir(docs.sparkSession)
    blocks = pack_blocks(docs).checkpoint()
    parts = max(8, blocks.count())
    answers = count_ngrams(blocks, parts).checkpoint()
    known = answers.where(F.col("kind") == WORDS).agg(F.sum("distinct"), F.sum("tokens")).first()
    texts = docs.where(~F.col("held_out")).count()  # as many START tokens, which are never predicted
    types, tokens = (known[0] or 0) - (texts > 0), (known[1] or 0) - texts
    share = 1 / (types + 1)
    answered = blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct("kind", "part", "totals", "n")).alias("answers")), "block")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Training tokens by bucket and by the estimates that all other tokens give."""
        for batch in batches:
            for data, answer in zip(batch["docs"], batch["answers"]):
                block = Block(data.as_py())
                pair, before, word = (c[~block.held_out[block.at]] - 1 for c in block.counts(answer.as_py()))
                with np.errstate(divide="ignore", invalid="ignore"):
                    bins = [np.where(n > 0, np.minimum(np.round(-BINS * np.log2(n / of)), BINS * LOWEST), -1).astype(np.int64)
                            for n, of in ((pair, before), (word, max(tokens - 1, 1)))]
                width = BINS * LOWEST + 2
                cells, n = np.unique((bucket(before) * width + bins[0] + 1) * width + bins[1] + 1, return_counts=True)
                yield pa.RecordBatch.from_pydict({"bucket": cells // width**2, "pair": cells // width % width - 1, "word": cells % width - 1, "n": n})

    cells = answered.mapInArrow(measure, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n"))
    weights = learn_weights(np.array(cells.collect(), np.int64).reshape(-1, 4), share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, answer in zip(batch["docs"], batch["answers"]):
                block = Block(data.as_py())
                pair, before, word = block.counts(answer.as_py())
                w, doc, n = weights[bucket(before)], block.doc[block.at], len(block.docs)
                chance = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(tokens, 1) + w[:, 2] * share
                base = np.log10((word + 1) / (tokens + types + 1))
                total = lambda x: np.bincount(doc, x, n)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block.docs["doc_id"].combine_chunks(), "held_out": block.docs["held_out"].combine_chunks(),
                    "n_tokens": np.bincount(doc, minlength=n), "n_known": total(word > 0).astype(np.int64), "train_tokens": np.full(n, tokens, np.int64),
                    "base_score": total(base), "score": total(np.log10(chance))})

    return answered.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
