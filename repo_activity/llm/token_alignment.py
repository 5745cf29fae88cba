"""Aligns the tokens of two tokenizers over the same texts, and counts which tokens end together.

Both tokenizers cut the same bytes, so their tokens line up wherever two of them end at the same
byte. Most stretches go one to one. The alignment follows them at the current shift between the two
arrays of ends and probes ever longer stretches at once. Where the arrays part, it steps through the
few tokens up to the next common end, which gives the new shift. Ends are held as differences, the
tokens' lengths: from a common end on, equal lengths mean equal ends.

Two tokens that end together are linked. How often each pair of ids is linked in the whole corpus
tells which ids stand for each other, such as for starting one model's embeddings from another's.
A block of texts looks up each of its pairs once, however many texts have it.

Defined cases: a null or empty text has no tokens, like one that the second tokenizer doesn't spell
back (one with U+2581, which it reads as a space). Rows are kept as they are, repeated or null
``doc_id`` included.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_activity.llm.rows import stored
from repo_activity.llm.token_files import ByteTokenizer
from repo_activity.llm.words import steps

#: The first stretch that is probed at a shift.
PROBE = 4
#: Text bytes in a block, and parts of texts that a worker remembers the tokens of; both bound its memory.
BLOCK_BYTES, REMEMBERED = 1 << 20, 250_000
BLOCK = ("block string, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>>, "
         "a array<int>, b array<int>, n array<long>, links binary")


def common_ends(a: bytes, b: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Aligns two runs of tokens that spell the same bytes, given the tokens' lengths, each a byte of its own and never 0:
    the places in a and in b of the tokens that end together."""
    size, i, j = len(a), 0, 0
    a, b = a + b"\0", b + b"\xff\0"  # these differ from each other and from all lengths
    starts, stops, shifts = [0], [], []
    while True:
        step = PROBE
        while a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > PROBE:
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        while a[i] == b[j]:
            i, j = i + 1, j + 1
        stops.append(i)
        shifts.append(j - i)
        if i == size:
            break
        ahead = a[i] - b[j]
        while ahead:
            if ahead < 0:
                i += 1
                ahead += a[i]
            else:
                j += 1
                ahead -= b[j]
        starts.append(i)
        i, j = i + 1, j + 1
    counts = np.array(stops) - starts
    at = np.arange(counts.sum()) + np.repeat(np.array(starts) - np.cumsum(counts) + counts, counts)
    return at, at + np.repeat(shifts, counts)


class TokenPair:
    """Two tokenizers: a byte-level one of the tokenizers library and a sentencepiece model that keeps texts as they are."""

    def __init__(self, byte_model: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.bytes = ByteTokenizer(byte_model)
        self.bytes.library.encode_special_tokens = True  # their strings are plain text
        self.bytes.special = []
        self.bytes.words.limit = REMEMBERED
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        # A byte-level token has a character for each byte.
        tokens = {i: len(t) for t, i in json.loads(byte_model)["model"]["vocab"].items()}
        self.a_lengths = np.array([tokens.get(i, 1) for i in range(max(tokens) + 1)])
        spelled = [1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).replace("▁", " ").encode()) for i in range(len(self.pieces))]
        self.b_lengths = np.array(spelled)
        if max(self.a_lengths.max(), self.b_lengths.max()) > 254:
            raise ValueError("a token is longer than 254 bytes")
        # The ids as text, by what follows: a token of the same group, or what ends the first or second part of a group.
        digits = [str(i) for i in range(max(len(self.a_lengths), len(self.b_lengths)))]
        self.written = [d + mark for d in digits for mark in ",|;"]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text, a space in front of it; none where the two don't spell the same bytes."""
        a = [np.frombuffer(x, "<u4") for x in self.bytes.encode_texts([f" {t}" if t else "" for t in texts])]
        b = [np.array(x, "<u4") for x in self.pieces.encode([t or "" for t in texts], num_threads=1)]
        # The pieces spell a text back but for U+2581, which comes back two bytes shorter.
        same = [self.a_lengths[x].sum() == self.b_lengths[y].sum() for x, y in zip(a, b)]
        none = np.zeros(0, "<u4")
        return [x if s else none for x, s in zip(a, same)], [x if s else none for x, s in zip(b, same)]

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Aligns whole texts: by text n_a, n_b, n_groups and groups (a1,a2|b1;a3|b2,b3, as bytes); a and b, the ids of all links in order."""
        own_a, own_b = self.encode(texts)
        n_a, n_b = np.array([len(x) for x in own_a]), np.array([len(x) for x in own_b])
        a, b = np.concatenate(own_a), np.concatenate(own_b)
        # All texts go through one alignment; each ends at a common end.
        at, to = common_ends(self.a_lengths[a].astype(np.uint8).tobytes(), self.b_lengths[b].astype(np.uint8).tobytes())
        a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
        n_groups = np.diff(np.r_[0, np.searchsorted(at, a_stops)])
        # Written out, a group is its tokens of a, then those of b.
        a_group, b_group = (np.repeat(np.arange(len(at)), np.diff(np.r_[-1, ends])) for ends in (at, to))
        text = np.zeros(len(a) + len(b), np.int64)
        mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark[0][at], mark[1][to] = 1, 2
        text[np.arange(len(a)) + np.r_[-1, to][a_group] + 1] = 3 * a.astype(np.int64) + mark[0]
        text[np.arange(len(b)) + at[b_group] + 1] = 3 * b.astype(np.int64) + mark[1]
        stops = a_stops + b_stops
        parts = list(map(self.written.__getitem__, text.tolist()))
        groups = ["".join(parts[i:j])[:-1].encode() for i, j in zip(np.r_[0, stops].tolist(), stops.tolist())]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": groups, "a": a[at], "b": b[to]}


_PAIRS: dict[str, TokenPair] = {}


def _token_pair(byte_model: str, piece_model: bytes) -> TokenPair:
    """This worker's pair, made once."""
    key = hashlib.sha256(byte_model.encode() + piece_model).hexdigest()
    if key not in _PAIRS:
        _PAIRS[key] = TokenPair(byte_model, piece_model)
    return _PAIRS[key]


def align_blocks(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """Aligned documents in blocks of BLOCK_BYTES of text, or one long text.

    Columns: block; docs, their measures; a, b and n, the block's pairs of ids and how often each is linked; links, the place of
    each link's pair, in order. Links are compressed, as they outweigh all else.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(byte_model, piece_model)
        for batch in steps(batches, most=BLOCK_BYTES):
            found = pair.align(batch["text"].to_pylist())
            coded = pa.array(found["a"].astype(np.int64) << 32 | found["b"]).dictionary_encode()
            links, keys = coded.indices.to_numpy(), coded.dictionary.to_numpy()
            sha = [hashlib.sha256(g).hexdigest() if g else "" for g in found["groups"]]
            measures = pa.StructArray.from_arrays(
                [batch["doc_id"], *(pa.array(found[k], pa.int64()) for k in ("n_a", "n_b", "n_groups")), pa.array(sha)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), one(measures), one(pa.array(keys >> 32, pa.int32())), one(pa.array(keys & 0xFFFFFFFF, pa.int32())),
                 one(pa.array(np.bincount(links, minlength=len(keys)), pa.int64())), pa.array([pa.compress(links.astype(np.int32), "zstd", asbytes=True)])],
                ["block", "docs", "a", "b", "n", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK)


def count_links(blocks: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all blocks: a, b, count, and best (no other a is linked with b more often)."""
    pairs = blocks.select(F.inline(F.arrays_zip("a", "b", "n"))).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_documents(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """Each document's alignment: doc_id, n_a and n_b (tokens), n_groups (stretches between common ends), n_links, n_best (links whose
    pair is the best of its b), count_sum (the pairs' counts, over all links) and groups_sha256."""
    blocks = stored(align_blocks(docs, byte_model, piece_model), "aligned")
    counts = stored(count_links(blocks), "links")
    asked = blocks.select(F.col("block").alias("asker"), F.posexplode(F.arrays_zip("a", "b")).alias("place", "pair")).select("asker", "place", "pair.*")
    known = asked.join(counts, ["a", "b"]).select("asker", "place", "count", "best")

    def measure(block: pa.Table, pairs: pa.Table) -> pa.Table:
        measures = pa.Table.from_struct_array(block["docs"].combine_chunks().flatten())
        size = 4 * int(measures["n_groups"].to_numpy().sum())
        links = np.frombuffer(pa.decompress(block["links"][0].as_buffer(), size, "zstd"), np.int32)
        value = np.zeros((2, len(pairs)), np.int64)
        value[:, pairs["place"].to_numpy()] = pairs["best"].to_numpy(), pairs["count"].to_numpy()
        stops = np.cumsum(measures["n_groups"].to_numpy())
        sums = np.c_[[0, 0], np.cumsum(value[:, links], axis=1)]
        n_best, count_sum = np.diff(sums[:, np.r_[0, stops]], axis=1)
        return pa.table({**{c: measures[c] for c in ("doc_id", "n_a", "n_b", "n_groups")}, "n_links": measures["n_groups"],
                         "n_best": n_best, "count_sum": count_sum, "groups_sha256": measures["groups_sha256"]})

    return (blocks.select("block", "docs", "links").groupBy("block").cogroup(known.groupBy("asker"))
            .applyInArrow(measure, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
