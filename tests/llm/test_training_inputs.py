"""Packing, token alignment and hard negatives against the tokenizer libraries and brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from repo_activity.llm import hard_negatives, packing, token_alignment

MODELS = Path(os.environ["TOKENIZER_DIR"])
PIECES = (MODELS / "piece_bpe_32k.model").read_bytes()
BYTES = (MODELS / "byte_bpe_50k.json").read_text()
SCHEMA = "doc_id long, text string, length int, item string, block long, sequence_id string"
WORDS = "The café's 12 tokens, naïvely   cut <|endoftext|> <s> 日本語 \n\n unbelievable 𝔘 don't\t".split(" ")


def text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


TEXTS = [(1, text(1, 40)), (2, text(2, 900)), (2, text(3, 90)), (None, text(4, 30)), (3, None), (4, ""), (5, " "), (6, "a ▁ b"), (7, "x" * 30_000),
         (8, text(1, 40)), (8, text(1, 40)), *((100 + i, text(i, i % 60)) for i in range(300))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "a", 2, "b") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_packed_sequences_hold_every_token_once(docs, none, capacity):
    library = Tokenizer.from_str(BYTES)
    packed = packing.pack_documents(docs, BYTES, capacity, end_id=9).persist()
    got = packed.collect()
    pieces = Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in got)
    want = Counter()
    for i, t in TEXTS:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 9]
        first = (len(ids) - 1) % capacity + 1
        for k, start in enumerate([0, *range(first, len(ids), capacity)]):
            want[(i, k, start, tuple(ids[start : start + (capacity if k else first)]))] += 1
    assert pieces == want
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    places = {(r.sequence_id, r.offset): r.ids for r in got}
    assert len(places) == len(got)
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(sequences[s][at : at + len(ids)] == ids for (s, at), ids in places.items())
    total = sum(map(len, sequences.values()))
    assert total == sum(r.length for r in got) and max(map(len, sequences.values())) <= capacity
    assert len(sequences) <= 1.03 * total / capacity + 1
    assert packing.pack_documents(none, BYTES, capacity).count() == 0


def test_packing_wastes_little():
    draw = np.random.default_rng(3)
    for lengths in (draw.integers(1, 1025, 4000), draw.integers(200, 600, 4000), np.full(50, 700), np.array([1024, 1, 1023])):
        sequence, offset = packing.pack(lengths, 1024)
        order = np.lexsort((offset, sequence))
        ends = (offset + lengths)[order]
        new = np.r_[True, np.diff(sequence[order]) > 0]
        assert ((offset[order] == np.r_[0, ends[:-1]]) | new).all() and (offset[order][new] == 0).all() and ends.max() <= 1024
        gaps = []  # best fit, longest first
        for size in sorted(lengths.tolist(), reverse=True):
            fits = [g for g in gaps if g >= size]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else 1024) - size)
        assert len(set(sequence.tolist())) <= 1.01 * len(gaps) + 1


def groups(t: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Both tokenizers' ids between common ends, one byte at a time."""
    if not t or "▁" in t:
        return []
    coded, ids = a.encode(" " + t, add_special_tokens=False), b.encode(t)
    # Offsets of a byte-level token count characters, so its bytes are counted from its text.
    ends_a = np.cumsum([len(x) for x in coded.tokens]).tolist()
    ends_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids]).tolist()
    out, own = [], ([], [])
    for byte in range(1, len((" " + t).encode()) + 1):
        for k, (ends, values) in enumerate(((ends_a, coded.ids), (ends_b, ids))):
            if byte in ends[len(sum((g[k] for g in out), [])) + len(own[k]) :][:1]:
                own[k].append(values[ends.index(byte)])
        if byte in ends_a and byte in ends_b:
            out.append(own)
            own = ([], [])
    return out


def test_tokens_align_like_a_walk_over_all_bytes(spark, none):
    a, b = Tokenizer.from_str(BYTES), sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    a.encode_special_tokens = True
    rows = [(i, t if t is None else t[:300]) for i, t in TEXTS[:60]]
    found = [groups(t, a, b) for _, t in rows]
    count = Counter((x[-1], y[-1]) for g in found for x, y in g)
    best = {y: max(n for (_, z), n in count.items() if z == y) for _, y in count}
    want = Counter()
    for (i, _), g in zip(rows, found):
        links = [(x[-1], y[-1]) for x, y in g]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        want[(i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(g), sum(count[p] == best[p[1]] for p in links),
              sum(count[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if g else "")] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert Counter(map(tuple, token_alignment.align_documents(docs, BYTES, PIECES).collect())) == want
    assert token_alignment.align_documents(none, BYTES, PIECES).count() == 0


def test_ends_align_at_every_shift():
    draw = random.Random(4)
    for _ in range(300):
        ends = [sorted({*draw.sample(range(1, 400), draw.randint(1, 150)), 200, 400}) for _ in range(2)]
        at, to = token_alignment.common_ends(*(bytes(np.diff([0, *e]).tolist()) for e in ends))
        assert [ends[0][i] for i in at] == [ends[1][j] for j in to] == sorted({*ends[0]} & {*ends[1]})


def test_hard_negatives_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(5)
    rows = [(int(i), int(draw.integers(3)), (draw.standard_normal(70) + (i % 5 == 0)).tolist()) for i in range(700)]
    rows[40:44] = [(i, 1, rows[40][2]) for i in range(40, 44)]  # ties
    whole = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows]
    want = set()
    for i, label, v in whole[::10]:
        scored = sorted((-int(v @ w), j, other) for j, other, w in whole if j != i)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and -80 * p <= -100 * x[0] <= -100 * p][:5]
            want |= {(i, positive, k, j, -p, -s) for k, (s, j, _) in enumerate(near, 1)}
    odd = [(None, 1, [1.0]), (9000, None, [1.0]), (9010, 1, None), (9020, 1, [1.0, None]), (9030, 1, [float("nan")]), (9040, 1, [float("inf")]), rows[10], rows[11]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("anchor", F.lit("x")).repartition(3)
    got = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 500
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_the_scores():
    draw = np.random.default_rng(6)
    vectors = np.vstack([draw.integers(-300, 300, (200, 64)), np.zeros((1, 64), int), np.full((1, 64), 255)])
    block = hard_negatives.Block.of(np.arange(202), np.zeros(202, int), vectors)
    middle, width = block.intervals(vectors[150:])
    assert (np.abs(middle - vectors[150:] @ vectors.T) <= width).all()
    assert width.mean() < 0.2 * np.linalg.norm(vectors[150]) ** 2


def test_near_duplicates_that_share_a_number_are_told_apart(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(1, first), (5, first), (5, second), (5, second), (6, second + " c"), (None, first), (7, None), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, first), (5, second), (7, None), (8, None)])
