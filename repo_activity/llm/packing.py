"""Packs tokenised documents into sequences of a fixed length, for training without padding.

Documents longer than a sequence are cut into whole sequences; the first piece takes what is left
over. Pieces are then placed by the sum-of-squares rule: of all sequences with room, and a new one,
a piece goes where the squared numbers of open sequences per gap add up to the least. That keeps
gaps of many sizes in stock, so that later pieces find one that fits. Longer pieces are placed
first. New sequences count as an option until there are as many as the tokens need at least; after
that one is opened only for a piece that fits nowhere.

The pieces are dealt at random to groups of a bounded size, and each group is packed on its own.
Large groups waste little: with 16,000 pieces, a few sequences in a thousand more than the tokens need.

Defined cases: a null or empty text is the end id alone. All rows are packed, those that repeat or
have no doc_id too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.rows import stored
from repo_activity.llm.token_files import ByteTokenizer, _tokenizer
from repo_activity.llm.words import steps

#: Pieces that one task packs at a time, about.
GROUP = 1 << 14
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places pieces, each shorter than ``capacity`` or equal: their sequences, numbered from 0, and their offsets there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences by the room they have
    held: list[list[int]] = [[] for _ in gaps]
    opened, least, never = 0, -(-int(lengths.sum()) // capacity), 1 << 60
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # By how much the sum of squares grows when a gap shrinks, when one closes, and for a new sequence.
        shrink = np.where(gaps[size + 1 : capacity], 2 * (gaps[1 : capacity - size] - gaps[size + 1 : capacity] + 1), never)
        at = int(shrink.argmin()) if len(shrink) else 0
        growth, gap = (int(shrink[at]), size + 1 + at) if len(shrink) else (never, capacity)
        if gaps[size] and 1 - 2 * gaps[size] <= growth:
            growth, gap = 1 - 2 * int(gaps[size]), size
        new = 2 * int(gaps[capacity - size]) + 1 if size < capacity else 0
        if growth == never or opened < least and new < growth:
            gap, own, opened = capacity, opened, opened + 1
        else:
            gaps[gap] -= 1
            own = held[gap].pop()
        sequence[i], offset[i] = own, capacity - gap
        if gap > size:
            gaps[gap - size] += 1
            held[gap - size].append(own)
    return sequence, offset


def cut_documents(docs: DataFrame, model: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of all documents: doc_id, piece, start (ids of the document before it), length, ids_crc32, and ids if kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer: ByteTokenizer = _tokenizer(model)
        end = np.array([end_id], "<u4").tobytes()
        for batch in steps(batches):
            coded = [ids + end for ids in tokenizer.encode_texts([t or "" for t in batch["text"].to_pylist()])]
            sizes = np.array([len(ids) // 4 for ids in coded])
            counts = -(-sizes // capacity)
            of = np.repeat(np.arange(len(coded)), counts)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            stop = sizes[of] - (counts[of] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            parts = [memoryview(coded[i])[4 * a : 4 * b] for i, a, b in zip(of.tolist(), start.tolist(), stop.tolist())]
            columns = [batch["doc_id"].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start),
                       pa.array([zlib.crc32(x) for x in parts], pa.int64())]
            if keep_ids:
                ids = np.frombuffer(b"".join(parts), "<u4").astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(stop - start)], pa.int32()), pa.array(ids)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, model: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place: the columns of ``cut_documents``, ``sequence_id`` and ``offset``."""
    pieces = stored(cut_documents(docs, model, capacity, end_id, keep_ids).withColumn("item", F.monotonically_increasing_id()), "pieces")
    whole = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < capacity)
    groups = -(-rest.count() // GROUP) or 1

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), capacity)
        # A sequence is named for its first piece, whose number no other piece has.
        first = np.zeros(len(table), np.int64)
        first[sequence[offset == 0]] = table["item"].to_numpy()[offset == 0]
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(first[sequence])).append_column("offset", pa.array(offset))

    grouped = rest.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups))).groupBy("group")
    return whole.unionByName(grouped.applyInArrow(place, whole.schema)).drop("item")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces that kept their ids: sequence_id and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
