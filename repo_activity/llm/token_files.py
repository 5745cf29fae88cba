"""Token-id files with Elias-Fano coded document boundaries.

A tokenised corpus is one long array of ids, cut into files. Each file holds the ids of a run of
documents and two rising sequences, Elias-Fano coded: where each document ends, and the documents'
numbers. A value costs about two bits more than the logarithm of the mean gap, and a select
structure (the count of set bits before each block) finds any single boundary without a table of
64-bit offsets.

Layout, little-endian: MAGIC; six unsigned 64-bit integers: documents, documents without a number
(they come first), ids, bytes an id, first number, length of the boundaries in bytes; the
boundaries; the numbers; the ids.

Defined cases: a null or empty text is the end id alone. Documents are in rising order of doc_id,
null first; those with equal doc_id are all kept, in the order of a hash of their texts.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repo_activity.llm.word_cache import WordCache
from repo_activity.llm.words import steps
from repo_activity.session import new_work_dir

MAGIC = b"TOKENS01"
HEAD = 6
#: Bits for which one count of set bits is kept.
BLOCK = 512
#: A file is closed when it holds this many ids, so that one file fits a task with room to spare.
FILE_IDS = 4_000_000

_SPACE = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: Byte-level tokenizers never join across these parts: a word of letters before white space or a mark,
#: other runs without white space, each with the space before it, and white space.
_PART = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^{_SPACE}!-&(-/:-@\\[-`{{-~])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class EliasFano:
    """A rising sequence of integers from 0 on. High bits are a run-length bit vector, low bits are packed."""

    def __init__(self, n: int, low: int, highs: np.ndarray, lows: np.ndarray) -> None:
        self.n, self.low, self.highs, self.lows = n, low, highs, lows
        counts = np.bitwise_count(highs).astype(np.uint32)
        blocks = np.add.reduceat(counts, np.arange(0, len(counts), BLOCK // 8)) if len(counts) else counts
        self.before = np.r_[np.uint32(0), np.cumsum(blocks, dtype=np.uint32)]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low = max(0, (top // max(n, 1)).bit_length() - 1)
        at = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
        highs = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        highs[at] = 1
        lows = (values[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        return cls(n, low, np.packbits(highs, bitorder="little"), np.packbits(lows.ravel(), bitorder="little"))

    def select(self, i: int) -> int:
        """The value at i, from one block of high bits and its own low bits."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.highs[block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        high = block * BLOCK + int(np.flatnonzero(bits)[i - int(self.before[block])]) - i
        first = i * self.low
        bits = np.unpackbits(self.lows[first // 8 : (first + self.low + 7) // 8], bitorder="little")
        low = bits[first % 8 : first % 8 + self.low].astype(object) @ [1 << k for k in range(self.low)] if self.low else 0
        return high << self.low | int(low)

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self.highs, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.lows, bitorder="little")[: self.n * self.low].reshape(self.n, self.low)
        low = (bits.astype(np.uint64) << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return high.astype(np.uint64) << np.uint64(self.low) | low

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low, len(self.highs), len(self.lows)], "<u8")
        return head.tobytes() + self.highs.tobytes() + self.lows.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low, highs, lows = (int(x) for x in np.frombuffer(data, "<u8", 4))
        bits = np.frombuffer(data, np.uint8, highs + lows, 32)
        return cls(n, low, bits[:highs], bits[highs:])


def pack(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """A file of documents in order. ids: each document's, as unsigned 32-bit integers."""
    ends = np.cumsum([len(x) // 4 for x in ids])
    numbers = [x for x in doc_ids if x is not None]
    first = numbers[0] if numbers else 0
    ends_coded = EliasFano.of(ends).to_bytes()
    numbers_coded = EliasFano.of(np.array([x - first for x in numbers], np.uint64)).to_bytes()
    head = np.array([len(ids), len(ids) - len(numbers), ends[-1] if ids else 0, width, first, len(ends_coded)], "<i8")
    return b"".join([MAGIC, head.tobytes(), ends_coded, numbers_coded,
                     np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes()])


def unpack(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """doc_ids, where each document ends, and all ids of a file."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("no token file")
    docs, nulls, n, width, first, size = (int(x) for x in np.frombuffer(data, "<i8", HEAD, len(MAGIC)))
    at = len(MAGIC) + 8 * HEAD
    ends = EliasFano.from_bytes(data[at : at + size]).values().astype(np.int64)
    numbers = EliasFano.from_bytes(data[at + size :]).values() if docs > nulls else []
    doc_ids = [None] * nulls + [int(x) + first for x in numbers]
    return doc_ids, ends, np.frombuffer(data, f"<u{width}", n, len(data) - n * width)


def file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that holds a folder named as Spark names it, and the folder's path there."""
    from pyarrow import fs

    uri = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", uri))
    return fs.FileSystem.from_uri(uri)


class ByteTokenizer:
    """A byte-level tokenizer of the tokenizers library, with a memory of words."""

    def __init__(self, model: str) -> None:
        import json
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(model)
        spec = json.loads(model)
        split = spec.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        self.by_words = plain and not spec.get("normalizer")
        self.special = [x["content"] for x in spec.get("added_tokens", [])]
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.words = WordCache(self.encode)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts. Texts with a special token go to the library as they are."""
        whole = {i for i, t in enumerate(texts) if not self.by_words or any(s in t for s in self.special)}
        parts = [[] if i in whole else _PART.findall(t) for i, t in enumerate(texts)]
        self.words.learn(parts)
        return [self.encode([t])[0] if i in whole else self.words.ids(p) for i, (t, p) in enumerate(zip(texts, parts))]


_TOKENIZERS: dict[str, ByteTokenizer] = {}


def _tokenizer(model: str) -> ByteTokenizer:
    key = hashlib.sha256(model.encode()).hexdigest()
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = ByteTokenizer(model)
    return _TOKENIZERS[key]


def write_token_files(docs: DataFrame, model: str, folder: str, end_id: int = 0) -> DataFrame:
    """Tokenises documents and writes them to a new folder in rising order of doc_id.

    Returns the list of files: part, place (order within the part), file, n_docs, n_ids. A task that
    runs twice writes under other names, and only the files of the run that counted are listed, so
    read what the list names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, tokenizer, end = TaskContext.get().partitionId(), _tokenizer(model), np.array([end_id], "<u4").tobytes()
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = place = 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{place:06d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(pack(doc_ids, ids, tokenizer.width))
            return pa.RecordBatch.from_pydict(
                {"part": [part], "place": [place], "file": [name], "n_docs": [len(ids)], "n_ids": [held]})

        for batch in steps(batches):
            for doc_id, coded in zip(batch["doc_id"].to_pylist(), tokenizer.encode_texts([t or "" for t in batch["text"].to_pylist()])):
                doc_ids.append(doc_id)
                ids.append(coded + end)
                held += len(coded) // 4 + 1
                if held >= FILE_IDS:
                    yield close()
                    doc_ids, ids, held, place = [], [], 0, place + 1
        if ids:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    return ordered.mapInArrow(run, "part long, place long, file string, n_docs long, n_ids long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document of the listed files: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (the checksum of its ids as unsigned 32-bit integers)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.join(parts, "part").select(
        "file", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_stream(f"{path}/{name}") as source:
                    doc_ids, ends, ids = unpack(source.read())
                starts = np.r_[0, ends[:-1]]
                checks = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "start": starts + start,
                                                  "n_tokens": ends - starts, "ids_crc32": pa.array(checks, pa.int64())})

    spread = placed.repartition(F.col("file"))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenise(docs: DataFrame, model: str) -> DataFrame:
    """Writes the documents' token files under the shared folder and reads them back."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    files = write_token_files(docs, model, folder).checkpoint()
    return read_token_files(files, folder)
