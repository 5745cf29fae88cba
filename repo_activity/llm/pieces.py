"""SentencePiece encoding and decoding with a table of last tokens.

A merge-type SentencePiece model joins neighbouring pieces, best score first, until nothing joins.
For every prefix of a text, the last token of that prefix's encoding is unique. It is the one
vocabulary piece that ends there and is compatible with the last token of the prefix before it:
merging the two pieces' characters gives back these two pieces. One pass of an Aho-Corasick
automaton fills the table of last tokens, and reading it backwards gives the ids, in time linear
in the text, with no merge queue.

Defined cases: a null or empty text has only the begin and end ids and decodes to the empty text.
Characters outside the vocabulary become their UTF-8 bytes. Rows are kept as they are, repeated or
null ``doc_id`` included.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.word_cache import WordCache
from repo_activity.llm.words import steps

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

#: Parts of texts, and pairs of pieces, that a worker remembers. It keeps them between tasks, beside whatever runs next.
PARTS, PAIRS = 200_000, 400_000
#: Text bytes that a worker cuts into parts at a time.
PART_BYTES = 1 << 20


class PieceTable:
    """Encodes and decodes like the sentencepiece library, for a merge-type model's bytes.

    The model must leave texts as they are but for white space (identity normalisation), add a
    space in front, keep extra spaces and know all bytes; others are refused.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces \
                or not (spec.add_dummy_prefix and spec.escape_whitespaces):
            raise ValueError("the model isn't of the merge type with plain texts")
        kinds = [p.type for p in proto.pieces]
        if kinds.count(BYTE) != 256 or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("the model must know all bytes and have no pieces of its user's own")
        self.text = [p.piece for p in proto.pieces]
        self.begin, self.end = self.text.index("<s>"), self.text.index("</s>")
        normal = [i for i, kind in enumerate(kinds) if kind == NORMAL]
        order = sorted(normal, key=lambda i: -proto.pieces[i].score)
        self.rank = {self.text[i]: r for r, i in enumerate(order)}
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.spelled = [self._spelled(p.piece, p.type) for p in proto.pieces]
        self.matches = ahocorasick.Automaton()
        for i in normal:
            if self.merged(self.text[i]) == [self.text[i]]:
                self.matches.add_word(self.text[i], (len(self.text[i]), i))
        self.matches.make_automaton()
        self.pairs: dict[int, bool] = {}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("a piece goes on after a space")
        self.part = self._part()

    def _part(self) -> re.Pattern:
        """What no piece reaches out of: a run of marks or of other characters, with the spaces before it.
        Marks are the punctuation, the line feed and whatever shares a piece with them."""
        marks = {*string.punctuation, "\n"}
        while more := set().union(*(p for p in self.rank if marks & {*p})) - marks - {SPACE}:
            marks |= more
        marks = re.escape("".join(sorted(marks)))
        return re.compile(f" *[^ {marks}]+| *[{marks}]+| +")

    @staticmethod
    def _spelled(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(kind, piece.replace(SPACE, " ").encode())

    def merged(self, text: str) -> list[str]:
        """Joins the best-scored neighbours, leftmost first, until nothing joins."""
        parts, rank, never = list(text), self.rank.get, len(self.text)
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay as they are."""
        pair = left * len(self.text) + right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.merged(self.text[left] + self.text[right]) == [self.text[left], self.text[right]]
        return known

    def encode_part(self, text: str) -> list[int]:
        """The ids of a text without begin and end, its spaces already written as SPACE."""
        last: list[int | None] = [None] * (len(text) + 1)
        compatible, filled = self.compatible, 0
        for at, (size, piece) in self.matches.iter(text):
            at += 1
            while filled < at - 1:  # a character that no piece holds stands alone
                filled += 1
                if last[filled] is None:
                    last[filled] = -1
            if last[at] is None:
                before = last[at - size] if at > size else -1
                if before == -1 or before is not None and compatible(before, piece):
                    last[at] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece is None or piece < 0:
                ids += [self.byte[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(piece)
                at -= len(self.text[piece])
        return ids[::-1]

    def parts(self, text: str) -> list[str]:
        """Cuts a text where no piece can reach across."""
        return self.part.findall(" " + text.replace(SPACE, " ")) if text else []

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        return [np.array(self.encode_part(p.replace(" ", SPACE)), "<u4").tobytes() for p in parts]

    def encode(self, text: str) -> list[int]:
        """All ids of a text, with begin and end."""
        return [self.begin, *np.frombuffer(b"".join(self.encode_parts(self.parts(text))), "<u4").tolist(), self.end]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding added in front is taken away."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


_TABLES: dict[str, tuple[PieceTable, WordCache]] = {}


def _table(model: bytes) -> tuple[PieceTable, WordCache]:
    """This worker's table for a model, made once."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _TABLES:
        table = PieceTable(model)
        _TABLES[key] = table, WordCache(table.encode_parts, PARTS)
    return _TABLES[key]


def encode_documents(docs: DataFrame, model: bytes, keep_ids: bool = True) -> DataFrame:
    """Each document's ids and their digests: doc_id, n_tokens, ids_sha256, decoded_sha256, and the
    ids themselves with ``keep_ids``. The model's bytes travel with the tasks; no node needs its file."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = _table(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (table.begin, table.end))
        for batch in steps(batches, most=PART_BYTES):
            texts = [table.parts(t or "") for t in batch["text"].to_pylist()]
            words.learn(texts)
            out: list[tuple] = []
            for parts in texts:
                ids = np.frombuffer(begin + words.ids(parts) + end, "<u4")
                text = table.decode(ids.tolist())
                out.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                            hashlib.sha256(text.encode()).hexdigest(), ids.astype(np.int32) if keep_ids else None))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())))]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns][: 4 + keep_ids], names[: 4 + keep_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
