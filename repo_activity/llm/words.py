"""Words and word n-grams of whole texts as 64-bit hashes.

Tasks that read Arrow batches use these helpers to work on all words of a batch at once. A text's
words are the longest runs of bytes that are no separator; A-Z count as a-z. A null text has no
words. Equal words have equal hashes everywhere, so counts and joins can use the hash as the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
#: White space and every other ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Text bytes that one step works on; a longer text is a step of its own.
STEP_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _values(separators: bytes) -> np.ndarray:
    values = np.arange(1, 257, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and offsets: text i has words offsets[i] to offsets[i + 1]."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    values = _values(separators)[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = values > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < size]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(size) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, size]))
    place[~inside] = 0
    powers = np.ones(int(place.max()) + 1, np.uint64)
    powers[1:] = _BASE
    values *= np.multiply.accumulate(powers)[place]
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, ends)


def ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of n words within a text, in order, and their offsets by text."""
    counts = np.maximum(np.diff(offsets) - (n - 1), 0)
    ends = np.r_[0, np.cumsum(counts)]
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    out = words[at]
    for i in range(1, n):
        out = mix(out * _BASE + words[at + i])
    return out, ends


def long_ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ngrams, with other hashes, in a time that doesn't grow with n."""
    counts = np.maximum(np.diff(offsets) - (n - 1), 0)
    ends = np.r_[0, np.cumsum(counts)]
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    powers, inverse = np.full((2, len(words) + 1), [[_BASE], [np.uint64(pow(int(_BASE), -1, 1 << 64))]], np.uint64)
    powers[0] = inverse[0] = 1
    totals = np.r_[np.uint64(0), np.cumsum(words * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)]
    return mix((totals[at + n] - totals[at]) * np.multiply.accumulate(inverse)[at]), ends


def steps(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of at most ``most`` bytes of text each, or one long text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(start, end - start)
            start = end
