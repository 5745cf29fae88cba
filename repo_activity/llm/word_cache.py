"""A bounded memory of the token ids of word-like parts of texts, kept by each Python worker."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """Maps a part of a text to its ids as little-endian unsigned 32-bit integers.

    Tokenizers that never join characters across certain places give the same ids for a part
    wherever it stands, so each distinct part is encoded once. When ``limit`` parts are held, the
    cache starts anew; that costs time, never correctness.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 700_000) -> None:
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, texts: list[list[str]]) -> None:
        """Encodes all parts of these texts that aren't held yet."""
        if len(self) > self.limit:
            self.clear()
        new = list(set().union(*texts).difference(self))
        self.update(zip(new, self.encode(new)))

    def ids(self, parts: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, parts))
