"""Words of whole texts as hashes, worked out on bytes for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from kpiloom.llm.suffixes import PrefixHashes, mixed, powers

WHITE = b" \t\n\v\f\r"  # what separates words; no other character does


def as_bytes(text: str | None) -> bytes:
    """A text in UTF-8; a null one is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def members(characters: bytes) -> np.ndarray:
    """For each byte, whether it is one of the characters."""
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


def word_places(data: bytes, between: bytes = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a byte string."""
    inside = ~np.concatenate(([True], members(between)[np.frombuffer(data, np.uint8)], [True]))
    starts, ends = np.nonzero(inside[1:] & ~inside[:-1])[0], np.nonzero(inside[:-1] & ~inside[1:])[0]
    # The length tells apart words that differ in zero bytes at their end.
    length = (ends - starts).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    return starts, ends, mixed(PrefixHashes(data).of(starts, ends) + length)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of several texts, one text after the other, and each text's number of words."""
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, _, hashes = word_places(b"\n".join(texts))
    return hashes, np.diff(np.searchsorted(starts, begin))


def groups_of(texts: Iterable[bytes], most: int) -> Iterator[list[bytes]]:
    """Consecutive texts together, up to about ``most`` bytes; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


class SequenceHashes:
    """Polynomial hashes of any part of a sequence of word hashes."""

    up, down = np.ones(1, np.uint64), np.ones(1, np.uint64)
    BASE = 0xD1342543DE82EF95

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(SequenceHashes.up) < n:
            SequenceHashes.up, SequenceHashes.down = powers(self.BASE, n), powers(pow(self.BASE, -1, 1 << 64), n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * self.up[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]
