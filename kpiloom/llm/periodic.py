"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words that repeats with some period, at least
twice over and for at least twelve words, and that no neighbouring word
continues. Periods are searched at dyadic scales. At each one the text is cut
into blocks so short that one of them lies in the first repetition of any run
of that scale. The sum of squared differences between a block and every place
in the window that follows is a convolution; it is worked out exactly in
integers modulo a prime, by a number-theoretic transform. Where it is zero, the
block occurs again, and the distance is a possible period. Each such seed is
extended both ways by prefix hashes and checked word by word.

Words of a run have an equal word within one period. Stretches without that are
passed over before the transform, which leaves little of ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from kpiloom.llm.suffixes import mixed
from kpiloom.llm.words import SequenceHashes, as_bytes, groups_of, word_hashes

SHORTEST = 12  # words of a run, at least
GROUP_BYTES = 1 << 20  # how much text is searched at once
CELLS = 1 << 17  # how many values are transformed at once

PRIME = 15 * 2**27 + 1  # has roots of unity for every length up to 2**27
GENERATOR = 31


@lru_cache(maxsize=64)
def unit_roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of the given order."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    result = np.ones(1, np.uint64)
    while len(result) < size // 2:
        result = np.concatenate((result, result * np.uint64(pow(root, len(result), PRIME)) % PRIME))
    return result


def within(sums: np.ndarray) -> np.ndarray:
    """Values below twice PRIME, modulo PRIME; the subtraction wraps around where it is not due."""
    return np.minimum(sums, sums - np.uint64(PRIME))


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, width = rows.shape
    size = width
    while size > 1:
        parts = rows.reshape(count, -1, size)
        left, right = parts[..., : size // 2], parts[..., size // 2 :]
        turned = (left + np.uint64(PRIME) - right) * unit_roots(size, False) % PRIME
        rows = np.concatenate((within(left + right), turned), axis=2).reshape(count, width)
        size //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform was given."""
    count, width = rows.shape
    size = 2
    while size <= width:
        parts = rows.reshape(count, -1, size)
        left, right = parts[..., : size // 2], parts[..., size // 2 :] * unit_roots(size, True) % PRIME
        rows = np.concatenate((within(left + right), within(left + np.uint64(PRIME) - right)), axis=2)
        rows = rows.reshape(count, width)
        size *= 2
    return rows * np.uint64(pow(width, -1, PRIME)) % PRIME


def occurrences(values: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a block's start and a distance from ``low`` to below ``high`` at which the block occurs again.

    ``values`` are below PRIME. Different words may agree in them, so a pair is
    a candidate; no occurrence is missed.
    """
    span = high - low + size - 1
    width = 1 << (span - 1).bit_length()
    for part in np.array_split(blocks, min(len(blocks), -(-len(blocks) * width // CELLS))):
        block = np.zeros((len(part), width), np.uint64)
        block[:, :size] = values[part[:, None] + np.arange(size)][:, ::-1]
        window = np.zeros((len(part), width), np.uint64)
        window[:, :span] = values[np.minimum(part[:, None] + low + np.arange(span), len(values) - 1)]
        products = transform_back(transform(block) * transform(window) % PRIME)[:, size - 1 : span]
        squares = np.cumsum(np.pad(window[:, :span] ** 2 % PRIME, ((0, 0), (1, 0))), axis=1)
        own = (block**2 % PRIME).sum(axis=1, keepdims=True)
        differences = (own + squares[:, size:] - squares[:, :-size] + 2 * (np.uint64(PRIME) - products)) % PRIME
        row, place = np.nonzero(differences == 0)
        start, distance = part[row], low + place
        inside = start + distance + size <= len(values)
        yield start[inside], distance[inside]


def shared(hashes: SequenceHashes, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How many words, up to ``most``, agree from places ``a`` and ``b`` on, ahead (1) or back (-1)."""
    low, high = np.zeros_like(most), most
    while (low < high).any():
        middle = (low + high + 1) // 2
        if way > 0:
            same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        else:
            same = hashes.of(a - middle, a) == hashes.of(b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def nearest_equal(words: np.ndarray) -> np.ndarray:
    """How far each word is from the nearest equal one."""
    bits = np.uint64(len(words).bit_length())
    order = np.sort((words >> bits << bits) | np.arange(len(words), dtype=np.uint64))
    place = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    gap = np.where(order[1:] >> bits == order[:-1] >> bits, np.diff(place), len(words))
    result = np.full(len(words), len(words))
    result[place[1:]] = gap
    result[place[:-1]] = np.minimum(result[place[:-1]], gap)
    return result


def checked(words: np.ndarray, start: int, end: int, period: int) -> np.ndarray:
    """The run itself, or what is true of it should unequal words have had equal hashes."""
    same = words[start : end - period] == words[start + period : end]
    if same.all():
        return np.array([[start, end, period]])
    edges = start + np.flatnonzero(np.diff(np.concatenate(([False], same, [False]))))
    runs = np.stack((edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)), axis=1)
    return runs[runs[:, 1] - runs[:, 0] >= max(SHORTEST, 2 * period)]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word hashes as rows of start, end and period, by start and then period."""
    count = len(words)
    if count < SHORTEST:
        return np.zeros((0, 3), np.int64)
    near, values, hashes = nearest_equal(words), words % np.uint64(PRIME), SequenceHashes(words)
    found = np.zeros((0, 3), np.int64)
    # A run has at least max(period, SHORTEST - period) words besides one period, so it holds an
    # aligned block of half that many: 3 words for periods up to 7, then half the scale's lowest period.
    size, low, high = 3, 1, 8
    while 2 * low <= count:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], near < high, [False]))))
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= max(SHORTEST, 2 * low)
        begin, number = begin[long], ((end - begin)[long] - low) // size
        blocks = np.repeat(begin, number) + size * (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number))
        # Within a run of a short period, a block occurs again at its multiples only, which say nothing new.
        short = found[found[:, 2] <= size]
        reach = np.concatenate(([0], np.maximum.accumulate(short[:, 1])))
        known = reach[np.searchsorted(short[:, 0], blocks, "right")]
        blocks = blocks[known < np.minimum(blocks + high - 1 + size, count)]
        new = [found]
        for start, distance in occurrences(values, blocks, size, low, high) if len(blocks) else ():
            fresh = reach[np.searchsorted(short[:, 0], start, "right")] < start + distance + size
            start, distance = start[fresh], distance[fresh]
            ahead = shared(hashes, start, start + distance, count - start - distance, 1)
            back = shared(hashes, start, start + distance, start, -1)
            runs = np.stack((start - back, start + distance + ahead, distance), axis=1)
            long = runs[:, 1] - runs[:, 0] >= np.maximum(SHORTEST, 2 * distance)
            new += [checked(words, *run) for run in np.unique(runs[long], axis=0)]
        found = np.unique(np.concatenate(new), axis=0)
        # The same stretch also repeats with multiples of its period: the smallest counts.
        found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]]
        size, low, high = high // 2, high, 2 * high
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def without_repetitions(text: bytes, runs: np.ndarray) -> str:
    """The words of a text joined by single spaces, with only the first period of every run."""
    words = text.split()
    kept, free = [], 0
    for start, end in sorted((int(s + q), int(e)) for s, e, q in runs):
        kept += words[free:start]
        free = max(free, end)
    return b" ".join([*kept, *words[free:]]).decode("utf-8", "surrogatepass")


def runs_of_texts(texts: pd.Series) -> pd.DataFrame:
    """The columns of ``periodic_runs`` for a batch of texts."""
    rows = []
    for group in groups_of(map(as_bytes, texts), GROUP_BYTES):
        hashes, counts = word_hashes(group)
        # A word of its own after every text keeps runs from crossing into the next one.
        ends = np.cumsum(counts)
        words = np.insert(hashes, ends, mixed(np.arange(1, len(group) + 1, dtype=np.uint64) << np.uint64(32)))
        begin = ends - counts + np.arange(len(group))
        runs = find_runs(words)
        bounds = np.searchsorted(runs[:, 0], np.append(begin, len(words)))
        for text, count, first, a, b in zip(group, counts, begin, bounds, bounds[1:]):
            own = runs[a:b] - (first, first, 0)
            listed = [{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()]
            rows.append((int(count), listed, without_repetitions(text, own)))
    return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])


def periodic_runs(texts: Column | str) -> Column:
    """A text's number of words, its periodic runs and the text without repetitions, as a struct.

    ``runs`` count words from 0 and come by start, then period; ``collapsed``
    keeps one period of each. A null or empty text has no words, no runs and an
    empty collapsed text. Every text is judged whole and on its own, so repeated
    rows and ids give equal results.
    """
    schema = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return F.pandas_udf(runs_of_texts, schema)(texts)
