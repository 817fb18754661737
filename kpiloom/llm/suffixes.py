"""Removing repeated passages: every byte inside a string of 50 that an earlier document also holds.

A suffix array of the corpus would put equal strings side by side. Here it is
built only where it decides something. Every string of 50 bytes picks its
smallest 16-byte gram by hash as its anchor, so equal strings, wherever they
are, meet under one key. Strings that follow each other and share an anchor form
a stretch. Most stretches settle by their hash alone: all documents but the
first that holds the same stretch repeat it. Stretches that share an anchor but
not all their text have their suffixes sorted, to the right of the anchor and,
reversed, to its left, by their bytes, which also gives the length that
neighbours have in common.
Where very many such stretches share an anchor, as at the ends of a passage that
is everywhere, they are split into their strings of 50, which meet by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kpiloom.session import new_run_path

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 1 << 21  # how much text a task hashes or sorts at once
CROWDED = 1000  # stretches of one anchor whose text is compared by sorting, at most
BUCKETS = 4096  # parts into which the stretches of a block are dealt by key

# A stretch on its way to those with the same key. Known ones are repeated for sure.
STRETCH = np.dtype([
    ("key", "<i8"), ("text", "<i8"), ("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("n", "u1"), ("known", "?"),
])
KEY_BITS = np.uint64((1 << 48) - 1)  # what is kept of an anchor's hash: texts are told apart by their own

# A document is known by its id and a hash of its text, so that rows which share an id are kept apart.
DOCUMENT = ["doc_id", "version"]
PLACE = [*DOCUMENT, "start", "n"]

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    result = np.full(n, base, np.uint64)
    result[0] = 1
    return np.multiply.accumulate(result)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class PrefixHashes:
    """Polynomial hashes of any part of a byte string, from those of its prefixes."""

    up, down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        n = len(text) + 1
        if len(PrefixHashes.up) < n:
            PrefixHashes.up, PrefixHashes.down = powers(BASE, n), powers(INVERSE, n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(np.frombuffer(text, np.uint8) * self.up[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def stretches(pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """The stretches of several texts: text number, first start, number of starts, anchor key and text hash."""
    text = b"".join(pieces)
    n = len(text) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = PrefixHashes(text)
    places = len(text) - GRAM + 1
    least = mixed((hashes.sums[GRAM:] - hashes.sums[:places]) * hashes.down[:places])
    at, width, wanted = np.arange(places, dtype=np.int32), 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        right = least[step:] < least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        width += step
    ends = np.cumsum([len(p) for p in pieces])
    number = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])[:n]
    whole = np.arange(LENGTH, n + LENGTH) <= ends[number]
    fresh = np.append(True, (at[1:] != at[:-1]) | (number[1:] != number[:-1]))
    change = np.nonzero(fresh | np.append(True, whole[1:] != whole[:-1]))[0]
    count = np.diff(np.append(change, n))
    change, count = change[whole[change]], count[whole[change]]
    number = number[change]
    text_hash = mixed(hashes.of(change, change + count - 1 + LENGTH))
    return number, change - (ends[number] - np.array([len(p) for p in pieces])[number]), count, least[change], text_hash


def repeats(key: np.ndarray, text: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by key, text and document, and in it whether an earlier document has the same stretch."""
    order = np.lexsort((doc, text, key))
    k, t, d = key[order], text[order], doc[order]
    group = np.append(True, (k[1:] != k[:-1]) | (t[1:] != t[:-1]))[: len(k)]
    return order, d > d[np.nonzero(group)[0]][np.cumsum(group) - 1] if len(k) else np.zeros(0, bool)


def blocks(docs: Iterator[pd.DataFrame]) -> Iterator[tuple[list[tuple[int, int]], list[int], list[bytes]]]:
    """Texts as bytes in blocks of a bounded size; longer ones are cut so that no string of 50 is lost."""
    ids, offsets, pieces, held = [], [], [], 0
    for batch in docs:
        for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
            data = (text or "").encode("utf-8", "surrogatepass")
            for start in range(0, max(1, len(data) - LENGTH + 1), BLOCK_BYTES):
                piece = data[start : start + BLOCK_BYTES + LENGTH - 1]
                ids.append((int(doc_id), int(version)))
                offsets.append(start)
                pieces.append(piece)
                held += len(piece)
                if held >= BLOCK_BYTES:
                    yield ids, offsets, pieces
                    ids, offsets, pieces, held = [], [], [], 0
    if ids:
        yield ids, offsets, pieces


def packed(rows: np.ndarray) -> bytes:
    """Rows as bytes, those of equal rank side by side: most high ones are zero, and so they compress."""
    return rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(STRETCH.itemsize, -1).T.copy().view(STRETCH)[:, 0]


def find_stretches(docs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of each block in packed buckets by key; those repeated within the block are marked as known."""
    for ids, offsets, pieces in blocks(docs):
        number, start, count, key, text = stretches(pieces)
        if not len(number):
            continue
        doc, version = np.array(ids, np.int64)[number].T
        key = (key & KEY_BITS).view(np.int64)
        order, repeated = repeats(key, text, doc)
        bucket = key[order] % BUCKETS
        # Repeated stretches meet no others, so they are spread evenly.
        bucket[repeated] = np.arange(repeated.sum()) % BUCKETS
        rows = np.zeros(len(order), STRETCH)
        rows["key"], rows["text"] = np.where(repeated, 0, key[order]), np.where(repeated, 0, text[order].view(np.int64))
        rows["doc_id"], rows["version"], rows["n"] = doc[order], version[order], count[order]
        rows["start"], rows["known"] = (start + np.array(offsets, np.int64)[number])[order], repeated
        by_bucket = np.argsort(bucket.astype(np.int16), kind="stable")
        rows, bucket = rows[by_bucket], bucket[by_bucket]
        cuts = np.nonzero(np.append(True, bucket[1:] != bucket[:-1]))[0]
        yield pd.DataFrame({
            "bucket": bucket[cuts].astype(np.int32),
            "rows": [packed(rows[a:b]) for a, b in zip(cuts, [*cuts[1:], len(rows)])],
        })


def settle(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of all stretches of some keys, the repeated ones (without key) and those that need their text compared."""
    buckets: dict[int, list[bytes]] = {}
    for part in parts:
        for bucket, data in zip(part["bucket"], part["rows"]):
            buckets.setdefault(bucket, []).append(data)
    while buckets:
        yield settled_bucket(np.concatenate([unpacked(data) for data in buckets.popitem()[1]]))


def settled_bucket(rows: np.ndarray) -> pd.DataFrame:
    """The same for the stretches of one bucket."""
    known, rows = rows[rows["known"]], rows[~rows["known"]]
    order, repeated = repeats(rows["key"], rows["text"], rows["doc_id"])
    rows = rows[order]
    key, text, doc = rows["key"], rows["text"], rows["doc_id"]
    crowded = wanted = np.zeros(0, bool)
    if len(rows):
        first = np.append(True, key[1:] != key[:-1])
        group, starts = np.cumsum(first) - 1, np.nonzero(first)[0]
        several = np.minimum.reduceat(text, starts) != np.maximum.reduceat(text, starts)
        several &= np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
        crowded = np.bincount(group, ~repeated)[group] > CROWDED
        wanted = repeated | several[group]
    out = np.concatenate([known, rows[wanted]])
    no_key = np.concatenate([np.ones(len(known), bool), repeated[wanted]])
    return pd.DataFrame({
        "doc_id": out["doc_id"], "version": out["version"], "start": out["start"], "n": out["n"].astype(np.int16),
        "key": pd.arrays.IntegerArray(out["key"].copy(), no_key),
        "crowded": np.concatenate([np.zeros(len(known), bool), crowded[wanted]]),
    })


def with_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The open stretches of documents with their text; crowded ones as single starts with the hash of their 50 bytes."""
    for batch in batches:
        rows = []
        for doc_id, version, text, stretch in zip(*(batch[c] for c in ("doc_id", "version", "text", "open"))):
            if stretch is None:
                continue
            data = text.encode("utf-8", "surrogatepass")
            rows += [
                (s["key"], doc_id, version, s["start"], s["n"], data[s["start"] : s["start"] + s["n"] + LENGTH - 1], s["crowded"])
                for s in stretch
            ]
        part = pd.DataFrame(rows, columns=["key", *PLACE, "text", "crowded"])
        crowded = part.pop("crowded").to_numpy(bool)
        whole = part[~crowded].assign(hash=pd.array([pd.NA] * int((~crowded).sum()), "Int64"))
        yield whole.assign(anchor=anchors(whole["text"]))
        part = part[crowded]
        if len(part):
            n, sizes = part["n"].to_numpy(np.int64), part["text"].map(len).to_numpy(np.int64)
            row = np.repeat(np.arange(len(part)), n)
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place = (np.cumsum(sizes) - sizes)[row] + offset
            hashes = mixed(PrefixHashes(b"".join(part["text"])).of(place, place + LENGTH))
            single = part[["key", "doc_id", "version", "start"]].iloc[row]
            yield single.assign(
                start=single["start"].to_numpy() + offset, n=1, text=None, hash=pd.array(hashes.view(np.int64), "Int64"), anchor=0
            )


def sorted_suffixes(text: bytes, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of suffixes within their groups, and how many bytes each shares with the one before (-1: new group).

    Suffixes are compared eight bytes at a time. Shorter ones are filled up with
    zeros; of those that are then equal, the shorter comes first.
    """
    width = -(-int(lengths.max(initial=1)) // 8) * 8
    column = np.arange(width)
    source = np.frombuffer(text + bytes(width), np.uint8)
    letters = np.where(column < lengths[:, None], source[starts[:, None] + column], np.uint8(0))
    words = letters.view(">u8").astype(np.uint64)
    order = np.lexsort((lengths, *words.T[::-1], group))
    letters, lengths, group = letters[order], lengths[order], group[order]
    differs = letters[1:] != letters[:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)
    common = np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))
    return order, np.append(-1, np.where(group[1:] != group[:-1], -1, common))


def compare_texts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of stretches with their text, the starts whose 50 bytes an earlier document holds, as (doc_id, version, start, n)."""
    rows = list(parts)
    if not rows:
        return
    rows = pd.concat(rows, ignore_index=True)
    single = rows["hash"].notna()
    hashed, rows = rows[single], rows[~single].sort_values("key", kind="stable")
    order, repeated = repeats(*(hashed[c].to_numpy(np.int64) for c in ("key", "hash", "doc_id")))
    yield hashed.iloc[order[repeated]][PLACE]
    if len(rows):
        # Whole anchors at a time, up to about a block of text.
        part = rows["text"].map(len).cumsum().groupby(rows["key"]).transform("first") // BLOCK_BYTES
        for _, some in rows.groupby(part):
            yield from compare_by_sorting(some)


def compare_by_sorting(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The same for all stretches of some anchors, by their sorted suffixes."""
    doc, version, start, n = (rows[c].to_numpy(np.int64) for c in PLACE)
    anchor, group = rows["anchor"].to_numpy(np.int64), rows["key"].to_numpy()
    sizes = rows["text"].map(len).to_numpy(np.int64)
    begin = np.cumsum(sizes) - sizes
    text = b"".join(rows["text"])
    right, right_shared = sorted_suffixes(text, begin + anchor, sizes - anchor, group)
    left, left_shared = sorted_suffixes(text[::-1], len(text) - begin - anchor, anchor, group)
    for back in range(LENGTH - GRAM + 1):
        # Strings that begin so many bytes before their anchor are equal if they are on both sides of it.
        here = np.nonzero((anchor - back >= 0) & (anchor - back < n))[0]
        if not len(here):
            continue
        ahead, behind = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
        ahead[right] = np.cumsum(right_shared < LENGTH - back)
        behind[left] = np.cumsum(left_shared < back)
        order, repeated = repeats(ahead[here], behind[here], doc[here])
        found = here[order][repeated]
        yield pd.DataFrame({
            "doc_id": doc[found], "version": version[found].astype(np.int32), "start": (start[found] + anchor[found] - back).astype(np.int32), "n": np.int16(1),
        })


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of every document once repeated passages are gone.

    A byte goes if it lies in a string of 50 bytes (UTF-8) that also starts in
    a document with a smaller doc_id; strings never cross documents and are
    judged on the texts as given. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept`` (the remaining
    bytes) and ``kept_sha256``. Null texts count as empty. Rows that share an id
    are one document to others, but each loses only what its own text repeats.
    Documents without an id neither lose nor cause anything.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.hash("text").alias("version"), "text")
    known = texts.where("doc_id is not null")
    found = known.mapInPandas(find_stretches, "bucket int, rows binary")
    path = new_run_path(spark, "repeats")
    found.repartition("bucket").mapInPandas(settle, "doc_id long, version int, start int, n short, key long, crowded boolean").write.parquet(path)
    settled = spark.read.parquet(path)

    open_stretches = (
        settled.where("key is not null")
        .groupBy(*DOCUMENT)
        .agg(F.collect_list(F.struct("start", "n", "key", "crowded")).alias("open"))
    )

    compared = (
        texts.join(open_stretches, DOCUMENT, "left")
        .withColumn("text", F.when(F.col("open").isNotNull(), F.col("text")))
        .mapInPandas(with_text, "key long, doc_id long, version int, start int, n short, text binary, hash long, anchor short")
        .repartition("key", "hash")
        .mapInPandas(compare_texts, "doc_id long, version int, start int, n short")
    )
    repeated = (
        settled.where("key is null").select(*PLACE).unionByName(compared)
        .groupBy(*DOCUMENT)
        .agg(F.collect_list(F.struct("start", "n")).alias("repeated"))
    )

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, repeated):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, free, removed, spans = [], 0, 0, 0
            for start, end in sorted((s["start"], s["start"] + s["n"] + LENGTH - 1) for s in ([] if starts is None else starts)):
                if start > free or not spans:
                    kept.append(data[free:start])
                    spans += 1
                    removed += end - start
                else:
                    removed += max(0, end - free)
                free = max(free, end)
            kept = b"".join([*kept, data[free:]])
            rows.append((len(data), removed, spans, kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return texts.join(repeated, DOCUMENT, "left").select("doc_id", cut("text", "repeated").alias("r")).select("doc_id", "r.*")


def anchors(texts: pd.Series) -> np.ndarray:
    """Where the anchor of each stretch begins in its text."""
    if not len(texts):
        return np.zeros(0, np.int16)
    sizes = texts.map(len).to_numpy()
    begin = np.cumsum(sizes) - sizes
    hashes = PrefixHashes(b"".join(texts))
    place = begin[:, None] + np.arange(LENGTH - GRAM + 1)
    return mixed(hashes.of(place, place + GRAM)).argmin(1).astype(np.int16)
