"""Near-duplicate detection by SimHash and a positional byte index.

A text's fingerprint has one bit per bit of the 64-bit hash of its word
shingles: 1 where more than half of the hashes have it set. Two fingerprints
that differ in at most 3 bits differ in at most 3 of their 8 bytes, so they
agree in at least 5 byte positions. The index therefore lists every distinct
fingerprint under groups of byte positions of which any 5 agreeing positions
contain at least one whole group.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from kpiloom.llm.components import connected_components
from kpiloom.session import shared_root

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
BYTE_SLOT = np.arange(8) * 256

# The 14 groups of four byte positions whose numbers have an exclusive-or of
# zero: whichever three positions differ, exactly one group avoids them all.
POSITION_GROUPS = [g for g in combinations(range(8), 4) if reduce(xor, g) == 0]


def text_fingerprint(text: str | None, shingle_words: int, seed: int) -> int:
    """The 64-bit SimHash of a text; 0 when it holds no word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[: -shingle_words] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())], "<u8"
    )
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_SLOT).ravel(), minlength=2048)
    set_bits = (counts.reshape(8, 256) @ BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """One row (``doc_id``, ``fingerprint`` as a signed long) per document."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(t, shingle_words, seed) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprints("text").alias("fingerprint"))


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between the ids of distinct fingerprints at most ``max_bits`` (0 to 3) apart.

    ``fingerprints`` holds each ``fingerprint`` once, with an ``id``. A pair
    that meets under an index entry has its agreeing byte positions counted,
    stays when they reach the number that ``max_bits`` guarantees, and is then
    verified bit by bit.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the positional index finds fingerprints at most 3 bits apart")

    def byte(position: int) -> Column:
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))

    entries = F.array(
        *(
            sum((byte(p) * F.lit(1 << 8 * i) for i, p in enumerate(group)), F.lit(number << 32))
            for number, group in enumerate(POSITION_GROUPS)
        )
    )
    index = fingerprints.select("id", "fingerprint", F.explode(entries).alias("entry"))
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    agreeing = sum(
        (F.shiftrightunsigned(differing, 8 * p).bitwiseAND(F.lit(255)) == 0).cast("int") for p in range(8)
    )
    return (
        index.alias("x")
        .join(index.alias("y"), (F.col("x.entry") == F.col("y.entry")) & (F.col("x.id") < F.col("y.id")))
        .where(agreeing >= 8 - max_bits)
        .where(F.bit_count(differing) <= max_bits)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """Groups of near-duplicate documents by SimHash.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart. Documents without a word (null, empty or blank texts)
    have fingerprint zero and are linked like any other. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.

    Documents with one fingerprint are one entry of the index, however many
    copies there are; the copies only meet again in the last join, which Spark
    can split.
    """
    shared_root(docs.sparkSession)
    prints = with_fingerprints(docs, shingle_words, seed).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    components = connected_components(near_pairs(classes, max_bits))
    classes = classes.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return prints.join(classes.checkpoint(), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """The documents without near-duplicates: of each group exactly one row stays, that with the smallest doc_id.

    Rows that share a doc_id are judged each by its own text. Rows without a
    doc_id come after all others, so one stays only if its group has no other.
    """
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        # The ids do not tell the rows apart, so numbers in the order of the ids do; stored, as they must not change.
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        shared_root(docs.sparkSession)
        numbered = ordered.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("row")).checkpoint()
        groups = simhash_groups(numbered, shingle_words, max_bits, seed).where("doc_id = component_id")
        return numbered.join(groups.select("doc_id"), "doc_id", "left_semi").select("row.*")
    groups = simhash_groups(docs, shingle_words, max_bits, seed)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
