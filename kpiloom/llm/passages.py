"""Removing repeated passages: every word inside a passage of fifty words that an earlier document also holds.

Seed and extend. Each passage of fifty words picks its smallest gram of ten
words by hash as its anchor, so equal passages pick equal anchors wherever they
stand. Passages in a row that share an anchor form a stretch: the anchor with
what surrounds it. Documents are joined on anchors. A stretch that an earlier
document holds whole repeats it, which settles nearly all copies. Of those left,
only stretches whose anchor occurs with other surroundings too can repeat a
part. Their anchors are extended both ways, word by word, to every passage
around them, and each extension is looked up among those of other documents.
Passages found this way overlap into maximal repeats.

Anchors, stretches and extensions meet by their hashes: an anchor and what
surrounds it agree in 128 bits. Nothing is compared pair by pair, so a passage
in very many documents costs one row for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from kpiloom.llm.suffixes import mixed
from kpiloom.llm.words import SequenceHashes, as_bytes, groups_of, word_hashes
from kpiloom.session import new_run_path

PASSAGE = 50  # words that must agree
GRAM = 10  # words of an anchor
GROUP_BYTES = 1 << 22  # how much text is hashed at once

# A document is known by its id and a hash of its text, so that rows which share an id are kept apart.
DOCUMENT = ["doc_id", "text_key"]


def text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def least_grams(hashes: SequenceHashes, places: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram of each passage, by hash, and where it begins."""
    grams = np.arange(places + PASSAGE - GRAM)
    least, at, width = mixed(hashes.of(grams, grams + GRAM)), grams, 1
    while width < PASSAGE - GRAM + 1:
        step = min(width, PASSAGE - GRAM + 1 - width)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    return least, at


def find_stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The stretches of some texts: text number, first word, number of passages, hash of the anchor and of all words."""
    words, counts = word_hashes(texts)
    places = len(words) - PASSAGE + 1
    if places <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = SequenceHashes(words)
    least, at = least_grams(hashes, places)
    ends = np.cumsum(counts)
    number = np.repeat(np.arange(len(texts)), counts)[:places]
    whole = np.arange(PASSAGE, places + PASSAGE) <= ends[number]
    fresh = np.append(True, (at[1:] != at[:-1]) | (number[1:] != number[:-1]) | (whole[1:] != whole[:-1]))
    start = np.flatnonzero(fresh)
    n = np.diff(np.append(start, places))
    start, n = start[whole[start]], n[whole[start]]
    content = mixed(hashes.of(start, start + n - 1 + PASSAGE))
    return number[start], start - (ends - counts)[number[start]], n, least[start], content


def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All stretches of documents. Those that an earlier document of the same group of texts holds are settled: no anchor."""
    for batch in batches:
        done = 0
        for group in groups_of(map(as_bytes, batch["text"]), GROUP_BYTES):
            number, start, n, anchor, content = find_stretches(group)
            rows = batch.iloc[done : done + len(group)][DOCUMENT].iloc[number]
            done += len(group)
            rows = rows.assign(anchor=anchor.view(np.int64), content=content.view(np.int64), start=start, n=n)
            first = rows.groupby(["anchor", "content"])["doc_id"].transform("min")
            yield rows.assign(anchor=rows["anchor"].astype("Int64").where(rows["doc_id"] == first))


def extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every passage around the open anchors of documents, with its hash."""
    for batch in batches:
        for doc_id, key, text, stretches in zip(*(batch[c] for c in (*DOCUMENT, "text", "open"))):
            words, _ = word_hashes([as_bytes(text)])
            first, n, anchor = (np.array([s[c] for s in stretches], np.int64) for c in ("start", "n", "anchor"))
            start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            passage = mixed(SequenceHashes(words).of(start, start + PASSAGE)).view(np.int64)
            yield pd.DataFrame({"doc_id": doc_id, "text_key": key, "anchor": np.repeat(anchor, n), "content": passage, "start": start, "n": 1})


def with_first(rows: DataFrame) -> DataFrame:
    """Rows with the smallest id of a document that holds the same words around the same anchor."""
    first = rows.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"))
    return rows.join(first, ["anchor", "content"])


def cut(text: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    """Texts without the words of repeated passages; ``repeated`` has first word and number of passages."""
    rows = []
    for data, stretches in zip(map(as_bytes, text), repeated):
        words = data.split()
        kept, free, removed = [], 0, 0
        spans = [] if stretches is None else stretches
        for start, end in sorted((s["start"], s["start"] + s["n"] + PASSAGE - 1) for s in spans):
            kept += words[free:start]
            removed += max(0, end - max(free, start))
            free = max(free, end)
        remaining = b" ".join([*kept, *words[free:]])
        digest = hashlib.sha256(remaining).hexdigest()
        rows.append((len(words), removed, remaining.decode("utf-8", "surrogatepass"), digest))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What stays of every document once passages that an earlier one holds are gone.

    A word goes if it lies in a passage of fifty words that also starts in a
    document with a smaller doc_id. Passages never cross documents and are
    judged on the texts as given; only white space between words may differ.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining words
    joined by single spaces) and ``kept_sha256``, one row for each row given.
    Null texts have no words. Rows that share an id are one document to others,
    but each loses only what its own text repeats. Documents without an id
    neither lose nor cause anything.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", text_key())
    path = new_run_path(spark, "passages")
    stretch = "doc_id long, text_key long, anchor long, content long, start int, n int"

    texts.where("doc_id is not null").mapInPandas(anchored, stretch).write.parquet(f"{path}/stretches")
    stretches = spark.read.parquet(f"{path}/stretches")
    anchors = stretches.where("anchor is not null")
    # An anchor with one surrounding only, or in one document only, repeats no part of another stretch.
    varied = anchors.groupBy("anchor").agg(
        ((F.min("content") != F.max("content")) & (F.min("doc_id") != F.max("doc_id"))).alias("varied")
    )
    met = with_first(anchors).join(varied, "anchor").where("doc_id > first or varied")
    met.select(*DOCUMENT, "start", "n", "anchor", (F.col("doc_id") > F.col("first")).alias("repeated")).write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")

    openings = met.where("not repeated").groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "n", "anchor")).alias("open"))
    texts.join(openings, DOCUMENT).mapInPandas(extended, stretch).write.parquet(f"{path}/extended")
    extensions = with_first(spark.read.parquet(f"{path}/extended")).where("doc_id > first")

    place = [*DOCUMENT, "start", "n"]
    repeated = stretches.where("anchor is null").select(place).unionByName(met.where("repeated").select(place))
    repeated = repeated.unionByName(extensions.select(place))
    spans = repeated.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    remaining = F.pandas_udf(cut, "n_words long, n_removed long, kept string, kept_sha256 string")
    judged = texts.join(spans, DOCUMENT, "left")
    return judged.select("doc_id", remaining("text", "spans").alias("r")).select("doc_id", "r.*")
