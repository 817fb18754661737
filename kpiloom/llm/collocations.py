"""Phrases whose words belong together, by how much oftener they meet than chance would have it.

The layout is that of external-memory language-model estimation: counts are kept
as sorted streams, not in hash tables. Phrases of one word are counted first.
Longer ones are counted one length at a time, and only where both shorter
phrases inside them are frequent enough themselves, since no others can be. What
is frequent is passed on as a bitmap of fixed size; a phrase it lets through by
mistake is counted and then dropped.

The stream of frequent phrases is then read in two orders. In prefix order a
phrase meets its first words, which gives the count to the left of each cut. In
suffix order it meets its last words, which gives the count to the right. The
same two meetings tell each phrase how often its commonest extension occurs.
Spark sorts both sides of each join and merges them in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kpiloom.llm.suffixes import mixed
from kpiloom.llm.words import as_bytes, groups_of, members, word_places
from kpiloom.session import new_run_path

BREAKS = b".,;:!?\n\v\f\r"  # no phrase goes across these
BLANKS = b" \t"
NO_LANGUAGE = "und"
GROUP_BYTES = 1 << 21  # how much text is counted at once
HASHED_BYTES = 1 << 19  # how much of it is hashed at once, which takes far more memory
FILTER_BITS = 1 << 27  # size of the bitmap of frequent phrases: 16 MB, however many there are
PARTS = 64  # how many parts of a language are ranked on their own first

COUNTS = "lang string, phrase string, n long"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def joined_hashes(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases with one more word each."""
    return mixed(phrases * np.uint64(0x9FB21C651E98DF25) + words)


class Text:
    """Several texts as one sequence of words: hashes that know the language, and where phrases break off."""

    def __init__(self, languages: list[str], texts: list[bytes]):
        self.data = b"\n".join(texts).translate(LOWER)
        starts, ends, hashes, pieces, begin, broken = [], [], [], [], 0, 0
        for group in groups_of(texts, HASHED_BYTES):
            size = sum(map(len, group)) + len(group)
            part = self.data[begin : begin + size]
            start, end, words = word_places(part, BREAKS + BLANKS)
            breaks = broken + np.cumsum(members(BREAKS)[np.frombuffer(part, np.uint8)], dtype=np.int32)
            starts.append(start + begin)
            ends.append(end + begin)
            hashes.append(words)
            pieces.append(breaks[start])
            begin, broken = begin + size, breaks[-1] if len(breaks) else broken
        self.starts, self.ends, hashes, self.piece = map(np.concatenate, (starts, ends, hashes, pieces))
        begin = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.names, code = np.unique(np.array(languages, dtype=object), return_inverse=True)
        self.language = np.repeat(code.astype(np.int32), np.diff(np.searchsorted(self.starts, begin)))
        own = np.array([word_places(name.encode() + b"\n", b"\n")[2].sum() for name in self.names], np.uint64)
        self.hashes = joined_hashes(own[self.language], hashes)

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the phrase of so many words that begins at each word, and whether there is one."""
        count = max(0, len(self.starts) - words + 1)
        hashes, whole = self.hashes[:count], np.ones(count, bool)
        for k in range(1, words):
            hashes = joined_hashes(hashes, self.hashes[k : k + count])
            whole = self.piece[k : k + count] == self.piece[:count]
        return hashes, whole


def allowed(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(FILTER_BITS)
    return bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def text_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[Text]:
    languages, texts, size = [], [], 0
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            languages.append(language.as_py())
            texts.append(as_bytes(text.as_py()))
            size += len(texts[-1])
            if size >= GROUP_BYTES:
                yield Text(languages, texts)
                languages, texts, size = [], [], 0
    if texts:
        yield Text(languages, texts)


def counter(words: int, frequent):
    """Counts phrases of so many words whose shorter phrases are frequent, group by group of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in text_groups(batches):
            hashes, whole = text.phrases(words)
            if frequent is not None:
                bits = np.frombuffer(frequent.value, np.uint8)
                good = allowed(bits, text.phrases(words - 1)[0])
                whole = whole & good[:-1] & good[1:] if len(hashes) else whole
            place = np.flatnonzero(whole)
            _, first, n = np.unique(hashes[place], return_index=True, return_counts=True)
            first = place[first]
            parts = []
            for k in range(words):
                # Each different word is cut out once, and then taken by number.
                _, some, number = np.unique(text.hashes[first + k], return_index=True, return_inverse=True)
                some = first[some] + k
                cut = [text.data[a:b] for a, b in zip(text.starts[some].tolist(), text.ends[some].tolist())]
                parts.append(pa.array(cut, pa.binary()).take(pa.array(number)))
            phrase = parts[0] if words == 1 else pc.binary_join_element_wise(*parts, b" ")
            lang = pa.array(text.names.tolist(), pa.string()).take(pa.array(text.language[first]))
            table = pa.table({"lang": lang, "phrase": phrase.cast(pa.string()), "n": pa.array(n, pa.int64())})
            yield from table.to_batches(max_chunksize=20_000)

    return count


def phrase_places(languages: pd.Series, phrases: pd.Series) -> pd.Series:
    """Where the bitmap of frequent phrases has each phrase, from 1."""
    text = Text(languages.tolist(), [p.encode("utf-8", "surrogatepass") for p in phrases])
    words = phrases.iloc[0].count(" ") + 1
    return pd.Series(text.phrases(words)[0][::words] % np.uint64(FILTER_BITS) + np.uint64(1)).astype("int64")


def bitmap(phrases: DataFrame) -> bytes:
    """A bitmap of fixed size with a bit for every phrase; all phrases have the same number of words."""
    place = phrases.select(F.pandas_udf(phrase_places, "long")("lang", "phrase").alias("place"))
    blocks = place.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    bits = bytearray(FILTER_BITS // 8)
    for block, part in blocks.toLocalIterator():
        bits[(block - 1) * len(part) : block * len(part)] = part
    return bytes(bits)


def count_phrases(docs: DataFrame, longest: int, least: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The frequent phrases of each length from 1 to ``longest``, and the number of all words by language."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    streams, frequent = [], None
    for words in range(1, longest + 1):
        counted = texts.mapInArrow(counter(words, frequent), COUNTS)
        counted = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        (counted if words == 1 else counted.where(F.col("n") >= least)).write.parquet(f"{path}/{words}")
        stream = spark.read.parquet(f"{path}/{words}")
        if words == 1:
            total = stream.groupBy("lang").agg(F.sum("n").alias("total"))
            stream = stream.where(F.col("n") >= least)
        streams.append(stream)
        if words < longest:
            frequent = spark.sparkContext.broadcast(bitmap(stream))
    return streams, total


def first_words(k: int):
    return F.array_join(F.slice("words", 1, k), " ")


def last_words(k: int):
    return F.array_join(F.slice("words", k + 1, F.size("words") - k), " ")


def merged(cuts: DataFrame, stream: DataFrame, part: str, name: str) -> DataFrame:
    """Cuts with the count of one of their parts, by merging two sorted streams."""
    counts = stream.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    return cuts.join(counts.hint("merge"), ["lang", part])


def extensions(longer: DataFrame) -> DataFrame:
    """For every phrase inside one that is a word longer, the highest count of such a longer one."""
    split = longer.withColumn("words", F.split("phrase", " "))
    inner = (
        split.select("lang", F.array_join(F.slice("words", start, F.size("words") - 1), " ").alias("phrase"), "n")
        for start in (1, 2)
    )
    return reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("n").alias("within"))


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000) -> DataFrame:
    """The first ``most`` phrases of each language by how strongly their words belong together.

    Candidates have 2 to ``longest`` words and occur at least ``least`` times.
    Cutting one in two gives the parts' counts ``l`` and ``r`` and the score
    a * a / (l * r) in millionths, rounded down; the weakest cut counts. A
    candidate at least half of whose occurrences lie in one longer candidate is
    left out. Returns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    Letters A-Z count as small ones. Null and empty texts have no phrases, a
    null language is ``und``, and repeated rows count each time.
    """
    path = new_run_path(docs.sparkSession, "collocations")
    streams, total = count_phrases(docs, longest, least, path)
    counts = reduce(DataFrame.unionByName, streams[:-1])
    candidates = reduce(DataFrame.unionByName, streams[1:])
    words = F.split("phrase", " ")

    cuts = candidates.withColumnRenamed("n", "a").withColumn("words", words)
    cuts = cuts.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", first_words(F.col("cut")).alias("left"), last_words(F.col("cut")).alias("right"))
    cuts = merged(merged(cuts, counts, "left", "l"), counts, "right", "r")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    ratio = F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"]
    cuts = cuts.withColumns({"above": ratio, "below": exact["l"] * exact["r"]}).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    longer = reduce(DataFrame.unionByName, [extensions(s) for s in streams[2:]]) if longest > 2 else None
    if longer is not None:
        scored = scored.join(longer.hint("merge"), ["lang", "phrase"], "left")
        scored = scored.where("within is null or 100 * within < 50 * a")
    scored = scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    # Each part of a language gives at most its own best, so that no task ranks a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    few = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    ranked = ranked.where(F.col("rank") <= most).join(total, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
