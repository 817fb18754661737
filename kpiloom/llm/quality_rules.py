"""Document quality rules as a ledger of failure bits.

Every rule is measured once and leaves one bit per document. Filtering
policies are bit masks over that ledger, so a new policy, or the question what
a single rule costs, needs no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements under which a document fails."""

    name: str
    fails: str


# A rule's position is its bit; new rules go at the end, so that stored ledgers stay readable.
RULES = [
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("capitals", "2 * n_capitals > word_chars"),
]

# Versions of the filter: the rules that a document must not fail.
POLICIES = {
    "basic": ["too_few_words", "repeated_words"],
    "strict": [r.name for r in RULES],
}


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << [r.name for r in RULES].index(name) for name in rules)


def measure(docs: DataFrame) -> DataFrame:
    """One row of measurements per document: ``doc_id`` and counts over its whole text.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words that lie in a window of eight words found at least twice in the text.
    Windows are compared by a 64-bit hash; only texts in which two windows
    agree have theirs sorted, where equal neighbours mark the repeated starts,
    and each start adds the words that the one before it did not cover.
    Null, empty and blank texts have no words and no lines.
    """
    w = WINDOW_WORDS
    get = F.get
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id",
        "text",
        F.btrim("text", F.lit(" \t\n\x0b\f\r")).alias("trimmed"),
    ).select(
        "doc_id",
        "text",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("trimmed", SPACE))
        .alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "").alias("lines"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", CAPITALS, ""))).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    counts = counted.columns[:-1]
    windows = counted.select(
        *counts,
        F.when(
            F.size("hashes") >= w,
            F.transform(
                F.sequence(F.lit(0), F.size("hashes") - w),
                lambda i: F.xxhash64(*(get("hashes", i + k) for k in range(w))),
            ),
        ).alias("windows"),
    )
    ordered = windows.select(
        *counts,
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("ordered"),
    )
    starts = ordered.select(
        *counts,
        F.sort_array(
            F.transform(
                F.filter(
                    "ordered",
                    lambda x, k: x["h"].eqNullSafe(get("ordered", k - 1)["h"])
                    | x["h"].eqNullSafe(get("ordered", k + 1)["h"]),
                ),
                lambda x: x["i"],
            )
        ).alias("starts"),
    )
    added = F.transform("starts", lambda s, k: F.coalesce(F.least(F.lit(w), s - get("starts", k - 1)), F.lit(w)))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return starts.select(*counts, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, one bit for each rule that it fails."""
    bits = (F.expr(r.fails).cast("long") * F.lit(1 << i) for i, r in enumerate(RULES))
    return measure(docs).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str) -> Column:
    """Whether a document of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs, from the ledger alone.

    One row per rule: ``rule``, ``n_failed`` (documents that fail it) and
    ``n_only`` (documents that would pass the policy without it). Documents are
    first counted per pattern of failures, of which there are few.
    """
    held = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = rows.groupBy(held.alias("held")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).alias("bit")) for name in POLICIES[policy]))
    failed = F.col("held").bitwiseAND(F.col("bit")) != 0
    return (
        patterns.select("held", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("held") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
