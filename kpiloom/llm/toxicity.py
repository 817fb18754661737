"""Toxicity scores from boosted trees over dense text features.

Which words are toxic is learned from labelled texts, beside a short list of
common insults, so that the scorer follows the languages of the corpus. The
trees see densities and counts only, and an isotonic fit on texts that the
trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from kpiloom.llm.sampling import bounded_sample

# Common English insults.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "tu", "toi", "ton", "te", "vous", "usted", "ti"}

WORD = re.compile(r"[^\W_]+")
# A word whose letters are broken up by digits or symbols, such as "l0ser" or "i-d-i-o-t". It begins where a run of
# letters begins, and no repeat gives anything back, so the time does not grow with the square of a word's length.
MASKED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[0-9@$!*._-]++[^\W\d_]++)++")
UNMASK = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", ".": "", "_": "", "-": ""})

PREFIX_LENGTHS = (4, 5, 6)
NEAR_WORDS = 5


def terms_of(words: set[str]) -> set[str]:
    """The words themselves and their beginnings, the latter marked with a trailing ``*``."""
    return words | {w[:n] + "*" for w in words for n in PREFIX_LENGTHS if len(w) > n}


def text_features(text: str | None, words_listed: set[str], starts_listed: set[str]) -> list[float]:
    """The dense features of one text; all zero for a text without a word."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = len(words)
    if not n:
        return [0.0] * 12
    distinct = set(words)
    toxic = {w for w in distinct if w in words_listed}
    begun = {w for w in distinct if any(w[:k] in starts_listed for k in PREFIX_LENGTHS)} - toxic
    hits = [i for i, w in enumerate(words) if w in toxic or w in begun] if toxic or begun else []
    near = sum(
        not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits
    )
    exact = sum(words[i] in toxic for i in hits)
    masked = MASKED.findall(text)
    unmasked = sum(m.lower().translate(UNMASK) in words_listed for m in masked)
    size = len(text)
    return [
        exact / n,
        (len(hits) - exact) / n,
        float(exact),
        float(len(hits) - exact),
        float(len(toxic) + len(begun)),
        near / n,
        float(near),
        sum(map(str.isupper, text)) / size,
        text.count("!") / n,
        sum(map(text.count, "#$%&*@|")) / n,
        len(masked) / n,
        float(unmasked),
    ]


def learned_terms(texts: DataFrame) -> list[str]:
    """Terms of (``text``, ``toxic``) rows that mark toxic texts.

    A term counts when the lower confidence bound (three and a half standard errors) of
    the share of toxic texts among those holding it is above one half.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                terms = terms_of(set(WORD.findall((text or "").lower())))
                seen.update(terms)
                if label:
                    toxic.update(terms)
            yield pd.DataFrame({
                "term": pd.Series(list(seen), dtype=object),
                "toxic": [toxic[t] for t in seen],
                "clean": [n - toxic[t] for t, n in seen.items()],
            })

    k, n, z = F.col("toxic"), F.col("toxic") + F.col("clean"), 3.5
    share = k / n
    bound = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    counts = texts.mapInPandas(count, "term string, toxic long, clean long")
    sums = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return [r["term"] for r in sums.where(bound > 0.5).select("term").collect()]


@dataclass
class ToxicityModel:
    """A fitted scorer; ``trees`` and ``calibration`` are None when the labels held a single class."""

    terms: list[str]
    base_rate: float
    trees: object = None
    calibration: object = None

    def features(self) -> Column:
        words = {t for t in self.terms if not t.endswith("*")}
        starts = {t[:-1] for t in self.terms if t.endswith("*")}

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            return pd.Series([text_features(t, words, starts) for t in texts])

        return array_to_vector(features("text"))

    def margin(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows)
        return scored.withColumn("margin", vector_to_array("rawPrediction")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``row`` (all columns of ``docs``) and ``score``, the probability that the text is toxic."""
        rows = docs.select(F.struct("*").alias("row"), "text")
        if self.trees is None:
            return rows.select("row", F.lit(self.base_rate).alias("score"))
        rows = self.margin(rows.select("row", self.features().alias("features")))
        score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
        return self.calibration.transform(rows.select("row", "margin")).select("row", score.alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn a scorer from the ``toxic`` labels (0 or 1) of at most ``max_rows`` documents.

    The rows are drawn by a hash of doc_id, so the choice is random but
    repeatable; the bound is what allows them to be broadcast. Null labels are
    left out. Three in four rows give the toxic words and fit the trees; the
    others, which neither has seen, fit the calibration. Once that is done, the
    words are learned again from all rows.
    Without both labels among the rows, the score is the share of toxic labels
    (one half if there is none at all).
    """
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", F.col("toxic").cast("double").alias("toxic"), part.alias("part")
    )
    chosen = bounded_sample(usable, F.col("doc_id"), max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = ToxicityModel(sorted({*INSULTS, *learned_terms(texts.where("part > 0"))}), 0.5)
    rows = texts.select("toxic", "part", model.features().alias("features")).persist()
    try:
        counts = rows.groupBy(F.expr("part > 0").alias("fit"), "toxic").count().collect()
        total = sum(r["count"] for r in counts)
        if total:
            model.base_rate = sum(r["count"] for r in counts if r["toxic"]) / total
        if len({r["toxic"] for r in counts if r["fit"]}) < 2:
            return model
        model.trees = GBTClassifier(
            featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7
        ).fit(rows.where("part > 0"))
        margins = model.margin(rows).select("part", "toxic", "margin").toPandas()
        ends = pd.DataFrame({"toxic": [0.0, 1.0], "margin": [margins["margin"].min(), margins["margin"].max()]})
        unseen = pd.concat([margins.loc[margins["part"] == 0, ["toxic", "margin"]], ends])
        model.calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(
            docs.sparkSession.createDataFrame(unseen.astype(np.float64))
        )
        model.terms = sorted({*INSULTS, *learned_terms(texts)})
        return model
    finally:
        rows.unpersist()


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with the columns they came with.

    Null and empty texts are scored like any text without a word.
    """
    return fit_toxicity(docs, labels).score(docs).where(F.col("score") < threshold).select("row.*")
