"""Finding and redacting personal data.

Strict patterns with their arithmetic checks find the certain cases. Beside
them, loose generators propose spans that may overlap: numbers without a
country code, split cards, addresses spelt out with "at" and "dot". Boosted
trees score those from their format and context. They learn from a fixed set of
made-up examples and look-alikes of every kind, so a text has the same spans
whatever table it is in.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from kpiloom.llm.boosting import BoostedTrees
from kpiloom.llm.pii_examples import examples

KINDS = ["email", "ip", "card", "phone"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so the look-behind changes nothing but the time taken.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELT_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}\s?[\[(]\s?at\s?[\])]\s?[\w-]{1,63}(?:(?:\.|\s?[\[(]\s?dot\s?[\])]\s?)[\w-]{1,63}){1,4}",
    re.IGNORECASE,
)
LONG_ADDRESS = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")
NUMBER = re.compile(r"(?<![0-9A-Za-z])[(+]?[0-9](?:[ ().\t/-]{0,2}[0-9]){6,24}(?![0-9A-Za-z])")

# Words that announce personal data of each kind.
CUES = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|handy", re.I),
}
CONTEXT_CHARS = 40


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found from their ``@`` in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans (kind, start, end) whose checks hold, and those that only look the part."""
    good = [("email", *span) for span in emails(text)]
    bad = []
    for m in IP.finditer(text):
        valid = all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))
        (good if valid else bad).append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = digits_of(m.group())
        if 16 <= len(digits) <= 19:
            (good if passes_luhn(digits) else bad).append(("card", *m.span()))
    for m in PHONE.finditer(text):
        (good if 8 <= len(digits_of(m.group())) <= 15 else bad).append(("phone", *m.span()))
    return good, bad


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans that the loose generators suggest; they may overlap."""
    found = [("email", *m.span()) for m in SPELT_EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in LONG_ADDRESS.finditer(text)]
    for m in NUMBER.finditer(text):
        n = len(digits_of(m.group()))
        if n <= 15:
            found.append(("phone", *m.span()))
        if 12 <= n <= 19:
            found.append(("card", *m.span()))
    return found


def span_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span."""
    span, digits = text[start:end], digits_of(text[start:end])
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    around = before + after
    runs = [len(run) for run in re.findall(r"[0-9]+", span)] or [0]
    last = re.split(r"\W+", span)[-1]
    return [
        float(len(span)),
        float(len(digits)),
        float(digits[:1] or -1),
        float(digits[:2] or -1),
        float(sum(map(str.isalpha, span))),
        float(len(runs)),
        float(runs[0]),
        float(runs[-1]),
        float(max(runs)),
        float("(" in span),
        float(len(last)),
        float(last[:1].isupper()),
        float(len(set(digits))),
        float(passes_luhn(digits)) if digits else 0.0,
        float(before[-1:].isalnum()),
        float(after[:1].isalnum()),
        float(bool(CUES[kind].search(before))),
        sum(map(str.isdigit, around)) / max(1, len(around)),
        float(sum(map(around.count, "|$#%*="))),
    ]


def by_kind(span: tuple[str, int, int]) -> tuple[int, int]:
    return KINDS.index(span[0]), span[1]


class Taken:
    """Stretches of a text that are taken, joined where they overlap."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def take(self, start: int, end: int) -> bool:
        """Takes a stretch if all of it is free."""
        i = bisect_left(self.starts, end)
        if i and self.ends[i - 1] > start:
            return False
        self.starts.insert(i, start)
        self.ends.insert(i, end)
        return True


@dataclass
class PiiModel:
    """Scores proposed spans; a kind without a threshold accepts none of them."""

    trees: dict[str, BoostedTrees] = field(default_factory=dict)
    thresholds: dict[str, float] = field(default_factory=dict)

    def spans(self, texts: list[str]) -> list[tuple[list, list]]:
        """Per text its strict spans and all accepted ones, each by kind and start."""
        strict = [strict_spans(t)[0] for t in texts]
        proposed = [(i, *p) for i, t in enumerate(texts) if self.thresholds for p in proposals(t) if p[0] in self.thresholds]
        accepted = [list(s) for s in strict]
        if proposed:
            scores, kinds = np.empty(len(proposed)), np.array([p[1] for p in proposed])
            x = np.array([span_features(texts[i], *p) for i, *p in proposed])
            for kind in np.unique(kinds):
                scores[kinds == kind] = self.trees[kind].predict(x[kinds == kind])
            taken = {i: Taken([s[1:] for s in strict[i]]) for i in {p[0] for p in proposed}}
            for score, (i, kind, start, end) in sorted(zip(scores, proposed), key=lambda c: (-c[0], c[1])):
                if score >= self.thresholds[kind] and taken[i].take(start, end):
                    accepted[i].append((kind, start, end))
        return [(sorted(s, key=by_kind), sorted(a, key=by_kind)) for s, a in zip(strict, accepted)]


@cache
def fit_pii(precision: float = 0.95) -> PiiModel:
    """Train the scorers of proposed spans, one for each kind.

    A proposed span is real if it is exactly what the example holds. Each kind's
    threshold is the lowest score at which ``precision`` of the spans in an
    unseen quarter of the examples are real, and 0.5 at least.
    """
    spans = [
        (number % 4 == 0, k, (k, start, end) == (kind, *place), span_features(text, k, start, end))
        for number, (kind, text, *place) in enumerate(examples())
        for k, start, end in proposals(text)
    ]
    model = PiiModel()
    for kind in KINDS:
        unseen, _, real, x = map(np.array, zip(*(s for s in spans if s[1] == kind)))
        trees = model.trees[kind] = BoostedTrees().fit(x[~unseen], real[~unseen].astype(float))
        scores = trees.predict(x[unseen])
        order = np.argsort(-scores, kind="stable")
        right = np.cumsum(real[unseen][order]) / np.arange(1, len(order) + 1)
        model.thresholds[kind] = float(max(0.5, scores[order][np.nonzero(right >= precision)[0][-1]]))
    return model


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_pii(model: PiiModel) -> Column:
    """A struct for the column ``text``: counts per kind, digest of the strict spans, and all spans.

    Spans are ``kind:start:end`` in code points, the end exclusive, by kind and
    then start. A null text counts as empty.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for strict, every in model.spans(texts.fillna("").tolist()):
            kinds = [s[0] for s in strict]
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(joined(strict).encode()).hexdigest(), joined(every)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return find("text")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span found replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced by one mark, that of the first. ``n_chars``,
    where present, follows the new text; null texts stay null.
    """
    model = fit_pii()

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        result = []
        for text, (_, spans) in zip(texts, model.spans(texts.fillna("").tolist())):
            if text is not None and spans:
                parts, free = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if start >= free:
                        parts += [text[free:start], f"<{kind.upper()}>"]
                    free = max(free, end)
                text = "".join(parts) + text[free:]
            result.append(text)
        return pd.Series(result, dtype=object)

    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
