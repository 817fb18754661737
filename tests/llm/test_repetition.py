"""Periodic runs, repeated passages and collocations against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from kpiloom.llm.collocations import find_collocations
from kpiloom.llm.jobs import repetition_report
from kpiloom.llm.passages import remove_repeated_passages
from kpiloom.llm.periodic import PRIME, checked, find_runs, periodic_runs, transform, transform_back
from kpiloom.llm.suffixes import mixed


def documents(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


# --- periodic runs


def all_runs(words):
    """(start, length, period) of every run, found by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q) and i > start:
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(seed, different, n):
    r = random.Random(seed)
    words = [f"w{r.randrange(different)}" for _ in range(n)]
    for _ in range(r.randrange(4)):
        start, period = r.randrange(n), r.randint(1, n // 3)
        for i in range(start, min(n, start + period * r.randint(1, 6))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_trying_every_period(spark):
    texts = [repetitive(seed, random.Random(seed).choice([1, 2, 3, 40]), 20 + seed * 2) for seed in range(120)]
    rows = [(i, "\n".join(w)) for i, w in enumerate(texts)] + [(-1, None), (-2, ""), (-3, " \t "), (None, "a " * 12), (None, "a " * 11)]
    docs = documents(spark, rows).selectExpr("*", "1 as runs", "2 as n_words", "3 as found")
    result = docs.select("doc_id", periodic_runs("text").alias("r")).select("doc_id", "r.*").collect()
    given = {r.doc_id: r for r in result if r.doc_id is not None}
    for i, words in enumerate(texts):
        runs = all_runs(words)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in given[i].runs] == runs
        assert given[i].collapsed.split(" ") == [w for k, w in enumerate(words) if k not in dropped]
    assert all((given[i].n_words, given[i].runs, given[i].collapsed) == (0, [], "") for i in (-1, -2, -3))
    assert sorted(len(r.runs) for r in result if r.doc_id is None) == [0, 1]
    assert docs.where("false").select(periodic_runs("text")).count() == 0


def test_runs_do_not_cross_into_the_next_document(spark):
    rows = documents(spark, [(i, "a b " * 4) for i in range(5)]).coalesce(1)
    assert all(not r.r.runs for r in rows.select(periodic_runs("text").alias("r")).collect())


def test_the_report_names_the_longest_run(spark):
    (row,) = repetition_report(documents(spark, [(7, "x " + "a b c " * 5 + "y " + "d " * 15)])).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 15, 3, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"1,15,3\n17,15,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"x a b c y d").hexdigest()
    (row,) = repetition_report(documents(spark, [(8, None)])).collect()
    assert tuple(row)[1:6] == (0, None, None, None, None) and row.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_the_transform_comes_back_and_long_repetitive_texts_stay_quick():
    rows = np.random.default_rng(1).integers(0, PRIME, (3, 64)).astype(np.uint64)
    assert (transform_back(transform(rows)) == rows).all()
    words = mixed(np.array([1, 2] * 100_000, np.uint64))
    assert find_runs(words).tolist() == [[0, 200_000, 2]]


def test_a_stretch_with_a_mistaken_end_is_cut_to_what_repeats():
    words = np.array([1, 2] * 8 + [9, 8, 7], np.uint64)
    assert checked(words, 0, 18, 2).tolist() == [[0, 16, 2]]


# --- repeated passages


def without_passages(docs, length=50):
    """(n_words, kept words) by keeping every passage seen so far."""
    seen, result = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words, gone = (text or "").split(), set()
        for i in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[i : i + length]), doc_id) < doc_id:
                gone.update(range(i, i + length))
        result[doc_id] = (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def test_passages_match_a_record_of_all_seen(spark):
    r = random.Random(5)
    passages = [[f"p{k}x{i}" for i in range(r.randint(45, 130))] for k in range(8)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(r.randint(0, 4)):
            words += [f"u{r.randrange(9)}" for _ in range(r.randint(0, 60))]
            passage = r.choice(passages)
            words += passage[r.randint(0, 9) : r.randint(40, len(passage))]
        texts.append(r.choice([" ", "\n"]).join(words))
    docs = list(enumerate([None, "", "a " * 300, "a " * 200, *texts, *texts[:20]]))
    frame = documents(spark, docs).selectExpr("*", "'x' as anchor", "'y' as text_key", "'z' as kept").repartition(6)
    rows = remove_repeated_passages(frame).collect()
    expected = without_passages(docs)
    assert {r.doc_id: (r.n_words, r.kept) for r in rows} == expected and len(rows) == len(docs)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept.encode()).hexdigest() for r in rows)
    assert all(r.n_removed == r.n_words - len(r.kept.split()) for r in rows)


def test_passages_where_ids_repeat_or_are_missing(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, a), (1, b), (2, b), (2, a + " end"), (2, a + " end"), (None, a)]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in result) == [
        (0, 60, 0), (1, 60, 0), (1, 60, 0), (2, 60, 60), (2, 61, 60), (2, 61, 60)
    ]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


# --- collocations


def counted(docs, longest):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    return counts, total


def collocations(docs, longest, most):
    counts, total = counted(docs, longest)
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= 10}
    ranked = {}
    for phrase, a in candidates.items():
        lang, *words = phrase

        def inside(longer):
            return longer[0] == lang and any(list(longer[i : i + len(words)]) == words for i in range(1, len(longer) - len(words) + 1))

        if any(len(p) > len(phrase) and 100 * f >= 50 * a and inside(p) for p, f in candidates.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (le * ri), k, le, ri) for k, (le, ri) in enumerate(cuts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)
    }


@pytest.mark.parametrize("longest,most", [(2, 2000), (3, 2000), (4, 15)])
def test_collocations_match_a_plain_count(spark, longest, most):
    r = random.Random(longest)
    phrases = ["New York city", "new york", "of the", "ça va", "Ça va", "out of the blue sky", "a", "b", "c", "\x00", "b\x00"]
    docs = [(None, "en"), ("", None), (" . ", "fr")]
    docs += [("".join(r.choice(phrases) + r.choice([" ", " ", "\t ", ", ", ".\n"]) for _ in range(40)), r.choice(["en", "fr", None])) for _ in range(60)]
    frame = documents(spark, docs, "text string, lang string").selectExpr("*", "1 as n", "2 as phrase", "3 as doc_id").repartition(5)
    rows = find_collocations(frame, longest=longest, most=most).collect()
    assert {*map(tuple, rows)} == collocations(docs, longest, most) and rows


def test_collocations_of_no_documents(spark):
    assert find_collocations(documents(spark, [], "text string, lang string")).count() == 0
