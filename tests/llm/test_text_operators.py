"""Text operators against plain restatements of their rules, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from kpiloom.llm.licenses import evaluate, find_licenses
from kpiloom.llm.pii import find_pii, fit_pii, redact
from kpiloom.llm.quality_rules import POLICIES, RULES, ablations, ledger, mask, passes
from kpiloom.llm.simhash import keep_one_per_group, simhash_groups
from kpiloom.llm.suffixes import CROWDED, find_stretches, remove_repeats, settle, sorted_suffixes, unpacked, with_text

SPACES = " \t\n\x0b\x0c\r"


def documents(spark, texts, extra=""):
    """A documents table; ``extra`` adds columns whose names the operators use themselves."""
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", *(f"'x' as {name}" for name in extra.split()))


def made_up_texts(seed, n, words=("the", "Fox", "jumps", "über", "a", "0", "lazy-dog")):
    random.seed(seed)
    texts = ["".join(random.choice(words) + random.choice([" ", " ", "\n", "\t "]) for _ in range(random.randint(0, 60))) for _ in range(n)]
    return [None, "", " \n ", *texts, *texts[: n // 3], texts[0] + "more"]


# --- near-duplicates by fingerprint


def fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(f"[{SPACES}]+", words) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_simhash_groups_match_all_pairs(spark):
    texts = made_up_texts(1, 60)
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    expected = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = simhash_groups(documents(spark, texts, "fingerprint id component_id")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", expected[i]) for i, p in prints.items()
    }


def test_one_document_of_a_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d", "x y", "a b c d", "A B C D", None, ""], "fingerprint")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_one_row_of_a_group_stays_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "x y"), (2, "a b c d"), (None, "x y"), (None, "p q r"), (None, "p q r"), (3, "p")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert {*map(tuple, kept.collect())} == {(1, "a b c d"), (2, "x y"), (None, "p q r"), (3, "p")} and kept.count() == 4


# --- repeated passages


def without_repeats(texts, length=50):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = bytearray(len(data))
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + length] = b"\1" * length
        seen.update(windows)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        result[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return result


def test_repeated_passages_match_a_scan_of_all_windows(spark):
    random.seed(2)
    passages = ["".join(random.choice("abcd éf") for _ in range(random.randint(30, 160))) for _ in range(9)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 300]
    for _ in range(150):
        parts = [random.choice(passages)[random.randint(0, 25) :] if random.random() < 0.7 else "a" * random.randint(0, 80) for _ in range(random.randint(0, 5))]
        texts.append("".join(parts))
    rows = remove_repeats(documents(spark, texts, "key start n").repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == without_repeats(texts)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)


def test_a_passage_found_everywhere_is_compared_in_small_groups(spark):
    random.seed(7)

    def noise():
        return "".join(random.choices("abcdefgh ", k=70))

    passage = noise() + noise()
    texts = [noise() + passage + noise() for _ in range(3 * CROWDED)]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "version": 0, "text": texts})
    settled = pd.concat(settle(find_stretches([docs])))
    still_open = settled[settled["key"].notna()]
    docs["open"] = docs["doc_id"].map({i: rows.to_dict("records") for i, rows in still_open.groupby("doc_id")})
    docs["open"] = docs["open"].astype(object).where(docs["open"].notna(), None)
    compared = pd.concat(with_text([docs]))
    assert still_open.groupby("key").size().max() > CROWDED
    assert compared[compared["text"].notna()].groupby("key").size().max() <= CROWDED
    rows = remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == without_repeats(texts)


def test_stretches_are_sent_to_each_other_in_few_bytes():
    random.seed(8)
    texts = ["".join(random.choices("abcdefgh ", k=1000)) for _ in range(2000)]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "version": [random.getrandbits(31) for _ in texts], "text": texts})
    sent = pd.concat(find_stretches([docs]))
    stretches = sum(len(unpacked(rows)) for rows in sent["rows"])
    assert stretches > 50 * len(texts) and len(sent) < stretches / 20
    assert len(zlib.compress(b"".join(sent["rows"]), 1)) < 24 * stretches


def test_suffixes_are_sorted_by_their_bytes():
    random.seed(9)
    parts = [bytes(random.choices(b"\0\0ab\xff", k=random.randint(0, 20))) for _ in range(400)]
    sizes = np.array([len(p) for p in parts])
    group = np.array([random.randint(0, 3) for _ in parts])
    order, shared = sorted_suffixes(b"".join(parts), np.cumsum(sizes) - sizes, sizes, group)
    found = [(group[i], parts[i]) for i in order]
    assert found == sorted(found)
    assert shared[0] == -1
    for (g, a), (h, b), n in zip(found, found[1:], shared[1:]):
        assert n == (len(os.path.commonprefix([a, b])) if g == h else -1)


def test_repeats_where_ids_repeat_or_are_missing(spark):
    a, b = "first text " + "abcde" * 15, "another, " + "vwxyz" * 20
    rows = [(1, a), (1, b), (2, b), (2, a), (2, a), (2, None), (None, a)]
    result = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in result) == sorted(
        [(0, len(a), 0), (1, len(a), 0), (1, len(b), 0), (2, len(b), len(b)), (2, len(a), len(a)), (2, len(a), len(a)), (2, 0, 0)]
    )


# --- personal data (all invented)

PERSONAL = [
    "write to ann.lee@mail.example.com, or bob@x.org.uk.",
    "a@b c@d.e@f.g @h.i",
    "from 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
    "call +44 20 7946 0958 or +1 (202) 555-0100, +1 2",
    None,
    "",
    "a" * 50_000,
]


def strict_matches(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in m.group() if d.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_strict_personal_data_matches_the_patterns(spark):
    docs = documents(spark, PERSONAL, "spans")
    rows = docs.select("doc_id", find_pii(fit_pii()).alias("f")).select("doc_id", "f.*").collect()
    assert len(rows) == len(PERSONAL)
    for r in rows:
        text = PERSONAL[r.doc_id] or ""
        expected = strict_matches(text) if len(text) < 1000 else []
        spans = ",".join(f"{k}:{s}:{e}" for k, s, e in expected)
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert {*spans.split(",")} - {""} <= {*r.spans.split(",")}
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
            Counter(k for k, *_ in expected)[k] for k in ("email", "ip", "card", "phone")
        )


def test_redaction_replaces_spans_and_keeps_the_rest(spark):
    docs = documents(spark, PERSONAL).withColumn("n_chars", F.length("text"))
    rows = {r.doc_id: r for r in redact(docs).collect()}
    assert rows[0].text == "write to <EMAIL>, or <EMAIL>."
    assert rows[0].n_chars == len(rows[0].text)
    assert rows[5].text is None and rows[6].text == "" and rows[7].text == PERSONAL[7]


def test_loose_formats_of_every_kind_are_found_in_a_small_table(spark):
    texts = {
        "write to ann.lee (at) example (dot) org. Thanks": "write to <EMAIL>. Thanks",
        "server 2001:db8:85a3:8d3:1319:8a2e:370:7348 is down": "server <IP> is down",
        "credit card 3782 822463 10005 expired": "credit card <CARD> expired",
        "phone: (202) 555-0143, after six": "phone: <PHONE>, after six",
        "they met (at) noon.Then it rained": None,
        "key 00:1b:44:11:3a:b7:5c:0f was cut": None,
        "card 3782 822463 10006 and 4111111111111112": None,
        "from 2024-01-15 to 15.02.2024, 1048576 rows": None,
    }
    rows = {r.doc_id: r.text for r in redact(documents(spark, list(texts))).collect()}
    assert [rows[i] for i in range(len(texts))] == [new or old for old, new in texts.items()]


# --- licences


def test_licence_places_match_a_word_scan(spark):
    random.seed(3)
    named = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    parts = ["MIT ", "license", "Apache", "\n", " ", "é", "General Public", "-", ".", "x"]
    texts = [None, "", *("".join(random.choices(parts, k=40)) for _ in range(200))]
    rows = documents(spark, texts, "labels score").select("doc_id", find_licenses().alias("f")).select("doc_id", "f.*")
    for r in rows.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        places = [(i, label) for p, label in named.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {*r.base_labels.split(",")} <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


@pytest.mark.parametrize(
    "expression, families, permissive",
    [
        ("MIT", {"mit"}, True),
        ("GPL-2.0-only OR MIT", {"gpl", "mit"}, True),
        ("GPL-2.0-only AND MIT", {"gpl", "mit"}, False),
        ("MIT OR GPL-3.0 AND Zlib", {"mit", "gpl", "zlib"}, True),
        ("(MIT OR GPL-3.0) AND LGPL-2.1", {"mit", "gpl", "lgpl"}, False),
        ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, False),
        ("MIT OR", {"mit"}, True),
        (") MIT", set(), False),
        ("", set(), False),
    ],
)
def test_licence_expressions(expression, families, permissive):
    assert evaluate(expression) == (families, permissive)


# --- quality rules


def measured(text):
    words = [w for w in re.split(f"[{SPACES}]+", text or "") if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measurements_match_a_plain_count(spark):
    texts = made_up_texts(4, 80, ("a", "b", "#c", "D|")) + ["x y z " * 40, "same line\nsame line\n same line"]
    rows = ledger(documents(spark, texts, "words lines hashes")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id])
        assert bool(r.failures & mask(["too_few_words"])) == (r.n_words < 20)


def test_policies_and_ablations_agree_with_the_ledger(spark):
    rows = ledger(documents(spark, made_up_texts(5, 60, ("a", "b", "#c", "D|")))).cache()
    bits = [r.failures for r in rows.collect()]
    for name, rules in POLICIES.items():
        assert rows.where(passes(name)).count() == sum(not b & mask(rules) for b in bits)
    costs = {r.rule: (r.n_failed, r.n_only) for r in ablations(rows, "strict").collect()}
    assert costs == {
        r.name: (sum(bool(b & mask([r.name])) for b in bits), sum(b == mask([r.name]) for b in bits)) for r in RULES
    }


# --- empty tables


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [None]).where("doc_id > 0")
    results = [
        simhash_groups(docs), keep_one_per_group(docs), remove_repeats(docs), redact(docs), ledger(docs),
        docs.select(find_licenses()),
    ]
    assert [r.count() for r in results] == [0] * len(results)
