"""Toxicity, mixing, token and vector operators on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece

from kpiloom.llm.components import connected_components
from kpiloom.llm.mixing import mix, mixed_documents
from kpiloom.llm.packing import best_fit_decreasing, pack, read_ranks, tokenizer
from kpiloom.llm.sentencepieces import Codec, decode, default_model, encode, read_model
from kpiloom.llm.toxicity import fit_toxicity, remove_toxic
from kpiloom.llm.vectors import audited_recall, near_duplicate_vectors


# --- toxicity


def labelled(spark, n=400):
    """Invented texts; the made-up word "grobnik" marks the toxic ones beside a common insult."""
    random.seed(1)
    docs, labels = [(-1, None), (-2, "")], []
    for i in range(n):
        toxic = i % 4 == 0
        words = random.choices(["river", "stone", "green", "you", "walk", "seven", "paper"], k=30)
        if toxic:
            words[random.randint(0, 29)] = random.choice(["grobnik", "idiot"])
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return (
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as features"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_toxicity_is_right_on_unseen_texts(spark):
    docs, labels = labelled(spark)
    scores = {r.row.doc_id: r.score for r in fit_toxicity(docs, labels.where("doc_id < 300")).score(docs).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(right) >= 0.95
    kept = remove_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {-1, -2, 1, 2, 3} <= {r.doc_id for r in kept.collect()}


def test_toxicity_without_both_labels_is_their_share(spark):
    docs, labels = labelled(spark, 8)
    assert {r.score for r in fit_toxicity(docs, labels.where("toxic = 0")).score(docs).collect()} == {0.0}
    assert {r.score for r in fit_toxicity(docs, labels.where("false")).score(docs).collect()} == {0.5}


# --- mixing


def test_sources_stay_within_one_block_of_their_share(spark):
    sizes = {"big": 900, "mid": 250, "small": 60, None: 40}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string").selectExpr("*", "0 as slot", "'x' as phases")
    placed = mix(docs, block_rows=4, slots=20).collect()
    assert sorted(r.row.doc_id for r in placed) == list(range(len(rows)))
    assert len({r.position for r in placed}) == len(rows)
    weights = {r.row.source: r.weight for r in placed}
    blocks = {r.slot: r.row.source for r in placed}
    assert sorted(blocks) == list(range(len(blocks)))
    left = {s: -(-n // 4) for s, n in sizes.items()}
    done, total = dict.fromkeys(sizes, 0), sum(weights.values())
    for slot in range(total * min(left[s] // weights[s] for s in sizes)):
        done[blocks[slot]] += 1
        assert all(abs(done[s] - (slot + 1) * weights[s] / total) < 1 for s in sizes)
    ordered = mixed_documents(docs)
    assert ordered.columns == docs.columns
    assert mix(docs.where("false")).count() == 0


def test_sources_follow_the_weights_set_for_them(spark):
    rows = [(i, s) for i, s in enumerate(["a"] * 60 + ["b"] * 60 + [None] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    placed = sorted(mix(docs, block_rows=1, weights={"a": 3, "b": 2}).collect(), key=lambda r: r.position)
    assert len(placed) == 180
    for n in range(1, 61):  # until the first source ends, each is less than a block from its share
        taken = [r.row.source for r in placed[:n]]
        assert all(abs(taken.count(source) - n * weight / 6) < 1 for source, weight in [("a", 3), ("b", 2), (None, 1)])
    with pytest.raises(ValueError):
        mix(docs, weights={"a": 0})


# --- sentence pieces


def test_long_white_space_is_encoded_once_for_each_length():
    text = " " * 200_000
    c = Codec(open(default_model(), "rb").read())
    ends, parts, start, enter, calls = c.cuts(text, 32_768), [], 0, [0], []
    pieces, c.pieces = c.pieces, lambda stretch: calls.append(stretch) or pieces(stretch)
    for end in ends:
        leave = c.reaches(text, end) if end < len(text) else [0]
        parts.append(c.transfer(text[start : end + leave[-1]], enter, leave, end - start))
        start, enter = end, leave
    assert c.combine(parts).tolist() == pieces(text).tolist()
    assert len(calls) <= 2 * c.longest * len(ends)


def test_pieces_are_the_librarys_and_restore_the_text(spark):
    random.seed(2)
    texts = [None, "", " ", "▁a▁", "x\r\n y", "日本語" * 900, "aaaa" * 900, " " * 3000 + "x", "a  b   c " * 300]
    texts += ["".join(random.choices("abcdeftheing0123", k=5000))]
    texts += ["".join(random.choices(["the", "ing", "on", " ", "\n", "a", "00"], k=random.randint(0, 3000))) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as key")
    model = read_model(spark)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = encode(docs, model, chunk_chars=700).select(
        "row.doc_id", "ids", "restored", decode("ids", model).alias("back")
    ).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert r.back == text and r.restored
        if text is not None and "▁" not in text:
            assert r.ids == library.encode(text)


# --- packing


def test_best_fit_decreasing_matches_a_linear_search():
    random.seed(3)
    for _ in range(200):
        length = random.choice([1, 7, 16, 100])
        sizes = [random.randint(1, length) for _ in range(random.randint(0, 50))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fitting = [room for room in rooms if room >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else length) - size)
        rows = best_fit_decreasing(sizes, length)
        assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
        assert sorted(length - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


def test_packed_rows_hold_every_token_once(spark):
    random.seed(4)
    texts = [None, "", "<|endoftext|>", *(" ".join(random.choices(["tree", "é", "12", "\n"], k=random.randint(1, 400))) for _ in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    ranks = read_ranks(spark)
    found = {}
    for r in pack(docs, ranks, row_tokens=64, group_tokens=3000).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and r.cu_seqlens[-1] == r.n_tokens
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[offset] = ids[a:b]
    for i, text in enumerate(texts):
        ids = np.concatenate([found[i][k] for k in sorted(found[i])]).tolist()
        assert ids[-1] == 50256 and tokenizer(ranks).decode(ids[:-1]) == (text or "")
    assert pack(docs.where("false"), ranks).count() == 0


# --- vectors and components


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component_id for r in rows} == (
        dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100) | dict.fromkeys(range(200, 203), 200)
    )
    assert len(rows) == 41 + 60 + 3


def test_vector_groups_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 24))
    x = np.vstack([random.normal(size=(500, 24)), *(c + random.normal(size=(60, 24)) * 0.15 for c in centres)])
    x = np.vstack([x, x[:40], 2 * x[40:50]])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    n = len(rows)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "1 as v")
    groups = near_duplicate_vectors(vectors, shard_rows=200).cache()
    found = {r.vec_id: r for r in groups.collect()}
    assert len(found) == len(rows)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    links = np.array([found[i].n_links for i in range(n)])
    assert links.tolist() == close.sum(1).tolist()
    assert audited_recall(vectors.where(f"vec_id < {n}"), groups) == 1
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in found)
    assert all(found[n + i].n_links == 0 and found[n + i].kept for i in range(len(odd)))
    assert near_duplicate_vectors(vectors.where("false")).count() == 0


def test_no_link_is_lost_in_a_large_group_or_between_lone_pairs(spark):
    random = np.random.default_rng(6)
    group = random.normal(size=64) + random.normal(size=(1500, 64)) * 0.3
    lone = random.normal(size=(1000, 64))
    x = np.vstack([group, lone, lone + random.normal(size=lone.shape) * 0.45])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors, shard_rows=300).collect()}
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    assert close[:1500].sum() > 1_000_000 and close[1500:].sum() > 1000
    assert [found[i].n_links for i in range(len(x))] == close.sum(1).tolist()
    component = np.array([found[i].component_id for i in range(len(x))])
    a, b = np.nonzero(close)
    assert (component[a] == component[b]).all()
