"""The jobs over a folder of tables, and the corpus pipeline, on documents made up for the tests."""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from kpiloom.llm import jobs

WORDS = ["river", "stone", "green", "walk", "seven", "paper", "quiet", "lamp", "north", "bread", "cloud", "table"]


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Every fourth document holds insults; 900 copies document 1 and 901 holds an invented address."""
    r = random.Random(4)
    docs = []
    for i in range(400):
        words = r.choices(WORDS, k=60)
        if i % 4 == 0:
            words[5:8] = ["you", "idiot", "moron"]
        docs.append((i, " ".join(words), "en", r.choice(["web", "books", None])))
    docs += [(900, docs[1][1], "en", "web"), (901, " ".join(r.choices(WORDS, k=40)) + " ann@mail.example.com", "en", "web")]
    docs += [(902, None, None, None), (903, "", "en", "web")]
    return write(spark, tmp_path_factory.mktemp("corpus"), docs, [(i, 1, int(i % 4 == 0)) for i in range(400)])


def test_the_quality_job_fails_short_and_repetitive_texts(spark, tmp_path):
    texts = [" ".join(f"w{i}" for i in range(30)), "too few words", "same words again and again here now then " * 9, None]
    write(spark, tmp_path, [(i, t, "en", "web") for i, t in enumerate(texts)], [])
    rows = {r.doc_id: r for r in jobs.quality_ledger(spark, str(tmp_path)).collect()}
    assert [rows[i].base_failed for i in range(4)] == [False, True, True, True]
    assert [rows[i].n_words for i in range(4)] == [30, 3, 72, 0] and not any(rows[i].kept for i in (1, 2, 3))


def test_the_toxicity_job_marks_what_was_held_out(spark, folder):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert len(rows) == 404
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.5)
    unseen = [r for r in rows if r.held_out and r.doc_id < 400]
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in unseen) and len(unseen) > 40


def test_the_pipeline_keeps_clean_documents_once(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in range(400) if i % 4} | {901}
    # Null and empty texts are near-duplicates of each other, and so are 1 and its copy.
    assert set(rows) == clean | {902}
    assert all(r.restored for r in rows.values()) and rows[902].ids is None and len(rows[1].ids) >= 60


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
