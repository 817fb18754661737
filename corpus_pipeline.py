"""Prepares a corpus for training: each stage reads what its predecessor kept.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents, so a lost
executor never costs more than the stage at work. ``docs`` is such a Parquet
table; ``folder`` holds the tables that go with it, such as the labels.

Rows with a null source, a null or empty text or unknown extra columns pass
through every stage like any other; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kpiloom.llm.jobs import table, training_labels
from kpiloom.llm.mixing import mixed_documents
from kpiloom.llm.pii import redact
from kpiloom.llm.sentencepieces import encode, read_model
from kpiloom.llm.simhash import keep_one_per_group
from kpiloom.llm.toxicity import remove_toxic
from kpiloom.session import new_run_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the toxicity scorer rejects."""
    return remove_toxic(docs, training_labels(spark, folder))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact(docs)


def in_mixture_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sorts the documents so that sources alternate by their target weights."""
    return mixed_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids per document, and whether they decode to its text.

    ``mixture_file`` and ``mixture_row`` say where the document stood in the
    files of the mixture; sorting by both restores its order.
    """
    placed = docs.select(
        "doc_id",
        "source",
        "text",
        F.col("_metadata.file_name").alias("mixture_file"),
        F.col("_metadata.row_index").alias("mixture_row"),
    )
    return encode(placed, read_model(spark)).select(
        "row.doc_id", "row.source", "row.mixture_file", "row.mixture_row", "ids", "restored"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("mixture", in_mixture_order),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_run_path(spark, "corpus", f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
