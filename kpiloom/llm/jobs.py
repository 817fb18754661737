"""Named jobs over a folder of tables, one for each operator of this package.

Each job takes ``(spark, folder)``, reads its whole table and returns one row
per document, vector or packed sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kpiloom.llm.collocations import find_collocations
from kpiloom.llm.licenses import find_licenses
from kpiloom.llm.mixing import mix
from kpiloom.llm.packing import pack, read_ranks
from kpiloom.llm.passages import remove_repeated_passages
from kpiloom.llm.periodic import periodic_runs
from kpiloom.llm.pii import find_pii, fit_pii
from kpiloom.llm.quality_rules import ledger, mask, passes
from kpiloom.llm.sentencepieces import encode, read_model
from kpiloom.llm.simhash import simhash_groups
from kpiloom.llm.suffixes import remove_repeats
from kpiloom.llm.toxicity import fit_toxicity
from kpiloom.llm.vectors import near_duplicate_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from: four in five documents; the others are held out for measuring."""
    return table(spark, folder, "labels").where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return simhash_groups(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a calibrated probability of being toxic."""
    docs = table(spark, folder, "documents")
    scored = fit_toxicity(docs, training_labels(spark, folder)).score(docs)
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data found in it, counted and located."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", find_pii(fit_pii()).alias("found")).select("doc_id", "found.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences that it names or is under."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", find_licenses().alias("found")).select("doc_id", "found.*")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measurements, its failure bits and the strict policy's verdict."""
    basic = F.col("failures").bitwiseAND(F.lit(mask(["too_few_words", "repeated_words"]))) != 0
    return ledger(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        basic.alias("base_failed"),
        passes("strict").alias("kept"),
        "failures",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its slot and position in a mixture of sources by tempered weights."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return mix(docs).select("row.doc_id", "row.source", "weight", "slot", "position")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back its text."""
    model = read_model(spark)
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), model)
    return encoded.select("row.doc_id", F.size("ids").alias("n_pieces"), "ids", "restored")


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token rows of one length."""
    return pack(table(spark, folder, "documents"), read_ranks(spark))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what remains of it without passages that an earlier one holds."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Every document with its periodic runs: how many, the longest one, and hashes of all of them and of the text without them."""
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.col1")).alias("length"),
        "longest.period",
        F.expr("1000 * -longest.col1 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what remains of it without passages of fifty words that an earlier one holds."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(table(spark, folder, "documents"))
