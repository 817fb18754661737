"""Landing of delivered files and load reconciliation jobs.

The landing table is append-only and lives under the shared folder. Beside it
lies a small table with one row per file that was loaded or rejected: a re-run
finds every checksum there, treats the files as duplicates and appends nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.config import DEFAULT
from kpiloom.operators import changes
from kpiloom.operators.typed import type_submissions
from kpiloom.plans.build import Build
from kpiloom.sources import files as kpi_files
from kpiloom.sources.storage import exists, job_path, names, read_stored
from kpiloom.sources.tables import Inputs, conform, read_table

# Load cut-off of the earlier extract that diff_extracts compares against.
DIFF_CUTOFF = dt.datetime(2026, 6, 30, 23, 59, 59, 999999)

LANDED_SCHEMA = (
    "company_code string, period_month string, period_end_date string, currency string, "
    "revenue string, arr string, gross_churn_pct string, headcount string, "
    "source_extract_date string, file_name string, file_checksum string, extract_date date, "
    "row_number int"
)
TYPED_SCHEMA = (
    "company_code string, period_month string, period_end_date date, currency string, revenue bigint, arr bigint, "
    "gross_churn_pct double, headcount int, source_extract_date date, file_name string, file_row int, "
    "loaded_at timestamp_ntz, unconverted_columns array<string>, unconverted_texts array<string>"
)
FILES_SCHEMA = "file_name string, received_at timestamp_ntz, file_checksum string, outcome string, batch int"


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table's rows (empty when nothing has landed yet)."""
    return read_stored(spark, f"{landing}/rows", LANDED_SCHEMA)


def land_batch(spark: SparkSession, delivered: DataFrame, landing: str) -> int:
    """Judge a batch of delivered files and append what it adds; returns rows appended.

    A file is a duplicate when an accepted file of this batch received earlier
    has the same bytes, or when its checksum has already landed.

    ``files`` holds one row per file that was loaded or rejected. A batch writes
    its rows first and then its files, each to a folder of the batch's number,
    so that a batch stopped halfway is written again in the same place.
    """
    files = read_stored(spark, f"{landing}/files", FILES_SCHEMA)
    number = (files.agg(F.max("batch")).first()[0] or 0) + 1
    judged = kpi_files.judge_files(delivered)
    already = files.filter(F.col("outcome") == F.lit("loaded")).select("file_checksum")
    outcomes = kpi_files.file_outcomes(judged.select(*kpi_files.VERDICT_COLUMNS), already)
    known = files.select("file_name", "file_checksum", "outcome")
    news = outcomes.filter(F.col("outcome") != F.lit("duplicate")).join(
        known, ["file_name", "file_checksum", "outcome"], "left_anti"
    )
    news = news.select("file_name", "received_at", "file_checksum", "outcome").persist()
    try:
        if news.isEmpty():
            return 0
        loaded = news.filter(F.col("outcome") == F.lit("loaded")).select("file_name")
        rows = kpi_files.landed_rows(judged.join(loaded, "file_name", "left_semi"))
        path = f"{landing}/rows/batch={number}"
        rows.write.mode("overwrite").parquet(path)
        news.write.mode("overwrite").parquet(f"{landing}/files/batch={number}")
        return spark.read.schema(LANDED_SCHEMA).parquet(path).count()
    finally:
        news.unpersist()


def read_rejected(spark: SparkSession, landing: str) -> DataFrame:
    """Every rejected file once, with the rule that rejected it."""
    files = read_stored(spark, f"{landing}/files", FILES_SCHEMA).filter(F.col("outcome").startswith("rejected_"))
    return files.select("file_name", "received_at", "file_checksum", F.col("outcome").alias("reason"))


def land_kpi_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every distinct valid delivered file once; returns the landed rows."""
    landing = job_path(spark, "landing", folder)
    land_batch(spark, read_table(spark, folder, "extract_files"), landing)
    return read_landed(spark, landing)


def validate_kpi_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file with its load outcome."""
    return kpi_files.validate_files(read_table(spark, folder, "extract_files"))


def column_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and per-column checksum of the landed submissions."""
    return changes.column_checksums(read_table(spark, folder, "kpi_submissions"))


def diff_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Submission keys added or edited since the load cut-off."""
    return changes.diff_extracts(read_table(spark, folder, "kpi_submissions"), DIFF_CUTOFF)


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Warn when submissions are empty or a month got no extract by day 12."""
    p = DEFAULT
    return changes.check_freshness(
        read_table(spark, folder, "kpi_submissions"), p.history_start, p.as_of_date, p.freshness_days
    )


def restatement_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every superseded version beside the version that replaced it."""
    return changes.restatement_log(Build.from_folder(spark, folder).versions)


def typed_submissions(spark: SparkSession, landing: str) -> DataFrame:
    """The landed rows as typed submissions, those of new landing batches typed first.

    Each landing batch is typed into a folder of its own number, so a batch
    stopped halfway is written again in the same place and none is added twice.
    """
    done = set(names(spark, f"{landing}/typed"))
    files = read_stored(spark, f"{landing}/files", FILES_SCHEMA).filter(F.col("outcome") == F.lit("loaded"))
    for batch in names(spark, f"{landing}/files"):
        complete = exists(spark, f"{landing}/typed/{batch}/_SUCCESS")
        if batch.startswith("batch=") and not (batch in done and complete):
            landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{landing}/rows/{batch}")
            received = files.filter(F.col("batch") == int(batch.removeprefix("batch="))).select("file_name", "received_at")
            typed = type_submissions(landed.join(received, "file_name"))
            typed.write.mode("overwrite").parquet(f"{landing}/typed/{batch}")
    return read_stored(spark, f"{landing}/typed", TYPED_SCHEMA)


def type_landed_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivered files and give their rows as typed submissions."""
    land_kpi_files(spark, folder)
    return typed_submissions(spark, job_path(spark, "landing", folder))


def build_with_deliveries(spark: SparkSession, folder: str) -> Build:
    """A build over the submissions table together with the typed rows of delivered files."""
    inputs = Inputs.from_folder(spark, folder)
    delivered = conform(type_landed_submissions(spark, folder), "kpi_submissions")
    return Build(replace(inputs, submissions=inputs.submissions.unionByName(delivered)))
