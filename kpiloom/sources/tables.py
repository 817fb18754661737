"""Raw input tables.

Each table is read with its documented columns and types only, so a Parquet
scan reads exactly the columns a job needs (Catalyst prunes the rest) and a
drifted source type fails here rather than deep inside a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Documented columns and Spark types of every raw table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "portfolio_companies": [
        ("company_id", "string"), ("company_code", "string"), ("company_name", "string"),
        ("fund", "string"), ("sector", "string"), ("hq_country", "string"),
        ("reporting_currency", "string"), ("investment_date", "date"),
        ("status", "string"), ("exit_date", "date"),
    ],
    "kpi_submissions": [
        ("company_code", "string"), ("period_month", "string"), ("period_end_date", "date"),
        ("currency", "string"), ("revenue", "bigint"), ("arr", "bigint"),
        ("gross_churn_pct", "double"), ("headcount", "int"), ("source_extract_date", "date"),
        ("file_name", "string"), ("file_row", "int"), ("loaded_at", "timestamp_ntz"),
    ],
    "fx_rates": [
        ("month", "string"), ("from_ccy", "string"), ("to_ccy", "string"),
        ("rate", "double"), ("rate_source", "string"),
    ],
    "code_aliases": [
        ("raw_code", "string"), ("company_id", "string"), ("valid_from", "string"),
        ("valid_to", "string"), ("reason", "string"), ("approved_by", "string"),
    ],
    "currency_aliases": [("raw_currency", "string"), ("currency", "string"), ("reason", "string")],
    "kpi_overrides": [
        ("company_id", "string"), ("metric", "string"), ("period_month", "string"),
        ("corrected_value", "double"), ("reason", "string"), ("approved_by", "string"),
    ],
    "fx_overrides": [
        ("month", "string"), ("from_ccy", "string"), ("rate", "double"),
        ("reason", "string"), ("approved_by", "string"),
    ],
    "delivery_files": [
        ("file_name", "string"), ("sender", "string"), ("dataset", "string"),
        ("received_at", "timestamp_ntz"), ("content", "binary"),
    ],
    "extract_files": [("file_name", "string"), ("received_at", "timestamp_ntz"), ("content", "binary")],
}

# The nine columns a company template delivers, in template order.
SOURCE_COLUMNS = [name for name, _ in SCHEMAS["kpi_submissions"][:9]]


def ddl(table: str) -> str:
    """The table's schema as a DDL string."""
    return ", ".join(f"{name} {kind}" for name, kind in SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's documented columns, cast to the documented types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in SCHEMAS[table]])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with the documented schema."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return conform(spark.read.schema(ddl(table)).parquet(path), table)


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a delivered CSV extract or reviewed config file with a pinned schema.

    UTF-8, a header line, double-quoted fields that may hold commas. A
    header-only file is a valid, empty table.
    """
    return (
        spark.read.schema(ddl(table))
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


@dataclass(frozen=True)
class Inputs:
    """The raw tables one build reads."""

    companies: DataFrame
    submissions: DataFrame
    rates: DataFrame
    code_aliases: DataFrame
    currency_aliases: DataFrame
    kpi_overrides: DataFrame
    fx_overrides: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Read every raw table from one folder of ``<table>.parquet`` files."""
        def read(name: str) -> DataFrame:
            return read_table(spark, folder, name)

        return cls(
            companies=read("portfolio_companies"),
            submissions=read("kpi_submissions"),
            rates=read("fx_rates"),
            code_aliases=read("code_aliases"),
            currency_aliases=read("currency_aliases"),
            kpi_overrides=read("kpi_overrides"),
            fx_overrides=read("fx_overrides"),
        )

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str, submissions: DataFrame) -> "Inputs":
        """The master, rates and reviewed corrections as CSV files named ``<table>.csv``, beside typed submissions."""
        def read(name: str) -> DataFrame:
            return read_extract(spark, f"{folder.rstrip('/')}/{name}.csv", name)

        return cls(
            companies=read("portfolio_companies"),
            submissions=submissions,
            rates=read("fx_rates"),
            code_aliases=read("code_aliases"),
            currency_aliases=read("currency_aliases"),
            kpi_overrides=read("kpi_overrides"),
            fx_overrides=read("fx_overrides"),
        )
