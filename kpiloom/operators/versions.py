"""Versioning: every submission of a company-month is kept and ranked.

Newer means a later receipt date, then a later first landing time; remaining
ties are broken by a hash of the raw values and then the values themselves, so
the ranking is deterministic. All submissions are moved once, to the task of
their company and part of its months, without the columns that follow from others. Sorting and
numbering there spill to disk where a company-month has very many versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.columns import month_part, normalise_code
from kpiloom.operators.cleanse import STAGE_SUBMISSIONS_COLUMNS, stage_flags
from kpiloom.operators.sizing import is_small

VERSION_COLUMNS = [
    "company_id", "period_month", "source_extract_date", "currency", "is_currency_inferred",
    "revenue", "arr", "gross_churn_pct", "headcount", "is_period_under_query", "version_number",
    "is_latest", "version_count", "original_revenue", "original_arr", "original_gross_churn_pct",
    "original_headcount", "original_extract_date", "dq_flags",
]

# Raw values that tell apart distinct rows received on the same day at the same time.
_TIE_BREAK = [
    "raw_company_code", "raw_period_end_date", "raw_currency", "raw_revenue", "raw_arr",
    "raw_gross_churn_pct", "raw_headcount",
]
TIE_PARTS = 32
_ORIGINALS = ["revenue", "arr", "gross_churn_pct", "headcount"]


def _tie_part() -> Column:
    return F.pmod(F.xxhash64(*_TIE_BREAK), F.lit(TIE_PARTS))


def _derived() -> dict[str, Column]:
    """Columns that follow from others, so they need not be moved."""
    return {
        "company_code": normalise_code("raw_company_code"),
        "period_end_date": F.last_day("period_month"),
        "dq_flags": stage_flags("currency_inferred"),
    }


def infer_currency(staged: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """Fill only a null currency from the company's reporting currency, flagged.

    Staged rows that carry their ``reporting_currency`` need no look at the master.
    """
    if "reporting_currency" not in staged.columns:
        master = staged_companies.groupBy(F.col("company_id").alias("_master_id")).agg(
            F.max("reporting_currency").alias("reporting_currency")
        )
        known = F.broadcast(master) if is_small(staged_companies) else master
        joined = staged.join(known, F.col("company_id") == F.col("_master_id"), "left").drop("_master_id")
        return infer_currency(joined, staged_companies).drop("reporting_currency")
    inferred = F.col("currency").isNull() & F.col("reporting_currency").isNotNull()
    return staged.withColumns(
        {
            "currency": F.coalesce("currency", "reporting_currency"),
            "is_currency_inferred": inferred,
            "dq_flags": F.when(
                inferred, F.array_append("dq_flags", F.lit("currency_inferred"))
            ).otherwise(F.col("dq_flags")),
        }
    )


def deal_by_company(rows: DataFrame) -> DataFrame:
    """Rows in the tasks of their company and the part of their month, which stands in ``_month_part``."""
    part = month_part("period_month")
    return rows.repartition("company_id", part).withColumn("_month_part", part)


def rank_versions(rows: DataFrame) -> DataFrame:
    """Add version_number (1 = newest), is_latest, version_count and original values.

    ``rows`` needs the staged columns and first_loaded_at. Null ids (and null
    months) form groups of their own.
    """
    newest_first = Window.partitionBy("company_id", "period_month", "_month_part").orderBy(
        *(F.col(c).desc_nulls_last() for c in ["source_extract_date", "first_loaded_at", "_part", *_TIE_BREAK])
    )
    whole_group = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moved = deal_by_company(rows.drop(*_derived()).withColumn("_part", _tie_part()))
    ranked = moved.select(
        "*",
        F.row_number().over(newest_first).alias("version_number"),
        F.count(F.lit(1)).over(whole_group).alias("version_count"),
        *(F.last(c).over(whole_group).alias(f"original_{c}") for c in _ORIGINALS),
        F.last("source_extract_date").over(whole_group).alias("original_extract_date"),
    )
    ranked = ranked.withColumns({**_derived(), "is_latest": F.col("version_number") == F.lit(1)})
    added = ["version_number", "is_latest", "version_count", *(f"original_{c}" for c in _ORIGINALS), "original_extract_date"]
    return ranked.select(*rows.columns, *added)


def staged_again(ranked: DataFrame) -> DataFrame:
    """The staged submissions from which ``version_submissions`` made these rows."""
    inferred = F.col("is_currency_inferred")
    return ranked.select(
        *STAGE_SUBMISSIONS_COLUMNS, "first_loaded_at", "reporting_currency", "is_currency_inferred"
    ).withColumns(
        {
            "currency": F.when(~inferred, F.col("currency")),
            "dq_flags": F.when(inferred, F.array_remove("dq_flags", "currency_inferred")).otherwise(F.col("dq_flags")),
        }
    ).drop("is_currency_inferred")


def version_submissions(staged: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """Every staged version with currency inferred, ranked, and first-submitted values.

    ``staged`` must carry ``first_loaded_at`` (stage_submissions with
    ``keep_load_time=True``). All staged columns are kept; select
    ``VERSION_COLUMNS`` for the published shape.
    """
    return rank_versions(infer_currency(staged, staged_companies))


def newest_versions(staged: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """The rows and columns of ``latest_versions(version_submissions(...))`` without ranking the older versions.

    Every submission is moved once, to the task of its company-month, and there
    only the newest and the oldest row of each month are kept. Columns that
    follow from others are left behind and derived again for the newest rows,
    which alone need a currency.
    """
    order = ["source_extract_date", "first_loaded_at", "_part", *_TIE_BREAK]
    derived = {**_derived(), "dq_flags": stage_flags()}
    group = ["company_id", "period_month"]
    carried = [c for c in staged.columns if c not in (*group, *order, *derived)]
    moved = staged.withColumn("_part", _tie_part()).select(*group, *order, *carried)
    found = deal_by_company(moved).groupBy(*group, "_month_part").agg(
        F.max(F.struct(*order, *carried)).alias("_newest"),
        F.min(F.struct(*order, *_ORIGINALS)).alias("_oldest"),
        F.count(F.lit(1)).alias("version_count"),
    )
    newest = found.select(*group, "_newest.*", "_oldest", "version_count").withColumns(derived)
    return infer_currency(newest, staged_companies).select(
        *staged.columns,
        "is_currency_inferred",
        F.lit(1).alias("version_number"),
        F.lit(True).alias("is_latest"),
        "version_count",
        F.col("_oldest.source_extract_date").alias("original_extract_date"),
        *(F.col(f"_oldest.{c}").alias(f"original_{c}") for c in _ORIGINALS),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Top version of each company-month."""
    return versions.filter(F.col("is_latest"))
