"""Data-quality checks as DataFrame operators.

Each check returns its violations as rows (empty means pass). They run against
production data on every build, so they are written like any other job:
aggregations aggregate partially before shuffling, anti joins go against the
smaller, de-duplicated side, and nothing is collected except the final counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.columns import count_when, is_code_form, key_text


def check_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Key values occurring more than once (nulls equal): check_name, key_value, copies."""
    dupes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return dupes.select(
        F.lit(name).alias("check_name"), key_text(keys).alias("key_value"), F.col("copies").cast("bigint")
    )


def count_violations(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One row per rule (name, severity, condition) with its number of rows, all counted in one pass."""
    counts = df.agg(*(count_when(condition).alias(f"_{i}") for i, (_, _, condition) in enumerate(rules)))
    named = (
        F.struct(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), F.col(f"_{i}").alias("violations"))
        for i, (name, severity, _) in enumerate(rules)
    )
    return counts.select(F.inline(F.array(*named)))


def unaccepted(column: str, accepted: Sequence[str]) -> Column:
    """Whether a value is neither null nor one of those accepted."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*accepted)


def check_accepted(df: DataFrame, column: str, accepted: Sequence[str], name: str) -> DataFrame:
    """Offending non-null values with their row counts: check_name, value, rows."""
    bad = df.filter(unaccepted(column, accepted))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("check_name"), "value", "rows"
    )


def check_references(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null child values absent from the parent key, with the child rows carrying each.

    The child is reduced to one row per value before the anti join, so the
    join sees at most one row per company, however skewed the submissions are.
    """
    counts = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(column))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return counts.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_spine_covered(spine: DataFrame, fact: DataFrame) -> DataFrame:
    """Expected company-months missing from the fact."""
    return spine.select("company_id", "period_month").join(
        fact.select("company_id", "period_month"), ["company_id", "period_month"], "left_anti"
    )


def check_rollup_reconciles(rollup: DataFrame, abs_tol: float, rel_tol: float) -> DataFrame:
    """Months whose fund ARR totals do not add up to the portfolio ARR total."""
    per_month = rollup.groupBy("period_month").agg(
        F.sum(F.when(F.col("node_type") == F.lit("fund"), F.col("arr_gbp"))).alias("fund_arr"),
        F.max(F.when(F.col("node_type") == F.lit("portfolio"), F.col("arr_gbp"))).alias("portfolio_arr"),
    )
    diff = F.abs(F.coalesce("fund_arr", F.lit(0.0)) - F.coalesce("portfolio_arr", F.lit(0.0)))
    limit = F.greatest(F.lit(abs_tol), F.lit(rel_tol) * F.abs(F.coalesce("portfolio_arr", F.lit(0.0))))
    return per_month.filter(diff > limit).select("period_month", "fund_arr", "portfolio_arr")


def check_rate_moves(staged_rates: DataFrame, limit: float) -> DataFrame:
    """Rate moves above ``limit`` against the previous row of the same currency.

    The previous row is compared even across a gap in months. A move away from
    a zero rate has no percentage and is reported explicitly.
    """
    w = Window.partitionBy("from_ccy").orderBy("rate_month")
    moves = staged_rates.select(
        "rate_month",
        "from_ccy",
        "rate",
        F.lag("rate").over(w).alias("prev_rate"),
        F.row_number().over(w).alias("_position"),
    ).withColumn("pct_change", F.col("rate") / F.nullif(F.col("prev_rate"), F.lit(0.0)) - F.lit(1.0))
    breach = (F.abs("pct_change") > F.lit(limit)) | (
        (F.col("prev_rate") == F.lit(0.0)) & (F.col("rate") != F.lit(0.0))
    )
    return moves.filter((F.col("_position") > 1) & breach).select(
        "rate_month", "from_ccy", "rate", "prev_rate", "pct_change"
    )


def contradicts_status() -> Column:
    """Whether a fact row has GBP values when not reported, or lacks them when reported."""
    reported = F.col("reporting_status") == F.lit("reported")
    any_value = F.col("revenue_gbp").isNotNull() | F.col("arr_gbp").isNotNull()
    any_missing = F.col("revenue_gbp").isNull() | F.col("arr_gbp").isNull()
    return (~reported & any_value) | (reported & any_missing)


def check_values_match_status(fact: DataFrame) -> DataFrame:
    """Fact rows with GBP values when not reported, or missing them when reported."""
    return fact.filter(contradicts_status()).select(
        "company_id", "period_month", "reporting_status", "revenue_gbp", "arr_gbp"
    )


def check_code_format(raw_submissions: DataFrame) -> DataFrame:
    """Raw codes (null included) not of the expected form, with their UTF-8 bytes in hex."""
    code = F.col("company_code")
    bad = raw_submissions.filter(code.isNull() | ~is_code_form(code))
    return bad.groupBy("company_code").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "company_code", F.hex("company_code").alias("code_hex"), "rows"
    )


def check_duplicate_overrides(kpi_overrides: DataFrame) -> DataFrame:
    """Reviewed overrides giving one metric of one company-month more than once."""
    return (
        kpi_overrides.groupBy("company_id", "metric", "period_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.countDistinct("corrected_value").cast("bigint").alias("distinct_values"),
        )
        .filter(F.col("rows") > 1)
    )


def check_outlier_flags(latest: DataFrame) -> DataFrame:
    """Latest company-months flagged as headcount or churn outliers, with the value."""
    head = latest.filter(F.col("is_headcount_outlier")).select(
        F.lit("headcount_outlier").alias("check_name"),
        "company_id",
        "period_month",
        F.col("headcount").cast("double").alias("value"),
    )
    churn = latest.filter(F.col("is_churn_value_outlier")).select(
        F.lit("churn_value_outlier").alias("check_name"),
        "company_id",
        "period_month",
        F.col("gross_churn_pct").cast("double").alias("value"),
    )
    return head.unionByName(churn)


def check_missing_months(fact: DataFrame) -> DataFrame:
    """Expected company-months whose submission is overdue."""
    return fact.filter(F.col("reporting_status") == F.lit("missing")).select(
        "company_id", "period_month", "submission_due_date", "fund"
    )


def schema_mismatches(df: DataFrame, expected: Sequence[tuple[str, str]], table: str) -> list[tuple]:
    """(table, column, expected type, actual type) for each differing column.

    A missing column has a null actual type and an extra one a null expected
    type. Reads only the schema, never the data.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_types = dict(actual)
    expected_types = dict(expected)
    out = []
    for name, kind in expected:
        got = actual_types.get(name)
        if got != kind:
            out.append((table, name, kind, got))
    for name, kind in actual:
        if name not in expected_types:
            out.append((table, name, None, kind))
    return out
