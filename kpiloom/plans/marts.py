"""Named jobs over the staged tables and the marts.

Each job takes a SparkSession and the folder holding the raw tables and returns
a lazy DataFrame with the documented columns, built with the default
parameters. The ``*_for`` variants take a ``Build`` so callers can choose other
parameters or reuse materialised stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.config import Params
from kpiloom.functions.columns import count_when
from kpiloom.operators import cleanse, corrections, fact, latest, rollup, spine, versions
from kpiloom.plans.build import Build


def stage_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned company master."""
    return Build.from_folder(spark, folder).companies.select(*cleanse.STAGE_COMPANIES_COLUMNS)


def stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned FX rates with reviewed overrides applied."""
    return Build.from_folder(spark, folder).rates


def rates_with_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per month and currency with GBP at 1.0 for every month."""
    b = Build.from_folder(spark, folder)
    return cleanse.rates_with_identity(b.rates, b.params.target_currency)


def company_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio -> fund -> company hierarchy."""
    return cleanse.company_dimension(Build.from_folder(spark, folder).companies)


def pivot_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed metric corrections as one wide row per company and month."""
    return cleanse.pivot_overrides(Build.from_folder(spark, folder).inputs.kpi_overrides)


def stage_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed submissions with every fix flagged."""
    return Build.from_folder(spark, folder).submissions


def version_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version ranked newest first, with first-submitted values."""
    return Build.from_folder(spark, folder).versions.select(*versions.VERSION_COLUMNS)


def latest_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version per company-month with rate and outlier flags."""
    return Build.from_folder(spark, folder).latest.select(*latest.LATEST_COLUMNS)


def company_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected company-month."""
    return Build.from_folder(spark, folder).spine.select(*spine.SPINE_COLUMNS)


def company_month_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per expected company-month with status, values and audit flags."""
    return Build.from_folder(spark, folder).fact.select(*fact.FACT_COLUMNS)


def company_growth(spark: SparkSession, folder: str) -> DataFrame:
    """MoM / YoY growth and complete LTM revenue per company-month."""
    return Build.from_folder(spark, folder).fact.select(*fact.GROWTH_COLUMNS)


def company_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-versus-first restatement flags, original values and deltas."""
    return Build.from_folder(spark, folder).fact.select(*fact.RESTATEMENT_COLUMNS)


def portfolio_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the portfolio row and one row per fund."""
    return Build.from_folder(spark, folder).rollup


FUND_ARR_COLUMNS = [
    "period_month", "node_type", "node_name", "companies_expected", "companies_reported",
    "arr_gbp", "arr_growth_mom_lfl_pct", "arr_growth_yoy_lfl_pct",
]


def fund_arr_lfl_growth_for(b: Build) -> DataFrame:
    return b.rollup.select(*FUND_ARR_COLUMNS)


def fund_arr_lfl_growth(spark: SparkSession, folder: str) -> DataFrame:
    """ARR in GBP and like-for-like ARR growth per fund and for the portfolio."""
    return fund_arr_lfl_growth_for(Build.from_folder(spark, folder))


def reporting_status_counts_for(b: Build) -> DataFrame:
    return b.fact.groupBy("period_month", "reporting_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("companies")
    )


def reporting_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Expected company-months per month and reporting status."""
    return reporting_status_counts_for(Build.from_folder(spark, folder))


def portfolio_headcount_flags_for(b: Build) -> DataFrame:
    return b.rollup.filter(F.col("node_type") == F.lit("portfolio")).select(
        "period_month", "headcount", "companies_headcount_flagged"
    )


def portfolio_headcount_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Included portfolio headcount beside the number of flagged companies, per month."""
    return portfolio_headcount_flags_for(Build.from_folder(spark, folder))


def restatement_counts_for(b: Build) -> DataFrame:
    return b.fact.groupBy("period_month", "fund").agg(
        count_when(F.col("is_restated")).alias("companies_restated"),
        count_when(F.col("is_revenue_restated")).alias("revenue_restated"),
        count_when(F.col("is_arr_restated")).alias("arr_restated"),
        count_when(F.col("is_gross_churn_restated")).alias("churn_restated"),
        count_when(F.col("is_headcount_restated")).alias("headcount_restated"),
    )


def restatement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Companies restating any metric, and each metric, per month and fund."""
    return restatement_counts_for(Build.from_folder(spark, folder))


def submission_timeliness_for(b: Build) -> DataFrame:
    first = b.latest.select(
        F.col("company_id").alias("_l_id"),
        F.col("period_month").alias("_l_month"),
        F.col("original_extract_date").alias("first_received"),
    )
    joined = b.spine.join(
        first,
        (F.col("company_id") == F.col("_l_id")) & (F.col("period_month") == F.col("_l_month")),
        "left",
    )
    days = F.datediff("first_received", "submission_due_date")
    return joined.select(
        "company_id",
        "period_month",
        "submission_due_date",
        "first_received",
        days.cast("int").alias("days_after_due"),
        (days <= F.lit(0)).alias("on_time"),
    )


def submission_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the due date and the first submission, per expected company-month."""
    return submission_timeliness_for(Build.from_folder(spark, folder))


def as_of_series(first: dt.date, last: dt.date, day: int = 11) -> list[dt.date]:
    """The given day of every month from ``first``'s month to ``last``'s month."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, day))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def reporting_status_as_of_series_for(b: Build, as_of_dates: list[dt.date]) -> DataFrame:
    """Status counts of the fact as it would be built on each as-of date.

    Only the spine's last month and the not-yet-reported / missing split depend
    on the as-of date; the latest versions do not (every submission counts,
    whatever its receipt date). So the fact is built once on the spine of the
    latest as-of date, counted per month and as-of-independent status, and only
    those few counts are expanded over the as-of dates.
    """
    widest = b.params.with_(as_of_date=max(as_of_dates))
    grid = spine.expected_months(b.companies, widest)
    dense = fact.densify(grid, b.latest)
    submitted = F.col("l_source_extract_date").isNotNull()
    base = fact.reporting_status(
        submitted,
        F.col("l_is_period_under_query"),
        F.col("l_fx_rate"),
        F.col("is_exit_month"),
        F.lit(None).cast("date"),
        F.col("submission_due_date"),
    )
    counts = dense.groupBy(
        "period_month", "submission_due_date", base.alias("_base")
    ).agg(F.count(F.lit(1)).alias("_n"))
    runs = F.explode(F.array(*[F.lit(d) for d in sorted(as_of_dates)])).alias("as_of_date")
    expanded = counts.select("*", runs).filter(
        F.col("period_month") <= F.add_months(F.trunc("as_of_date", "month"), -1)
    )
    status = (
        F.when(F.col("_base") != F.lit("missing"), F.col("_base"))
        .when(F.col("as_of_date") <= F.col("submission_due_date"), F.lit("not_yet_reported"))
        .otherwise(F.lit("missing"))
    )
    return expanded.groupBy("as_of_date", status.alias("reporting_status")).agg(
        F.sum("_n").cast("bigint").alias("companies")
    )


def reporting_status_as_of_series(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts replayed for a run on the 11th of every month of history."""
    b = Build.from_folder(spark, folder)
    dates = as_of_series(dt.date(2024, 10, 11), dt.date(2026, 9, 11))
    return reporting_status_as_of_series_for(b, dates)


def override_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed metric corrections that change nothing, with the reason."""
    b = Build.from_folder(spark, folder)
    return corrections.override_coverage(b.inputs.kpi_overrides, b.staged, b.inputs.companies)


def fx_rate_identity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected month, and whether the rate table holds GBP's own rate for it."""
    b = Build.from_folder(spark, folder)
    grid = spine.expected_months(b.companies, b.params, keep=["reporting_currency"])
    target = b.params.target_currency
    return corrections.fx_rate_identity_gaps(grid, cleanse.rates_with_identity(b.rates, target), target)
