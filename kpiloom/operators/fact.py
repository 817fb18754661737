"""The company x month fact: status, values in the target currency, growth,
last-twelve-month revenue and restatements, on the dense spine of expected months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.config import Params
from kpiloom.functions.columns import empty_flags, growth, ratio

FACT_COLUMNS = [
    "company_id", "period_month", "period_end_date", "company_code", "company_name", "fund",
    "sector", "company_status", "reporting_status", "submission_due_date", "source_extract_date",
    "as_of_date", "currency", "revenue_local", "arr_local", "fx_rate", "revenue_gbp", "arr_gbp",
    "gross_churn_pct", "headcount", "is_headcount_included", "is_churn_value_outlier",
    "is_headcount_outlier", "revenue_per_head_gbp", "dq_flags",
]
GROWTH_COLUMNS = [
    "company_id", "period_month", "arr_gbp_prior_month", "arr_gbp_prior_year",
    "arr_growth_mom_pct", "arr_growth_yoy_pct", "revenue_gbp_prior_month",
    "revenue_gbp_prior_year", "revenue_growth_mom_pct", "revenue_growth_yoy_pct",
    "revenue_ltm_months_available", "revenue_ltm_gbp",
]
RESTATEMENT_COLUMNS = [
    "company_id", "period_month", "is_revenue_restated", "is_arr_restated",
    "is_gross_churn_restated", "is_headcount_restated", "is_restated", "original_extract_date",
    "original_revenue_local", "original_arr_local", "original_gross_churn_pct",
    "original_headcount", "revenue_restatement_delta_local", "arr_restatement_delta_local",
    "gross_churn_restatement_delta_pp", "headcount_restatement_delta",
]
# The published fact: fact columns, then growth and restatement columns without the key.
PUBLISHED_FACT_COLUMNS = FACT_COLUMNS + GROWTH_COLUMNS[2:] + RESTATEMENT_COLUMNS[2:]

# Master columns carried through the spine so the fact needs no join back.
COMPANY_ATTRIBUTES = ["company_code", "company_name", "fund", "sector", "status"]

# Columns of the latest versions that the fact is built from.
LATEST_USED = [
    "source_extract_date", "currency", "fx_rate", "revenue", "arr", "gross_churn_pct", "headcount",
    "is_headcount_outlier", "is_churn_value_outlier", "is_period_under_query", "version_count",
    "original_revenue", "original_arr", "original_gross_churn_pct", "original_headcount",
    "original_extract_date", "dq_flags",
]


def densify(spine: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join of the latest version onto every expected company-month.

    Submissions outside the spine do not appear; a month with no submission has
    null values and empty flags.
    """
    values = latest.select(
        F.col("company_id").alias("_l_id"),
        F.col("period_month").alias("_l_month"),
        *[F.col(c).alias(f"l_{c}") for c in LATEST_USED],
    )
    return spine.join(
        values,
        (F.col("company_id") == F.col("_l_id")) & (F.col("period_month") == F.col("_l_month")),
        "left",
    ).drop("_l_id", "_l_month")


def reporting_status(submitted, under_query, fx_rate, is_exit_month, as_of, due):
    """First match wins: under query, not convertible, reported, not expected,
    not yet reported (as-of on or before the due date), missing."""
    return (
        F.when(submitted & under_query, F.lit("reported_under_query"))
        .when(submitted & fx_rate.isNull(), F.lit("reported_not_convertible"))
        .when(submitted, F.lit("reported"))
        .when(is_exit_month, F.lit("not_expected"))
        .when(as_of <= due, F.lit("not_yet_reported"))
        .otherwise(F.lit("missing"))
    )


def company_month_fact(spine: DataFrame, latest: DataFrame, params: Params) -> DataFrame:
    """The published fact (``PUBLISHED_FACT_COLUMNS``).

    ``spine`` is ``expected_months(..., keep=COMPANY_ATTRIBUTES)``. Growth uses
    lag over the dense spine, so one row back is truly the previous month;
    the windows are partitioned by company and hold one row per expected month.
    """
    df = densify(spine, latest)
    submitted = F.col("l_source_extract_date").isNotNull()
    status = reporting_status(
        submitted,
        F.col("l_is_period_under_query"),
        F.col("l_fx_rate"),
        F.col("is_exit_month"),
        F.col("as_of_date"),
        F.col("submission_due_date"),
    )
    df = df.withColumn("reporting_status", status)
    reported = F.col("reporting_status") == F.lit("reported")
    included = reported
    df = df.withColumns(
        {
            "company_status": F.col("status"),
            "source_extract_date": F.col("l_source_extract_date"),
            "currency": F.col("l_currency"),
            "revenue_local": F.col("l_revenue"),
            "arr_local": F.col("l_arr"),
            "fx_rate": F.col("l_fx_rate"),
            "revenue_gbp": F.when(reported, F.col("l_revenue") * F.col("l_fx_rate")),
            "arr_gbp": F.when(reported, F.col("l_arr") * F.col("l_fx_rate")),
            "gross_churn_pct": F.when(
                F.col("reporting_status").isin("reported", "reported_not_convertible"),
                F.col("l_gross_churn_pct"),
            ),
            "headcount": F.col("l_headcount"),
            "is_headcount_included": included,
            "is_churn_value_outlier": F.coalesce("l_is_churn_value_outlier", F.lit(False)),
            "is_headcount_outlier": F.coalesce("l_is_headcount_outlier", F.lit(False)),
            "dq_flags": F.coalesce(F.col("l_dq_flags"), empty_flags()),
        }
    )
    df = df.withColumn(
        "revenue_per_head_gbp",
        F.when(F.col("is_headcount_included"), ratio("revenue_gbp", "headcount")),
    )

    w = Window.partitionBy("company_id").orderBy("period_month")
    ltm = w.rowsBetween(-(params.ltm_months - 1), 0)
    lags = {}
    for metric in ("arr_gbp", "revenue_gbp"):
        lags[f"{metric}_prior_month"] = F.lag(metric, 1).over(w)
        lags[f"{metric}_prior_year"] = F.lag(metric, 12).over(w)
    df = df.withColumns(lags)
    df = df.withColumns(
        {
            "arr_growth_mom_pct": growth("arr_gbp", "arr_gbp_prior_month"),
            "arr_growth_yoy_pct": growth("arr_gbp", "arr_gbp_prior_year"),
            "revenue_growth_mom_pct": growth("revenue_gbp", "revenue_gbp_prior_month"),
            "revenue_growth_yoy_pct": growth("revenue_gbp", "revenue_gbp_prior_year"),
            "revenue_ltm_months_available": F.count("revenue_gbp").over(ltm).cast("bigint"),
            "_ltm_sum": F.sum("revenue_gbp").over(ltm),
        }
    )
    df = df.withColumn(
        "revenue_ltm_gbp",
        F.when(F.col("revenue_ltm_months_available") == F.lit(params.ltm_months), F.col("_ltm_sum")),
    )

    multi = F.col("l_version_count") > F.lit(1)

    def restated(latest_col: str, original_col: str):
        return F.coalesce(multi & ~F.col(latest_col).eqNullSafe(F.col(original_col)), F.lit(False))

    pairs = {
        "revenue": ("l_revenue", "l_original_revenue"),
        "arr": ("l_arr", "l_original_arr"),
        "gross_churn": ("l_gross_churn_pct", "l_original_gross_churn_pct"),
        "headcount": ("l_headcount", "l_original_headcount"),
    }
    flags = {f"is_{name}_restated": restated(*cols) for name, cols in pairs.items()}
    df = df.withColumns(flags)
    df = df.withColumns(
        {
            "is_restated": F.col("is_revenue_restated")
            | F.col("is_arr_restated")
            | F.col("is_gross_churn_restated")
            | F.col("is_headcount_restated"),
            "original_extract_date": F.when(multi, F.col("l_original_extract_date")),
            "original_revenue_local": F.when(multi, F.col("l_original_revenue")),
            "original_arr_local": F.when(multi, F.col("l_original_arr")),
            "original_gross_churn_pct": F.when(multi, F.col("l_original_gross_churn_pct")),
            "original_headcount": F.when(multi, F.col("l_original_headcount")),
            "revenue_restatement_delta_local": F.when(multi, F.col("l_revenue") - F.col("l_original_revenue")),
            "arr_restatement_delta_local": F.when(multi, F.col("l_arr") - F.col("l_original_arr")),
            "gross_churn_restatement_delta_pp": F.when(
                multi, F.col("l_gross_churn_pct") - F.col("l_original_gross_churn_pct")
            ),
            "headcount_restatement_delta": F.when(
                multi, F.col("l_headcount") - F.col("l_original_headcount")
            ),
        }
    )
    return df.select(*PUBLISHED_FACT_COLUMNS)


def _pairs(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


# Contracted column types of the published fact, in column order.
PUBLISHED_FACT_SCHEMA = _pairs(
    "company_id string, period_month date, period_end_date date, company_code string, "
    "company_name string, fund string, sector string, company_status string, "
    "reporting_status string, submission_due_date date, source_extract_date date, "
    "as_of_date date, currency string, revenue_local bigint, arr_local bigint, fx_rate double, "
    "revenue_gbp double, arr_gbp double, gross_churn_pct double, headcount int, "
    "is_headcount_included boolean, is_churn_value_outlier boolean, is_headcount_outlier boolean, "
    "revenue_per_head_gbp double, dq_flags array<string>, "
    "arr_gbp_prior_month double, arr_gbp_prior_year double, arr_growth_mom_pct double, "
    "arr_growth_yoy_pct double, revenue_gbp_prior_month double, revenue_gbp_prior_year double, "
    "revenue_growth_mom_pct double, revenue_growth_yoy_pct double, "
    "revenue_ltm_months_available bigint, revenue_ltm_gbp double, "
    "is_revenue_restated boolean, is_arr_restated boolean, is_gross_churn_restated boolean, "
    "is_headcount_restated boolean, is_restated boolean, original_extract_date date, "
    "original_revenue_local bigint, original_arr_local bigint, original_gross_churn_pct double, "
    "original_headcount int, revenue_restatement_delta_local bigint, "
    "arr_restatement_delta_local bigint, gross_churn_restatement_delta_pp double, "
    "headcount_restatement_delta int"
)
