"""Roll-up of the fact to each fund and the whole portfolio, per month.

One grouping-sets aggregation: Spark expands each fact row to its portfolio
and fund groups and aggregates partially before the shuffle, so a fund holding
most companies costs one partial row per task and month, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.columns import count_when, ratio

ROLLUP_COLUMNS = [
    "period_month", "node_type", "node_name", "companies_expected", "companies_reported",
    "companies_headcount_flagged", "companies_churn_flagged", "arr_gbp", "revenue_gbp",
    "headcount", "gross_churn_pct_arr_weighted", "revenue_per_head_gbp", "arr_growth_mom_lfl_pct",
    "arr_growth_yoy_lfl_pct", "revenue_growth_mom_lfl_pct", "revenue_growth_yoy_lfl_pct",
]


def weighted_mean(value: Column, weight: Column) -> Column:
    """sum(value x weight) / sum(weight where value is known); null on a zero weight."""
    return ratio(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def like_for_like_growth(current: Column, prior: Column) -> Column:
    """Growth over members that have both values: sum(current | prior) / sum(prior | current) - 1."""
    return (
        ratio(F.sum(F.when(prior.isNotNull(), current)), F.sum(F.when(current.isNotNull(), prior)))
        - F.lit(1.0)
    )


def portfolio_rollup(fact: DataFrame) -> DataFrame:
    """Totals, coverage, ARR-weighted churn and like-for-like growth per month and node.

    A null fund forms its own fund row, also named Portfolio; ``node_type``
    comes from ``grouping`` so it is never confused with the portfolio row.
    """
    status = F.col("reporting_status")
    included = F.col("is_headcount_included")
    included_headcount = F.sum(F.when(included, F.col("headcount")))
    grouped = fact.groupingSets([["period_month"], ["period_month", "fund"]], "period_month", "fund")
    agg = grouped.agg(
        F.grouping("fund").alias("_is_portfolio"),
        count_when(status != F.lit("not_expected")).alias("companies_expected"),
        count_when(status == F.lit("reported")).alias("companies_reported"),
        count_when(F.col("is_headcount_outlier")).alias("companies_headcount_flagged"),
        count_when(F.col("is_churn_value_outlier")).alias("companies_churn_flagged"),
        F.sum("arr_gbp").alias("arr_gbp"),
        F.sum("revenue_gbp").alias("revenue_gbp"),
        included_headcount.cast("bigint").alias("headcount"),
        weighted_mean(F.col("gross_churn_pct"), F.col("arr_gbp")).alias("gross_churn_pct_arr_weighted"),
        ratio(F.sum(F.when(included, F.col("revenue_gbp"))), included_headcount).alias(
            "revenue_per_head_gbp"
        ),
        like_for_like_growth(F.col("arr_gbp"), F.col("arr_gbp_prior_month")).alias("arr_growth_mom_lfl_pct"),
        like_for_like_growth(F.col("arr_gbp"), F.col("arr_gbp_prior_year")).alias("arr_growth_yoy_lfl_pct"),
        like_for_like_growth(F.col("revenue_gbp"), F.col("revenue_gbp_prior_month")).alias(
            "revenue_growth_mom_lfl_pct"
        ),
        like_for_like_growth(F.col("revenue_gbp"), F.col("revenue_gbp_prior_year")).alias(
            "revenue_growth_yoy_lfl_pct"
        ),
    )
    return agg.withColumns(
        {
            "node_type": F.when(F.col("_is_portfolio") == F.lit(1), F.lit("portfolio")).otherwise(F.lit("fund")),
            "node_name": F.coalesce(F.col("fund"), F.lit("Portfolio")),
        }
    ).select(*ROLLUP_COLUMNS)

# Contracted column types of the published roll-up, in column order.
ROLLUP_SCHEMA = [
    ("period_month", "date"), ("node_type", "string"), ("node_name", "string"),
    ("companies_expected", "bigint"), ("companies_reported", "bigint"),
    ("companies_headcount_flagged", "bigint"), ("companies_churn_flagged", "bigint"),
    ("arr_gbp", "double"), ("revenue_gbp", "double"), ("headcount", "bigint"),
    ("gross_churn_pct_arr_weighted", "double"), ("revenue_per_head_gbp", "double"),
    ("arr_growth_mom_lfl_pct", "double"), ("arr_growth_yoy_lfl_pct", "double"),
    ("revenue_growth_mom_lfl_pct", "double"), ("revenue_growth_yoy_lfl_pct", "double"),
]
