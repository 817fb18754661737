"""What moved ARR from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVEMENTS = ["joined_gbp", "left_gbp", "reporting_gap_gbp", "fx_gbp", "organic_gbp"]


def arr_bridge(fact: DataFrame) -> DataFrame:
    """Opening ARR, its movements and closing ARR per month, for the portfolio and each fund.

    Every fact row counts in its own month and, as the month before, in the
    next, so a company that leaves still shows in the month after its last. The
    first case that fits takes a company's whole change: it joined, it left, one
    of the two months was not reported; otherwise the change of the exchange
    rate on the earlier local amount, and the rest as organic growth.
    """
    row = F.struct("arr_gbp", "arr_local", "fx_rate", "currency", "reporting_status")
    nothing = F.lit(None)
    now = fact.select("company_id", "fund", "period_month", row.alias("now"), nothing.alias("before"))
    before = fact.select(
        "company_id", "fund", F.add_months("period_month", 1).alias("period_month"), nothing.alias("now"), row.alias("before")
    )
    months = (
        now.unionByName(before)
        .groupBy("company_id", "fund", "period_month")
        .agg(F.first("now", True).alias("now"), F.first("before", True).alias("before"))
    )
    current, prior = F.col("now.arr_gbp"), F.col("before.arr_gbp")
    change = F.coalesce(current, F.lit(0.0)) - F.coalesce(prior, F.lit(0.0))
    case = (
        F.when(F.col("before").isNull(), "joined_gbp")
        .when(F.col("now").isNull() | (F.col("now.reporting_status") == "not_expected"), "left_gbp")
        .when(current.isNull() | prior.isNull(), "reporting_gap_gbp")
        .otherwise("organic_gbp")
    )
    same_currency = F.col("now.currency").eqNullSafe(F.col("before.currency"))
    fx = F.when(
        (case == "organic_gbp") & same_currency,
        F.coalesce(F.col("before.arr_local") * (F.col("now.fx_rate") - F.col("before.fx_rate")), F.lit(0.0)),
    ).otherwise(0.0)
    moved = months.select("period_month", "fund", "now", current.alias("closing"), prior.alias("opening"), case.alias("case"), change.alias("change"), fx.alias("fx"))
    amounts = {
        "joined_gbp": F.when(F.col("case") == "joined_gbp", F.coalesce("closing", F.lit(0.0))),
        "left_gbp": F.when(F.col("case") == "left_gbp", -F.coalesce("opening", F.lit(0.0))),
        "reporting_gap_gbp": F.when(F.col("case") == "reporting_gap_gbp", F.col("change")),
        "fx_gbp": F.col("fx"),
        "organic_gbp": F.when(F.col("case") == "organic_gbp", F.col("change") - F.col("fx")),
    }
    zero = F.lit(0.0)
    return (
        moved.groupingSets([["period_month"], ["period_month", "fund"]], "period_month", "fund")
        .agg(
            F.grouping("fund").alias("_is_portfolio"),
            F.count("now").alias("_rows"),
            F.coalesce(F.sum("opening"), zero).alias("opening_gbp"),
            *(F.coalesce(F.sum(amounts[m]), zero).alias(m) for m in MOVEMENTS),
            F.coalesce(F.sum("closing"), zero).alias("closing_gbp"),
        )
        .filter((F.col("_rows") > 0) & (F.col("period_month") > fact.select(F.min("period_month")).scalar()))
        .select(
            "period_month",
            F.when(F.col("_is_portfolio") == 1, "portfolio").otherwise("fund").alias("node_type"),
            F.coalesce("fund", F.lit("Portfolio")).alias("node_name"),
            "opening_gbp",
            *MOVEMENTS,
            "closing_gbp",
        )
    )
