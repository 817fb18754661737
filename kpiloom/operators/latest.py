"""Latest version per company-month, converted to the target currency and checked
for implausible headcount and churn against the company's own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.config import Params
from kpiloom.functions.columns import append_flags
from kpiloom.operators.sizing import broadcast_if_small
from kpiloom.operators.versions import latest_versions

LATEST_COLUMNS = [
    "company_id", "period_month", "source_extract_date", "currency", "fx_rate",
    "is_fx_rate_overridden", "revenue", "arr", "gross_churn_pct", "headcount",
    "headcount_trailing_median", "churn_trailing_median", "is_headcount_outlier",
    "is_churn_value_outlier", "is_period_under_query", "version_count", "dq_flags",
]


def attach_rate(df: DataFrame, staged_rates: DataFrame, target: str) -> DataFrame:
    """Exact-month rate lookup: the target currency gets 1.0, no rate gives null.

    There is no carry-forward from an earlier month. Where the source repeats a
    month and currency with different rates, an overridden one comes first and
    then the highest, so a row is never multiplied. The rate table is bounded by
    months x currencies and is broadcast after a size check.
    """
    fx = (
        staged_rates.groupBy(F.col("rate_month").alias("_fx_month"), F.col("from_ccy").alias("_fx_ccy"))
        .agg(F.max(F.struct("is_overridden", "rate")).alias("_fx"))
        .select(
            "_fx_month",
            "_fx_ccy",
            F.col("_fx.rate").alias("_fx_rate"),
            F.col("_fx.is_overridden").alias("_fx_overridden"),
        )
    )
    joined = df.join(
        broadcast_if_small(fx),
        (F.col("period_month") == F.col("_fx_month")) & (F.col("currency") == F.col("_fx_ccy")),
        "left",
    )
    return joined.withColumns(
        {
            "fx_rate": F.when(F.col("currency") == F.lit(target), F.lit(1.0)).otherwise(
                F.col("_fx_rate")
            ),
            "is_fx_rate_overridden": F.coalesce("_fx_overridden", F.lit(False)),
        }
    ).drop("_fx_month", "_fx_ccy", "_fx_rate", "_fx_overridden")


def trailing_median(value: str, partition: str, order: str, rows: int) -> Column:
    """Interpolated median of the previous ``rows`` rows' non-null values, current excluded.

    Exact ``percentile`` over a bounded ROWS frame; null when there is no history.
    """
    frame = Window.partitionBy(partition).orderBy(order).rowsBetween(-rows, -1)
    return F.percentile(F.col(value), F.lit(0.5)).over(frame)


def ratio_outlier(value: Column, median: Column, multiple: float) -> Column:
    """Strictly above multiple x median or below median / multiple; unknown is false."""
    return F.coalesce(
        (value > F.lit(multiple) * median) | (value < median / F.lit(multiple)), F.lit(False)
    )


def range_or_ratio_outlier(
    value: Column, median: Column, low: float, high: float, multiple: float
) -> Column:
    """Non-zero and outside [low, high] inclusive, or a ratio outlier; unknown is false."""
    return F.coalesce(
        (value != F.lit(0))
        & (
            ~value.between(F.lit(low), F.lit(high))
            | (value > F.lit(multiple) * median)
            | (value < median / F.lit(multiple))
        ),
        F.lit(False),
    )


def latest_monthly(versions: DataFrame, staged_rates: DataFrame, params: Params) -> DataFrame:
    """Latest versions with rate, trailing medians and outlier flags.

    The trailing frame counts submitted months of the company (null ids form one
    group), so the window partitions hold at most one row per month each.
    """
    latest = attach_rate(latest_versions(versions), staged_rates, params.target_currency)
    n = params.median_window
    latest = latest.withColumns(
        {
            "headcount_trailing_median": trailing_median("headcount", "company_id", "period_month", n),
            "churn_trailing_median": trailing_median("gross_churn_pct", "company_id", "period_month", n),
        }
    )
    latest = latest.withColumns(
        {
            "is_headcount_outlier": ratio_outlier(
                F.col("headcount"), F.col("headcount_trailing_median"), params.outlier_multiple
            ),
            "is_churn_value_outlier": range_or_ratio_outlier(
                F.col("gross_churn_pct"),
                F.col("churn_trailing_median"),
                params.churn_pct_min,
                params.churn_pct_max,
                params.outlier_multiple,
            ),
        }
    )
    return latest.withColumn(
        "dq_flags",
        append_flags(
            "dq_flags",
            [
                ("fx_rate_missing", F.col("fx_rate").isNull()),
                ("fx_rate_overridden", F.col("is_fx_rate_overridden")),
                ("headcount_outlier", F.col("is_headcount_outlier")),
                ("churn_value_outlier", F.col("is_churn_value_outlier")),
            ],
        ),
    )
