"""What reviewed corrections and the rate table cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.columns import half_even_int, half_even_long
from kpiloom.operators.cleanse import METRICS


def override_coverage(kpi_overrides: DataFrame, staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Corrections that change nothing, each with the first reason that applies.

    A correction takes effect when a staged submission has its company and
    month, its metric is known, and no larger value was given for the same
    company, month and metric, and its column can hold the value.
    """
    key = ["company_id", "period_month"]
    submitted = staged.select(
        "company_id", F.date_format("period_month", "yyyy-MM").alias("period_month"), F.lit(True).alias("_submitted")
    ).distinct()
    largest = kpi_overrides.groupBy(*key, "metric").agg(F.max("corrected_value").alias("_largest"))
    known = companies.select("company_id", F.lit(True).alias("_known"))
    stored = F.when(F.col("metric") == "headcount", half_even_int("corrected_value")).when(
        F.col("metric") != "gross_churn_pct", half_even_long("corrected_value")
    )
    problem = (
        F.when(F.col("_submitted").isNull() & F.col("_known").isNull(), F.lit("unknown_company"))
        .when(F.col("_submitted").isNull(), F.lit("month_not_submitted"))
        .when(~F.col("metric").isin(*METRICS), F.lit("unknown_metric"))
        .when(F.col("corrected_value").isNull(), F.lit("no_value"))
        .when(F.col("corrected_value") < F.col("_largest"), F.lit("outvalued"))
        .when((F.col("metric") != "gross_churn_pct") & stored.isNull(), F.lit("out_of_range"))
    )
    columns = ["company_id", "metric", "period_month", "corrected_value"]
    return (
        kpi_overrides.groupBy(*columns)
        .agg(F.count("*").alias("rows"))
        .join(submitted, key, "left")
        .join(known, "company_id", "left")
        .join(largest, [*key, "metric"], "left")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select(*columns, "problem", "rows")
    )


def fx_rate_identity_gaps(spine: DataFrame, rates_with_identity: DataFrame, target: str) -> DataFrame:
    """Every expected month with its companies, and whether the target currency's own rate is missing.

    ``spine`` carries each company's ``reporting_currency``.
    """
    present = rates_with_identity.filter(F.col("from_ccy") == F.lit(target)).select(
        F.col("rate_month").alias("period_month"), F.lit(True).alias("_present")
    )
    months = spine.groupBy("period_month").agg(
        F.count("*").alias("companies"),
        F.count(F.when(F.col("reporting_currency") == F.lit(target), 1)).alias("gbp_companies"),
    )
    return months.join(present.distinct(), "period_month", "left").select(
        "period_month", "companies", "gbp_companies", F.col("_present").isNull().alias("is_missing")
    )
