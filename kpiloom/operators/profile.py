"""Profiling of the raw tables: the questions an analyst asks before trusting a load.

Each function returns the offending rows (empty means no issue). They read the
raw tables as delivered, so they find problems before any cleansing hides them.
Aggregations are partial before the shuffle, so a code holding a large share of
all rows costs one partial row per task, and the grid query uses a scalar
subquery rather than a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions.columns import (
    ISO_CURRENCY_FORM,
    blank_to_null,
    fold_code,
    month_start,
    normalise_code,
    ratio,
)
from kpiloom.operators.cleanse import resolve_company
from kpiloom.operators.sizing import broadcast_if_small
from kpiloom.operators.spine import months_between_inclusive
from kpiloom.sources.tables import SOURCE_COLUMNS


def distinct_rows(submissions: DataFrame) -> DataFrame:
    """Distinct rows over the nine template columns."""
    return submissions.select(*SOURCE_COLUMNS).distinct()


def rename_map(code_aliases: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """Folded alias code -> the normalised master code of its company.

    Among several aliases for one folded code, the one with the latest
    ``valid_to`` (open-ended latest) wins, then the smaller company id.
    """
    master = staged_companies.select(
        F.col("company_id").alias("_m_id"), F.col("company_code").alias("_m_code")
    )
    aliases = code_aliases.select(
        fold_code("raw_code").alias("_folded_alias"), "company_id", "valid_to"
    ).join(master, F.col("company_id") == F.col("_m_id"), "inner")
    best = Window.partitionBy("_folded_alias").orderBy(
        F.col("valid_to").desc_nulls_first(), F.col("company_id").asc()
    )
    return (
        aliases.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select("_folded_alias", F.col("_m_code").alias("_renamed_to"))
    )


def with_folded_code(
    df: DataFrame, code_col: str, code_aliases: DataFrame, staged_companies: DataFrame
) -> DataFrame:
    """Add ``folded_code`` and ``fold_how`` (renamed, repaired, unchanged) for ``code_col``."""
    renames = broadcast_if_small(rename_map(code_aliases, staged_companies))
    folded = df.withColumn("_folded", fold_code(code_col))
    joined = folded.join(renames, F.col("_folded") == F.col("_folded_alias"), "left")
    return joined.withColumns(
        {
            "folded_code": F.coalesce("_renamed_to", "_folded"),
            "fold_how": F.when(F.col("_renamed_to").isNotNull(), F.lit("renamed"))
            .when(F.col("_folded") != F.col(code_col), F.lit("repaired"))
            .otherwise(F.lit("unchanged")),
        }
    ).drop("_folded", "_folded_alias", "_renamed_to")


def fold_codes(submissions: DataFrame, code_aliases: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """Each distinct non-null raw code with its folded code and how it was folded."""
    codes = submissions.filter(F.col("company_code").isNotNull()).select(
        F.col("company_code").alias("raw_company_code")
    ).distinct()
    return with_folded_code(codes, "raw_company_code", code_aliases, staged_companies).select(
        "raw_company_code", "folded_code", F.col("fold_how").alias("how")
    )


def resolve_company_codes(
    submissions: DataFrame, staged_companies: DataFrame, code_aliases: DataFrame
) -> DataFrame:
    """Every raw code and month text with the company ids it resolves to, and how.

    Rows are counted per raw code and month first, so resolution runs once per
    distinct pair rather than once per row.
    """
    pairs = submissions.groupBy(
        F.col("company_code").alias("raw_company_code"), F.col("period_month").alias("raw_period_month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    pairs = pairs.withColumn("company_code", normalise_code("raw_company_code"))
    resolved = resolve_company(pairs, staged_companies, code_aliases)
    how = (
        F.when(F.col("is_code_aliased"), F.lit("aliased"))
        .when(F.col("is_code_normalised"), F.lit("normalised"))
        .when(F.col("company_id").isNotNull(), F.lit("exact"))
        .otherwise(F.lit("unresolved"))
    )
    return resolved.select(
        "raw_company_code",
        F.col("raw_period_month").alias("period_month"),
        "company_id",
        how.alias("how"),
        "rows",
    )


def rate_jumps(rates: DataFrame, limit: float) -> DataFrame:
    """Raw rate moves above ``limit`` against the previous month present, before overrides."""
    r = rates.select("month", normalise_code("from_ccy").alias("from_ccy"), "rate")
    w = Window.partitionBy("from_ccy").orderBy("month")
    r = r.withColumn("prev_rate", F.lag("rate").over(w)).withColumn(
        "_change", F.col("rate") / F.nullif(F.col("prev_rate"), F.lit(0.0)) - F.lit(1.0)
    )
    return r.filter((F.abs("_change") > F.lit(limit)) | (F.col("prev_rate") == F.lit(0.0))).select(
        "month", "from_ccy", "rate", "prev_rate", F.round("_change", 3).alias("pct_change")
    )


def orphan_codes(submissions: DataFrame, companies: DataFrame) -> DataFrame:
    """Raw codes matching no raw master code exactly, with rows and distinct months."""
    per_code = (
        submissions.filter(F.col("company_code").isNotNull())
        .groupBy("company_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.countDistinct("period_month").cast("bigint").alias("months"),
        )
    )
    master = companies.filter(F.col("company_code").isNotNull()).select(
        F.col("company_code").alias("_m_code")
    ).distinct()
    return per_code.join(master, F.col("company_code") == F.col("_m_code"), "left_anti")


def duplicate_rows(submissions: DataFrame) -> DataFrame:
    """Groups of rows identical in the nine template columns, with their number of copies."""
    return (
        submissions.groupBy(*SOURCE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def version_deltas(submissions: DataFrame) -> DataFrame:
    """All versions of resubmitted raw code-months with the revenue change from the previous one.

    Rows are ordered within their receipt day, and the first of a day looks
    back to the last of the day before, so the many rows without a code never
    meet in one window. Keys are structs, in which nulls compare equal.
    """
    values = ["revenue", "arr", "gross_churn_pct", "headcount", "currency", "period_end_date"]
    rows = distinct_rows(submissions).withColumns(
        {
            "_group": F.struct("company_code", "period_month"),
            "_day": F.struct("company_code", "period_month", "source_extract_date"),
        }
    )
    within_day = Window.partitionBy("_day").orderBy(*(F.col(c).asc_nulls_last() for c in values))
    nulls_last = F.struct(*(part for c in values for part in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))))
    days = rows.groupBy("_group", "_day").agg(F.count("*").alias("_n"), F.max_by("revenue", nulls_last).alias("_last"))
    by_day = Window.partitionBy("_group").orderBy(F.col("_day.source_extract_date").asc_nulls_last())
    days = days.select(
        "_day",
        F.lag("_last").over(by_day).alias("_day_before"),
        F.sum("_n").over(Window.partitionBy("_group")).alias("_versions"),
    )
    rows = rows.withColumns(
        {"_place": F.row_number().over(within_day), "_before": F.lag("revenue").over(within_day)}
    ).join(days.filter(F.col("_versions") >= 2), "_day")
    rows = rows.withColumn(
        "prev_revenue", F.when(F.col("_place") == 1, F.col("_day_before")).otherwise(F.col("_before"))
    )
    change = F.col("revenue") - F.col("prev_revenue")
    return rows.select(
        "company_code",
        "period_month",
        "source_extract_date",
        "revenue",
        "prev_revenue",
        change.alias("revenue_change"),
        ratio(change.cast("double"), F.col("prev_revenue").cast("double")).alias("revenue_change_pct"),
    )


def unit_suspects(submissions: DataFrame, threshold: float) -> DataFrame:
    """Codes whose median churn is below ``threshold``: churn given as a fraction."""
    stats = (
        submissions.filter(F.col("gross_churn_pct").isNotNull())
        .groupBy("company_code")
        .agg(
            F.min("gross_churn_pct").alias("min_churn"),
            F.percentile("gross_churn_pct", F.lit(0.5)).alias("median_churn"),
            F.max("gross_churn_pct").alias("max_churn"),
            F.count(F.lit(1)).cast("bigint").alias("n"),
        )
    )
    return stats.filter(F.col("median_churn") < F.lit(threshold))


def metric_jumps(
    submissions: DataFrame, code_aliases: DataFrame, staged_companies: DataFrame, limit: float
) -> DataFrame:
    """Headcount moves above ``limit`` between latest submissions of consecutive months present."""
    rows = with_folded_code(
        submissions.filter(F.col("company_code").isNotNull()), "company_code", code_aliases, staged_companies
    )
    latest = rows.groupBy("folded_code", "period_month").agg(
        F.max_by(
            F.struct("headcount", "revenue"),
            F.struct("source_extract_date", "headcount", "revenue"),
        ).alias("_latest")
    )
    w = Window.partitionBy("folded_code").orderBy("period_month")
    latest = latest.select(
        "folded_code",
        "period_month",
        F.col("_latest.headcount").alias("headcount"),
        F.col("_latest.revenue").alias("revenue"),
    ).withColumns(
        {
            "prev_headcount": F.lag("headcount").over(w),
            "_prev_revenue": F.lag("revenue").over(w),
        }
    )
    change = ratio(F.col("headcount").cast("double"), F.col("prev_headcount").cast("double")) - F.lit(1.0)
    return latest.withColumn("headcount_change_pct", change).filter(
        F.abs("headcount_change_pct") > F.lit(limit)
    ).select(
        "folded_code",
        "period_month",
        "headcount",
        "prev_headcount",
        "headcount_change_pct",
        (ratio(F.col("revenue").cast("double"), F.col("_prev_revenue").cast("double")) - F.lit(1.0)).alias(
            "revenue_change_pct"
        ),
    )


def _master_by_code(staged_companies: DataFrame, *cols: str) -> DataFrame:
    return staged_companies.select(F.col("company_code").alias("_m_code"), *cols)


def currency_problems(
    submissions: DataFrame, code_aliases: DataFrame, staged_companies: DataFrame
) -> DataFrame:
    """Distinct rows whose currency is blank, not ISO-like, or differs from the master's.

    Each row counts once. Where companies share a code, a currency that any of
    them reports in is no difference.
    """
    rows = with_folded_code(distinct_rows(submissions), "company_code", code_aliases, staged_companies)
    master = broadcast_if_small(
        _master_by_code(staged_companies, F.col("reporting_currency").alias("_m_ccy"))
        .groupBy("_m_code")
        .agg(F.collect_set("_m_ccy").alias("_m_ccys"))
    )
    rows = rows.join(master, F.col("folded_code") == F.col("_m_code"), "left")
    trimmed = F.trim("currency")
    problem = (
        F.when(F.col("currency").isNull() | (trimmed == F.lit("")), F.lit("blank"))
        .when(~trimmed.rlike(ISO_CURRENCY_FORM), F.lit("non_iso"))
        .when((F.size("_m_ccys") > 0) & ~F.array_contains("_m_ccys", trimmed), F.lit("differs_from_master"))
    )
    return (
        rows.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .groupBy("company_code", "currency", "problem")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def rate_grid_gaps(rates: DataFrame) -> DataFrame:
    """Month and currency pairs, among those seen, with no non-null rate.

    The currencies seen are one small scalar subquery; each month lists the
    ones it lacks, so no month x currency grid is ever joined.
    """
    r = rates.select("month", normalise_code("from_ccy").alias("from_ccy"), "rate")
    seen = r.select(F.collect_set("from_ccy")).scalar()
    per_month = r.groupBy("month").agg(
        F.collect_set(F.when(F.col("rate").isNotNull(), F.col("from_ccy"))).alias("_present")
    )
    return per_month.select("month", F.explode(F.array_except(seen, F.col("_present"))).alias("from_ccy"))


def unconvertible_rows(submissions: DataFrame, rates: DataFrame, target: str = "GBP") -> DataFrame:
    """Non-target-currency rows (null included) with no raw rate for their month text."""
    rows = distinct_rows(submissions).withColumn(
        "_ccy", blank_to_null(normalise_code("currency"))
    )
    have = rates.filter(F.col("rate").isNotNull()).select(
        F.col("month").alias("_r_month"), normalise_code("from_ccy").alias("_r_ccy")
    ).distinct()
    foreign = rows.filter(F.col("_ccy").isNull() | (F.col("_ccy") != F.lit(target)))
    missing = foreign.join(
        broadcast_if_small(have),
        (F.col("period_month") == F.col("_r_month")) & (F.col("_ccy") == F.col("_r_ccy")),
        "left_anti",
    )
    return missing.groupBy("company_code", "period_month", F.col("_ccy").alias("currency")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def period_end_mismatches(submissions: DataFrame) -> DataFrame:
    """Supplied period end dates that are not the last day of the reported month."""
    true_end = F.last_day(month_start("period_month"))
    rows = distinct_rows(submissions).select(
        "company_code", "period_month", "period_end_date", "source_extract_date", true_end.alias("true_end_date")
    ).distinct()
    return rows.filter(
        F.col("period_end_date").isNotNull() & (F.col("period_end_date") != F.col("true_end_date"))
    ).withColumn("days_off", F.datediff("period_end_date", "true_end_date").cast("int"))


def missing_months(
    submissions: DataFrame,
    code_aliases: DataFrame,
    staged_companies: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """In-life months of each company with no submission at all, exit month included."""
    first = F.greatest(F.coalesce("investment_month", F.lit(start)), F.lit(start))
    last = F.least(F.coalesce("exit_month", F.lit(end)), F.lit(end))
    expected = staged_companies.select(
        "company_id",
        "company_code",
        "exit_month",
        F.explode(months_between_inclusive(first, last)).alias("_month"),
    )
    covered = (
        with_folded_code(
            submissions.select("company_code", "period_month"), "company_code", code_aliases, staged_companies
        )
        .select(F.col("folded_code").alias("_c_code"), F.col("period_month").alias("_c_month"))
        .distinct()
    )
    gaps = expected.withColumn("period_month", F.date_format("_month", "yyyy-MM")).join(
        covered,
        (F.col("company_code") == F.col("_c_code")) & (F.col("period_month") == F.col("_c_month")),
        "left_anti",
    )
    return gaps.select(
        "company_id",
        "period_month",
        F.coalesce(F.col("_month") == F.col("exit_month"), F.lit(False)).alias("is_exit_month"),
    )


def submission_lag(submissions: DataFrame, low: int, high: int) -> DataFrame:
    """Rows received outside ``low``..``high`` days after their month end."""
    lag = F.datediff("source_extract_date", F.last_day(month_start("period_month")))
    rows = distinct_rows(submissions).select(
        "company_code", "period_month", "source_extract_date", lag.cast("int").alias("lag_days")
    ).distinct()
    return rows.filter((F.col("lag_days") < low) | (F.col("lag_days") > high))


def ratio_profile(
    submissions: DataFrame, code_aliases: DataFrame, staged_companies: DataFrame
) -> DataFrame:
    """Spread of revenue x 12 / ARR per folded code, by median descending."""
    rows = with_folded_code(
        distinct_rows(submissions).filter(F.col("company_code").isNotNull()),
        "company_code",
        code_aliases,
        staged_companies,
    )
    rows = rows.filter(
        F.col("revenue").isNotNull() & F.col("arr").isNotNull() & (F.col("arr") != 0)
    ).withColumn("_ratio", F.col("revenue") * F.lit(12.0) / F.col("arr"))
    stats = rows.groupBy("folded_code").agg(
        F.round(F.min("_ratio"), 2).alias("min_ratio"),
        F.round(F.percentile("_ratio", F.lit(0.5)), 2).alias("median_ratio"),
        F.round(F.max("_ratio"), 2).alias("max_ratio"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
    return stats.orderBy(F.col("median_ratio").desc_nulls_last(), "folded_code")


def out_of_lifetime(
    submissions: DataFrame, code_aliases: DataFrame, staged_companies: DataFrame
) -> DataFrame:
    """Rows for months before a company's investment month or after its exit month."""
    rows = with_folded_code(distinct_rows(submissions), "company_code", code_aliases, staged_companies)
    master = _master_by_code(staged_companies, "company_id", "investment_month", "exit_month")
    joined = rows.join(broadcast_if_small(master), F.col("folded_code") == F.col("_m_code"), "inner")
    month = month_start("period_month")
    position = F.when(month < F.col("investment_month"), F.lit("before_investment")).when(
        month > F.col("exit_month"), F.lit("after_exit")
    )
    return (
        joined.withColumn("position", position)
        .filter(F.col("position").isNotNull())
        .select("company_id", "period_month", "source_extract_date", "position")
        .distinct()
    )


def alias_overlaps(code_aliases: DataFrame) -> DataFrame:
    """Raw codes whose reviewed alias ranges overlap, so one submission fans out.

    A sweep instead of pairing aliases: each non-empty range becomes a start and
    an end event, and a running sum per code counts the aliases in force. Codes
    where more than one is in force at once are reported with the first month
    of overlap, the most aliases in force together, and the alias and company
    counts. Ranges are inclusive ``YYYY-MM`` text; a null bound is open.
    """
    ranges = code_aliases.select(
        "raw_code",
        "company_id",
        F.coalesce("valid_from", F.lit("0000-00")).alias("_from"),
        F.coalesce("valid_to", F.lit("9999-99")).alias("_to"),
    ).filter(F.col("_from") <= F.col("_to"))
    events = ranges.select(
        "raw_code",
        F.explode(
            F.array(
                F.struct(F.col("_from").alias("month"), F.lit(0).alias("kind"), F.lit(1).alias("step")),
                F.struct(F.col("_to").alias("month"), F.lit(1).alias("kind"), F.lit(-1).alias("step")),
            )
        ).alias("_e"),
    ).select("raw_code", "_e.month", "_e.kind", "_e.step")
    sweep = Window.partitionBy("raw_code").orderBy("month", "kind").rowsBetween(Window.unboundedPreceding, 0)
    active = events.withColumn("in_force", F.sum("step").over(sweep) + F.when(F.col("kind") == 1, 1).otherwise(0))
    per_code = active.groupBy("raw_code").agg(
        F.max("in_force").cast("bigint").alias("max_in_force"),
        F.min(F.when((F.col("in_force") > 1) & (F.col("kind") == 0), F.col("month"))).alias("first_overlap_month"),
    )
    counts = ranges.groupBy("raw_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("aliases"),
        F.countDistinct("company_id").cast("bigint").alias("companies"),
    )
    return per_code.filter(F.col("max_in_force") > 1).join(counts, "raw_code").select(
        "raw_code", "aliases", "companies", "first_overlap_month", "max_in_force"
    )
