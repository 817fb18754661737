"""Load reconciliation and change tracking: checksums, extract diffs, restatement log, freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType

from kpiloom.operators.spine import months_between_inclusive
from kpiloom.sources.tables import SOURCE_COLUMNS

_DIFF_KEY = ["company_code", "period_month", "source_extract_date"]
_DIFF_VALUES = ["period_end_date", "currency", "revenue", "arr", "gross_churn_pct", "headcount"]


def double_text(c: Column) -> Column:
    """A double as shortest round-trip decimal text with at least one digit after the point.

    Spark renders large and tiny doubles in scientific notation (``1.0E-4``);
    those are expanded to plain decimal digits here.
    """
    s = c.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.regexp_extract(body, r"^([0-9.]+)E(-?[0-9]+)$", 1)
    exponent = F.regexp_extract(body, r"^([0-9.]+)E(-?[0-9]+)$", 2).cast("int")
    digits = F.regexp_replace(mantissa, r"\.", "")
    whole = exponent + F.lit(1)
    big = F.when(
        F.length(digits) <= whole,
        F.concat(F.rpad(digits, whole, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(F.substring(digits, F.lit(1), whole), F.lit("."), digits.substr(whole + F.lit(1), F.length(digits)))
    )
    tiny_digits = F.regexp_replace(F.concat(F.repeat(F.lit("0"), -exponent - F.lit(1)), digits), "0+$", "")
    tiny = F.concat(F.lit("0."), tiny_digits)
    expanded = F.when(exponent >= 0, big).otherwise(tiny)
    return F.when(body.contains("E"), F.concat(sign, expanded)).otherwise(s)


def value_text(c: str, kind) -> Column:
    """A value as reconciliation text: strings as stored, integers plain, dates ISO, doubles shortest."""
    col = F.col(c)
    if isinstance(kind, StringType):
        return col
    if isinstance(kind, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(kind, (DoubleType, FloatType)):
        return double_text(col)
    return col.cast("string")


def column_checksums(submissions: DataFrame) -> DataFrame:
    """Row count, non-null count and an order-independent checksum per template column.

    The checksum sums, as unsigned integers, the first eight bytes of the MD5 of
    each non-null value's text. All nine columns are reduced in one pass with
    partial aggregation; the sums are exact decimals.
    """
    types = {f.name: f.dataType for f in submissions.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in SOURCE_COLUMNS:
        word = F.conv(F.substring(F.md5(value_text(c, types[c])), 1, 16), 16, 10).cast("decimal(38,0)")
        aggs.append(F.count(c).alias(f"_nn_{c}"))
        aggs.append(F.sum(word).alias(f"_cs_{c}"))
    totals = submissions.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_nn_{c}").alias("non_null"),
                    F.coalesce(F.col(f"_cs_{c}"), F.lit(0).cast("decimal(38,0)")).alias("checksum"),
                )
                for c in SOURCE_COLUMNS
            ]
        )
    ).alias("_c")
    return totals.select(F.col("_rows").cast("bigint").alias("rows"), per_column).select(
        "_c.column_name", "rows", F.col("_c.non_null").cast("bigint").alias("non_null"),
        F.col("_c.checksum").cast("decimal(38,0)").alias("checksum"),
    )


def diff_extracts(submissions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Keys added or edited between the load at ``cutoff`` and now.

    Each distinct (key, values) tuple is tagged with whether the old load had
    it; since every old row is also a new row, a key's sets differ exactly when
    it has more distinct tuples now than then. The cut-off is compared as it
    reads, without a time zone, like the landing times.
    """
    tuples = submissions.groupBy(*_DIFF_KEY, *_DIFF_VALUES).agg(
        F.max((F.col("loaded_at") <= F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")).cast("int")).alias("_in_old")
    )
    per_key = tuples.groupBy(*_DIFF_KEY).agg(
        F.sum("_in_old").cast("bigint").alias("old_versions"),
        F.count(F.lit(1)).cast("bigint").alias("new_versions"),
    )
    change = (
        F.when(F.col("old_versions") == 0, F.lit("added"))
        .when(F.col("new_versions") == 0, F.lit("deleted"))
        .otherwise(F.lit("edited"))
    )
    return per_key.filter(F.col("old_versions") != F.col("new_versions")).select(
        *_DIFF_KEY, change.alias("change"), "old_versions", "new_versions"
    )


def check_freshness(submissions: DataFrame, history_start: dt.date, as_of: dt.date, days: int) -> DataFrame:
    """Warn rows: no_rows when the table is empty; each considered month with no extract
    received within ``days`` days after its end."""
    received = F.col("source_extract_date")
    prior_end = F.date_sub(F.trunc(received, "month"), 1)
    covered = (
        submissions.select(
            F.when(F.datediff(received, prior_end) <= days, F.trunc(prior_end, "month")).alias("month")
        )
        .filter(F.col("month").isNotNull())
        .distinct()
    )
    spark = submissions.sparkSession
    last_end = as_of - dt.timedelta(days=days)
    last_month = (last_end.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    nxt = (last_end.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    if nxt - dt.timedelta(days=1) == last_end:
        last_month = last_end.replace(day=1)
    considered = spark.range(1).select(
        F.explode(months_between_inclusive(F.lit(history_start), F.lit(last_month))).alias("month")
    )
    stale = considered.join(covered, "month", "left_anti").select(
        F.lit("no_extract_by_day_12").alias("issue"), "month"
    )
    empty = submissions.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0).select(
        F.lit("no_rows").alias("issue"), F.lit(None).cast("date").alias("month")
    )
    return empty.unionByName(stale)


RESTATEMENT_LOG_COLUMNS = [
    "company_id", "period_month", "old_extract_date", "new_extract_date", "old_revenue",
    "new_revenue", "revenue_delta", "old_arr", "new_arr", "arr_delta", "old_gross_churn_pct",
    "new_gross_churn_pct", "gross_churn_delta_pp", "old_headcount", "new_headcount",
    "headcount_delta", "restated_at", "detected_in_load",
]


def restatement_log(versions: DataFrame) -> DataFrame:
    """One row per superseded version beside the next newer version of its company-month.

    An equi join on (company, month, version number) with the newer version's
    number plus one: no window over a whole company-month is needed.
    """
    metrics = ["revenue", "arr", "gross_churn_pct", "headcount"]
    old = versions.filter(~F.col("is_latest")).select(
        "company_id", "period_month", "version_number", "source_extract_date", *metrics
    )
    new = versions.select(
        F.col("company_id").alias("_n_id"),
        F.col("period_month").alias("_n_month"),
        (F.col("version_number") + 1).alias("_n_next"),
        F.col("source_extract_date").alias("new_extract_date"),
        F.col("first_loaded_at").alias("detected_in_load"),
        *[F.col(m).alias(f"new_{m}") for m in metrics],
    )
    joined = old.join(
        new,
        F.col("company_id").eqNullSafe(F.col("_n_id"))
        & F.col("period_month").eqNullSafe(F.col("_n_month"))
        & (F.col("version_number") == F.col("_n_next")),
        "inner",
    )
    return joined.select(
        "company_id",
        "period_month",
        F.col("source_extract_date").alias("old_extract_date"),
        "new_extract_date",
        F.col("revenue").alias("old_revenue"),
        "new_revenue",
        (F.col("new_revenue") - F.col("revenue")).alias("revenue_delta"),
        F.col("arr").alias("old_arr"),
        "new_arr",
        (F.col("new_arr") - F.col("arr")).alias("arr_delta"),
        F.col("gross_churn_pct").alias("old_gross_churn_pct"),
        "new_gross_churn_pct",
        (F.col("new_gross_churn_pct") - F.col("gross_churn_pct")).alias("gross_churn_delta_pp"),
        F.col("headcount").alias("old_headcount"),
        "new_headcount",
        (F.col("new_headcount") - F.col("headcount")).cast("int").alias("headcount_delta"),
        F.col("new_extract_date").alias("restated_at"),
        "detected_in_load",
    )
