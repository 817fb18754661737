"""Figures as they were known: which version was the newest at any moment, and totals at every close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KNOWN_COLUMNS = [
    "company_id", "period_month", "known_from", "known_to", "source_extract_date", "currency", "revenue", "arr",
    "gross_churn_pct", "headcount",
]
# Versions of one company-month that one task takes in order; unresolved codes share a null id and have many more.
CHUNK = 10_000

TOTALS = ["companies_reported", "arr_gbp", "revenue_gbp", "headcount"]
VINTAGE_COLUMNS = [
    "closed_on", "period_month", "node_type", "node_name", "companies_expected", "companies_reported",
    "companies_reported_final", "arr_gbp", "arr_gbp_final", "revenue_gbp", "revenue_gbp_final", "headcount", "headcount_final",
]


def figures_as_known(versions: DataFrame) -> DataFrame:
    """Versions with the time during which each was the newest known of its company-month.

    A version is known from its first landing until the first newer one lands.
    One that landed together with a newer one, or after it, never was the newest
    and gives no row. Newer versions come first by number, so the end of a span is
    the least landing time before it in that order: first over chunks of a group,
    then within a chunk. All columns of ``versions`` are kept.
    """
    rows = versions.withColumns(
        {"_group": F.struct("company_id", "period_month"), "_chunk": F.floor((F.col("version_number") - 1) / CHUNK)}
    )
    earlier = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("_group", "_chunk").agg(F.min("first_loaded_at").alias("_least"))
    chunks = chunks.select("_group", "_chunk", F.min("_least").over(earlier).alias("_newer_chunks"))
    newer = Window.partitionBy("_group", "_chunk").orderBy("version_number").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.join(chunks, ["_group", "_chunk"]).withColumns(
        {
            "known_from": F.col("first_loaded_at"),
            "known_to": F.least("_newer_chunks", F.min("first_loaded_at").over(newer)),
        }
    )
    lasted = F.col("known_to").isNull() | (F.col("known_to") > F.col("known_from"))
    return spans.filter(lasted).drop("_group", "_chunk", "_newer_chunks")


def known_at(spans: DataFrame, moment: Column | dt.datetime) -> DataFrame:
    """The figures that were the newest known at a moment."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    return spans.filter((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))


def rollup_vintages(spans: DataFrame, spine: DataFrame, closes: list[dt.date]) -> DataFrame:
    """Totals per month and node as they stood at the end of every closing day, beside those of the last.

    ``spans`` are ``figures_as_known`` with ``fx_rate``; ``spine`` holds the months
    expected by the last close, with each company's fund. A figure counts at the
    closes within its span. Figures are first added up by the closes they span,
    and only these few sums are repeated for each close.
    """
    ends = [dt.datetime.combine(day + dt.timedelta(days=1), dt.time()) for day in closes]

    def closes_before(moment: str) -> Column:
        """How many closing days had ended when something became known."""
        return sum((F.when(F.col(moment) >= F.lit(end).cast("timestamp_ntz"), 1).otherwise(0) for end in ends), F.lit(0))

    figures = spans.select(
        "company_id", "period_month", "revenue", "arr", "headcount", "fx_rate", "is_period_under_query",
        closes_before("known_from").alias("first"),
        F.when(F.col("known_to").isNull(), len(closes)).otherwise(closes_before("known_to")).alias("after"),
    ).filter(F.col("first") < F.col("after"))
    months = spine.select("company_id", "period_month", "fund", "is_exit_month")
    known = months.join(figures, ["company_id", "period_month"])
    reported = F.col("fx_rate").isNotNull() & ~F.coalesce("is_period_under_query", F.lit(False))
    known = known.select(
        "period_month", "fund", "first", "after",
        # A company that exits is only expected to report its last month if it did.
        F.col("is_exit_month").cast("int").alias("expected"),
        reported.cast("int").alias("companies_reported"),
        F.when(reported, F.col("arr") * F.col("fx_rate")).alias("arr_gbp"),
        F.when(reported, F.col("revenue") * F.col("fx_rate")).alias("revenue_gbp"),
        F.when(reported, F.col("headcount")).alias("headcount"),
    )
    # A month is part of a close once it has ended by then.
    due = sum((F.when(F.lit(day.replace(day=1)) <= F.col("period_month"), 1).otherwise(0) for day in closes), F.lit(0))
    nothing = {c: F.lit(None).cast(kind) for c, kind in zip(TOTALS, ["int", "double", "double", "int"])}
    base = months.select(
        "period_month", "fund", due.alias("first"), F.lit(len(closes)).alias("after"),
        (~F.col("is_exit_month")).cast("int").alias("expected"), *(value.alias(c) for c, value in nothing.items()),
    )
    sets = [["first", "after", "period_month"], ["first", "after", "period_month", "fund"]]
    summed = base.unionByName(known.withColumn("first", F.greatest("first", due))).filter("first < after")
    summed = summed.groupingSets(sets, "first", "after", "period_month", "fund").agg(
        F.grouping("fund").alias("whole"), *(F.sum(c).alias(c) for c in ["expected", *TOTALS])
    )
    closing = F.explode(F.sequence(F.col("first"), F.col("after") - 1)).alias("close")
    per_close = summed.select("*", closing).groupBy("close", "period_month", "fund", "whole").agg(
        F.sum("expected").alias("companies_expected"),
        F.coalesce(F.sum("companies_reported"), F.lit(0)).alias("companies_reported"),
        *(F.sum(c).alias(c) for c in TOTALS[1:]),
    )
    last = F.max(F.when(F.col("close") == len(closes) - 1, F.struct(*TOTALS)))
    per_close = per_close.withColumn("last", last.over(Window.partitionBy("period_month", "fund", "whole")))
    nodes = per_close.select(
        "close", "period_month", "companies_expected", *TOTALS, *(F.col(f"last.{c}").alias(f"{c}_final") for c in TOTALS),
        F.when(F.col("whole") == 1, "portfolio").otherwise("fund").alias("node_type"),
        F.coalesce("fund", F.lit("Portfolio")).alias("node_name"),
    )
    days = F.array(*(F.lit(day) for day in closes))
    return nodes.withColumn("closed_on", days[F.col("close")]).select(*VINTAGE_COLUMNS)


def trace_figures(fact: DataFrame, latest: DataFrame, submissions: DataFrame) -> DataFrame:
    """The landed rows behind every submitted company-month of the fact.

    Behind it are all copies of the row that its latest version was staged from,
    found by the nine columns that a company's template delivers.
    """
    raw = {
        "company_code": "raw_company_code", "period_end_date": "raw_period_end_date", "currency": "raw_currency",
        "revenue": "raw_revenue", "arr": "raw_arr", "gross_churn_pct": "raw_gross_churn_pct",
        "headcount": "raw_headcount", "source_extract_date": "source_extract_date",
    }
    source = {name: F.col(column) for name, column in raw.items()}
    source["period_month"] = F.date_format("period_month", "yyyy-MM")
    origin = latest.select("company_id", F.col("period_month").alias("month"), F.struct(*(v.alias(c) for c, v in source.items())).alias("row"))
    landed = submissions.select(
        F.struct(*source).alias("row"), F.struct("loaded_at", "file_name", "file_row").alias("copy")
    )
    figures = fact.filter(F.col("source_extract_date").isNotNull()).select(
        "company_id", F.col("period_month").alias("month"), "fund", "arr_local", "fx_rate", "arr_gbp", "dq_flags"
    )
    traced = figures.join(origin, ["company_id", "month"]).join(landed, "row")
    first_copy = F.min("copy").over(Window.partitionBy("company_id", "month"))
    return traced.withColumn("first_copy", first_copy).select(
        "company_id", F.col("month").alias("period_month"), "fund", "copy.file_name", "copy.file_row", "copy.loaded_at",
        (F.col("copy") == F.col("first_copy")).alias("is_first_copy"),
        F.col("row.company_code").alias("raw_company_code"), F.col("row.arr").alias("raw_arr"),
        "arr_local", "fx_rate", "arr_gbp", "dq_flags",
    ).distinct()
