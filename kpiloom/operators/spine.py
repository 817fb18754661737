"""The spine: every month each company is expected to report.

A missing month must be a row with a status, not an absence, so the fact is
built on this dense company x month grid. Each company's months are generated
with ``explode(sequence(...))`` from its own bounds: no join against a month
table, so no range or nested-loop join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.config import Params

SPINE_COLUMNS = [
    "company_id", "period_month", "period_end_date", "submission_due_date", "is_exit_month", "as_of_date",
]


def months_between_inclusive(first, last):
    """Monthly dates from ``first`` to ``last`` inclusive; empty when first > last."""
    return F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def month_series(spark, start: dt.date, as_of: dt.date) -> DataFrame:
    """Months from ``start`` to the month before ``as_of``'s month, inclusive."""
    last = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    return spark.range(1).select(
        F.explode(months_between_inclusive(F.lit(start), last)).alias("period_month")
    )


def expected_months(staged_companies: DataFrame, params: Params, keep: list[str] | None = None) -> DataFrame:
    """One row per company and expected month.

    Months run from the later of the investment month and history start (a null
    investment month counts as history start) to the earlier of the exit month
    and the last complete month (a null exit means the last complete month).
    ``keep`` names company columns to carry along, so the fact needs no join
    back to the master.

    The rows are many times those of the master, from whose size Spark estimates
    them, so joins are told to merge rather than to send all months to every task.
    Companies are dealt to tasks before their months are made, which are then in place.
    """
    start = F.lit(params.history_start)
    last_complete = F.lit(params.last_complete_month)
    first = F.greatest(F.coalesce("investment_month", start), start)
    last = F.least(F.coalesce("exit_month", last_complete), last_complete)
    carried = [c for c in (keep or []) if c not in ("company_id", "exit_month")]
    months = staged_companies.repartition("company_id").select(
        "company_id",
        "exit_month",
        *carried,
        F.explode(months_between_inclusive(first, last)).alias("period_month"),
    )
    end = F.last_day("period_month")
    return months.select(
        "company_id",
        "period_month",
        end.alias("period_end_date"),
        F.date_add(end, params.submission_due_days).alias("submission_due_date"),
        F.coalesce(F.col("period_month") == F.col("exit_month"), F.lit(False)).alias("is_exit_month"),
        F.lit(params.as_of_date).alias("as_of_date"),
        *carried,
    ).hint("merge")
