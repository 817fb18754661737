"""Named profiling jobs over the raw tables, with the thresholds analysts use."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from kpiloom.operators import profile, proposals
from kpiloom.operators.dependencies import value_rules
from kpiloom.plans.build import Build
from kpiloom.session import new_run_path
from kpiloom.sources.tables import SCHEMAS, SOURCE_COLUMNS, read_table

# Profiling thresholds: a rate move or headcount move worth a look, the churn
# median below which churn is probably a fraction, the expected receipt window
# in days after month end, and the months checked for gaps.
RATE_JUMP_LIMIT = 0.10
HEADCOUNT_JUMP_LIMIT = 0.5
CHURN_FRACTION_MEDIAN = 0.1
LAG_DAYS_LOW, LAG_DAYS_HIGH = 6, 10
GAP_START, GAP_END = dt.date(2024, 9, 1), dt.date(2026, 8, 1)


def _b(spark: SparkSession, folder: str) -> Build:
    return Build.from_folder(spark, folder)


def fold_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw codes repaired for profiling: look-alikes, case, spaces and renames."""
    b = _b(spark, folder)
    return profile.fold_codes(b.inputs.submissions, b.inputs.code_aliases, b.companies)


def resolve_company_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw code and month with the company ids it resolves to, and how."""
    b = _b(spark, folder)
    return profile.resolve_company_codes(b.inputs.submissions, b.companies, b.inputs.code_aliases)


def rate_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw month-on-month rate moves above 10 percent, before overrides."""
    return profile.rate_jumps(_b(spark, folder).inputs.rates, RATE_JUMP_LIMIT)


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw submission codes found in no master row as typed."""
    b = _b(spark, folder)
    return profile.orphan_codes(b.inputs.submissions, b.inputs.companies)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical template rows and their number of copies."""
    return profile.duplicate_rows(_b(spark, folder).inputs.submissions)


def version_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of resubmitted months with the revenue change from the previous version."""
    return profile.version_deltas(_b(spark, folder).inputs.submissions)


def unit_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose churn looks like a fraction rather than percentage points."""
    return profile.unit_suspects(_b(spark, folder).inputs.submissions, CHURN_FRACTION_MEDIAN)


def metric_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount moves above 50 percent on latest submissions, beside the revenue move."""
    b = _b(spark, folder)
    return profile.metric_jumps(b.inputs.submissions, b.inputs.code_aliases, b.companies, HEADCOUNT_JUMP_LIMIT)


def currency_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose currency is blank, not ISO-like, or not the master's."""
    b = _b(spark, folder)
    return profile.currency_problems(b.inputs.submissions, b.inputs.code_aliases, b.companies)


def rate_grid_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Month and currency pairs seen in the raw rates that have no rate."""
    return profile.rate_grid_gaps(_b(spark, folder).inputs.rates)


def unconvertible_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Non-GBP rows with no raw rate for their month."""
    b = _b(spark, folder)
    return profile.unconvertible_rows(b.inputs.submissions, b.inputs.rates, b.params.target_currency)


def period_end_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied end dates that are not the last day of the reported month."""
    return profile.period_end_mismatches(_b(spark, folder).inputs.submissions)


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """In-life months of each company with no submission at all."""
    b = _b(spark, folder)
    return profile.missing_months(
        b.inputs.submissions, b.inputs.code_aliases, b.companies, GAP_START, GAP_END
    )


def submission_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received outside 6 to 10 days after their month end."""
    return profile.submission_lag(_b(spark, folder).inputs.submissions, LAG_DAYS_LOW, LAG_DAYS_HIGH)


def ratio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of revenue x 12 / ARR per company."""
    b = _b(spark, folder)
    return profile.ratio_profile(b.inputs.submissions, b.inputs.code_aliases, b.companies)


def out_of_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Rows for months before investment or after exit."""
    b = _b(spark, folder)
    return profile.out_of_lifetime(b.inputs.submissions, b.inputs.code_aliases, b.companies)


def alias_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw codes whose reviewed alias ranges overlap."""
    return profile.alias_overlaps(_b(spark, folder).inputs.code_aliases)


def propose_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every code that resolves to no company, with the companies it may belong to."""
    b = _b(spark, folder)
    return proposals.propose_aliases(b.staged, b.companies, b.inputs.code_aliases)


def propose_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw tables that nearly always determine another, with the exceptions, as proposals for new checks.

    Submissions are searched over the columns that companies deliver.
    """
    found = []
    for name in ("kpi_submissions", "portfolio_companies", "fx_rates"):
        columns = SOURCE_COLUMNS if name == "kpi_submissions" else [column for column, _ in SCHEMAS[name]]
        stored = new_run_path(spark, "rules", name)
        read_table(spark, folder, name).select(*columns).distinct().write.parquet(stored)
        found.append(value_rules(spark.read.parquet(stored)).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)
