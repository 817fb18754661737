"""Jobs on how figures came about and moved: what was known when, from which rows, and at which level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import levels, vintages
from kpiloom.operators.latest import attach_rate
from kpiloom.operators.spine import expected_months
from kpiloom.plans.build import Build
from kpiloom.plans.marts import as_of_series
from kpiloom.sources.storage import Runs, exists, job_path, names, read_stored
from kpiloom.sources.tables import read_table

# Closing days: the 11th of every month from the first to the last.
FIRST_CLOSE, LAST_CLOSE = dt.date(2024, 10, 11), dt.date(2026, 9, 11)

PROFILE_SCHEMA = (
    "load_month date, metric string, rows long, values long, min_value double, max_value double, sketch binary, "
    "loaded_until timestamp_ntz"
)


def known_figures(spark: SparkSession, folder: str) -> Runs:
    """The stored spans of a folder's figures; ``vintages.known_at`` reads a past moment from them."""
    return Runs(spark, job_path(spark, "known", folder))


def figures_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every company-month's figures with the time during which they were the newest known, stored for later sessions."""
    runs = known_figures(spark, folder)
    run = runs.start()
    spans = vintages.figures_as_known(Build.from_folder(spark, folder).versions)
    spans.select(*vintages.KNOWN_COLUMNS).write.parquet(f"{run}/figures")
    runs.complete(run)
    return runs.read("figures")


def rollup_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's headline figures as they stood at every monthly close, beside the last close's."""
    b = Build.from_folder(spark, folder)
    closes = as_of_series(FIRST_CLOSE, LAST_CLOSE)
    spans = attach_rate(vintages.figures_as_known(b.versions), b.rates, b.params.target_currency)
    spine = expected_months(b.companies, b.params.with_(as_of_date=closes[-1]), keep=["fund"])
    return vintages.rollup_vintages(spans, spine, closes)


def trace_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Every published company figure with the landed file rows behind it."""
    b = Build.from_folder(spark, folder).materialise(["latest"])
    return vintages.trace_figures(b.fact, b.latest, b.inputs.submissions)


def unit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The month from which a company's metric runs at another level."""
    b = Build.from_folder(spark, folder)
    return levels.unit_changes(b.latest, b.params.outlier_multiple)


def propose_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected values for figures that look mistyped or sent in the wrong unit, for review."""
    b = Build.from_folder(spark, folder)
    return levels.propose_overrides(b.latest, b.params)


def add_load_profiles(spark: SparkSession, submissions: DataFrame, store: str) -> DataFrame:
    """Profile what landed since the last run, and give the stored profiles of all loads.

    Rows are told apart by landing time: those up to the latest one profiled are
    not read again. A month that lands in several runs has several profiles,
    which add up. Each run writes one folder, so a run that stopped halfway is
    written again in its place.
    """
    stored = read_stored(spark, store, PROFILE_SCHEMA)
    until = stored.agg(F.max("loaded_until")).first()[0]
    fresh = submissions if until is None else submissions.filter(F.col("loaded_at") > F.lit(until).cast("timestamp_ntz"))
    latest = fresh.agg(F.max("loaded_at")).first()[0]
    if latest is not None:
        number = sum(exists(spark, f"{store}/{name}/_SUCCESS") for name in names(spark, store)) + 1
        profiles = levels.load_profiles(fresh.filter(F.col("loaded_at") <= F.lit(latest).cast("timestamp_ntz")))
        profiles.withColumn("loaded_until", F.lit(latest).cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{store}/run={number}")
    return read_stored(spark, store, PROFILE_SCHEMA)


def profile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's load of submissions beside everything loaded up to then."""
    profiles = add_load_profiles(spark, read_table(spark, folder, "kpi_submissions"), job_path(spark, "profiles", folder))
    return levels.profiles_so_far(profiles)
