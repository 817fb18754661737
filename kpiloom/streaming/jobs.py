"""Streaming and incremental jobs.

Each keeps its state under the shared folder, in a location derived from the
source folder, so a re-run resumes from saved progress: Structured Streaming
checkpoints record which source files were processed, and the keyed tables'
commit markers record which batches were merged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.config import DEFAULT, Params
from kpiloom.operators import cleanse, fact, latest, spine
from kpiloom.plans import loading
from kpiloom.sources import tables
from kpiloom.sources.storage import is_folder, job_path
from kpiloom.sources.tables import Inputs
from kpiloom.streaming.latest import LATEST_VERSION_COLUMNS, LatestVersionStore
from kpiloom.streaming.overdue import OverdueMonths
from kpiloom.streaming.tables import BUCKET, KeyedTable, bucket_of, by_bucket


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the table's Parquet files: those in the folder ``<table>.parquet``, or that one file."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    stream = spark.readStream.schema(tables.ddl(table)).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_until_caught_up(stream: DataFrame, each_batch, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_land_kpi_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land delivered files continuously; the landed rows equal a batch landing."""
    root = job_path(spark, "stream_landing", folder)
    landing = f"{root}/landing"

    def each(batch: DataFrame, batch_id: int) -> None:
        loading.land_batch(spark, tables.conform(batch, "extract_files"), landing)

    run_until_caught_up(table_stream(spark, folder, "extract_files"), each, f"{root}/checkpoint")
    return loading.read_landed(spark, landing)


def stream_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version per company-month, kept current as submissions stream in."""
    root = job_path(spark, "stream_latest", folder)
    store = LatestVersionStore(spark, f"{root}/store", Inputs.from_folder(spark, folder))

    def each(batch: DataFrame, batch_id: int) -> None:
        store.apply_batch(tables.conform(batch, "kpi_submissions"), f"batch-{batch_id:010d}")

    run_until_caught_up(table_stream(spark, folder, "kpi_submissions"), each, f"{root}/checkpoint")
    return store.latest().select(*LATEST_VERSION_COLUMNS)


def merge_load_days(store: LatestVersionStore, submissions: DataFrame) -> list:
    """Merge the load days that are new or have changed into the latest-version table.

    A day is recorded with its number of rows and last landing time, so rows
    that land later on a merged day make it pending again. All pending days are
    merged in one step; merging a row twice changes nothing. Returns those days.
    """
    days = (
        submissions.groupBy(F.to_date("loaded_at").alias("day"))
        .agg(F.count("*").alias("n"), F.max("loaded_at").alias("last"))
        .orderBy("day")
        .collect()
    )
    marks = {r["day"]: f"day-{r['day']}-{r['n']}-{r['last']:%H%M%S%f}" for r in days}
    pending = [day for day in marks if not store.committed(marks[day])]
    if pending:
        batch = hashlib.sha256(",".join(marks[day] for day in pending).encode()).hexdigest()[:16]
        store.apply_batch(submissions.filter(F.to_date("loaded_at").isin(pending)), f"days-{batch}")
        for day in pending:
            store.latest_table.mark(marks[day])
    return pending


def incremental_latest_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-version table maintained by merging each load day's rows."""
    root = job_path(spark, "incremental_latest", folder)
    inputs = Inputs.from_folder(spark, folder)
    store = LatestVersionStore(spark, f"{root}/store", inputs)
    merge_load_days(store, inputs.submissions)
    return store.latest().select(*LATEST_VERSION_COLUMNS)


class FactStore:
    """The company-month fact, kept current for the companies each batch touches."""

    def __init__(self, spark: SparkSession, path: str, inputs: Inputs, params: Params = DEFAULT):
        self.spark = spark
        self.inputs = inputs
        self.params = params
        self.versions = LatestVersionStore(spark, f"{path}/versions", inputs)
        self.companies = cleanse.stage_companies(inputs.companies)
        self.rates = cleanse.stage_rates(inputs.rates, inputs.fx_overrides)
        probe = self._fact(self.companies.limit(0), self.versions.latest().limit(0))
        self.table = KeyedTable(spark, f"{path}/fact", probe.schema, "company_id", self.versions.buckets)

    def _fact(self, companies: DataFrame, latest_rows: DataFrame) -> DataFrame:
        monthly = latest.latest_monthly(latest_rows, self.rates, self.params)
        grid = spine.expected_months(companies, self.params, keep=fact.COMPANY_ATTRIBUTES)
        out = fact.company_month_fact(grid, monthly, self.params)
        return out.withColumn(BUCKET, bucket_of("company_id", self.versions.buckets))

    def apply_batch(self, raw: DataFrame, batch: str) -> None:
        """Merge the batch into the versions, then rebuild the touched companies' fact rows.

        A company's trailing medians, growth and restatements depend on all its
        months, so each touched company is rebuilt whole; untouched companies in
        the same buckets are carried over unchanged. The first batch builds
        every company, so months with no submission get their rows too.
        """
        if self.table.committed(batch):
            return
        first = not self.table.current()
        self.versions.apply_batch(raw, batch)
        if first:
            touched = self.companies.select("company_id").distinct()
        else:
            touched = self.versions.touched(raw).filter(F.col("company_id").isNotNull()).select("company_id").distinct()
        touched = touched.withColumn(BUCKET, bucket_of("company_id", self.versions.buckets))
        companies = self.companies.join(touched.select("company_id"), "company_id", "left_semi")
        latest_rows = self.versions.latest().join(touched.select("company_id"), "company_id", "left_semi")
        rebuilt = self._fact(companies, latest_rows)
        kept = self.table.read_buckets(touched.select(BUCKET).distinct()).join(
            touched.select("company_id"), "company_id", "left_anti"
        )
        self.table.stage(batch, by_bucket(kept.unionByName(rebuilt)))
        self.table.apply(batch)

    def fact(self) -> DataFrame:
        return self.table.read().drop(BUCKET)


def stream_company_month_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The company-month fact kept current as submissions stream in."""
    root = job_path(spark, "stream_fact", folder)
    store = FactStore(spark, f"{root}/store", Inputs.from_folder(spark, folder))

    def each(batch: DataFrame, batch_id: int) -> None:
        store.apply_batch(tables.conform(batch, "kpi_submissions"), f"batch-{batch_id:010d}")

    run_until_caught_up(table_stream(spark, folder, "kpi_submissions"), each, f"{root}/checkpoint")
    return store.fact().select(*fact.FACT_COLUMNS)


def stream_overdue_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every company-month that fell overdue, with alerts raised and closed as submissions stream in."""
    root = job_path(spark, "stream_overdue", folder)
    store = OverdueMonths(spark, f"{root}/store", Inputs.from_folder(spark, folder))

    def each(batch: DataFrame, batch_id: int) -> None:
        store.apply_batch(tables.conform(batch, "kpi_submissions"), batch_id)

    run_until_caught_up(table_stream(spark, folder, "kpi_submissions"), each, f"{root}/checkpoint")
    return store.overdue()
