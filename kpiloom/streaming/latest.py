"""Latest version of every company-month, maintained batch by batch.

Two keyed tables under one folder: the staged versions seen so far (exact
copies counted once, keeping the earliest landing time) and the latest version
of each company-month. A batch of newly landed rows is staged with the same
cleansing as the full build; only the buckets it touches are ranked again, over
all their versions, with the same ranking. The final table
therefore equals the latest versions of a full rebuild, whatever the arrival
order, and a re-run or resumed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.operators import cleanse, versions
from kpiloom.sources.tables import Inputs, SOURCE_COLUMNS
from kpiloom.streaming.tables import BUCKET, KeyedTable, bucket_of, by_bucket

# Columns of the published latest-version table.
LATEST_VERSION_COLUMNS = [
    "company_id", "period_month", "source_extract_date", "currency", "revenue", "arr",
    "gross_churn_pct", "headcount", "version_count", "original_revenue", "original_arr",
    "original_gross_churn_pct", "original_headcount", "original_extract_date",
]

DEFAULT_BUCKETS = 64
COPIES = "copies"
_GROUP = ["company_id", "period_month"]


class LatestVersionStore:
    """Staged versions and latest versions, bucketed by company id."""

    def __init__(self, spark: SparkSession, path: str, inputs: Inputs, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path
        self.inputs = inputs
        self.buckets = buckets
        self.companies = cleanse.stage_companies(inputs.companies)
        probe = self._stage(inputs.submissions.limit(0))
        self.staged_table = KeyedTable(spark, f"{path}/staged", probe.schema, "company_id", buckets)
        latest_probe = self._rank(probe)
        self.latest_table = KeyedTable(spark, f"{path}/latest", latest_probe.schema, "company_id", buckets)

    def _stage(self, raw: DataFrame) -> DataFrame:
        staged = cleanse.stage_submissions(
            raw,
            self.companies,
            self.inputs.code_aliases,
            self.inputs.currency_aliases,
            self.inputs.kpi_overrides,
            keep_load_time=True,
        ).drop("reporting_currency")
        return staged.withColumns({COPIES: F.lit(1), BUCKET: bucket_of("company_id", self.buckets)})

    @staticmethod
    def _merged(stored: DataFrame, new: DataFrame) -> DataFrame:
        """Equal versions as one row with their number, which a repeated alias can make more than one.

        Versions that are stored already do not count again.
        """
        rows = stored.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True))).repartition(BUCKET, "period_month")
        keys = [c for c in new.columns if c not in ("first_loaded_at", COPIES)]
        copies = F.greatest(F.sum(F.when(F.col("_new"), F.col(COPIES))), F.max(F.when(~F.col("_new"), F.col(COPIES))))
        return rows.groupBy(*keys).agg(F.min("first_loaded_at").alias("first_loaded_at"), copies.cast("int").alias(COPIES))

    def _rank(self, staged: DataFrame) -> DataFrame:
        each = staged.withColumn(COPIES, F.explode(F.sequence(F.lit(1), COPIES))).drop(COPIES, BUCKET)
        newest = versions.newest_versions(each, self.companies).select(*versions.VERSION_COLUMNS)
        return newest.withColumn(BUCKET, bucket_of("company_id", self.buckets))

    def committed(self, batch: str) -> bool:
        return self.latest_table.committed(batch)

    def touched(self, raw: DataFrame) -> DataFrame:
        """Company-months (with their bucket) that a batch of landed rows touches."""
        return self._stage(raw.select(*SOURCE_COLUMNS, "loaded_at")).select(*_GROUP, BUCKET).distinct()

    def apply_batch(self, raw: DataFrame, batch: str) -> None:
        """Merge one batch of landed rows.

        Steps: stage the batch; union with the stored versions of the touched
        buckets and collapse copies; rank those buckets' versions; replace the
        touched buckets of both tables.
        """
        if self.committed(batch):
            return
        new, stored = self._stage(raw.select(*SOURCE_COLUMNS, "loaded_at")), self.staged_table.read()
        is_first = not self.staged_table.current()
        try:
            if not is_first:
                new = new.cache()
                stored = self.staged_table.read_buckets(new.select(BUCKET).distinct())
            versions_now = self.staged_table.stage(batch, self._merged(stored, new))
            self.latest_table.stage(batch, by_bucket(self._rank(versions_now)))
            self.staged_table.apply(batch)
            self.latest_table.apply(batch)
        finally:
            new.unpersist()

    def latest(self) -> DataFrame:
        """The latest version of every company-month seen so far (``VERSION_COLUMNS``)."""
        return self.latest_table.read().drop(BUCKET)
