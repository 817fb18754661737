"""Alerts for expected company-months that fall overdue, raised and closed while submissions stream in.

Two append-only tables hold the state, one folder per batch: the first landing
of each company-month in the batch, and the alerts that the batch raised, closed
or withdrew. The clock is the latest landing time seen. A batch that is run again
writes the same folders again, so no alert is lost or repeated. Rows that arrive
out of order can only move a first landing back, which closes an alert at another
time or withdraws it; the final table depends on the rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.config import DEFAULT, Params
from kpiloom.operators import cleanse, spine
from kpiloom.sources.storage import read_stored
from kpiloom.sources.tables import Inputs

KEY = ["company_id", "period_month"]
LANDINGS = "company_id string, period_month date, landed_at timestamp_ntz, batch long"
ALERTS = "company_id string, period_month date, event string, at timestamp_ntz, batch long"


class OverdueMonths:
    """The alerts of one set of companies and parameters."""

    def __init__(self, spark: SparkSession, path: str, inputs: Inputs, params: Params = DEFAULT):
        self.spark, self.path, self.inputs, self.params = spark, path, inputs, params
        self.companies = cleanse.stage_companies(inputs.companies)

    def alerts(self) -> DataFrame:
        """Every alert raised, closed or withdrawn so far, with the clock's time then."""
        return read_stored(self.spark, f"{self.path}/alerts", ALERTS)

    def months(self) -> DataFrame:
        """Expected months due before the as-of date, with their first landing and whether that was too late."""
        landed = read_stored(self.spark, f"{self.path}/landings", LANDINGS).groupBy(*KEY).agg(F.min("landed_at").alias("landed_at"))
        due = spine.expected_months(self.companies, self.params, keep=["fund"])
        due = due.filter(~F.col("is_exit_month") & (F.col("submission_due_date") < F.col("as_of_date")))
        late = F.col("landed_at").isNull() | (F.to_date("landed_at") > F.col("submission_due_date"))
        return due.join(landed, KEY, "left").withColumn("is_late", late)

    def apply_batch(self, raw: DataFrame, batch: int) -> None:
        """Take in landed rows, then raise and close what follows from them."""
        i = self.inputs
        staged = cleanse.stage_submissions(
            raw, self.companies, i.code_aliases, i.currency_aliases, i.kpi_overrides, keep_load_time=True
        )
        first = staged.filter(F.col("company_id").isNotNull()).groupBy(*KEY).agg(F.min("first_loaded_at").alias("landed_at"))
        first.write.mode("overwrite").parquet(f"{self.path}/landings/batch={batch}")

        before = self.alerts().filter(F.col("batch") < batch)
        latest = raw.agg(F.max("loaded_at").alias("at")).unionByName(before.agg(F.max("at").alias("at")))
        clock = F.lit(latest.agg(F.max("at")).first()[0]).cast("timestamp_ntz")
        # The last event of a month says whether an alert is open.
        last = before.groupBy(*KEY).agg(F.max_by("event", "batch").alias("last"))
        landed = F.col("landed_at").isNotNull()
        event = (
            F.when((F.col("last") == "raised") & ~F.col("is_late"), F.lit("withdrawn"))
            .when((F.col("last") == "raised") & landed, F.lit("closed"))
            .when(F.coalesce(F.col("last") == "withdrawn", F.lit(True)) & F.col("is_late") & ~landed
                  & (F.to_date(clock) > F.col("submission_due_date")), F.lit("raised"))
        )
        events = self.months().join(last, KEY, "left").select(*KEY, event.alias("event"), clock.alias("at"))
        events.filter(F.col("event").isNotNull()).write.mode("overwrite").parquet(f"{self.path}/alerts/batch={batch}")

    def overdue(self) -> DataFrame:
        """Every month that was overdue, and when its first submission landed."""
        until = F.coalesce(F.to_date("landed_at"), F.col("as_of_date"))
        return self.months().filter("is_late").select(
            *KEY, "fund", F.date_add("submission_due_date", 1).alias("overdue_from"),
            F.col("landed_at").alias("closed_at"), F.datediff(until, "submission_due_date").alias("days_overdue"),
        )
