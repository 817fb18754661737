"""One build of the reporting pipeline.

``Build`` wires the operators together over one set of raw tables and
parameters. Each stage is a lazy DataFrame created on first use, so any job
(a mart, a check, a profile) asks for the stages it needs and Spark plans them
as one query. ``materialise()`` writes the heavily re-used stages to the shared
folder, for jobs that read them many times (the quality report, publishing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiloom.config import DEFAULT, Params
from kpiloom.operators import cleanse, fact, latest, rollup, spine, versions
from kpiloom.session import joined_where_rows_are, new_run_path
from kpiloom.sources.tables import Inputs


class Build:
    """Lazy stages of one build over one set of inputs and parameters."""

    STAGES = ("staged", "versions", "latest", "fact", "rollup")
    # The latest versions follow from the stored ones, and the fact is built where their medians were.
    STORED = ("versions", "fact", "rollup")

    def __init__(self, inputs: Inputs, params: Params = DEFAULT):
        self.inputs = inputs
        self.params = params
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, params: Params = DEFAULT) -> "Build":
        return cls(Inputs.from_folder(spark, folder), params)

    def _get(self, name: str, make) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = make()
        return self._frames[name]

    @property
    def companies(self) -> DataFrame:
        return self._get("companies", lambda: cleanse.stage_companies(self.inputs.companies))

    @property
    def rates(self) -> DataFrame:
        return self._get(
            "rates", lambda: cleanse.stage_rates(self.inputs.rates, self.inputs.fx_overrides)
        )

    @property
    def staged(self) -> DataFrame:
        """Staged submissions keeping ``first_loaded_at`` for version tie-breaks."""
        return self._get(
            "staged",
            lambda: cleanse.stage_submissions(
                self.inputs.submissions,
                self.companies,
                self.inputs.code_aliases,
                self.inputs.currency_aliases,
                self.inputs.kpi_overrides,
                keep_load_time=True,
            ),
        )

    @property
    def submissions(self) -> DataFrame:
        """Staged submissions in the published shape."""
        return self.staged.select(*cleanse.STAGE_SUBMISSIONS_COLUMNS)

    @property
    def versions(self) -> DataFrame:
        """Every version with all staged columns (select ``VERSION_COLUMNS`` to publish)."""
        return self._get("versions", lambda: versions.version_submissions(self.staged, self.companies))

    @property
    def latest(self) -> DataFrame:
        """Latest versions, taken from all versions where a build has those already."""
        def newest() -> DataFrame:
            return self._frames.get("versions") or versions.newest_versions(self.staged, self.companies)

        return self._get("latest", lambda: latest.latest_monthly(newest(), self.rates, self.params))

    @property
    def spine(self) -> DataFrame:
        """Expected company-months with the master attributes the fact needs."""
        return self._get(
            "spine",
            lambda: spine.expected_months(self.companies, self.params, keep=fact.COMPANY_ATTRIBUTES),
        )

    @property
    def fact(self) -> DataFrame:
        """The published fact including growth and restatement columns."""
        return self._get(
            "fact", lambda: fact.company_month_fact(self.spine, self.latest, self.params)
        )

    @property
    def rollup(self) -> DataFrame:
        return self._get("rollup", lambda: rollup.portfolio_rollup(self.fact))

    def materialise(self, stages=STORED) -> "Build":
        """Write the given stages as Parquet, upstream first, and go on from what was written.

        Later reads take only the columns they need from the shared folder and
        survive the loss of executors. Stages after a written one are built on it.
        """
        run = new_run_path(self.inputs.companies.sparkSession, "build")
        for name in (s for s in self.STAGES if s in stages):
            if name == "staged" and "versions" in stages:
                continue  # the versions hold all of it
            self.store(name, f"{run}/{name}")
        return self

    def store(self, name: str, path: str) -> None:
        """Write a stage and go on from what was written."""
        spark = self.inputs.companies.sparkSession
        stage = getattr(self, name)
        if name == "latest" and "versions" in self._frames:  # which hold the raw values
            stage = stage.select(*dict.fromkeys([*latest.LATEST_COLUMNS, *fact.LATEST_USED]))
        with joined_where_rows_are(spark):
            stage.write.option("compression", "zstd").parquet(path)
        for later in self.STAGES[self.STAGES.index(name) + 1:]:
            self._frames.pop(later, None)
        self._frames[name] = spark.read.parquet(path)
        if name == "versions":
            self._frames["staged"] = versions.staged_again(self._frames[name])
