"""Jobs move no more data between tasks than they need. The rows are made up for the tests."""

from __future__ import annotations

import fixtures
import pytest
from pyspark.sql import functions as F
from test_streaming import folder_with, same

from kpiloom.operators import cleanse, gaps, sizing
from kpiloom.operators.levels import propose_overrides
from kpiloom.operators.spine import expected_months
from kpiloom.operators.versions import latest_versions, newest_versions
from kpiloom.plans.build import Build
from kpiloom.plans.history import trace_figures
from kpiloom.sources.tables import ddl
from kpiloom.streaming.jobs import incremental_latest_merge, stream_latest_versions
from kpiloom.streaming.tables import KeyedTable


@pytest.fixture(scope="module")
def build(spark):
    return Build(fixtures.inputs(spark), fixtures.PARAMS)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_versions_are_found_without_ranking_all(build):
    newest, ranked = newest_versions(build.staged, build.companies), latest_versions(build.versions)
    assert newest.columns and set(newest.columns) == set(ranked.columns)
    assert same(newest.select(*ranked.columns), ranked)
    assert "hashpartitioning(_class" not in plan(Build(build.inputs, build.params).latest)
    assert plan(newest).count("Exchange hashpartitioning") < plan(ranked).count("Exchange hashpartitioning")


def test_ranking_moves_the_staged_submissions_once(build):
    staged, ranked = plan(build.staged), plan(build.versions)
    assert ranked.count("Exchange hashpartitioning") == staged.count("Exchange hashpartitioning") + 1


def moves(text, leaf):
    """How often the rows of the first scan that holds ``leaf`` are dealt to other tasks."""
    lines = text.splitlines()
    at = next(i for i, line in enumerate(lines) if leaf in line and "Scan" in line)
    depth, found = len(lines[at]), 0
    for line in reversed(lines[: at + 1]):
        start = len(line) - len(line.lstrip(" :+-"))
        if start < depth:
            depth, found = start, found + line.lstrip(" :+-").startswith("Exchange")
    return found


def test_submissions_meet_large_company_tables_without_moving_again(spark, tmp_path, build, monkeypatch):
    folder = folder_with(tmp_path, [fixtures.SUBMISSIONS])
    few = Build.from_folder(spark, folder, fixtures.PARAMS)
    expected = {stage: getattr(few, stage).collect() for stage in ("versions", "latest")}
    monkeypatch.setattr(sizing.is_small, "__defaults__", (0,))
    monkeypatch.setattr(sizing.broadcast_if_small, "__defaults__", (0,))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = Build.from_folder(spark, folder, fixtures.PARAMS)
        staged = cleanse.resolve_company(
            cleanse.drop_exact_duplicates(cleanse.deal_by_code(many.inputs.submissions)), many.companies, many.inputs.code_aliases,
            cleanse.about_companies(many.companies, many.inputs.kpi_overrides),
        )
        assert moves(plan(staged), "file") == 1
        for stage, rows in expected.items():
            assert sorted(map(str, getattr(many, stage).collect())) == sorted(map(str, rows))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_overrides_are_proposed_from_one_reading(build):
    assert plan(propose_overrides(build.latest, build.params)).count("Window ") == plan(build.latest).count("Window ") + 1


def test_stored_versions_serve_as_staged_submissions_too(spark, build):
    stored = Build(build.inputs, build.params).materialise()
    assert same(stored.staged.select(*build.staged.columns), build.staged)
    assert "FileScan parquet" in plan(stored.staged)


def test_expected_months_are_not_sent_whole_to_every_task(build):
    months = expected_months(build.companies, build.params)
    figures = build.inputs.companies.select("company_id", F.trunc("investment_date", "month").alias("period_month"))
    assert "BroadcastHashJoin" not in plan(months.join(figures, ["company_id", "period_month"]))


def test_tracing_reads_the_landed_rows_once(spark, tmp_path):
    traced = trace_figures(spark, folder_with(tmp_path, [fixtures.SUBMISSIONS]))
    assert plan(traced).count("FileScan parquet [company_code#") == 1
    assert traced.filter("is_first_copy").count() == traced.select("company_id", "period_month").distinct().count() > 0


def test_an_amount_is_compared_in_about_one_cell(spark):
    width = 5
    amounts = spark.range(-400, 400).select(F.col("id").alias("a"))
    near = amounts.select("a", gaps.near(F.col("a"), width))
    assert near.count() < 1.5 * amounts.count()
    close = amounts.crossJoin(spark.range(-width, width + 1)).select("a", (F.col("a") + F.col("id")).alias("b"))
    found = close.withColumn("cell", gaps.cell(F.col("b"), width)).join(near, ["a", "cell"])
    assert found.count() == close.count()


def test_buckets_stored_by_earlier_versions_stay_until_a_batch_replaces_them(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "company_id string, bucket int")
    rows.write.partitionBy("bucket").parquet(f"{tmp_path}/data")
    table = KeyedTable(spark, str(tmp_path), rows.schema, "company_id", 4)
    assert {*map(tuple, table.read().collect())} == {("a", 1), ("b", 2)}
    table.stage("next", spark.createDataFrame([("c", 2), ("d", 3)], rows.schema))
    assert table.read().count() == 2
    table.apply("next")
    assert {*map(tuple, table.read().collect())} == {("a", 1), ("c", 2), ("d", 3)}
