"""Each check finds a planted defect, and the report blocks publishing on errors."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fixtures import COMPANIES, D, PARAMS, RATES, SUBMISSIONS, inputs, sub, T
from kpiloom.plans import quality
from kpiloom.plans.build import Build


@pytest.fixture(scope="module")
def build(spark):
    return Build(inputs(spark), PARAMS)


def names(df, col="check_name"):
    return sorted(r[col] for r in df.collect())


def test_unique_code_check_finds_case_variants(spark):
    dup = COMPANIES + [("PC-5", "abc00001", "Alpha Copy", "Fund One", "Software", "UK", "GBP", D(2024, 1, 1), "Active", None)]
    b = Build(inputs(spark, companies=dup), PARAMS)
    out = quality.check_unique_keys_for(b).collect()
    assert ("unique_company_code", "ABC00001", 2) in [tuple(r) for r in out]


def test_conflicting_duplicate_fails_submission_key(spark):
    clash = SUBMISSIONS + [
        sub("ABC00001", "2025-01", D(2025, 1, 31), "GBP", 999, 12000, 1.0, 10, D(2025, 2, 8), T(2025, 2, 11))
    ]
    b = Build(inputs(spark, submissions=clash), PARAMS)
    keys = [r["key_value"] for r in quality.check_unique_keys_for(b).filter(F.col("check_name") == "unique_submission_key").collect()]
    assert "PC-1|2025-01-01|2025-02-08" in keys


def test_not_null_reports_every_check(build):
    out = {r["check_name"]: r for r in quality.check_not_null_for(build).collect()}
    assert len(out) == 6
    assert out["not_null_resolved_company_id"]["violations"] == 3
    assert out["not_null_currency"]["severity"] == "warn"


def test_accepted_values_and_references(build):
    assert quality.check_accepted_values_for(build).count() == 0
    assert quality.check_company_references_for(build).count() == 0


def test_rate_moves_report_jump_and_zero(spark):
    rates = RATES + [("2025-08", "EUR", "GBP", 0.6, "feed"), ("2024-12", "EUR", "GBP", 0.0, "placeholder")]
    b = Build(inputs(spark, rates=rates), PARAMS)
    out = {(r["rate_month"], r["from_ccy"]): r for r in quality.check_rate_moves_for(b).collect()}
    assert (D(2025, 8, 1), "EUR") in out
    assert out[(D(2025, 1, 1), "EUR")]["pct_change"] is None  # away from a zero rate
    assert (D(2025, 2, 1), "USD") in out and (D(2025, 3, 1), "USD") in out  # the override moves 16.7 percent


def test_code_format_shows_hex(build):
    out = {r["company_code"]: r for r in quality.check_code_format_for(build).collect()}
    assert out[" abd00002"]["code_hex"] == "206162643030303032"
    assert out[None]["code_hex"] is None
    assert out["АВС00001"]["code_hex"].startswith("D090D092D0A1")


def test_duplicate_overrides(build):
    out = quality.check_duplicate_overrides_for(build).collect()
    assert [(r["metric"], r["rows"], r["distinct_values"]) for r in out] == [("arr", 2, 2)]


def test_outliers_missing_and_status_checks(build):
    assert "headcount_outlier" in names(quality.check_outlier_flags_for(build))
    missing = quality.check_missing_months_for(build).collect()
    assert ("PC-4", D(2025, 6, 1)) in [(r["company_id"], r["period_month"]) for r in missing]
    assert quality.check_values_match_status_for(build).count() == 0
    assert quality.check_spine_covered_for(build).count() == 0
    assert quality.check_rollup_reconciles_for(build).count() == 0
    assert quality.check_rollup_against_fact_for(build).count() == 0


def test_value_rules(build):
    out = {r["rule"]: r["violations"] for r in quality.check_value_rules_for(build).collect()}
    assert out["rate_coverage"] == 1
    assert out["period_valid"] == 1
    assert out["exit_date_iff_exited"] == 0


def planted(build, **frames):
    """The build with some of its stages replaced by defective ones."""
    b = Build(build.inputs, PARAMS)
    b._frames.update(frames)
    return b


def test_planted_values_and_references_are_found(build):
    wrong = build.companies.withColumn("status", F.when(F.col("company_id") == "PC-1", "Sold").otherwise(F.col("status")))
    staged = build.staged.withColumn("company_id", F.when(F.col("company_id") == "PC-3", "PC-99").otherwise(F.col("company_id")))
    found = quality.check_accepted_values_for(planted(build, companies=wrong)).collect()
    assert [(r["check_name"], r["rows"]) for r in found if r["check_name"] == "accepted_company_status"] == [("accepted_company_status", 1)]
    assert "PC-99" in {r["company_id"] for r in quality.check_company_references_for(planted(build, staged=staged)).collect()}


def test_planted_gaps_and_sums_are_found(build):
    here = (F.col("company_id") == "PC-1") & (F.col("period_month") == D(2025, 4, 1))
    missing = quality.check_spine_covered_for(planted(build, fact=build.fact.filter(~here))).collect()
    assert [(r["company_id"], r["period_month"]) for r in missing] == [("PC-1", D(2025, 4, 1))]
    empty = build.fact.withColumn("arr_gbp", F.when(~here, F.col("arr_gbp")))
    unmatched = quality.check_values_match_status_for(planted(build, fact=empty)).collect()
    assert [(r["company_id"], r["period_month"]) for r in unmatched] == [("PC-1", D(2025, 4, 1))]
    fund = (F.col("node_name") == "Fund One") & (F.col("period_month") == D(2025, 4, 1))
    off = build.rollup.withColumn("arr_gbp", F.when(fund, F.col("arr_gbp") + 1000).otherwise(F.col("arr_gbp")))
    assert [r["period_month"] for r in quality.check_rollup_reconciles_for(planted(build, rollup=off)).collect()] == [D(2025, 4, 1)]
    issues = quality.check_rollup_against_fact_for(planted(build, rollup=off)).collect()
    assert [(r["node_name"], r["issue"]) for r in issues] == [("Fund One", "arr_sum")]


def test_planted_columns_are_found(spark, build):
    changed = build.rollup.drop("arr_gbp").withColumn("extra", F.lit(1))
    found = quality.enforce_mart_schema_for(spark, planted(build, rollup=changed)).collect()
    assert {tuple(r) for r in found} == {("rollup", "arr_gbp", "double", None), ("rollup", "extra", None, "int")}


def test_schema_enforced(spark, build):
    assert quality.enforce_mart_schema_for(spark, build).count() == 0


def test_alias_overlaps_sweep(spark):
    from kpiloom.operators.profile import alias_overlaps
    from kpiloom.sources.tables import ddl

    # Made-up alias rows: X has two overlapping ranges and one disjoint; Y is inverted (empty).
    rows = [
        ("X", "PC-1", "2024-01", "2024-06", "r", "a"),
        ("X", "PC-2", "2024-06", None, "r", "a"),
        ("X", "PC-3", None, "2023-12", "r", "a"),
        ("Y", "PC-1", "2024-05", "2024-04", "r", "a"),
        ("Z", "PC-1", None, None, "r", "a"),
    ]
    out = alias_overlaps(spark.createDataFrame(rows, ddl("code_aliases"))).collect()
    assert [tuple(r) for r in out] == [("X", 3, 3, "2024-06", 2)]
