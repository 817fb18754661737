"""What was known when, where figures come from, and changes of level; expected rows are worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import fixtures
from kpiloom.config import Params
from kpiloom.operators import levels, vintages
from kpiloom.operators.latest import attach_rate
from kpiloom.operators.spine import expected_months
from kpiloom.plans.build import Build
from kpiloom.plans.history import add_load_profiles

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def build(spark):
    return Build(fixtures.inputs(spark), fixtures.PARAMS)


def test_spans_follow_the_newest_version_known(spark, monkeypatch):
    # number 1 is the newest; 3 lands after 2 and is never the newest, 4 lands together with 2
    rows = [("a", 5, 1), ("a", 3, 2), ("a", 4, 3), ("a", 3, 4), ("a", 1, 5), (None, 2, 1), (None, 1, 2)]
    versions = spark.createDataFrame(
        [(c, D(2025, 1, 1), T(2025, 2, day), n) for c, day, n in rows],
        "company_id string, period_month date, first_loaded_at timestamp_ntz, version_number int",
    )
    for chunk in (1, 2, 10_000):
        monkeypatch.setattr(vintages, "CHUNK", chunk)
        spans = vintages.figures_as_known(versions)
        found = {(r.company_id, r.version_number, r.known_from.day, r.known_to and r.known_to.day) for r in spans.collect()}
        assert found == {("a", 5, 1, 3), ("a", 2, 3, 5), ("a", 1, 5, None), (None, 2, 1, 2), (None, 1, 2, None)}
    assert {r.version_number for r in vintages.known_at(spans, T(2025, 2, 3)).filter("company_id = 'a'").collect()} == {2}


def landed_by(b, moment):
    early = b.inputs.submissions.filter(F.col("loaded_at") < F.lit(moment).cast("timestamp_ntz"))
    return replace(b.inputs, submissions=early)


def test_a_past_moment_equals_a_build_of_that_day(build):
    columns = ["company_id", "period_month", "revenue", "arr", "currency", "source_extract_date"]
    for moment in (T(2025, 5, 9, 12), T(2025, 5, 25)):
        known = vintages.known_at(vintages.figures_as_known(build.versions), moment).select(columns)
        then = Build(landed_by(build, moment), build.params).versions.filter("is_latest").select(columns)
        assert sorted(map(str, known.collect())) == sorted(map(str, then.collect()))


def test_closes_equal_builds_of_their_day(build):
    closes = [D(2025, 4, 9), D(2025, 5, 20), D(2025, 8, 10)]
    spans = attach_rate(vintages.figures_as_known(build.versions), build.rates, "GBP")
    spine = expected_months(build.companies, build.params, keep=["fund"])
    rows = vintages.rollup_vintages(spans, spine, closes).collect()
    figures = ["companies_expected", "companies_reported", "arr_gbp", "revenue_gbp", "headcount"]
    for close in closes:
        inputs = landed_by(build, T.combine(close + dt.timedelta(days=1), dt.time()))
        then = Build(inputs, build.params.with_(as_of_date=close)).rollup.collect()
        node = ["period_month", "node_type", "node_name"]
        assert {tuple(r[c] for c in node + figures) for r in rows if r.closed_on == close} == {tuple(r[c] for c in node + figures) for r in then}
    assert all(r.arr_gbp == r.arr_gbp_final for r in rows if r.closed_on == closes[-1])


def test_figures_trace_back_to_all_copies_of_their_row(build):
    rows = vintages.trace_figures(build.fact, build.latest, build.inputs.submissions.union(build.inputs.submissions)).collect()
    alpha = sorted((r.period_month.month, r.file_name, r.is_first_copy, r.raw_arr) for r in rows if r.company_id == "PC-1")
    # January was landed from two files, April restated on 1 June, February corrected after landing
    assert alpha[:3] == [(1, "f.csv", True, 12000), (1, "g.csv", False, 12000), (2, "f.csv", True, 24000)]
    assert [r for r in alpha if r[0] == 4] == [(4, "f.csv", True, 48000)] and len(alpha) == 8
    assert {r.arr_local for r in rows if r.company_id == "PC-1" and r.period_month.month == 2} == {1600}


LATEST = (
    "company_id string, period_month date, revenue long, arr long, gross_churn_pct double, headcount int, dq_flags array<string>"
)


def latest(spark, revenue, arr=None, churn=None, flags=None):
    rows = [
        ("a", D(2025, 1 + i, 1), v, (arr or {}).get(i), (churn or {}).get(i), None, (flags or {}).get(i, []))
        for i, v in enumerate(revenue)
    ]
    return spark.createDataFrame([*rows, (None, D(2025, 1, 1), 5, 5, 0.01, 5, []), ("a", None, 5, 5, 0.01, 5, [])], LATEST)


def test_the_month_of_a_new_unit(spark):
    rows = latest(spark, [10, 10, 0, None, 10, 10_000, 10_000, 10_000], arr={i: 7 for i in range(6)})
    found = {r.metric: r for r in levels.unit_changes(rows, 3.0).collect()}
    assert set(found) == {"revenue", "arr"}
    revenue, arr = found["revenue"], found["arr"]
    assert (revenue.change_month, round(revenue.factor, 6), revenue.is_suspect) == (D(2025, 6, 1), 1000.0, True)
    assert (arr.change_month, round(arr.level_before, 6), arr.is_suspect) == (D(2025, 4, 1), 7.0, False)


def test_values_off_by_powers_of_ten_get_a_proposal(spark):
    rows = latest(
        spark, [100, 100, 100_000, 33, 301, 100, 1], churn={0: 0.02, 1: 0.0005, 2: 0.1, 3: 0.05, 4: 0.0},
        arr={0: 10, 1: 1000}, flags={3: ["churn_value_corrected"], 6: ["revenue_corrected"]},
    )
    found = {(r.metric, r.period_month): (r.submitted_value, r.proposed_value, r.trailing_median) for r in levels.propose_overrides(rows, Params()).collect()}
    # 33 and 301 lie just outside a third and three times the median, so moving the point brings neither back.
    assert found == {
        ("revenue", "2025-03"): (100_000.0, 100.0, 100.0), ("arr", "2025-02"): (1000.0, 10.0, 10.0),
        ("gross_churn_pct", "2025-01"): (0.02, 2.0, None),
    }


def test_profiles_of_loads_add_up(spark, tmp_path):
    def load(day, *values, month=2):
        return spark.createDataFrame([(v, None, v, None, T(2025, month, day)) for v in values], (
            "revenue long, arr long, gross_churn_pct double, headcount int, loaded_at timestamp_ntz"
        ).replace("revenue long", "revenue double"))

    nan = float("nan")
    first, late, march = load(1, 1.0, 2.0, 9.0), load(3, nan, 4.0), load(5, 100.0, month=3)
    store = f"{tmp_path}/profiles"
    for seen in (first, first, first.union(late), first.union(late).union(march)):
        stored = add_load_profiles(spark, seen, store)
    rows = {(r.load_month.month, r.metric): r for r in levels.profiles_so_far(stored).collect()}
    feb, mar = rows[2, "gross_churn_pct"], rows[3, "revenue"]
    assert (feb.rows, feb.nulls, feb.min_value, feb.max_value, feb.p95) == (5, 1, 1.0, 9.0, 9.0) and feb.median in (2.0, 4.0)
    assert (mar.rows, mar.median, mar.rows_so_far, mar.median_so_far, mar.p95_so_far) == (1, 100.0, 6, 4.0, 100.0)
    assert tuple(rows[2, "arr"])[2:] == (5, 5, None, None, None, None, 5, None, None)
    assert stored.select("loaded_until").distinct().count() == 3
