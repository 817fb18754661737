"""Profiling jobs and change tracking on small made-up rows, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import COMPANIES, D, PARAMS, RATES, T, inputs, sub
from kpiloom.operators import changes, cleanse, profile, spine
from kpiloom.operators.bridge import arr_bridge
from kpiloom.operators.corrections import fx_rate_identity_gaps, override_coverage
from kpiloom.plans.build import Build


def row(code="ABC00001", month="2025-02", end=D(2025, 2, 28), ccy="GBP", revenue=100, arr=1200, churn=1.0, heads=10,
        received=D(2025, 3, 8), loaded=T(2025, 3, 9)):
    return sub(code, month, end, ccy, revenue, arr, churn, heads, received, loaded)


@pytest.fixture
def build(spark):
    def of(*rows, **other):
        return Build(inputs(spark, submissions=list(rows), **other), PARAMS)

    return of


def rows(df, *columns):
    """Rows as tuples in a fixed order; nulls first."""
    picked = df.select(*columns) if columns else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda r: [(v is not None, str(v)) for v in r])


# --- codes


def test_codes_are_folded_and_renamed(build):
    b = build(row(" abd00002"), row("АВС00001"), row("OLD00004"), row("ZZZ99999"), row(None))
    assert rows(profile.fold_codes(b.inputs.submissions, b.inputs.code_aliases, b.companies)) == [
        (" abd00002", "ABD00002", "repaired"),
        ("OLD00004", "NEW00004", "renamed"),
        ("ZZZ99999", "ZZZ99999", "unchanged"),
        ("АВС00001", "ABC00001", "renamed"),
    ]


def test_codes_match_no_master_code_as_typed(build):
    b = build(row("ABC00001"), row("abc00001"), row("abc00001", "2025-03"), row(None))
    assert rows(profile.orphan_codes(b.inputs.submissions, b.inputs.companies)) == [("abc00001", 2, 2)]


# --- rates


def test_rate_moves_and_gaps(build):
    rates = [("2025-01", "EUR", "GBP", 0.5, "f"), ("2025-02", "eur", "GBP", 0.56, "f"), ("2025-03", "EUR", "GBP", 0.6, "f"),
             ("2025-01", "USD", "GBP", 0.0, "f"), ("2025-02", "USD", "GBP", 0.8, "f"), ("2025-03", "USD", "GBP", None, "f")]
    b = build(row(ccy="eur"), row(ccy="CHF"), row(ccy=None), rates=rates)
    assert rows(profile.rate_jumps(b.inputs.rates, 0.1)) == [
        ("2025-02", "EUR", 0.56, 0.5, 0.12), ("2025-02", "USD", 0.8, 0.0, None),
    ]
    assert rows(profile.rate_grid_gaps(b.inputs.rates)) == [("2025-03", "USD")]
    assert rows(profile.unconvertible_rows(b.inputs.submissions, b.inputs.rates)) == [
        ("ABC00001", "2025-02", None, 1), ("ABC00001", "2025-02", "CHF", 1),
    ]


def test_repeated_rate_gives_one_row_and_the_higher_rate(build):
    b = build(row(ccy="EUR"), rates=RATES + [("2025-02", "EUR", "GBP", 0.4, "again"), ("2025-02", "EUR", "GBP", 0.5, "again")])
    assert rows(b.latest, "company_id", "fx_rate") == [("PC-1", 0.5)]
    assert b.fact.count() == b.spine.count()


def test_months_without_the_target_currencys_own_rate(build):
    b = build(row(), rates=[("2025-03", "EUR", "GBP", None, "f")])
    grid = spine.expected_months(b.companies, PARAMS, keep=["reporting_currency"])
    got = rows(fx_rate_identity_gaps(grid, cleanse.rates_with_identity(b.rates, "GBP"), "GBP"))
    assert got[1:3] == [(D(2025, 2, 1), 3, 2, True), (D(2025, 3, 1), 4, 2, False)]


# --- rows


def test_copies_and_versions(build):
    b = build(row(), row(loaded=T(2025, 4, 1)), row(revenue=150, received=D(2025, 3, 9)), row(revenue=90, received=D(2025, 3, 9)), row("XYZ00003"))
    assert rows(profile.duplicate_rows(b.inputs.submissions), "company_code", "revenue", "n_copies") == [("ABC00001", 100, 2)]
    assert rows(profile.version_deltas(b.inputs.submissions), "revenue", "prev_revenue", "revenue_change_pct") == [
        (100, None, None), (150, 90, 60 / 90), (90, 100, -0.1),
    ]


def test_units_ratios_and_headcount_moves(build):
    b = build(row(churn=0.02), row(month="2025-03", churn=0.04, heads=16, revenue=200), row("XYZ00003", churn=2.0), row("XYZ00003", "2025-03", heads=15))
    assert rows(profile.unit_suspects(b.inputs.submissions, 0.1)) == [("ABC00001", 0.02, 0.03, 0.04, 2)]
    jumps = profile.metric_jumps(b.inputs.submissions, b.inputs.code_aliases, b.companies, 0.5)
    assert rows(jumps, "folded_code", "period_month", "headcount", "prev_headcount", "revenue_change_pct") == [
        ("ABC00001", "2025-03", 16, 10, 1.0),
    ]
    ratios = profile.ratio_profile(b.inputs.submissions, b.inputs.code_aliases, b.companies)
    assert [tuple(r) for r in ratios.collect()] == [("ABC00001", 1.0, 1.5, 2.0, 2), ("XYZ00003", 1.0, 1.0, 1.0, 2)]


def test_dates_and_lags(build):
    b = build(row(), row(end=D(2025, 3, 1)), row(end=None), row(received=D(2025, 3, 11)), row(received=D(2025, 3, 5)))
    assert rows(profile.period_end_mismatches(b.inputs.submissions), "period_end_date", "true_end_date", "days_off") == [
        (D(2025, 3, 1), D(2025, 2, 28), 1),
    ]
    assert rows(profile.submission_lag(b.inputs.submissions, 6, 10), "lag_days") == [(11,), (5,)]


def test_months_outside_and_missing_in_a_companys_life(build):
    b = build(row("XYZ00003", "2025-05"), row("XYZ00003", "2025-07"), row("ABD00002", "2025-02"))
    outside = profile.out_of_lifetime(b.inputs.submissions, b.inputs.code_aliases, b.companies)
    assert rows(outside, "company_id", "period_month") == [("PC-2", "2025-02"), ("PC-3", "2025-07")]
    gaps = profile.missing_months(b.inputs.submissions, b.inputs.code_aliases, b.companies, D(2025, 4, 1), D(2025, 7, 1))
    assert [r for r in rows(gaps) if r[0] == "PC-3"] == [("PC-3", "2025-04", False), ("PC-3", "2025-06", True)]


def test_each_currency_problem_counts_once_where_companies_share_a_code(build):
    shared = COMPANIES + [("PC-9", "abc00001", "Alpha Twin", "F", "S", "UK", "SEK", None, "Active", None)]
    b = build(row(ccy=" "), row(ccy="€"), row(ccy="EUR"), row(ccy="SEK"), row(), companies=shared)
    got = profile.currency_problems(b.inputs.submissions, b.inputs.code_aliases, b.companies)
    assert rows(got, "currency", "problem", "rows") == [
        (" ", "blank", 1), ("EUR", "differs_from_master", 1), ("€", "non_iso", 1),
    ]


# --- versions and changes


def test_many_unresolved_rows_are_numbered_without_gaps(build):
    b = build(*(row(None, revenue=i) for i in range(300)), row("ZZZ99999", received=D(2025, 3, 1)))
    got = rows(b.versions, "version_number", "version_count", "original_revenue")
    assert sorted(r[0] for r in got) == list(range(1, 302))
    assert {r[1:] for r in got} == {(301, 100)}


def test_superseded_versions_are_logged_with_null_months_too(build):
    b = build(row(month=None), row(month=None, revenue=140, received=D(2025, 3, 9)), row(month="2025-04"), row(month="2025-04", revenue=130, received=D(2025, 6, 9)))
    assert rows(changes.restatement_log(b.versions), "period_month", "old_revenue", "new_revenue", "revenue_delta") == [
        (None, 100, 140, 40), (D(2025, 4, 1), 100, 130, 30),
    ]


def test_changes_since_a_cut_off_read_it_without_a_time_zone(spark, build):
    cut = dt.datetime(2025, 3, 9, 23, 59, 59, 999999)
    b = build(row(), row(revenue=101, loaded=T(2025, 3, 10)), row("XYZ00003", loaded=T(2025, 3, 10)), row("ABD00002", loaded=cut))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows(changes.diff_extracts(b.inputs.submissions, cut), "company_code", "change", "old_versions", "new_versions")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("ABC00001", "edited", 1, 2), ("XYZ00003", "added", 0, 1)]


def test_twelve_month_revenue_and_restatements(spark):
    months = [(2024 + m // 12, m % 12 + 1) for m in range(13)]
    given = [row(month=f"{y}-{m:02d}", end=None, revenue=100 * (i + 1), received=D(2025, 3, 1)) for i, (y, m) in enumerate(months)]
    restated = row(month="2024-03", end=None, revenue=330, received=D(2025, 3, 5))
    params = PARAMS.with_(history_start="2024-01-01", as_of_date="2025-03-10")
    b = Build(inputs(spark, submissions=[*given, restated]), params)
    fact = {r["period_month"]: r for r in b.fact.filter("company_id = 'PC-1'").collect()}
    assert fact[D(2024, 11, 1)]["revenue_ltm_gbp"] is None and fact[D(2024, 11, 1)]["revenue_ltm_months_available"] == 11
    assert fact[D(2024, 12, 1)]["revenue_ltm_gbp"] == 7800 + 30
    assert fact[D(2025, 1, 1)]["revenue_ltm_gbp"] == 7800 + 30 - 100 + 1300
    assert fact[D(2025, 1, 1)]["revenue_growth_yoy_pct"] == 12.0
    assert [m for m, r in fact.items() if r["is_revenue_restated"]] == [D(2024, 3, 1)]
    assert fact[D(2024, 3, 1)]["revenue_restatement_delta_local"] == 30
    assert fact[D(2024, 3, 1)]["original_revenue_local"] == 300


def test_weighted_churn_revenue_per_head_and_like_for_like_growth(build):
    late = {"end": None, "received": D(2025, 5, 8)}
    b = build(
        row(month="2025-03", arr=1000, **late), row(month="2025-04", arr=1100, heads=10, revenue=100, churn=1.0, **late),
        row("XYZ00003", "2025-03", ccy="USD", arr=2000, **late),
        row("XYZ00003", "2025-04", ccy="USD", arr=2000, revenue=200, churn=2.0, **late),
        row("NEW00004", "2025-04", arr=5000, **late),
    )
    april = {(r["node_type"], r["node_name"]): r for r in b.rollup.filter("period_month = '2025-04-01'").collect()}
    fund, portfolio = april["fund", "Fund One"], april["portfolio", "Portfolio"]
    assert fund["arr_gbp"] == 2600 and portfolio["arr_gbp"] == 7600
    assert fund["gross_churn_pct_arr_weighted"] == pytest.approx((1100 * 1.0 + 1500 * 2.0) / 2600)
    assert fund["revenue_per_head_gbp"] == pytest.approx((100 + 150) / 20)
    assert fund["arr_growth_mom_lfl_pct"] == pytest.approx(2600 / 2500 - 1)
    assert portfolio["arr_growth_mom_lfl_pct"] == pytest.approx(2600 / 2500 - 1)


# --- comparisons


def fact_rows(spark, given):
    """Fact-like rows of one made-up fund: company, month, currency, local ARR, rate, status."""
    full = [(c, "F", D(2025, m, 1), ccy, arr, rate, None if arr is None else arr * rate, s) for c, m, ccy, arr, rate, s in given]
    return spark.createDataFrame(full, "company_id string, fund string, period_month date, currency string, arr_local double, "
                                       "fx_rate double, arr_gbp double, reporting_status string")


def test_each_company_moves_arr_for_one_reason(spark):
    fact = fact_rows(spark, [
        ("grows", 1, "EUR", 100.0, 0.5, "reported"), ("grows", 2, "EUR", 120.0, 0.6, "reported"),
        ("joins", 2, "GBP", 7.0, 1.0, "reported"),
        ("leaves", 1, "GBP", 11.0, 1.0, "reported"),
        ("ends", 1, "GBP", 13.0, 1.0, "reported"), ("ends", 2, "GBP", None, 1.0, "not_expected"),
        ("silent", 1, "GBP", 17.0, 1.0, "reported"), ("silent", 2, "GBP", None, 1.0, "missing"),
        ("switches", 1, "EUR", 10.0, 0.5, "reported"), ("switches", 2, "GBP", 6.0, 1.0, "reported"),
    ])
    got = {r["node_type"]: tuple(r)[3:] for r in arr_bridge(fact).collect()}
    expected = (50 + 11 + 13 + 17 + 5, 7, -24, -17, 100 * 0.1, (72 - 50 - 10) + 1, 72 + 7 + 6)
    assert got["fund"] == pytest.approx(expected) and got["portfolio"] == pytest.approx(expected)
    assert arr_bridge(fact).count() == 2


# --- corrections and landed text


def test_corrections_without_effect_and_why(spark, build):
    b = build(row(), row("XYZ00003"))
    given = [("PC-1", "revenue", "2025-02", 1.0), ("PC-1", "revenue", "2025-02", 2.0), ("PC-1", "revenue", "2025-02", 1.0),
             ("PC-1", "ARR", "2025-02", 1.0), ("PC-1", "arr", "2025-02", None), ("PC-1", "arr", "2025-04", 1.0), ("PC-8", "arr", "2025-02", 1.0)]
    overrides = spark.createDataFrame([(*g, "r", "a") for g in given], "company_id string, metric string, period_month string, corrected_value double, reason string, approved_by string")
    assert rows(override_coverage(overrides, b.staged, b.inputs.companies), "company_id", "metric", "problem", "rows") == [
        ("PC-1", "ARR", "unknown_metric", 1), ("PC-1", "arr", "month_not_submitted", 1), ("PC-1", "arr", "no_value", 1),
        ("PC-1", "revenue", "outvalued", 2), ("PC-8", "arr", "unknown_company", 1),
    ]
