"""Company rows behind a total that differs. The companies and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from kpiloom.operators.gaps import explain_total_gaps

MONTH = dt.date(2025, 3, 1)
FACT = (
    "company_id string, period_month date, fund string, arr_gbp double, arr_local bigint, fx_rate double, "
    "original_arr_local bigint, arr_gbp_prior_month double"
)
COMPANIES = [
    ("a", MONTH, "One", 1000.0, 2000, 0.5, 2000, 900.0),
    ("b", MONTH, "One", 310.0, 310, 1.0, 270, 310.0),
    ("c", MONTH, "One", 47.5, 95, 0.5, 95, None),
    ("d", MONTH, None, None, None, None, None, 77.0),  # did not report
    ("e", MONTH, None, 5000.0, 5000, 1.0, 5000, 5000.0),
    ("f", MONTH, None, 5000.0, 5000, 1.0, 5000, 5000.0),
]


@pytest.fixture(scope="module")
def explained(spark):
    fact = spark.createDataFrame(COMPANIES, FACT)
    published = [(MONTH, "fund", "One", 1357.5), (MONTH, "fund", "Portfolio", 10_000.0), (MONTH, "portfolio", "Portfolio", 11_357.5)]
    rollup = spark.createDataFrame(published, "period_month date, node_type string, node_name string, arr_gbp double")

    def explain(total, kind="fund", name="One"):
        totals = spark.createDataFrame([(MONTH, kind, name, total)], "period_month date, node_type string, node_name string, total double")
        rows = explain_total_gaps(fact, rollup, totals).collect()
        return {(r.company_id, r.cause, r.effect) for r in rows}

    return explain


@pytest.mark.parametrize(
    "total, expected",
    [
        (1357.0, set()),  # rounding
        (1047.0, {("b", "left_out", -310.0)}),
        (2357.5, {("a", "counted_twice", 1000.0)}),  # also not converted, which is less likely
        (1317.5, {("b", "first_version", -40.0)}),
        (1257.5, {("a", "last_months_figure", -100.0)}),
        (1620.0, {("b", "counted_twice", 310.0), ("c", "left_out", -47.5)}),
        (1234567.0, {(None, None, None)}),  # nothing explains it
    ],
)
def test_one_or_two_rows_explain_a_fund(explained, total, expected):
    assert explained(total) == expected


def test_companies_without_a_fund_and_equal_amounts(explained):
    assert explained(10_077.0, name="Portfolio") == {("d", "last_months_figure", 77.0)}
    assert explained(0.0, name="Portfolio") == {("e", "left_out", -5000.0), ("f", "left_out", -5000.0)}
    assert explained(None, name="Portfolio") == explained(0.0, name="Portfolio")


def test_the_whole_portfolio(explained):
    assert explained(11_310.0, "portfolio", "Portfolio") == {("c", "left_out", -47.5)}
