"""Reports over the marts. Expected rows are worked out by hand from the made-up inputs, or by building each day anew."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

import fixtures
from kpiloom.operators.changes import check_freshness, column_checksums
from kpiloom.operators.cleanse import company_dimension
from kpiloom.plans import marts
from kpiloom.plans.build import Build

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def build(spark):
    return Build(fixtures.inputs(spark), fixtures.PARAMS).materialise()


def test_company_dimension(build):
    rows = {r.company_id: tuple(r) for r in company_dimension(build.companies).collect()}
    assert len(rows) == 4
    assert rows["PC-2"] == ("Portfolio", None, "PC-2", "ABD00002", "Beta GmbH", "Health", "Active", D(2025, 3, 1), None)
    assert rows["PC-3"][-3:] == ("Exited", D(2020, 1, 1), D(2025, 6, 1))


def test_status_counts_of_every_day_equal_builds_of_that_day(build):
    days = [D(2025, 3, 10), D(2025, 3, 11), D(2025, 8, 10)]
    found = {(r.as_of_date, r.reporting_status): r.companies for r in marts.reporting_status_as_of_series_for(build, days).collect()}
    expected = Counter()
    for day in days:
        for r in marts.reporting_status_counts_for(Build(build.inputs, build.params.with_(as_of_date=day))).collect():
            expected[day, r.reporting_status] += r.companies
    assert found == dict(expected) and expected[D(2025, 3, 11), "missing"] > expected[D(2025, 3, 10), "missing"]


def test_timeliness_counts_from_the_due_date(build):
    rows = {(r.company_id, r.period_month.month): r for r in marts.submission_timeliness_for(build).collect()}
    april = rows["PC-1", 4]  # first received on 8 May, due on 10 May
    assert (april.first_received, april.days_after_due, april.on_time) == (D(2025, 5, 8), -2, True)
    assert rows["PC-2", 7].first_received is None and rows["PC-2", 7].on_time is None


def test_restatements_per_month_and_fund(build):
    rows = {(r.period_month.month, r.fund): tuple(r)[2:] for r in marts.restatement_counts_for(build).collect()}
    # April went from 4000 to 4100 and back, so the latest equals the first.
    assert rows[4, "Fund One"] == (0, 0, 0, 0, 0)


def test_portfolio_reports_are_slices_of_the_rollup(build):
    flags = {r.period_month: (r.headcount, r.companies_headcount_flagged) for r in marts.portfolio_headcount_flags_for(build).collect()}
    # January: Alpha's ten people, nothing to compare them with.
    assert flags[D(2025, 1, 1)] == (10, 0) and len(flags) == 7
    arr = {(r.period_month.month, r.node_type, r.node_name): r.arr_gbp for r in marts.fund_arr_lfl_growth_for(build).collect()}
    assert arr[1, "portfolio", "Portfolio"] == arr[1, "fund", "Fund One"] == 12_000.0


def test_checksums_do_not_depend_on_order(spark, build):
    rows = build.inputs.submissions
    first, again = (sorted(map(str, column_checksums(r).collect())) for r in (rows, rows.orderBy("revenue").repartition(5)))
    changed = sorted(map(str, column_checksums(rows.replace("GBP", "GBp", "currency")).collect()))
    assert first == again != changed and len(set(first) ^ set(changed)) == 2


def test_freshness_warns_of_months_without_an_extract(spark, build):
    everything = check_freshness(build.inputs.submissions.limit(0), D(2025, 1, 1), D(2025, 3, 20), 12).count()
    some = check_freshness(build.inputs.submissions, D(2025, 1, 1), D(2025, 3, 20), 12).count()
    assert everything > some
