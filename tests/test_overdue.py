"""Alerts for overdue months, with companies and submissions made up for the tests."""

from __future__ import annotations

import datetime as dt

import fixtures
from kpiloom.config import Params
from kpiloom.sources.tables import ddl
from kpiloom.streaming.jobs import stream_overdue_months
from kpiloom.streaming.overdue import OverdueMonths

D, T = dt.date, dt.datetime
PARAMS = Params().with_(history_start="2025-01-01", as_of_date="2025-04-20")


def landed(spark, *rows):
    """Submissions of company PC-1 as (month, landing time)."""
    rows = [fixtures.sub("ABC00001", f"2025-{m:02d}", None, "GBP", 1, 1, 1.0, 1, at.date(), at) for m, at in rows]
    return spark.createDataFrame(rows, ddl("kpi_submissions"))


def events(store):
    return sorted((r.batch, r.period_month.month, r.event) for r in store.alerts().filter("company_id = 'PC-1'").collect())


def test_alerts_are_raised_closed_and_withdrawn_once(spark, tmp_path):
    store = OverdueMonths(spark, str(tmp_path), fixtures.inputs(spark), PARAMS)
    batches = [
        landed(spark, (2, T(2025, 2, 20))),  # January, due on 10 February, is overdue
        landed(spark, (1, T(2025, 2, 25)), (3, T(2025, 4, 11))),  # January arrives late; March a day late, never alerted
        landed(spark, (1, T(2025, 2, 9, 12))),  # a row that arrives out of order: January was in time after all
    ]
    for number, batch in enumerate(batches):
        for _ in range(2):  # a batch that runs again changes nothing
            store.apply_batch(batch, number)
        if number == 1:
            assert events(store) == [(0, 1, "raised"), (1, 1, "closed")]
            found = {r.period_month.month: r for r in store.overdue().filter("company_id = 'PC-1'").collect()}
            assert (found[1].overdue_from, found[1].closed_at, found[1].days_overdue) == (D(2025, 2, 11), T(2025, 2, 25), 15)
    assert [(r.period_month.month, r.closed_at, r.days_overdue) for r in store.overdue().filter("company_id = 'PC-1'").collect()] == [
        (3, T(2025, 4, 11), 1)
    ]
    # A company that never reports stays overdue up to the as-of date.
    silent = {r.period_month.month: r for r in store.overdue().filter("company_id = 'PC-2'").collect()}
    assert (silent[3].closed_at, silent[3].days_overdue, silent[3].fund) == (None, 10, None) and set(silent) == {3}


def test_an_alert_is_withdrawn_if_the_month_was_in_time(spark, tmp_path):
    store = OverdueMonths(spark, str(tmp_path), fixtures.inputs(spark), PARAMS)
    store.apply_batch(landed(spark, (2, T(2025, 2, 20))), 0)
    store.apply_batch(landed(spark, (1, T(2025, 2, 10, 23, 59))), 1)
    assert events(store) == [(0, 1, "raised"), (1, 1, "withdrawn")]


def test_a_second_run_of_the_stream_changes_nothing(spark, sf0001):
    first = sorted(map(str, stream_overdue_months(spark, sf0001).collect()))
    assert first and sorted(map(str, stream_overdue_months(spark, sf0001).collect())) == first
