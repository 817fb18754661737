"""Small hand-built inputs. Every company, code, amount and date here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from kpiloom.config import Params
from kpiloom.sources.tables import Inputs, ddl

D = dt.date
T = dt.datetime

PARAMS = Params().with_(history_start="2025-01-01", as_of_date="2025-08-10")

COMPANIES = [
    ("PC-1", "ABC00001", "Alpha Ltd", "Fund One", "Software", "UK", "GBP", D(2024, 1, 15), "Active", None),
    ("PC-2", " abd00002 ", "Beta GmbH", None, "Health", "DE", "eur ", D(2025, 3, 10), "Active", None),
    ("PC-3", "XYZ00003", "Gamma Inc", "Fund One", "Fintech", "US", "USD", D(2020, 1, 1), "Exited", D(2025, 6, 20)),
    ("PC-4", "NEW00004", "Delta AB", "Fund Two", "Climate", "SE", "GBP", None, "Active", None),
]

ALIASES = [
    ("OLD00004", "PC-4", None, "2025-03", "renamed", "ops"),
    ("АВС00001", "PC-1", None, None, "look-alike letters", "ops"),
]

CURRENCY_ALIASES = [("US$", "USD", "symbol")]

OVERRIDES = [
    ("PC-1", "revenue", "2025-02", 100.5, "confirmed", "cfo"),
    ("PC-1", "arr", "2025-02", 1500.0, "confirmed", "cfo"),
    ("PC-1", "arr", "2025-02", 1600.0, "confirmed twice", "cfo"),
    ("PC-1", "ARR", "2025-02", 9999.0, "wrong metric name", "cfo"),
    ("PC-1", "headcount", "2025-03", 12.5, "fte", "cfo"),
]

RATES = [(f"2025-{m:02d}", "EUR", "GBP", 0.5, "feed") for m in range(1, 8)] + [
    (f"2025-{m:02d}", " usd", "GBP", 0.75, "feed") for m in range(1, 8) if m != 5
]

FX_OVERRIDES = [("2025-02", "usd", 0.625, "corrected", "treasury")]


def sub(code, month, end, ccy, rev, arr, churn, hc, received, loaded, file="f.csv", row=1):
    return (code, month, end, ccy, rev, arr, churn, hc, received, file, row, loaded)


def month_end(y, m):
    nxt = D(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def _alpha():
    out = []
    for m in range(1, 8):
        end = month_end(2025, m)
        rec = end + dt.timedelta(days=8)
        out.append(sub("ABC00001", f"2025-{m:02d}", end, "GBP", 1000 * m, 12000 * m, 1.0, 10, rec, T(2025, m + 1, 9)))
    return out


SUBMISSIONS = _alpha() + [
    # exact copy of a row from another file: counts once
    sub("ABC00001", "2025-01", D(2025, 1, 31), "GBP", 1000, 12000, 1.0, 10, D(2025, 2, 8), T(2025, 2, 10), "g.csv", 7),
    # restated month: A -> B -> A, and a same-day tie broken by load time
    sub("ABC00001", "2025-04", D(2025, 4, 30), "GBP", 4100, 48000, 1.0, 10, D(2025, 5, 20), T(2025, 5, 20)),
    sub("ABC00001", "2025-04", D(2025, 4, 30), "GBP", 4000, 48000, 1.0, 10, D(2025, 6, 1), T(2025, 6, 1, 8)),
    # Beta: lower-case padded code, blank currency, end date one day late, fraction churn
    sub(" abd00002", "2025-03", D(2025, 4, 1), "", 500, 6000, 0.02, 5, D(2025, 4, 9), T(2025, 4, 9)),
    sub(" abd00002", "2025-04", D(2025, 4, 30), "EUR", 600, 6000, 0.0, 50, D(2025, 5, 9), T(2025, 5, 9)),
    # Gamma: symbol currency, missing USD rate in May, receipt before month end (under query)
    sub("XYZ00003", "2025-05", D(2025, 5, 31), "US$", 800, 9600, 2.0, 8, D(2025, 6, 9), T(2025, 6, 9)),
    sub("XYZ00003", "2025-06", D(2025, 6, 30), "USD", 900, 9600, 2.0, 8, D(2025, 6, 25), T(2025, 6, 25)),
    # Delta: old code inside its alias range, old code after it (unresolved), Cyrillic code for Alpha
    sub("OLD00004", "2025-02", D(2025, 2, 28), "GBP", 300, 3600, 1.5, 3, D(2025, 3, 8), T(2025, 3, 8)),
    sub("OLD00004", "2025-05", D(2025, 5, 31), "GBP", 300, 3600, 1.5, 3, D(2025, 6, 8), T(2025, 6, 8)),
    sub("NEW00004", "2025-03", D(2025, 3, 31), "GBP", 0, 3600, 1.5, 3, D(2025, 4, 8), T(2025, 4, 8)),
    sub("АВС00001", "2024-12", D(2024, 12, 31), "GBP", 900, 10800, 1.0, 10, D(2025, 1, 8), T(2025, 1, 8)),
    # unknown code and null code
    sub("ZZZ99999", "2025-02", D(2025, 2, 28), "GBP", 1, 1, 1.0, 1, D(2025, 3, 8), T(2025, 3, 8)),
    sub(None, "2025-02", None, None, None, None, None, None, D(2025, 3, 8), T(2025, 3, 8)),
]


def inputs(spark: SparkSession, submissions=None, companies=None, rates=None) -> Inputs:
    def df(rows, table):
        return spark.createDataFrame(rows, ddl(table))

    return Inputs(
        companies=df(companies or COMPANIES, "portfolio_companies"),
        submissions=df(submissions or SUBMISSIONS, "kpi_submissions"),
        rates=df(rates or RATES, "fx_rates"),
        code_aliases=df(ALIASES, "code_aliases"),
        currency_aliases=df(CURRENCY_ALIASES, "currency_aliases"),
        kpi_overrides=df(OVERRIDES, "kpi_overrides"),
        fx_overrides=df(FX_OVERRIDES, "fx_overrides"),
    )
