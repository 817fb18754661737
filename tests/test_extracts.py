"""A build from CSV extracts equals one from the same rows in memory."""

from __future__ import annotations

import csv

import pytest

import fixtures
from kpiloom.plans.build import Build
from kpiloom.sources.tables import SCHEMAS, Inputs, read_extract

TABLES = {
    "portfolio_companies": fixtures.COMPANIES, "fx_rates": fixtures.RATES, "code_aliases": fixtures.ALIASES,
    "currency_aliases": fixtures.CURRENCY_ALIASES, "kpi_overrides": fixtures.OVERRIDES, "fx_overrides": fixtures.FX_OVERRIDES,
}


def write(path, table, rows, header=None):
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(header or [name for name, _ in SCHEMAS[table]])
        writer.writerows(rows)


def test_extracts_build_the_same_fact(spark, tmp_path):
    for table, rows in TABLES.items():
        write(tmp_path / f"{table}.csv", table, rows)
    given = fixtures.inputs(spark)
    read = Inputs.from_extracts(spark, str(tmp_path), given.submissions)
    new, old = (Build(i, fixtures.PARAMS).fact for i in (read, given))
    assert sorted(map(str, new.collect())) == sorted(map(str, old.collect()))


def test_header_alone_is_empty_and_a_renamed_column_fails(spark, tmp_path):
    write(tmp_path / "empty.csv", "fx_rates", [])
    assert read_extract(spark, str(tmp_path / "empty.csv"), "fx_rates").count() == 0
    write(tmp_path / "renamed.csv", "fx_rates", fixtures.RATES, ["month", "currency", "to_ccy", "rate", "rate_source"])
    with pytest.raises(Exception, match="(?i)header|column"):
        read_extract(spark, str(tmp_path / "renamed.csv"), "fx_rates").collect()
