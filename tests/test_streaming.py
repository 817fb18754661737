"""Streaming and incremental jobs end equal to the full rebuild, across restarts."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from fixtures import COMPANIES, SUBMISSIONS
from kpiloom.config import DEFAULT
from kpiloom.operators.fact import FACT_COLUMNS
from kpiloom.plans.build import Build
from kpiloom.sources import tables
from kpiloom.sources.tables import SCHEMAS
from kpiloom.streaming import jobs
from kpiloom.streaming.latest import LATEST_VERSION_COLUMNS

import fixtures

_ARROW = {
    "string": pa.string(), "date": pa.date32(), "bigint": pa.int64(), "int": pa.int32(),
    "double": pa.float64(), "timestamp_ntz": pa.timestamp("us"), "binary": pa.binary(),
}


def write(folder, name, table, rows):
    cols = SCHEMAS[table]
    schema = pa.schema([(c, _ARROW[k]) for c, k in cols])
    data = {c: [r[i] for r in rows] for i, (c, _) in enumerate(cols)}
    pq.write_table(pa.table(data, schema=schema), f"{folder}/{name}.parquet")


def folder_with(tmp_path, parts):
    folder = tmp_path / "tables"
    folder.mkdir()
    write(folder, "portfolio_companies", "portfolio_companies", COMPANIES)
    write(folder, "code_aliases", "code_aliases", fixtures.ALIASES)
    write(folder, "currency_aliases", "currency_aliases", fixtures.CURRENCY_ALIASES)
    write(folder, "kpi_overrides", "kpi_overrides", fixtures.OVERRIDES)
    write(folder, "fx_rates", "fx_rates", fixtures.RATES)
    write(folder, "fx_overrides", "fx_overrides", fixtures.FX_OVERRIDES)
    (folder / "kpi_submissions.parquet").mkdir()
    for i, rows in enumerate(parts):
        write(folder / "kpi_submissions.parquet", f"part-{i}", "kpi_submissions", rows)
    return str(folder)


def batch_latest(spark, folder, rows):
    inputs = tables.Inputs.from_folder(spark, folder)
    inputs = tables.Inputs(**{**inputs.__dict__, "submissions": spark.createDataFrame(rows, tables.ddl("kpi_submissions"))})
    b = Build(inputs, DEFAULT)
    return b, b.versions.filter("is_latest").select(*LATEST_VERSION_COLUMNS)


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def same(a, b):
    """Equal as multisets of rows."""
    return _rows(a) == _rows(b)


def test_stream_latest_versions_survives_restart(spark, tmp_path):
    late_first = list(reversed(SUBMISSIONS))
    parts = [late_first[:8], late_first[8:16]]
    folder = folder_with(tmp_path, parts)
    seen = parts[0] + parts[1]
    assert same(jobs.stream_latest_versions(spark, folder), batch_latest(spark, folder, seen)[1])
    write(tmp_path / "tables/kpi_submissions.parquet", "part-2", "kpi_submissions", late_first[16:] + late_first[:3])
    out = jobs.stream_latest_versions(spark, folder)
    assert same(out, batch_latest(spark, folder, SUBMISSIONS)[1])
    assert same(jobs.stream_latest_versions(spark, folder), out)


def test_incremental_merge_is_idempotent(spark, tmp_path):
    folder = folder_with(tmp_path, [SUBMISSIONS])
    first = jobs.incremental_latest_merge(spark, folder)
    assert same(first, batch_latest(spark, folder, SUBMISSIONS)[1])
    assert same(jobs.incremental_latest_merge(spark, folder), first)


def test_rows_landing_later_on_a_merged_day_are_merged(spark, tmp_path):
    folder = folder_with(tmp_path, [SUBMISSIONS])
    jobs.incremental_latest_merge(spark, folder)
    later = fixtures.sub("ABC00001", "2025-04", None, "GBP", 7, 7, 1.0, 7, fixtures.D(2025, 6, 2), fixtures.T(2025, 6, 1, 17))
    no_month = fixtures.sub("ABC00001", None, None, "GBP", 8, 8, 1.0, 8, fixtures.D(2025, 6, 2), fixtures.T(2025, 6, 1, 17))
    write(tmp_path / "tables/kpi_submissions.parquet", "part-1", "kpi_submissions", [later, no_month])
    merged = jobs.incremental_latest_merge(spark, folder)
    assert same(merged, batch_latest(spark, folder, [*SUBMISSIONS, later, no_month])[1])
    assert {7, 8} <= {r["revenue"] for r in merged.collect()}


def test_stream_fact_equals_rebuild(spark, tmp_path):
    parts = [SUBMISSIONS[:6], SUBMISSIONS[6:14], SUBMISSIONS[14:]]
    folder = folder_with(tmp_path, parts)
    got = jobs.stream_company_month_fact(spark, folder)
    b, _ = batch_latest(spark, folder, SUBMISSIONS)
    assert same(got, b.fact.select(*FACT_COLUMNS))
