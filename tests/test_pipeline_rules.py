"""Business rules of the pipeline on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import D, PARAMS, inputs
from kpiloom.plans.build import Build

def M(y, m):
    return dt.date(y, m, 1)


@pytest.fixture(scope="module")
def build(spark):
    return Build(inputs(spark), PARAMS)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_companies_normalised(build):
    c = rows_by(build.companies, "company_id")
    assert c[("PC-2",)]["company_code"] == "ABD00002"
    assert c[("PC-2",)]["reporting_currency"] == "EUR"
    assert c[("PC-3",)]["exit_month"] == M(2025, 6)
    assert c[("PC-4",)]["investment_month"] is None


def test_rates_overridden_and_normalised(build):
    r = rows_by(build.rates, "rate_month", "from_ccy")
    assert r[(M(2025, 2), "USD")]["rate"] == 0.625
    assert r[(M(2025, 2), "USD")]["source_rate"] == 0.75
    assert r[(M(2025, 2), "USD")]["is_overridden"] is True
    assert (M(2025, 5), "USD") not in r


def test_staging_flags(build):
    s = build.submissions.collect()
    assert len(s) == 19  # the exact copy collapses
    beta = [r for r in s if r["raw_company_code"] == " abd00002" and r["period_month"] == M(2025, 3)][0]
    assert beta["company_id"] == "PC-2" and beta["is_code_normalised"]
    assert beta["currency"] is None and beta["is_period_end_derived"]
    assert beta["is_period_under_query"] is False
    assert beta["dq_flags"] == ["code_normalised", "period_end_derived"]
    gamma = [r for r in s if r["raw_company_code"] == "XYZ00003" and r["period_month"] == M(2025, 5)][0]
    assert gamma["currency"] == "USD" and gamma["is_currency_mapped"]
    early = [r for r in s if r["raw_company_code"] == "XYZ00003" and r["period_month"] == M(2025, 6)][0]
    assert early["is_period_under_query"] is True


def test_aliases_respect_dates(build):
    s = build.submissions
    old = rows_by(s.filter(F.col("raw_company_code") == "OLD00004"), "period_month")
    assert old[(M(2025, 2),)]["company_id"] == "PC-4" and old[(M(2025, 2),)]["is_code_aliased"]
    assert old[(M(2025, 5),)]["company_id"] is None
    cyr = s.filter(F.col("raw_company_code") == "АВС00001").collect()[0]
    assert cyr["company_id"] == "PC-1" and cyr["dq_flags"] == ["code_aliased"]


def test_overrides_round_half_even_and_take_largest(build):
    feb = build.submissions.filter(
        (F.col("company_id") == "PC-1") & (F.col("period_month") == M(2025, 2))
    ).collect()[0]
    assert feb["revenue"] == 100 and feb["raw_revenue"] == 2000 and feb["is_revenue_corrected"]
    assert feb["arr"] == 1600 and feb["is_arr_corrected"]
    mar = build.submissions.filter(
        (F.col("company_id") == "PC-1") & (F.col("period_month") == M(2025, 3))
    ).collect()[0]
    assert mar["headcount"] == 12


def test_versions_rank_newest_first_with_originals(build):
    v = build.versions.filter((F.col("company_id") == "PC-1") & (F.col("period_month") == M(2025, 4)))
    v = sorted(v.collect(), key=lambda r: r["version_number"])
    assert [r["version_number"] for r in v] == [1, 2, 3]
    assert [r["revenue"] for r in v] == [4000, 4100, 4000]
    assert all(r["version_count"] == 3 and r["original_revenue"] == 4000 for r in v)
    assert v[0]["is_latest"] and not v[1]["is_latest"]


def test_currency_inferred_from_master(build):
    beta = build.versions.filter(
        (F.col("company_id") == "PC-2") & (F.col("period_month") == M(2025, 3))
    ).collect()[0]
    assert beta["currency"] == "EUR" and beta["is_currency_inferred"]
    assert beta["dq_flags"][-1] == "currency_inferred"


def test_latest_rates_and_outliers(build):
    lat = rows_by(build.latest, "company_id", "period_month")
    assert lat[("PC-1", M(2025, 3))]["fx_rate"] == 1.0
    assert lat[("PC-3", M(2025, 5))]["fx_rate"] is None
    assert "fx_rate_missing" in lat[("PC-3", M(2025, 5))]["dq_flags"]
    beta_apr = lat[("PC-2", M(2025, 4))]
    assert beta_apr["headcount_trailing_median"] == 5.0
    assert beta_apr["is_headcount_outlier"] is True
    assert beta_apr["is_churn_value_outlier"] is False  # zero churn is never an outlier
    assert lat[("PC-2", M(2025, 3))]["is_churn_value_outlier"] is True  # fraction below the range


def test_fact_statuses_and_gating(build):
    f = rows_by(build.fact, "company_id", "period_month")
    assert f[("PC-1", M(2025, 2))]["reporting_status"] == "reported"
    assert f[("PC-3", M(2025, 5))]["reporting_status"] == "reported_not_convertible"
    assert f[("PC-3", M(2025, 5))]["revenue_gbp"] is None
    assert f[("PC-3", M(2025, 5))]["gross_churn_pct"] == 2.0
    assert f[("PC-3", M(2025, 6))]["reporting_status"] == "reported_under_query"
    assert f[("PC-3", M(2025, 6))]["gross_churn_pct"] is None
    assert f[("PC-4", M(2025, 7))]["reporting_status"] == "not_yet_reported"
    assert f[("PC-4", M(2025, 6))]["reporting_status"] == "missing"
    assert ("PC-3", M(2025, 7)) not in f  # after exit
    assert ("PC-2", M(2025, 2)) not in f  # before investment
    assert f[("PC-4", M(2025, 1))]["dq_flags"] == []


def test_exit_month_without_submission_is_not_expected(spark):
    b = Build(inputs(spark), PARAMS.with_(as_of_date="2025-08-10"))
    f = rows_by(b.fact, "company_id", "period_month")
    assert f[("PC-3", M(2025, 6))]["reporting_status"] == "reported_under_query"
    no_june = [r for r in inputs(spark).submissions.collect() if not (r["company_code"] == "XYZ00003" and r["period_month"] == "2025-06")]
    b2 = Build(inputs(spark, submissions=no_june), PARAMS)
    f2 = rows_by(b2.fact, "company_id", "period_month")
    assert f2[("PC-3", M(2025, 6))]["reporting_status"] == "not_expected"


def test_due_date_boundary(spark):
    on_due = Build(inputs(spark), PARAMS.with_(as_of_date="2025-08-10"))
    after = Build(inputs(spark), PARAMS.with_(as_of_date="2025-08-11"))
    assert rows_by(on_due.fact, "company_id", "period_month")[("PC-4", M(2025, 7))]["reporting_status"] == "not_yet_reported"
    assert rows_by(after.fact, "company_id", "period_month")[("PC-4", M(2025, 7))]["reporting_status"] == "missing"


def test_growth_ltm_and_restatements(build):
    f = rows_by(build.fact, "company_id", "period_month")
    mar = f[("PC-1", M(2025, 3))]
    assert mar["arr_gbp_prior_month"] == 1600.0
    assert mar["arr_growth_mom_pct"] == pytest.approx(36000 / 1600 - 1)
    assert mar["revenue_ltm_months_available"] == 3 and mar["revenue_ltm_gbp"] is None
    apr = f[("PC-1", M(2025, 4))]
    assert apr["is_restated"] is False and apr["revenue_restatement_delta_local"] == 0
    assert apr["original_extract_date"] == D(2025, 5, 8)
    delta = f[("PC-4", M(2025, 3))]
    assert delta["revenue_per_head_gbp"] == 0.0


def test_zero_base_growth_is_null(build):
    f = rows_by(build.fact, "company_id", "period_month")
    assert f[("PC-4", M(2025, 4))]["revenue_growth_mom_pct"] is None


def test_rollup_nodes_and_reconciliation(build):
    r = rows_by(build.rollup, "period_month", "node_type", "node_name")
    port = r[(M(2025, 4), "portfolio", "Portfolio")]
    null_fund = r[(M(2025, 4), "fund", "Portfolio")]
    fund_one = r[(M(2025, 4), "fund", "Fund One")]
    funds = [v for k, v in r.items() if k[0] == M(2025, 4) and k[1] == "fund"]
    assert sum((v["arr_gbp"] or 0) for v in funds) == pytest.approx(port["arr_gbp"])
    assert null_fund["companies_expected"] == 1
    assert port["companies_expected"] == 4
    assert fund_one["headcount"] == 10


def test_fact_rows_equal_spine_rows(build):
    assert build.fact.count() == build.spine.count()
    assert build.fact.select("company_id", "period_month").distinct().count() == build.fact.count()


def test_results_do_not_depend_on_partitioning(spark):
    a = Build(inputs(spark), PARAMS).fact
    shuffled = inputs(spark)
    shuffled = type(shuffled)(**{**shuffled.__dict__, "submissions": shuffled.submissions.repartition(7)})
    b = Build(shuffled, PARAMS).fact
    key = ["company_id", "period_month"]
    assert sorted(map(tuple, a.orderBy(*key).collect())) == sorted(map(tuple, b.orderBy(*key).collect()))


def test_exact_duplicates_change_nothing(spark):
    from fixtures import SUBMISSIONS

    a = Build(inputs(spark), PARAMS).fact
    b = Build(inputs(spark, submissions=SUBMISSIONS + SUBMISSIONS[:5]), PARAMS).fact
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
