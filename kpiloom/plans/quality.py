"""Named data-quality jobs, the quality report and guarded publishing.

Severity policy: an ``error`` check with violations blocks publishing; a
``warn`` check is reported and lets the build publish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.config import (
    ACCEPTED_COMPANY_STATUSES,
    ACCEPTED_CURRENCIES,
    REPORTING_STATUSES,
)
from kpiloom.functions.columns import count_when
from kpiloom.operators import checks
from kpiloom.operators.fact import PUBLISHED_FACT_SCHEMA
from kpiloom.operators.rollup import ROLLUP_SCHEMA
from kpiloom.plans.build import Build
from kpiloom.sources.storage import Runs, job_path

UNIQUE_KEYS = [
    ("unique_company_id", "companies", ["company_id"]),
    ("unique_company_code", "companies", ["company_code"]),
    ("unique_rate_key", "rates", ["rate_month", "from_ccy"]),
    ("unique_submission_key", "submissions", ["company_id", "period_month", "source_extract_date"]),
    ("unique_latest_version", "latest_keys", ["company_id", "period_month"]),
    ("unique_spine_key", "spine", ["company_id", "period_month"]),
    ("unique_fact_key", "fact", ["company_id", "period_month"]),
    ("unique_rollup_key", "rollup", ["period_month", "node_name"]),
]

NOT_NULL = [
    ("not_null_company_id", "error", "companies", "company_id"),
    ("not_null_company_code", "error", "companies", "company_code"),
    ("not_null_rate", "error", "rates", "rate"),
    ("not_null_resolved_company_id", "error", "submissions", "company_id"),
    ("not_null_reporting_status", "error", "fact", "reporting_status"),
    ("not_null_currency", "warn", "versions", "currency"),
]

ACCEPTED = [
    ("accepted_company_status", "companies", "status", ACCEPTED_COMPANY_STATUSES),
    ("accepted_target_currency", "rates", "to_ccy", ("GBP",)),
    ("accepted_submission_currency", "submissions", "currency", ACCEPTED_CURRENCIES),
    ("accepted_reporting_status", "fact", "reporting_status", REPORTING_STATUSES),
]


def _table(b: Build, name: str) -> DataFrame:
    if name == "latest_keys":
        return b.versions.filter(F.col("is_latest"))
    return getattr(b, name)


def check_unique_keys_for(b: Build) -> DataFrame:
    parts = [checks.check_unique(_table(b, t), keys, name) for name, t, keys in UNIQUE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_rules() -> dict[str, list]:
    """By table, the rules that count nulls."""
    rules: dict[str, list] = {}
    for name, severity, table, column in NOT_NULL:
        rules.setdefault(table, []).append((name, severity, F.col(column).isNull()))
    return rules


def row_rules() -> dict[str, list]:
    """By table, every check of the report that judges rows one by one."""
    rules = not_null_rules()
    for name, table, column, accepted in ACCEPTED:
        rules.setdefault(table, []).append((name, "error", checks.unaccepted(column, accepted)))
    rules["latest"] = [
        ("headcount_outlier", "warn", F.col("is_headcount_outlier")),
        ("churn_value_outlier", "warn", F.col("is_churn_value_outlier")),
    ]
    rules["fact"] += [
        ("check_missing_months", "warn", F.col("reporting_status") == F.lit("missing")),
        ("check_values_match_status", "error", checks.contradicts_status()),
    ]
    return rules


def count_rules(b: Build, rules: dict[str, list]) -> DataFrame:
    """One row per rule; each table is read once for all its rules."""
    return reduce(DataFrame.unionByName, (checks.count_violations(_table(b, t), r) for t, r in rules.items()))


def check_not_null_for(b: Build) -> DataFrame:
    return count_rules(b, not_null_rules())


def check_accepted_values_for(b: Build) -> DataFrame:
    parts = [checks.check_accepted(_table(b, t), c, values, name) for name, t, c, values in ACCEPTED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_company_references_for(b: Build) -> DataFrame:
    return checks.check_references(b.submissions, "company_id", b.companies, "company_id")


def check_outlier_flags_for(b: Build) -> DataFrame:
    return checks.check_outlier_flags(b.latest)


def check_missing_months_for(b: Build) -> DataFrame:
    return checks.check_missing_months(b.fact)


def check_spine_covered_for(b: Build) -> DataFrame:
    return checks.check_spine_covered(b.spine, b.fact)


def check_rollup_reconciles_for(b: Build) -> DataFrame:
    p = b.params
    return checks.check_rollup_reconciles(b.rollup, p.reconcile_abs_tol, p.reconcile_rel_tol)


def check_rate_moves_for(b: Build) -> DataFrame:
    return checks.check_rate_moves(b.rates, b.params.rate_move_limit)


def check_values_match_status_for(b: Build) -> DataFrame:
    return checks.check_values_match_status(b.fact)


def check_code_format_for(b: Build) -> DataFrame:
    return checks.check_code_format(b.inputs.submissions)


def check_duplicate_overrides_for(b: Build) -> DataFrame:
    return checks.check_duplicate_overrides(b.inputs.kpi_overrides)


def check_value_rules_for(b: Build) -> DataFrame:
    """Row rules, one row each with its number of violating rows."""
    exited = F.coalesce(F.col("status") == F.lit("Exited"), F.lit(False))
    master_ccy = b.companies.select(
        F.col("company_id").alias("_m_id"), F.col("reporting_currency").alias("_m_ccy")
    )
    latest_vs_master = b.latest.filter(F.col("company_id").isNotNull()).join(
        master_ccy, F.col("company_id") == F.col("_m_id"), "left"
    )
    metric_negative = (
        (F.col("revenue") < 0) | (F.col("arr") < 0) | (F.col("gross_churn_pct") < 0) | (F.col("headcount") < 0)
    )
    rules = [
        (b.rates, [("rate_positive", F.col("rate") <= F.lit(0.0))]),
        (b.versions, [("metrics_non_negative", metric_negative), ("period_valid", F.col("is_period_under_query"))]),
        (
            b.companies,
            [("exit_date_iff_exited", (exited & F.col("exit_date").isNull()) | (~exited & F.col("exit_date").isNotNull()))],
        ),
        (latest_vs_master, [("currency_matches_master", F.col("currency") != F.col("_m_ccy"))]),
        (b.latest, [("rate_coverage", F.col("fx_rate").isNull())]),
    ]
    counted = (checks.count_violations(df, [(name, "error", cond) for name, cond in group]) for df, group in rules)
    return reduce(DataFrame.unionByName, counted).select(F.col("check_name").alias("rule"), "violations")


def check_rollup_against_fact_for(b: Build) -> DataFrame:
    """Recompute each roll-up row's ARR sum, churn range and expected count from the fact."""
    fact = b.fact
    has_churn = F.col("gross_churn_pct").isNotNull() & F.col("arr_gbp").isNotNull()
    recomputed = (
        fact.groupingSets([["period_month"], ["period_month", "fund"]], "period_month", "fund")
        .agg(
            F.grouping("fund").alias("_is_portfolio"),
            F.sum("arr_gbp").alias("_arr"),
            F.min(F.when(has_churn, F.col("gross_churn_pct"))).alias("_churn_min"),
            F.max(F.when(has_churn, F.col("gross_churn_pct"))).alias("_churn_max"),
            count_when(F.col("reporting_status") != F.lit("not_expected")).alias("_expected"),
        )
        .select(
            "period_month",
            F.when(F.col("_is_portfolio") == 1, F.lit("portfolio")).otherwise(F.lit("fund")).alias("node_type"),
            F.coalesce("fund", F.lit("Portfolio")).alias("node_name"),
            "_arr",
            "_churn_min",
            "_churn_max",
            "_expected",
        )
    )
    joined = b.rollup.join(recomputed, ["period_month", "node_type", "node_name"], "full")
    p = b.params
    arr_fact = F.coalesce("_arr", F.lit(0.0))
    arr_roll = F.coalesce("arr_gbp", F.lit(0.0))
    size = F.greatest(F.abs(arr_fact), F.abs(arr_roll))
    arr_issue = F.abs(arr_fact - arr_roll) > F.greatest(F.lit(p.reconcile_abs_tol), F.lit(p.reconcile_rel_tol) * size)
    weighted = F.col("gross_churn_pct_arr_weighted")
    slack = F.lit(1e-9) * F.greatest(F.abs("_churn_min"), F.abs("_churn_max"), F.lit(1.0))
    churn_issue = weighted.isNotNull() & (
        F.col("_churn_min").isNull()
        | (weighted < F.col("_churn_min") - slack)
        | (weighted > F.col("_churn_max") + slack)
    )
    count_issue = ~F.coalesce("companies_expected", F.lit(0)).eqNullSafe(F.coalesce("_expected", F.lit(0)))
    issues = F.array_compact(
        F.array(
            F.when(arr_issue, F.lit("arr_sum")),
            F.when(churn_issue, F.lit("churn_bounds")),
            F.when(count_issue, F.lit("rows_count")),
        )
    )
    per_node = joined.select(
        "period_month", "node_type", "node_name", F.explode(issues).alias("issue")
    )
    counts = (
        b.fact.select(F.lit(1).alias("_f"), F.lit(0).alias("_s"))
        .unionByName(b.spine.select(F.lit(0).alias("_f"), F.lit(1).alias("_s")))
        .agg(F.sum("_f").alias("_fact_rows"), F.sum("_s").alias("_spine_rows"))
    )
    totals = counts.filter(F.col("_fact_rows") != F.col("_spine_rows")).select(
        F.lit(None).cast("date").alias("period_month"),
        F.lit(None).cast("string").alias("node_type"),
        F.lit(None).cast("string").alias("node_name"),
        F.lit("fact_rows").alias("issue"),
    )
    return per_node.unionByName(totals)


def enforce_mart_schema_for(spark: SparkSession, b: Build) -> DataFrame:
    """Columns of the fact and roll-up that differ from their contracted names and types."""
    rows = checks.schema_mismatches(b.fact, PUBLISHED_FACT_SCHEMA, "fact")
    rows += checks.schema_mismatches(b.rollup, ROLLUP_SCHEMA, "rollup")
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string"
    )


def _counted(df: DataFrame, name: str, severity: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations"
    )


def _per_name(spark: SparkSession, df: DataFrame, names: list[str], severity: str, measure) -> DataFrame:
    """Violations per check name, with a 0 row for names that found nothing."""
    found = df.groupBy("check_name").agg(measure.cast("bigint").alias("violations"))
    all_names = spark.createDataFrame([(n,) for n in names], "check_name string")
    return all_names.join(found, "check_name", "left").select(
        "check_name", F.lit(severity).alias("severity"), F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def quality_report_for(spark: SparkSession, b: Build) -> DataFrame:
    """One row per check: check_name, severity, violations, outcome."""
    parts = [
        count_rules(b, row_rules()),
        _per_name(
            spark, check_unique_keys_for(b), [n for n, _, _ in UNIQUE_KEYS], "error", F.count(F.lit(1))
        ),
        _counted(check_company_references_for(b), "check_company_references", "error"),
        _counted(check_spine_covered_for(b), "check_spine_covered", "error"),
        _counted(check_rollup_reconciles_for(b), "check_rollup_reconciles", "error"),
        _counted(check_rate_moves_for(b), "check_rate_moves", "error"),
        check_code_format_for(b)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("check_code_format").alias("check_name"), F.lit("warn").alias("severity"), "violations"),
        _counted(check_duplicate_overrides_for(b), "check_duplicate_overrides", "error"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    outcome = (
        F.when(F.col("violations") == 0, F.lit("pass"))
        .when(F.col("severity") == F.lit("error"), F.lit("fail"))
        .otherwise(F.lit("warn"))
    )
    return report.withColumn("outcome", outcome)


def publish_marts_for(spark: SparkSession, b: Build, marts: Runs) -> DataFrame:
    """Check, then publish the fact and roll-up as a new run unless blocked.

    The stages are written first, so that the checks read only the columns they
    need. The quality report is written for every run; the marts only when no
    error check failed and the written stages match their contracted schemas.
    A published run is never overwritten: the new one becomes current at the
    end, and ``marts.read("fact")`` finds it from any session.
    """
    b.materialise()
    run = marts.start()
    quality_report_for(spark, b).write.parquet(f"{run}/quality_report")
    report = spark.read.parquet(f"{run}/quality_report")
    mismatches = enforce_mart_schema_for(spark, b).count()
    failed = report.filter(F.col("outcome") == F.lit("fail")).count() + (1 if mismatches else 0)
    if failed == 0:
        b.fact.write.parquet(f"{run}/fact")
        b.rollup.write.parquet(f"{run}/rollup")
        marts.complete(run)
    publish = spark.createDataFrame(
        [("publish", "error", failed, "published" if failed == 0 else "blocked")],
        "check_name string, severity string, violations bigint, outcome string",
    )
    return report.unionByName(publish)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: key values that occur more than once in stages that must be unique."""
    return check_unique_keys_for(Build.from_folder(spark, folder).materialise())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of ids, codes, rates, resolved ids, statuses and inferred currency."""
    return check_not_null_for(Build.from_folder(spark, folder).materialise(("staged", "versions", "fact")))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: statuses and currencies outside their accepted values."""
    return check_accepted_values_for(Build.from_folder(spark, folder).materialise(("staged", "fact")))


def check_company_references(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: resolved company ids missing from the master."""
    return check_company_references_for(Build.from_folder(spark, folder))


def check_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Warn check: latest company-months flagged as headcount or churn outliers."""
    return check_outlier_flags_for(Build.from_folder(spark, folder))


def check_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Warn check: expected company-months whose submission is overdue."""
    return check_missing_months_for(Build.from_folder(spark, folder))


def check_spine_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: expected company-months that did not reach the fact."""
    return check_spine_covered_for(Build.from_folder(spark, folder))


def check_rollup_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: months whose fund ARR does not add up to the portfolio ARR."""
    return check_rollup_reconciles_for(Build.from_folder(spark, folder))


def check_rate_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: month-on-month rate moves above the limit after overrides."""
    return check_rate_moves_for(Build.from_folder(spark, folder))


def check_values_match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: GBP values present exactly when a company-month is reported."""
    return check_values_match_status_for(Build.from_folder(spark, folder))


def check_code_format(spark: SparkSession, folder: str) -> DataFrame:
    """Warn check: raw codes not of the expected form, with their bytes in hex."""
    return check_code_format_for(Build.from_folder(spark, folder))


def check_duplicate_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: overrides giving one metric of one company-month more than once."""
    return check_duplicate_overrides_for(Build.from_folder(spark, folder))


def check_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Row rules with their violation counts."""
    return check_value_rules_for(Build.from_folder(spark, folder).materialise(("versions", "latest")))


def check_rollup_against_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-check of roll-up rows against sums recomputed from the fact."""
    return check_rollup_against_fact_for(Build.from_folder(spark, folder).materialise(("fact", "rollup")))


def enforce_mart_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the written fact and roll-up that differ from the contracted schemas."""
    return enforce_mart_schema_for(spark, Build.from_folder(spark, folder).materialise(("fact", "rollup")))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every data-quality check with severity, violations and outcome."""
    return quality_report_for(spark, Build.from_folder(spark, folder).materialise())


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Full build, checks, and publication of the marts unless an error check fails."""
    marts = Runs(spark, job_path(spark, "marts", folder))
    return publish_marts_for(spark, Build.from_folder(spark, folder), marts)
