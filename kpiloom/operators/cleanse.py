"""Staging: row-level cleansing of the company master, FX rates and submissions.

Every fix is mechanical (types, case, derived dates) or comes from a reviewed
config table, and each one sets a boolean plus an entry in ``dq_flags``, so a
fixed value is always visible as fixed. Nothing is dropped except exact copies:
an unresolvable company code leaves ``company_id`` null for the checks to catch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.config import METRICS
from kpiloom.functions.columns import (
    MONTH_PARTS,
    blank_to_null,
    flags,
    half_even_int,
    half_even_long,
    month_part,
    month_start,
    normalise_code,
)
from kpiloom.operators.sizing import broadcast_if_small, is_small
from kpiloom.sources.tables import SOURCE_COLUMNS

STAGE_COMPANIES_COLUMNS = [
    "company_id", "company_code", "company_name", "fund", "sector", "hq_country",
    "reporting_currency", "investment_date", "investment_month", "status", "exit_date", "exit_month",
]


def stage_companies(companies: DataFrame) -> DataFrame:
    """Company master with normalised code and currency and month-truncated dates.

    One row per input row; two companies whose codes normalise alike both stay
    (the uniqueness check reports them).
    """
    return companies.select(
        "company_id",
        normalise_code("company_code").alias("company_code"),
        "company_name",
        "fund",
        "sector",
        "hq_country",
        normalise_code("reporting_currency").alias("reporting_currency"),
        F.col("investment_date").cast("date").alias("investment_date"),
        F.trunc("investment_date", "month").alias("investment_month"),
        "status",
        F.col("exit_date").cast("date").alias("exit_date"),
        F.trunc("exit_date", "month").alias("exit_month"),
    )


def company_dimension(staged_companies: DataFrame) -> DataFrame:
    """Portfolio -> fund -> company hierarchy for reporting."""
    return staged_companies.select(
        F.lit("Portfolio").alias("portfolio"),
        "fund",
        "company_id",
        "company_code",
        "company_name",
        "sector",
        "status",
        "investment_month",
        "exit_month",
    )


def stage_rates(rates: DataFrame, fx_overrides: DataFrame) -> DataFrame:
    """Month-end rates with reviewed overrides applied and the source rate kept.

    An override replaces an existing rate only; it cannot add a missing month.
    Both tables are bounded by months x currencies, so the override side is
    broadcast after a size check.
    """
    source = rates.select(
        month_start("month").alias("rate_month"),
        normalise_code("from_ccy").alias("from_ccy"),
        normalise_code("to_ccy").alias("to_ccy"),
        F.col("rate").cast("double").alias("source_rate"),
        "rate_source",
    )
    overrides = fx_overrides.select(
        month_start("month").alias("rate_month"),
        normalise_code("from_ccy").alias("from_ccy"),
        F.col("rate").cast("double").alias("override_rate"),
        F.col("reason").alias("override_reason"),
    )
    joined = source.join(broadcast_if_small(overrides), ["rate_month", "from_ccy"], "left")
    return joined.select(
        "rate_month",
        "from_ccy",
        "to_ccy",
        F.coalesce("override_rate", "source_rate").alias("rate"),
        "source_rate",
        F.col("override_rate").isNotNull().alias("is_overridden"),
        "override_reason",
        "rate_source",
    )


def rates_with_identity(staged_rates: DataFrame, target: str = "GBP") -> DataFrame:
    """Rates to the target currency, with the target itself at 1.0 for every month."""
    foreign = staged_rates.filter(
        F.col("from_ccy").isNull() | (F.col("from_ccy") != F.lit(target))
    ).select("rate_month", "from_ccy", "rate", "is_overridden")
    identity = staged_rates.select("rate_month").distinct().select(
        "rate_month",
        F.lit(target).alias("from_ccy"),
        F.lit(1.0).alias("rate"),
        F.lit(False).alias("is_overridden"),
    )
    return foreign.unionByName(identity)


def pivot_overrides(kpi_overrides: DataFrame) -> DataFrame:
    """Reviewed corrections, long to wide: one row per company id and month text.

    Each metric takes the largest non-null corrected value among rows naming it
    exactly; other metric names keep their group but fill nothing. A partial
    aggregate runs before the shuffle, so a company with many corrections never
    ships them all to one task.
    """
    return kpi_overrides.groupBy("company_id", "period_month").agg(
        *[
            F.max(F.when(F.col("metric") == F.lit(m), F.col("corrected_value"))).alias(f"{m}_override")
            for m in METRICS
        ]
    )


def deal_by_code(submissions: DataFrame) -> DataFrame:
    """Submissions with raw values under raw names, in the tasks where their codes are looked up.

    These are the tasks of the normalised code and the part of its month, both of
    which are worked out again there instead of being moved.
    """
    raw = submissions.select(
        *(F.col(c).alias(c if c == "source_extract_date" else f"raw_{c}") for c in SOURCE_COLUMNS), "loaded_at"
    )
    code, part = normalise_code("raw_company_code"), month_part(month_start("raw_period_month"))
    return raw.repartition(code, part).select("*", code.alias("company_code"), part.alias(CODE_PART))


def drop_exact_duplicates(dealt: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine template columns.

    Landing columns are ignored; ``first_loaded_at`` keeps the earliest landing
    time among the copies, the tie-break for versions received on the same day.
    """
    keys = [c for c in dealt.columns if c != "loaded_at"]
    return dealt.groupBy(*keys).agg(F.min("loaded_at").alias("first_loaded_at"))


def about_companies(staged_companies: DataFrame, kpi_overrides: DataFrame) -> DataFrame:
    """Each company id's reporting currency and its reviewed corrections by month text."""
    values = F.struct("period_month", F.struct(*(f"{m}_override" for m in METRICS)))
    corrections = pivot_overrides(kpi_overrides.filter(F.col("period_month").isNotNull())).select(
        "company_id", F.lit(None).cast("string").alias("reporting_currency"), values.alias("correction")
    )
    currencies = staged_companies.select("company_id", "reporting_currency", F.lit(None).alias("correction"))
    return corrections.unionByName(currencies).filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.max("reporting_currency").alias("reporting_currency"),
        F.map_from_entries(F.collect_list("correction")).alias("corrections"),
    )


# In submissions dealt by code, the part of the code's months that a task has.
CODE_PART = "_code_part"

STAGE_SUBMISSIONS_COLUMNS = [
    "company_id", "company_code", "raw_company_code", "period_month", "period_end_date",
    "raw_period_end_date", "currency", "raw_currency", "revenue", "arr", "gross_churn_pct",
    "headcount", "raw_revenue", "raw_arr", "raw_gross_churn_pct", "raw_headcount",
    "source_extract_date", "is_code_aliased", "is_code_normalised", "is_currency_mapped",
    "is_revenue_corrected", "is_arr_corrected", "is_churn_value_corrected",
    "is_headcount_corrected", "is_period_end_derived", "is_period_under_query", "dq_flags",
]

# Flags of a staged row in output order; each list entry is the flag name
# without ``is_``.
STAGE_FLAGS = [
    "code_aliased", "code_normalised", "currency_mapped", "revenue_corrected", "arr_corrected",
    "churn_value_corrected", "headcount_corrected", "period_end_derived", "period_under_query",
]


def stage_flags(*more: str) -> Column:
    """The names of a staged row's fixes, those of ``more`` last."""
    return flags([(name, F.col(f"is_{name}")) for name in [*STAGE_FLAGS, *more]])


def resolve_company(
    rows: DataFrame, staged_companies: DataFrame, code_aliases: DataFrame, about: DataFrame | None = None
) -> DataFrame:
    """Attach ``company_id`` from dated aliases first, else the normalised master code.

    Needs ``company_code`` (normalised) and ``raw_period_month`` (text). Each
    matching alias gives one row; with none, each master match gives one row;
    with neither, the row stays with a null id. The alias join is an equi join on
    the code with the validity range as a residual condition, so it never
    degenerates into a nested loop. The columns of ``about``, which has one row
    per company id, come along with the id. Rows that ``deal_by_code`` dealt stay
    where they are: a table too large for every task is sent to each part of a code.
    """
    extra = [c for c in about.columns if c != "company_id"] if about is not None else []

    def known(table: DataFrame, prefix: str, **columns: Column) -> tuple[DataFrame, Column]:
        """A table of codes to join, and the condition that its rows are for the task's part."""
        found = table.select("company_id", *(c.alias(f"_{prefix}_{name}") for name, c in columns.items()))
        if about is not None:
            found = found.join(about, "company_id", "left")
        found = found.withColumnsRenamed({"company_id": f"_{prefix}_id"} | {c: f"_{prefix}_{c}" for c in extra})
        if is_small(table):
            return F.broadcast(found), F.lit(True)
        if CODE_PART not in rows.columns:
            return found, F.lit(True)
        part = f"_{prefix}_part"
        return found.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(MONTH_PARTS - 1)))), F.col(CODE_PART) == F.col(part)

    aliases, alias_here = known(
        code_aliases,
        "alias",
        code=F.col("raw_code"),
        first=F.coalesce("valid_from", F.lit("0000-00")),
        last=F.coalesce("valid_to", F.lit("9999-99")),
    )
    master, master_here = known(staged_companies, "master", code=F.col("company_code"))
    with_alias = rows.join(
        aliases,
        (F.col("company_code") == F.col("_alias_code"))
        & alias_here
        & (F.col("raw_period_month") >= F.col("_alias_first"))
        & (F.col("raw_period_month") <= F.col("_alias_last")),
        "left",
    )
    with_master = with_alias.join(
        master, (F.col("company_code") == F.col("_master_code")) & master_here & F.col("_alias_id").isNull(), "left"
    )
    aliased = F.col("_alias_id").isNotNull()
    return with_master.select(
        *(c for c in rows.columns if c != CODE_PART),
        F.coalesce("_alias_id", "_master_id").alias("company_id"),
        aliased.alias("is_code_aliased"),
        (~aliased & F.col("_master_id").isNotNull() & (F.col("company_code") != F.col("raw_company_code"))).alias(
            "is_code_normalised"
        ),
        *(F.when(aliased, F.col(f"_alias_{c}")).otherwise(F.col(f"_master_{c}")).alias(c) for c in extra),
    )


def stage_submissions(
    submissions: DataFrame,
    staged_companies: DataFrame,
    code_aliases: DataFrame,
    currency_aliases: DataFrame,
    kpi_overrides: DataFrame,
    keep_load_time: bool = False,
) -> DataFrame:
    """Cleansed submissions: one row per distinct template row and resolved company.

    Steps: collapse exact copies; normalise the code and currency; take the
    month text as authoritative and derive the true month end; resolve the
    company; map currency labels; apply reviewed metric overrides (integers round
    half to even); judge the supplied end date; keep every raw value; list the
    fixes in ``dq_flags``. With ``keep_load_time`` the rows can be ranked: the
    earliest landing time of each row's copies is kept as ``first_loaded_at``, and
    the company's ``reporting_currency`` for versions that name none.

    All submissions are moved once, by their codes. What is known of a company,
    its corrections too, is joined to the codes first and so comes with them.
    """
    rows = drop_exact_duplicates(deal_by_code(submissions)).withColumns(
        {
            "period_month": month_start("raw_period_month"),
            "_currency_clean": blank_to_null(normalise_code("raw_currency")),
        }
    ).withColumn("period_end_date", F.last_day("period_month"))

    rows = resolve_company(rows, staged_companies, code_aliases, about_companies(staged_companies, kpi_overrides))
    rows = rows.withColumn("_correction", F.try_element_at("corrections", "raw_period_month"))
    rows = rows.select("*", "_correction.*")

    labels = currency_aliases.select(
        F.col("raw_currency").alias("_label"), F.col("currency").alias("_label_currency")
    )
    rows = rows.join(
        broadcast_if_small(labels), F.col("_currency_clean") == F.col("_label"), "left"
    ).withColumns(
        {
            "currency": F.coalesce("_label_currency", "_currency_clean"),
            "is_currency_mapped": F.col("_label_currency").isNotNull(),
        }
    )

    true_end = F.col("period_end_date")
    day_after = F.date_add(true_end, 1)
    supplied = F.col("raw_period_end_date")
    staged = rows.withColumns(
        {
            "is_revenue_corrected": half_even_long("revenue_override").isNotNull(),
            "is_arr_corrected": half_even_long("arr_override").isNotNull(),
            "is_churn_value_corrected": F.col("gross_churn_pct_override").isNotNull(),
            "is_headcount_corrected": half_even_int("headcount_override").isNotNull(),
            "revenue": F.coalesce(half_even_long("revenue_override"), F.col("raw_revenue")),
            "arr": F.coalesce(half_even_long("arr_override"), F.col("raw_arr")),
            "gross_churn_pct": F.coalesce("gross_churn_pct_override", "raw_gross_churn_pct"),
            "headcount": F.coalesce(half_even_int("headcount_override"), F.col("raw_headcount")),
            "is_period_end_derived": supplied == day_after,
            "is_period_under_query": (~supplied.isin(true_end, day_after))
            | (true_end > F.col("source_extract_date")),
        }
    )
    staged = staged.withColumn("dq_flags", stage_flags())
    columns = STAGE_SUBMISSIONS_COLUMNS + (["first_loaded_at", "reporting_currency"] if keep_load_time else [])
    return staged.select(*columns)
