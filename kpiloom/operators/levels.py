"""Levels of a company's metrics over time: changes of unit, proposed corrections and profiles of loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.config import METRICS, Params
from kpiloom.operators.latest import trailing_median

LEAST_SIDE = 3  # months on either side of a change of level
TIED = 1e-9  # sums of squares this close count as equal

# Flags that say a reviewed correction changed the metric.
CORRECTED = {"revenue": "revenue_corrected", "arr": "arr_corrected", "headcount": "headcount_corrected", "gross_churn_pct": "churn_value_corrected"}

SKETCH_SIZE = 1000  # keeps ranks of merged sketches within about 0.3 percent


def long_metrics(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per row and metric, with the value as a double."""
    pairs = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS)))
    return rows.select(*keep, pairs.alias("_pair")).select(*keep, "_pair.*")


def unit_changes(latest: DataFrame, multiple: float) -> DataFrame:
    """The month from which each company's metric runs at another level, and by what factor.

    Every split of a series leaves two sides; the best has the least squared
    distance of logarithms from their side's mean. Running sums give that
    distance for all splits in one pass over a company's months.
    """
    known = latest.filter(F.col("company_id").isNotNull() & F.col("period_month").isNotNull())
    series = long_metrics(known, "company_id", "period_month").filter((F.col("value") > 0) & (F.col("value") < float("inf")))
    series = series.withColumn("log", F.log10("value"))
    so_far = Window.partitionBy("company_id", "metric").orderBy("period_month")
    whole = Window.partitionBy("company_id", "metric")
    sums = series.select(
        "company_id", "metric",
        F.lead("period_month").over(so_far).alias("change_month"),
        F.count("*").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.sum("log").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.count("*").over(whole).alias("n_all"), F.sum("log").over(whole).alias("s_all"),
        F.sum(F.col("log") * F.col("log")).over(whole).alias("squares"),
    ).filter((F.col("n") >= LEAST_SIDE) & (F.col("n_all") - F.col("n") >= LEAST_SIDE))
    before, after = F.col("s") / F.col("n"), (F.col("s_all") - F.col("s")) / (F.col("n_all") - F.col("n"))
    distance = F.col("squares") - before * F.col("s") - after * (F.col("s_all") - F.col("s"))
    splits = sums.select("company_id", "metric", "change_month", before.alias("before"), after.alias("after"), distance.alias("distance"))
    best = splits.withColumn("least", F.min("distance").over(whole)).filter(F.col("distance") <= F.col("least") + TIED)
    chosen = best.groupBy("company_id", "metric").agg(F.min(F.struct("change_month", "before", "after")).alias("_split"))
    factor = F.pow(F.lit(10.0), F.col("_split.after") - F.col("_split.before"))
    return chosen.select(
        "company_id", "metric", "_split.change_month",
        F.pow(F.lit(10.0), F.col("_split.before")).alias("level_before"), F.pow(F.lit(10.0), F.col("_split.after")).alias("level_after"),
        factor.alias("factor"), ((factor > multiple) | (factor < 1 / multiple)).alias("is_suspect"),
    )


def shifted(value: Column, places: Column) -> Column:
    """The value with its decimal point moved; dividing by a power of ten is exact where multiplying by its inverse is not."""
    return F.when(places >= 0, value * F.pow(F.lit(10.0), places)).otherwise(value / F.pow(F.lit(10.0), -places))


def propose_overrides(latest: DataFrame, params: Params) -> DataFrame:
    """Values that look mistyped by a power of ten, or churn sent as a fraction, with the value they should have.

    A value is compared with the company's trailing median. What a reviewed
    correction already changed is left alone, and nothing is applied.
    """
    rows = latest.filter(F.col("company_id").isNotNull() & F.col("period_month").isNotNull())
    amounts = [m for m in METRICS if m != "gross_churn_pct"]
    rows = rows.withColumns({f"{m}_median": trailing_median(m, "company_id", "period_month", params.median_window) for m in amounts})
    multiple = params.outlier_multiple

    def proposal(metric: str) -> Column:
        """The proposal for a row's metric, null without one."""
        value = F.col(metric).cast("double")
        if metric == "gross_churn_pct":
            median, low, proposed = F.lit(None).cast("double"), F.lit(params.churn_pct_min), value * 100
            wanted = (value > 0) & (value < low) & (proposed >= low)
        else:
            median = F.col(f"{metric}_median")
            proposed = shifted(value, F.round(F.log10(F.when((value > 0) & (median > 0), median / value))))
            wanted = ((value > multiple * median) | (value < median / multiple)) & proposed.between(median / multiple, median * multiple)
        found = F.struct(
            F.lit(metric).alias("metric"), F.date_format("period_month", "yyyy-MM").alias("period_month"),
            value.alias("submitted_value"), proposed.alias("proposed_value"), median.alias("trailing_median"),
        )
        return F.when(wanted & ~F.array_contains("dq_flags", CORRECTED[metric]), found)

    return rows.select("company_id", F.inline(F.array_compact(F.array(*map(proposal, METRICS)))))


def load_profiles(submissions: DataFrame) -> DataFrame:
    """Counts, extremes and a mergeable sketch of each metric's values, per calendar month of landing."""
    rows = long_metrics(submissions.withColumn("load_month", F.trunc("loaded_at", "month")), "load_month")
    value = F.when(~F.isnan("value"), F.col("value"))
    return rows.withColumn("value", value).groupBy("load_month", "metric").agg(
        F.count("*").alias("rows"), F.count("value").alias("values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def profiles_so_far(profiles: DataFrame) -> DataFrame:
    """Stored profiles as one row per month and metric, beside everything loaded up to then."""
    merged = profiles.groupBy("load_month", "metric").agg(
        F.sum("rows").alias("rows"), F.sum("values").alias("values"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    later = merged.select(F.col("load_month").alias("_month"), F.col("metric").alias("_metric"))
    so_far = (
        merged.select("load_month", "metric", "rows", "values", "sketch")
        .join(later, (F.col("metric") == F.col("_metric")) & (F.col("load_month") <= F.col("_month")))
        .groupBy(F.col("_month").alias("load_month"), "metric")
        .agg(F.sum("rows").alias("rows_so_far"), F.sum("values").alias("_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"))
    )

    def quantile(sketch: str, values: str, share: float) -> Column:
        return F.when(F.col(values) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(share)))

    return merged.join(so_far, ["load_month", "metric"]).select(
        "load_month", "metric", "rows", (F.col("rows") - F.col("values")).alias("nulls"), "min_value", "max_value",
        quantile("sketch", "values", 0.5).alias("median"), quantile("sketch", "values", 0.95).alias("p95"), "rows_so_far",
        quantile("_sketch", "_values", 0.5).alias("median_so_far"), quantile("_sketch", "_values", 0.95).alias("p95_so_far"),
    )
