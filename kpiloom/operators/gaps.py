"""Company rows that explain why a published total differs from one worked out elsewhere.

A total kept by hand mostly differs through a slip in one or two rows: a company
left out or counted twice, an amount not converted, a superseded or last month's
figure. Each slip would move the total by a known amount, so the search is for
one or two such amounts that add up to the gap.

Pairs are found by meeting in the middle: what an amount leaves of the gap is
looked up among the amounts, with an equality join, so work grows with the rows
and not with their pairs. Only gaps that no single row explains are searched so,
and of a pair the smaller amount looks for the larger one. Beyond two rows chance combinations outnumber real
ones, and such a gap is reported as unexplained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

NODE = ["period_month", "node_type", "node_name"]
ROWS = "array<struct<rank:int,company_id:string,effect:bigint>>"
CELL = 16  # widths of tolerance in a cell of amounts that are compared with one another
UNIT = 1000  # amounts sent in thousands, or in full where thousands are usual


def slips(metric: str) -> list[tuple[str, Column]]:
    """What else a hand-kept total may hold for a company-month, likeliest first; null where that slip is impossible."""
    published, local = F.col(f"{metric}_gbp"), F.col(f"{metric}_local")
    return [
        ("left_out", F.when(published.isNotNull(), F.lit(0.0))),
        ("counted_twice", 2 * published),
        ("not_converted", local.cast("double")),
        ("first_version", F.col(f"original_{metric}_local") * F.col("fx_rate")),
        ("last_months_figure", F.col(f"{metric}_gbp_prior_month")),
        ("not_published", F.when(published.isNull(), local * F.col("fx_rate"))),
        ("in_thousands", published / UNIT),
        ("times_thousand", published * UNIT),
    ]


def pence(amount: Column) -> Column:
    return F.round(amount * 100).cast("bigint")


def possible_slips(fact: DataFrame, metric: str) -> DataFrame:
    """``effect`` in pence of every slip on each total that its company belongs to."""
    published = F.coalesce(F.col(f"{metric}_gbp"), F.lit(0.0))
    options = F.array(
        *[
            F.struct(F.lit(rank), F.col("company_id"), pence(value - published))
            for rank, (_, value) in enumerate(slips(metric))
        ]
    ).cast(ROWS)
    nodes = F.array(
        F.struct(F.lit("portfolio"), F.lit("Portfolio")),
        F.struct(F.lit("fund"), F.coalesce("fund", F.lit("Portfolio"))),
    )
    named = nodes.cast("array<struct<node_type:string,node_name:string>>")
    rows = fact.select("period_month", F.explode(named).alias("node"), options.alias("options"))
    return rows.select("period_month", "node.*", F.inline("options"))


def cell(amount: Column, width: int) -> Column:
    return F.floor(amount / (CELL * width))


def near(amount: Column, width: int) -> Column:
    """The cells that hold everything within ``width`` of an amount: mostly one."""
    return F.explode(F.sequence(cell(amount - width, width), cell(amount + width, width))).alias("cell")


def explain_total_gaps(
    fact: DataFrame, rollup: DataFrame, totals: DataFrame, metric: str = "arr", tolerance: float = 1.0
) -> DataFrame:
    """The one or two company rows behind each gap between the roll-up and ``totals``.

    ``totals`` has ``period_month``, ``node_type`` and ``node_name`` as in the
    roll-up, once each, and ``total`` in GBP; ``metric`` is ``arr`` or
    ``revenue``. Gaps up to ``tolerance`` pounds are rounding and left out.

    Returns a row for each company row of the explanation: ``cause`` names the
    slip and ``effect`` what it adds to the hand-kept total. The fewest rows
    win, then the likelier slips, the closer sum and the smaller ids. A gap that
    no one or two rows explain has one row without a company. ``other_ways``
    counts the other combinations of amounts, with as few rows, that fit too:
    with many of them the explanation is a guess. A missing total counts as 0.
    """
    width = max(1, round(tolerance * 100))
    published = rollup.select(*NODE, F.coalesce(f"{metric}_gbp", F.lit(0.0)).alias("published_total"))
    gaps = (
        totals.select(*NODE, F.coalesce("total", F.lit(0.0)).alias("other_total"))
        .join(published, NODE)
        .withColumn("gap", pence(F.col("other_total") - F.col("published_total")))
        .where(F.abs("gap") > width)
    )
    # Equal amounts stand for one another; two companies are kept, as a pair needs different ones.
    member = F.struct("rank", "company_id")
    amounts = (
        possible_slips(fact, metric)
        .where(F.abs("effect") > 0)
        .join(F.broadcast(gaps.select(*NODE, "gap")), NODE)
        .groupBy(*NODE, "gap", "effect")
        .agg(F.min(member).alias("first"), F.min_by(member, F.struct("company_id", "rank")).alias("low"),
             F.max_by(member, F.struct("company_id", -F.col("rank"))).alias("high"))
    )
    fits = F.abs(F.col("gap") - F.col("sum")) <= width
    one = amounts.select(*NODE, "gap", F.col("effect").alias("sum"), F.array(F.struct("first.*", "effect")).cast(ROWS).alias("rows")).where(fits)

    unexplained = amounts.join(F.broadcast(one.select(*NODE).distinct()), NODE, "left_anti")
    left = unexplained.where(2 * F.col("effect") <= F.col("gap") + width).select(*NODE, "gap", F.struct("effect", "first", "low", "high").alias("a"), near(F.col("gap") - F.col("effect"), width))
    right = unexplained.where(2 * F.col("effect") >= F.col("gap") - width).select(
        *NODE, F.struct("effect", "first", "low", "high").alias("b"), cell(F.col("effect"), width).alias("cell")
    )
    choices = [(x, y) for x in ("first", "low", "high") for y in ("first", "low", "high")]
    different = F.coalesce(
        *[
            F.when(
                F.col(f"a.{x}.company_id") != F.col(f"b.{y}.company_id"),
                F.array(F.struct(f"a.{x}.*", "a.effect"), F.struct(f"b.{y}.*", "b.effect")),
            )
            for x, y in choices
        ]
    )
    two = (
        left.join(right, [*NODE, "cell"])
        .where(F.col("a.effect") <= F.col("b.effect"))
        .select(*NODE, "gap", (F.col("a.effect") + F.col("b.effect")).alias("sum"), different.cast(ROWS).alias("rows"))
        .where(F.col("rows").isNotNull())
    )
    found = one.unionByName(two).where(fits).withColumn(
        "order",
        F.struct(
            F.size("rows"),
            F.aggregate("rows", F.lit(0), lambda total, r: total + r["rank"]),
            F.abs(F.col("gap") - F.col("sum")),
            F.transform("rows", lambda r: r["company_id"]),
        ),
    )
    by_size = found.groupBy(*NODE, F.size("rows").alias("size")).agg(
        F.min_by("rows", "order").alias("rows"), F.count("*").alias("ways")
    )
    best = by_size.groupBy(*NODE).agg(F.min_by(F.struct("rows", "ways"), "size").alias("best"))
    causes = F.array(*(F.lit(cause) for cause, _ in slips(metric)))
    return gaps.join(best, NODE, "left").select(
        *NODE,
        "published_total",
        "other_total",
        (F.col("gap") / 100).alias("gap"),
        F.explode_outer("best.rows").alias("row"),
        (F.col("best.ways") - 1).alias("other_ways"),
    ).select(
        *NODE, "published_total", "other_total", "gap", "row.company_id", F.get(causes, F.col("row.rank")).alias("cause"), (F.col("row.effect") / 100).alias("effect"), "other_ways"
    )
