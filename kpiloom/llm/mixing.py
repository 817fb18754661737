"""Interleaving sources by target weights with Pfair scheduling.

A source's documents are dealt into blocks. In a round of as many slots as the
weights add up to, block ``k`` of a source with weight ``w`` may start from slot
``k * slots / w`` and is due by ``(k + 1) * slots / w``; of the blocks released,
the one due earliest takes the slot. So at any point of a round each source is
less than one block away from its share.

No document is dropped. When a source can no longer fill a round, it places
what it has left once more, and the others go on with their weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

SLOTS = "array<struct<share:array<bigint>,rounds:bigint,left:array<bigint>,slot:bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, x: a + x)


def quotient(a: Column, b: Column) -> Column:
    """Whole quotient of two longs; null for a divisor of zero."""
    return F.floor(a / F.nullif(b, F.lit(0)))


def rounds_of(sources: Column) -> Column:
    """The phases of a schedule for an array of sources with ``weight`` and ``blocks``.

    A phase repeats one round: ``share`` blocks per source and round, after
    which ``left`` (before it) shrinks by ``rounds * share``. At most two
    phases pass before another source is used up.
    """

    def step(state: Column, _: Column) -> Column:
        share = F.zip_with(state["left"], sources, lambda left, s: F.least(left, s["weight"]))

        def phase(share: Column) -> Column:
            rounds = F.array_min(F.zip_with(state["left"], share, quotient))
            return let(
                rounds,
                lambda n: F.struct(
                    F.zip_with(state["left"], share, lambda left, w: left - n * w).alias("left"),
                    (state["slot"] + n * total(share)).alias("slot"),
                    F.concat(
                        state["phases"], F.array(F.struct(share, n, state["left"], state["slot"]).cast(SLOTS[6:-1]))
                    ).alias("phases"),
                ),
            )

        return F.when(total(state["left"]) == 0, state).otherwise(let(share, phase))

    start = F.struct(
        F.transform(sources, lambda s: s["blocks"]).alias("left"),
        F.lit(0).cast("bigint").alias("slot"),
        F.array().cast(SLOTS).alias("phases"),
    )
    return F.aggregate(F.sequence(F.lit(1), 2 * F.size(sources)), start, step, lambda state: state["phases"])


def earliest_deadline_first(share: Column, slots: Column) -> Column:
    """The source (its index) that takes each slot of a round."""

    def step(state: Column, slot: Column) -> Column:
        due = F.zip_with(
            F.transform(share, lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
            state["done"],
            lambda s, done: F.when(
                (done < s["w"]) & (quotient(done * slots, s["w"]) <= slot),
                F.struct(-quotient(-(done + 1) * slots, s["w"]), s["i"].alias("i")),
            ),
        )
        return let(
            F.array_min(due)["i"],
            lambda chosen: F.struct(
                F.transform(state["done"], lambda done, i: done + (i == chosen).cast("bigint")).alias("done"),
                F.concat(state["order"], F.array(chosen)).alias("order"),
            ),
        )

    start = F.struct(
        F.transform(share, lambda _: F.lit(0).cast("bigint")).alias("done"),
        F.array().cast("array<int>").alias("order"),
    )
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), slots - 1), start, step, lambda state: state["order"])


def schedule(sources: DataFrame) -> DataFrame:
    """Where each source's blocks go: ``source_key`` and ``phases``, from ``source_key``, ``weight`` and ``blocks``.

    Works on one row that holds every source, so its size follows the number
    of sources, not of documents.
    """
    one = sources.agg(F.array_sort(F.collect_list(F.struct("source_key", "weight", "blocks"))).alias("sources"))
    phases = one.select("sources", F.explode(rounds_of(F.col("sources"))).alias("p")).select("sources", "p.*")
    ordered = phases.withColumn("slots", total(F.col("share"))).withColumn(
        "order", earliest_deadline_first(F.col("share"), F.col("slots"))
    )
    return (
        ordered.select("*", F.posexplode("sources").alias("i", "source"))
        .select(
            "source.source_key",
            F.struct(
                (F.col("source.blocks") - F.get("left", F.col("i"))).alias("first"),
                F.get("share", F.col("i")).alias("share"),
                "rounds",
                "slots",
                "slot",
                F.filter(
                    F.transform("order", lambda s, slot: F.when(s == F.col("i"), slot)), lambda slot: slot.isNotNull()
                ).alias("places"),
            ).alias("phase"),
        )
        .where("phase.share > 0")
        .groupBy("source_key")
        .agg(F.collect_list("phase").alias("phases"))
    )


def tempered_weight(temperature: float, slots: int) -> Column:
    """Whole-number weights that add up to about ``slots``, by document count to the power 1 / ``temperature``."""
    size = F.pow("n", F.lit(1 / temperature))
    return F.greatest(F.lit(1), F.round(slots * size / F.sum(size).over(Window.partitionBy()))).cast("bigint")


def given_weight(weights: dict[str, int]) -> Column:
    """The weight set for a source; 1 for those without one, a null source among them."""
    if any(weight < 1 for weight in weights.values()):
        raise ValueError("weights must be whole numbers from 1")
    source = F.col("source_key.source")
    chosen = [F.when(source == name, F.lit(weight)) for name, weight in weights.items()]
    return F.coalesce(*chosen, F.lit(1)).cast("bigint")


def mix(
    docs: DataFrame,
    block_rows: int = 64,
    temperature: float = 2.0,
    slots: int = 100,
    weights: dict[str, int] | None = None,
) -> DataFrame:
    """Every document with its place in the mixture.

    Returns ``row`` (all columns of ``docs``), ``weight`` of its source, ``slot``
    of its block and ``position``, which orders the documents. Weights are
    tempered document counts, so large sources give way to small ones, unless
    ``weights`` sets them: blocks per round of as many slots as all weights add
    up to, 1 for sources that it does not name. Within a source the order is random but repeatable. A null source is a source of its
    own; an empty table gives an empty result.

    Documents are numbered within their source in two steps, inside random
    parts and then over the parts, each of which meets about the square root of
    all documents at once, however large one source is.
    """
    parts = max(1, math.isqrt(docs.count()))
    order = F.xxhash64("doc_id")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("source_key"),
        order.alias("order"),
        F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(parts)).alias("part"),
    )
    sizes = docs.select(F.struct("source").alias("source_key"), F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(parts)).alias("part"))
    sizes = sizes.groupBy("source_key", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sources = sizes.groupBy("source_key").agg(F.sum("n").alias("n")).select(
        "source_key",
        (given_weight(weights) if weights else tempered_weight(temperature, slots)).alias("weight"),
        F.ceil(F.col("n") / block_rows).cast("bigint").alias("blocks"),
    )
    offsets = (
        sizes.select("source_key", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
        .join(schedule(sources), "source_key")
        .join(sources.select("source_key", "weight"), "source_key")
    )
    numbered = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("source_key", "part").orderBy("order")) - 1
    ).join(offsets, ["source_key", "part"])
    number = F.col("offset") + F.col("number")
    block = F.col("block")
    placed = (
        numbered.select("row", "weight", "phases", number.alias("number"))
        .withColumn("block", quotient(F.col("number"), F.lit(block_rows)))
        .withColumn(
            "phase",
            F.get(
                F.filter("phases", lambda p: (block >= p["first"]) & (block < p["first"] + p["share"] * p["rounds"])), F.lit(0)
            ),
        )
        .withColumn("ahead", block - F.col("phase.first"))
    )
    slot = (
        F.col("phase.slot")
        + quotient(F.col("ahead"), F.col("phase.share")) * F.col("phase.slots")
        + F.get("phase.places", (F.col("ahead") % F.col("phase.share")).cast("int"))
    )
    return placed.withColumn("slot", slot).select(
        "row", "weight", "slot", (F.col("slot") * block_rows + F.col("number") % block_rows).alias("position")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents with the columns they came with, sorted into the order of the mixture."""
    return mix(docs).orderBy("position").select("row.*")
