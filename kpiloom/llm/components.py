"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kpiloom.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns one row (``id``, ``component_id``) per id
    that has a link to another id; an empty table gives an empty result.

    Links are rewired in turns towards the smallest neighbour seen from the
    larger and from the smaller side, until every id points straight at its
    component's smallest id. That takes a number of turns logarithmic in the
    component's diameter, each a few shuffles over at most as many links as
    before. The tables of a turn are checkpointed, so that lineage stays short,
    and a join meets a hub's links as plain shuffled rows that Spark can split.
    """
    shared_root(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.distinct().checkpoint()
        least = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        edges = (
            edges.join(least, "u")
            .where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .distinct()
            .checkpoint()
        )
