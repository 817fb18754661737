"""Near-duplicate embeddings found by comparing every pair of distinct vectors.

Equal vectors become one class. The classes are dealt into blocks by a hash, so
that a large group spreads evenly, and every pair of blocks is one piece of
work. It compares its vectors by matrix products in single precision; cosines
too near the threshold for that are computed again in double precision. No link
is lost, at the price of work that grows with the square of the distinct vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kpiloom.llm.components import connected_components
from kpiloom.llm.sampling import bounded_sample
from kpiloom.session import shared_root

TILE = 256
SHARD_VALUES = 1 << 22  # vector components in a block at most
LEAST_BLOCKS, LEAST_ROWS = 8, 500  # smaller tables still make work for several tasks


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def reaches(x: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the cosine of rows ``a`` and ``b`` of ``x`` is at least ``threshold``, in double precision."""
    result = np.empty(len(a), bool)
    step = max(1, SHARD_VALUES // x.shape[1])
    for i in range(0, len(a), step):
        result[i : i + step] = np.einsum("pd,pd->p", x[a[i : i + step]], x[b[i : i + step]]) >= threshold
    return result


def links_between(x: np.ndarray, first: np.ndarray, second: np.ndarray, threshold: float):
    """Yields all pairs (row of ``first``, other row of ``second``) with a cosine of at least ``threshold``, in parts."""
    single = x.astype(np.float32)
    others = single[second].T
    slack = (x.shape[1] + 4) * 2.0**-23  # more than single precision can be off
    for start in range(0, len(first), TILE):
        rows = first[start : start + TILE]
        similar = (single[rows] @ others).ravel()
        place = np.flatnonzero(similar >= threshold - slack)
        i, j = np.divmod(place, len(second))
        a, b = rows[i], second[j]
        linked = a != b
        doubtful = np.flatnonzero(linked & (similar[place] < threshold + slack))
        linked[doubtful] = reaches(x, a[doubtful], b[doubtful], threshold)
        yield a[linked], b[linked]


def joined_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the smallest place reachable from each place, once ``a`` and ``b`` are linked too."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, shard_rows: int = 16_384) -> DataFrame:
    """Groups of vectors whose cosine is at least ``threshold``, whatever their labels.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable, itself included) and
    ``kept`` (whether it is its group's smallest). Vectors that are null, empty
    or zero, or hold a null or non-finite component, link with nothing, as do
    vectors of unlike length. A block holds about ``shard_rows`` classes, fewer
    if they are long, and a task two blocks.
    """
    shared_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("v"))
    classes = (
        rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    )
    n, longest = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    most = max(1, min(shard_rows, SHARD_VALUES // (longest or 1)))
    blocks = max(1, -(-n // most), min(LEAST_BLOCKS, -(-n // LEAST_ROWS)))

    @F.pandas_udf("binary")
    def unit(values: pd.Series) -> pd.Series:
        result = np.empty(len(values), object)
        sizes = values.map(len).to_numpy()
        for size in np.unique(sizes):
            here = np.flatnonzero(sizes == size)
            result[here] = [row.tobytes() for row in unit_rows(values.iloc[here])]
        return pd.Series(result)

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("id")
        ids, copies, block = (pair[c].to_numpy() for c in ("id", "copies", "block"))
        x = np.frombuffer(b"".join(pair["unit"])).reshape(len(ids), -1)
        low, high = pair["low"].iloc[0], pair["high"].iloc[0]
        found, root = np.zeros(len(ids)), np.arange(len(ids))
        for a, b in links_between(x, np.flatnonzero(block == low), np.flatnonzero(block == high), threshold):
            found += np.bincount(a, copies[b], len(ids))
            if low != high:
                found += np.bincount(b, copies[a], len(ids))
            root = joined_roots(root, a, b)
        linked = found > 0
        return pd.DataFrame({"id": ids[linked], "n": found[linked].astype(np.int64), "reach": ids[root[linked]]})

    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks)).cast("int")
    dealt = classes.select("id", "copies", F.size("v").alias("size"), block.alias("block"), unit("v").alias("unit"))
    pairs = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")).select(
        "id", "copies", "size", "block", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    found = pairs.groupBy("size", "low", "high").applyInPandas(compare, "id long, n long, reach long").checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    groups = (
        classes.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(components, "id", "left")
        .select(
            "v",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .checkpoint()
    )
    return rows.join(groups, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def audited_recall(vectors: DataFrame, groups: DataFrame, threshold: float = 0.9, queries: int = 256) -> float:
    """The share of true links that ``groups`` counts, over at most ``queries`` vectors drawn by a hash.

    Compares the drawn vectors with every vector in one pass over ``vectors``.
    Rows that cannot link must be left out of ``vectors``; 1.0 if no link is true.
    """
    chosen = bounded_sample(vectors.select("vec_id"), F.col("vec_id"), queries)
    drawn = vectors.select("vec_id", "embedding").join(F.broadcast(chosen), "vec_id").toPandas()
    if drawn.empty:
        return 1.0
    ids, q = drawn["vec_id"].to_numpy(), unit_rows(drawn["embedding"])

    def count(batches):
        for batch in batches:
            near = unit_rows(batch["embedding"]) @ q.T >= threshold
            near &= batch["vec_id"].to_numpy()[:, None] != ids
            yield pd.DataFrame({"vec_id": ids, "true_links": near.sum(0)})

    true = vectors.select("vec_id", "embedding").mapInPandas(count, "vec_id long, true_links long")
    sums = true.groupBy("vec_id").agg(F.sum("true_links").alias("t")).join(groups, "vec_id")
    row = sums.agg(F.sum(F.least("t", "n_links")).alias("found"), F.sum("t").alias("t")).first()
    return row["found"] / row["t"] if row["t"] else 1.0
