"""Bounded, repeatable samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of ``key``; all rows if there are no more.

    Each task passes on only its share of the sample, so the last step, which
    sees it whole, does not grow with the table. Keep wide columns out of
    ``rows`` and join them to the sample.
    """
    every = max(1, rows.count() // (2 * most))
    draw = F.xxhash64(F.lit("sample"), key)
    return rows.where(F.pmod(draw, F.lit(every)) == 0).orderBy(draw, key).limit(most)
