"""Heavy hitters from a mergeable summary, in one pass and bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(rows: DataFrame, key: str, phi: float) -> DataFrame:
    """Values of the text column ``key`` holding more than ``phi`` of all rows, with an estimate of their count.

    Every key with more than ``phi * N`` rows is reported, no key with fewer
    than ``phi * N / 2`` is, and ``estimate`` is never below the true count
    nor above it by more than ``phi * N / 2``.  The summary tracks ``8 / phi``
    keys, whose error is at most a third of ``phi * N``.
    """
    if not 1e-5 <= phi < 1:
        raise ValueError("phi must lie between 0.00001 and 1")
    # an estimate above phi * N needs half as many rows, so at most 2 / phi keys are reported
    top = F.expr(f"approx_top_k({key}, {math.ceil(2 / phi)}, {math.ceil(8 / phi)})")
    return (rows.agg(top.alias("top"), F.count(key).alias("n")).select("n", F.explode("top").alias("found"))
            .where(F.col("found.count") > phi * F.col("n"))
            .select(F.col("found.item").alias(key), F.col("found.count").alias("estimate")))
