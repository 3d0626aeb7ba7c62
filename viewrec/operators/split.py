"""Repeatable random splits that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def hash_fraction(key: Column | str, seed: int) -> Column:
    """A value in [0, 1): the upper 53 bits of XXH64 of the seed and the key.

    It depends only on the key and the seed, so it is the same on any
    cluster and after a retry.  A missing key has a value as well.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), key), 11) / F.lit(_SCALE)


def hash_split(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = 42,
               labels=("train", "test"), column: str = "split") -> DataFrame:
    """Label each row with a part of the split, chosen by a hash of its key.

    The label depends only on the key and the seed, so the split is the same
    on any partitioning and after a task retry, unlike a sampled split.  The
    parts are disjoint and together hold every row.
    """
    if len(weights) != len(labels):
        raise ValueError("one label per weight")
    total = float(sum(weights))
    u = hash_fraction(key, seed)
    expr, bound = None, 0.0
    for w, name in zip(weights[:-1], labels[:-1]):
        bound += w / total
        expr = (F.when(u < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(name)))
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    return df.withColumn(column, expr)
