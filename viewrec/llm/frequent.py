"""Join rows with a summary of their key, where one key may hold a large part of all rows.

A shuffle join sends all rows of a key to one task.  Adaptive execution cannot
split that task when the other side is an aggregate over the same key.  So
the few very frequent keys are found first, and their summaries are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.workspace import materialize

#: One row in SAMPLED is counted, and a key counted LEAST times is frequent.  At most MOST keys are broadcast.
SAMPLED, LEAST, MOST = 4096, 24, 10_000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Keys that hold about ``SAMPLED * LEAST`` rows or more, or None where there are none.

    The sample depends on the rows alone.  A key that it misses is joined
    like any other, so only speed depends on it.
    """
    counts = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(SAMPLED)) == 0).groupBy(key).count()
    found = materialize(counts.where((F.col("count") >= LEAST) & F.col(key).isNotNull())
                        .orderBy(F.desc("count"), key).limit(MOST).select(key), "frequent")
    return None if found.isEmpty() else found


def join_summary(rows: DataFrame, key: str, summary: Callable[[DataFrame], DataFrame],
                 frequent: DataFrame | None) -> DataFrame:
    """``rows`` joined with ``summary(rows)``, which has at most one row per ``key``.

    Rows of ``frequent`` keys stay where they are.  Without such keys this is
    a plain join.  Rows without a key or a summary go.
    """
    if frequent is None:
        return rows.join(summary(rows), key)
    rest = rows.join(F.broadcast(frequent), key, "left_anti")
    crowded = rows.join(F.broadcast(frequent), key, "left_semi")
    return rest.join(summary(rest), key).unionByName(crowded.join(F.broadcast(summary(crowded)), key))
