"""Surrogate ids that do not depend on partitioning.

Ids are ranks in the byte order of the key columns (NULL first), so the
same input gives the same ids on any cluster.  Numbering avoids a global
window (which would pull every row into one task): keys are range
partitioned and sorted, each task numbers its own rows, and a small table
of per-partition totals (one row per partition) supplies the offsets.  The
numbered keys are written to the shared folder before the offsets are
applied, so later stages and retried tasks all see the same ids.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewrec.workspace import materialize

_PID, _CUM, _OFF, _W = "_vr_pid", "_vr_cum", "_vr_off", "_vr_w"

# Rows generated per task when one key stands for many identical rows.
EXPAND_CHUNK = 1 << 16


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _partition_cumsum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exclusive running sum of the weight column within one partition."""
    carry = 0
    for pdf in batches:
        w = pdf[_W].astype("int64")
        cum = w.cumsum()
        pdf[_CUM] = (cum - w + carry).astype("int64")
        carry += int(w.sum())
        yield pdf


def number_in_order(df: DataFrame, order_cols: Sequence[str], id_col: str,
                    weight_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: the rank of each row in ``order_cols`` order, from 0.

    With ``weight_col`` the id is the sum of the weights of all earlier
    rows (the first of a block of ``weight`` ids).  Rows must be distinct in
    ``order_cols`` for the ids to be unique.  Without weights the position
    inside a partition comes from ``monotonically_increasing_id`` (the
    partition index sits in its upper bits), so no Python is involved;
    weighted positions are running sums over Arrow batches.  The numbered
    rows are written to the shared folder before the offsets are computed,
    so every later read sees the same ids.
    """
    weighted = df.withColumn(_W, F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long"))
    # without a fixed count, adaptive execution may merge neighbouring ranges,
    # which keeps every partition a contiguous, sorted range of keys
    ranged = (weighted.repartitionByRange(partitions, *_order(order_cols)) if partitions
              else weighted.repartitionByRange(*_order(order_cols)))
    ranged = (ranged
              .sortWithinPartitions(*_order(order_cols))
              .withColumn(_PID, F.spark_partition_id()))
    if weight_col is None:
        position = F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
        local = materialize(ranged.withColumn(_CUM, position), "ranks")
    else:
        schema = T.StructType(ranged.schema.fields + [T.StructField(_CUM, T.LongType(), False)])
        local = materialize(ranged.mapInPandas(_partition_cumsum, schema), "ranks")
    totals = local.groupBy(_PID).agg(F.sum(_W).alias("_vr_total"))
    offsets = totals.select(
        _PID, F.coalesce(F.sum("_vr_total").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFF))
    # one row per partition: a bounded broadcast
    return (local.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, (F.col(_OFF) + F.col(_CUM)).cast("long"))
            .drop(_PID, _CUM, _OFF, _W))


def number_within_groups(df: DataFrame, group_col: str, order_cols: Sequence[str], id_col: str,
                         weight_col: str | None = None) -> DataFrame:
    """Like :func:`number_in_order`, with ranks restarting at 0 for each value of ``group_col``.

    Several small key sets stacked under a group tag are numbered in one
    pass (one range shuffle and one written copy instead of one per set).
    Meant for a handful of groups: their starting ranks form a table of one
    row per group, which is broadcast.
    """
    numbered = number_in_order(df, [group_col, *order_cols], "_vr_rank", weight_col)
    base = numbered.groupBy(group_col).agg(F.min("_vr_rank").alias("_vr_base"))
    return (numbered.join(F.broadcast(base), group_col)
            .withColumn(id_col, F.col("_vr_rank") - F.col("_vr_base"))
            .drop("_vr_rank", "_vr_base"))


def dense_ids(keys: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Distinct keys of ``keys`` numbered 0 to n-1 in key order (NULL is a key)."""
    return number_in_order(keys.select(*key_cols).distinct(), key_cols, id_col)


def attach_dense_ids(df: DataFrame, key_cols: Sequence[str], id_col: str) -> DataFrame:
    """Add ``id_col``: one dense id per distinct key (NULL equals NULL).

    The keys are deduplicated (partially, in every map task) before they are
    numbered, and joined back on the key; a key holding a large share of the
    rows is a skewed join partition, which adaptive execution splits.
    """
    ids = dense_ids(df, key_cols, id_col)
    renamed = ids.select(*[F.col(c).alias(f"_vr_k{i}") for i, c in enumerate(key_cols)], id_col)
    cond = None
    for i, c in enumerate(key_cols):
        t = df[c].eqNullSafe(renamed[f"_vr_k{i}"])
        cond = t if cond is None else cond & t
    return df.join(renamed, cond, "inner").drop(*[f"_vr_k{i}" for i in range(len(key_cols))])


def collapse_copies(df: DataFrame, count_col: str = "_vr_n") -> DataFrame:
    """One row per distinct row of ``df`` with the number of its copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def expand_copies(df: DataFrame, start_col: str, count_col: str, id_col: str) -> DataFrame:
    """Turn each collapsed row back into its copies, numbered ``start`` to ``start + n - 1``.

    A row standing for more than :data:`EXPAND_CHUNK` copies is cut into
    chunks that are spread over tasks before they are expanded, so a value
    repeated a third of the table is generated by many tasks, not one.
    """
    keep = [c for c in df.columns if c not in (start_col, count_col)]
    chunk = F.lit(EXPAND_CHUNK)
    chunks = df.withColumn(
        "_vr_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / chunk).cast("long"))))
    heavy = chunks.where(F.col(count_col) > chunk).repartition(F.col(start_col), F.col("_vr_c"))
    light = chunks.where(F.col(count_col) <= chunk)
    lo = F.col("_vr_c") * chunk
    hi = F.least(F.col(count_col), lo + chunk) - 1
    return (light.unionByName(heavy).withColumn("_vr_i", F.explode(F.sequence(lo, hi)))
            .withColumn(id_col, F.col(start_col) + F.col("_vr_i"))
            .select(*keep, id_col))


def number_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col``: a distinct id per row, 0 to rows-1, independent of partitioning.

    Rows that occur once come first, in the order of all their columns, and
    need no Python.  Identical rows follow, also in order.  They are
    collapsed to one row with a count, so a value repeated a third of the table
    is one row while ranks are computed; its ids are then generated by
    :func:`expand_copies`.
    """
    cols = df.columns
    collapsed = collapse_copies(df).persist()
    once = number_in_order(collapsed.where("_vr_n = 1").select(*cols), cols, id_col)
    starts = start_after(once, number_in_order(collapsed.where("_vr_n > 1"), cols, "_vr_start", weight_col="_vr_n"))
    collapsed.unpersist()
    return once.unionByName(expand_copies(starts, "_vr_start", "_vr_n", id_col))


def start_after(once: DataFrame, repeated: DataFrame, start_col: str = "_vr_start") -> DataFrame:
    """``repeated`` with ``start_col`` moved behind the rows of ``once``, whose number is a scalar subquery."""
    return repeated.withColumn(start_col, F.col(start_col) + once.agg(F.count("*")).scalar())


def extend_dictionary(dictionary: DataFrame, keys: DataFrame, key_cols: Sequence[str], id_col: str,
                      first_seen_col: str, day) -> DataFrame:
    """Add keys missing from ``dictionary`` with ids above its current maximum.

    Existing rows keep their id and first-seen day.  New keys are numbered
    max+1 to max+new without gaps, in key order, and get ``day`` as their
    first-seen day.  The maximum is a scalar subquery, so no join with a
    one-row table is needed.
    """
    new_keys = (keys.select(*key_cols).distinct()
                .join(dictionary.select(*key_cols), list(key_cols), "left_anti"))
    top = dictionary.agg(F.coalesce(F.max(id_col), F.lit(-1)).cast("long")).scalar()
    numbered = number_in_order(new_keys, key_cols, "_vr_new")
    added = numbered.select(
        (F.col("_vr_new") + top + F.lit(1)).alias(id_col), *key_cols,
        F.lit(day).cast("date").alias(first_seen_col))
    return dictionary.select(id_col, *key_cols, first_seen_col).unionByName(added)
