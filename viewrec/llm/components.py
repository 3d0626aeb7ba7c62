"""Connected components of a link table, by repeated aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.llm.frequent import frequent_keys, join_summary
from viewrec.workspace import materialize


def _to_smallest(edges: DataFrame, frequent: DataFrame | None) -> DataFrame:
    """Each link's ``a`` with ``low``, the smallest neighbour of ``a`` or ``a`` itself."""
    return join_summary(edges, "a", lambda part: part.groupBy("a").agg(F.min("b").alias("low")), frequent).withColumn(
        "low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to) for the links (``a``, ``b``).

    Rounds alternate between hanging every node's larger neighbours, then its
    smaller ones, on the smallest it knows.  The number of rounds grows with the
    logarithm of the longest chain.  The links of a node with very many are
    spread over tasks.  Each round is written to the shared
    folder, so a lost executor repeats one round only.  Nodes without a link
    do not appear.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        # hanging larger neighbours gives no node more links than it has here
        frequent = frequent_keys(both, "a")
        large = _to_smallest(both, frequent).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large, frequent)
        edges = materialize(
            small.select("a", F.col("low").alias("b")).union(small.select("b", "low"))
            .where("a <> b").distinct(), "links")
