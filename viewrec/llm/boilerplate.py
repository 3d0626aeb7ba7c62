"""Remove lines that many sites share, such as menus, notices and license lines.

The spread of a line is the number of distinct sites that hold it.  One
HyperLogLog sketch per line hash, merged by aggregation, estimates it.  Lines
whose estimate is close to the threshold are counted exactly.  Everything is
built-in DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.workspace import materialize

#: Sketch size (log2 of its registers) and the relative error within which exact counts decide.
SKETCH_BITS, ERROR_BAND = 8, 0.25


def spread_lines(documents: DataFrame, sites: int) -> DataFrame:
    """Hashes ``line`` of the lines that at least ``sites`` distinct sources hold."""
    lines = documents.select("source", F.explode(_line_hashes()).alias("line")).where("line is not null")
    estimated = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("source"), SKETCH_BITS)).alias("spread"))
    likely = materialize(estimated.where(F.col("spread") >= sites * (1 - ERROR_BAND)), "spread")
    near = likely.where(F.col("spread") < sites * (1 + ERROR_BAND)).select("line")
    exact = (lines.join(near, "line").distinct().groupBy("line").agg(F.count("*").alias("n"))
             .where(F.col("n") >= sites).select("line"))
    return likely.where(F.col("spread") >= sites * (1 + ERROR_BAND)).select("line").union(exact)


def _line_hashes():
    """A hash per line without its outer white space; null for lines without words."""
    return F.transform(F.split("text", "\n"),
                       lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def drop_spread_lines(documents: DataFrame, sites: int = 10) -> DataFrame:
    """The documents without the lines that at least ``sites`` distinct sources hold.

    Reads ``doc_id``, ``text`` and ``source``, and keeps every row and column.
    ``text`` loses the shared lines, ``n_chars`` (where there is one) becomes
    the new length, and ``n_lines_removed`` is added or replaced.

    Lines are compared without their outer spaces.  Empty lines stay, a
    missing text stays missing, and a document that holds nothing else ends up
    empty.  A missing source counts as one site.
    """
    key = ["id", "text_key"]
    rows = documents.select(F.coalesce(F.col("doc_id"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key"),
                            "text", F.struct("*").alias("row"))
    lines = rows.select(*key, F.posexplode(_line_hashes()).alias("at", "line"))
    shared = spread_lines(documents, sites).withColumn("gone", F.lit(True))
    # one flag per line, in order, so that each line is looked up in constant time
    flags = (lines.join(shared, "line", "left").groupBy(*key)
             .agg(F.array_sort(F.collect_set(F.struct("at", "gone"))).alias("flags"))
             .withColumn("n_gone", F.size(F.filter("flags", lambda line: line["gone"])).cast("long")).where("n_gone > 0"))
    kept = F.filter(F.split("text", "\n"), lambda line, at: F.get("flags", at)["gone"].isNull())
    found = rows.join(flags, key, "left").select("row", "n_gone", F.when(
        F.col("n_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[own.get(c, F.col("row")[c]).alias(c) for c in documents.columns if c != "n_lines_removed"],
                        F.coalesce("n_gone", F.lit(0)).alias("n_lines_removed"))
