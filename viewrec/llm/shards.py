"""Cut documents into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and spread evenly over
the unit interval by rank.  Sorting all sources on that scale interleaves them
in proportion, so equal cuts of the order have equal shares of every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.operators.ids import number_in_order

#: Bytes counted for a document besides its text.
ROW_BYTES = 16


def assign_shards(documents: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Shard and slot of every document; row counts of shards differ by one at most.

    Reads ``doc_id``, ``text`` and ``source``.  Returns ``doc_id``, ``size``
    (UTF-8 bytes of the text plus :data:`ROW_BYTES`), ``text_crc32``,
    ``shard`` and ``slot`` (the position in the shard, from 0 without gaps).

    Only these narrow columns are shuffled and sorted.  Missing and empty
    texts have size :data:`ROW_BYTES`, a missing source is a source, and
    repeated rows get slots of their own.  Other columns are ignored.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id", "source", (F.octet_length(raw) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"))
    rest = ["shuffled", "doc_id", "text_crc32"]
    ranked = number_in_order(rows, ["source", *rest], "rank")
    counts = ranked.groupBy(F.col("source").alias("of")).agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    spread = (ranked.join(counts, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("share", (F.col("rank") - F.col("first") + 0.5) / F.col("n")))
    ordered = number_in_order(spread.select("share", "size", *rest), ["share", *rest], "at")
    total = ordered.count()
    shard = F.floor(F.col("at") * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    # the first position whose share of the order reaches the shard
    start = F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards).cast("long")
    return (ordered.withColumn("shard", shard).withColumn("slot", F.col("at") - start)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def write_shards(documents: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder per shard, rows in slot order within files.

    Expects distinct ``doc_id``; rows without one are not written.  A large
    shard is written by many tasks, each a range of its slots.
    """
    slots = assigned.select("doc_id", "shard", "slot")
    (documents.drop("shard", "slot").join(slots, "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
