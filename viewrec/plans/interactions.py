"""Interaction table jobs: load the extracts, number visitors and items, build ratings.

Every job takes the two extracts as DataFrames, so the same code serves
the headed CSV folders the extraction jobs write and Parquet copies of
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.counts import parse_view_count, starts_with_flag
from viewrec.operators.ids import (
    attach_dense_ids, collapse_copies, expand_copies, extend_dictionary, number_in_order, number_rows,
    number_within_groups, start_after,
)
from viewrec.sources.extracts import (
    INTERACTION_COLUMNS, append_extracts, read_extract_tables, read_interaction_csv,
)
from viewrec.workspace import materialize, new_run_dir, table_path

DICTIONARY_DAY = "2018-09-10"


def read_interaction_extracts(spark: SparkSession, library_csv: str, community_csv: str) -> DataFrame:
    """Both headed extract CSV folders, read by position as strings and appended."""
    return append_extracts(read_interaction_csv(spark, library_csv), read_interaction_csv(spark, community_csv))


def parse_view_counts(interactions: DataFrame) -> DataFrame:
    """Interaction rows with ``views``: the text count as a whole number, junk as NULL."""
    return interactions.select(*INTERACTION_COLUMNS, parse_view_count("_views").alias("views"))


def visitor_prefix_flags(interactions: DataFrame) -> DataFrame:
    """``_uid`` with flags for a lower-case ``u`` or ``d`` first letter (no colon needed)."""
    return interactions.select("_uid", starts_with_flag("_uid", "u").alias("is_u"),
                               starts_with_flag("_uid", "d").alias("is_d"))


def assign_row_ids(interactions: DataFrame) -> DataFrame:
    """Interaction rows with ``id``, distinct per row (copies included), 0 to rows-1."""
    return number_rows(interactions.select(*INTERACTION_COLUMNS), "id")


def assign_user_ids(interactions: DataFrame) -> DataFrame:
    """Interaction rows with ``user_id``: one dense id per visitor key."""
    return attach_dense_ids(interactions.select(*INTERACTION_COLUMNS), ["_uid"], "user_id")


def assign_item_ids(interactions: DataFrame) -> DataFrame:
    """Interaction rows with ``nid``: one dense id per (content code, item id) pair."""
    return attach_dense_ids(interactions.select(*INTERACTION_COLUMNS), ["_type", "_nid"], "nid")


def prepare_interactions(interactions: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Attach a row id, a user id per visitor and an item id per content item.

    Identical lines are collapsed first.  The lines that occur once, the
    distinct visitor keys and the distinct (code, item) keys are stacked and
    numbered in one pass, ranks restarting for each kind.  The few repeated
    lines are numbered behind the others, with room for their copies.  The
    three id sets are joined onto the distinct lines, and only then are the
    lines expanded back to one row per copy.  The numbering is
    written to the shared folder, so the ids stay the same for every later
    use and for retried tasks; with ``checkpoint`` the prepared rows are
    written there as well.
    """
    collapsed = collapse_copies(interactions.select(*INTERACTION_COLUMNS), "_vr_n").persist()
    keys = ["_k1", "_k2", "_k3", "_k4"]
    none = F.lit(None).cast("string")
    stacked = (
        collapsed.where("_vr_n = 1").select(
            F.lit(0).alias("_kind"), *[F.col(c).alias(k) for c, k in zip(INTERACTION_COLUMNS, keys)])
        .unionByName(collapsed.select("_uid").distinct().select(
            F.lit(1).alias("_kind"), F.col("_uid").alias("_k1"), none.alias("_k2"), none.alias("_k3"),
            none.alias("_k4")))
        .unionByName(collapsed.select("_type", "_nid").distinct().select(
            F.lit(2).alias("_kind"), F.col("_type").alias("_k1"), F.col("_nid").alias("_k2"), none.alias("_k3"),
            none.alias("_k4"))))
    numbered = number_within_groups(stacked, "_kind", keys, "_id")
    once = numbered.where(F.col("_kind") == 0).select(
        *[F.col(k).alias(c) for k, c in zip(keys, INTERACTION_COLUMNS)], F.lit(1).cast("long").alias("_vr_n"),
        F.col("_id").alias("_vr_start"))
    repeated = number_in_order(collapsed.where("_vr_n > 1"), INTERACTION_COLUMNS, "_vr_start", weight_col="_vr_n")
    lines = once.unionByName(start_after(once, repeated))
    users = numbered.where(F.col("_kind") == 1).select(F.col("_k1").alias("_u"), F.col("_id").alias("user_id"))
    items = numbered.where(F.col("_kind") == 2).select(
        F.col("_k1").alias("_t"), F.col("_k2").alias("_i"), F.col("_id").alias("nid"))
    with_ids = (lines.join(users, lines["_uid"].eqNullSafe(users["_u"]))
                .join(items, lines["_type"].eqNullSafe(items["_t"]) & lines["_nid"].eqNullSafe(items["_i"]))
                .drop("_u", "_t", "_i"))
    rows = expand_copies(with_ids, "_vr_start", "_vr_n", "id").select(*INTERACTION_COLUMNS, "id", "user_id", "nid")
    if checkpoint:
        rows = materialize(rows, "prepared-interactions")
    collapsed.unpersist()
    return rows


def prepare_interactions_per_row(interactions: DataFrame) -> DataFrame:
    """Per-row ids: every row is its own user and its own item.

    Each row's rank gives all three ids, so they are distinct, stable on
    any partitioning and below 2^31 for any table ALS can train on.
    """
    numbered = number_rows(interactions.select(*INTERACTION_COLUMNS), "id")
    return numbered.select(*INTERACTION_COLUMNS, "id", F.col("id").alias("user_id"), F.col("id").alias("nid"))


def rating_rows(prepared: DataFrame) -> DataFrame:
    """Rating cells with their row id: ``id, user_id, nid, _views``.

    The count text is parsed; rows with a NULL count or NULL item id are
    left out, repeated rows stay separate ratings, zero and negative counts
    stay.
    """
    return (prepared.withColumn("_views", parse_view_count("_views"))
            .where(F.col("_views").isNotNull() & F.col("_nid").isNotNull())
            .select("id", "user_id", "nid", "_views"))


def build_ratings(prepared: DataFrame) -> DataFrame:
    """The rating cells a factorisation model trains on: ``user_id, nid, _views``."""
    return rating_rows(prepared).select("user_id", "nid", "_views")


def preview_rows(interactions: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in (``_uid, _type, _nid, _views``) order, NULL first.

    Planned as a distributed top-n: every task keeps its best ``n`` rows and
    only those are merged.
    """
    order = [F.col(c).asc_nulls_first() for c in INTERACTION_COLUMNS]
    return interactions.select(*INTERACTION_COLUMNS).orderBy(*order).limit(n)


def repartition_by_content_type(interactions: DataFrame) -> DataFrame:
    """Co-locate rows by content code and show each row's partition in ``part``.

    There are five codes, so at most five partitions hold rows: this layout
    serves per-code work, not parallel throughput.
    """
    return (interactions.select(*INTERACTION_COLUMNS).repartition(F.col("_type"))
            .withColumn("part", F.spark_partition_id()))


def repartition_even(interactions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions and show each row's ``part``.

    Without a count, there are as many partitions as the cluster runs tasks at once.

    Round-robin placement balances partitions whatever the keys; Spark sorts
    rows before dealing them out, so a retried task places them the same way.
    """
    partitions = partitions or interactions.sparkSession.sparkContext.defaultParallelism
    return (interactions.select(*INTERACTION_COLUMNS).repartition(partitions)
            .withColumn("part", F.spark_partition_id()))


def repartition_by_visitor_kind(interactions: DataFrame) -> DataFrame:
    """Co-locate rows whose visitor key starts with the same ``u`` / ``d`` flags.

    The two flags have at most three non-NULL combinations, so at most
    four partitions hold rows; the layout is for per-kind work, not for
    throughput.
    """
    flags = [starts_with_flag("_uid", "u"), starts_with_flag("_uid", "d")]
    return (interactions.select(*INTERACTION_COLUMNS).repartition(*flags)
            .withColumn("part", F.spark_partition_id()))


def extend_visitor_dictionary(visitor_ids: DataFrame, interactions: DataFrame,
                              day=DICTIONARY_DAY) -> DataFrame:
    """Visitor dictionary plus the interactions' new visitors, existing ids unchanged."""
    keys = interactions.where(F.col("_uid").isNotNull()).select(F.col("_uid").alias("distinct_id"))
    return extend_dictionary(visitor_ids, keys, ["distinct_id"], "user_id", "first_seen", day)


def extend_item_dictionary(item_ids: DataFrame, interactions: DataFrame, day=DICTIONARY_DAY) -> DataFrame:
    """Item dictionary plus the interactions' new (code, item) keys, existing ids unchanged."""
    keys = interactions.where(F.col("_nid").isNotNull()).select("_type", "_nid")
    return extend_dictionary(item_ids, keys, ["_type", "_nid"], "nid", "first_seen", day)


def save_dictionary(dictionary: DataFrame, out_dir: str) -> DataFrame:
    """Write a dictionary version as Parquet and read it back."""
    spark = dictionary.sparkSession
    dictionary.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# --- jobs over a data folder -------------------------------------------------

def extract_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts of a data folder, appended."""
    return append_extracts(*read_extract_tables(spark, data_dir))


def run_parse_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_view_counts(extract_tables(spark, data_dir))


def run_visitor_prefix_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_prefix_flags(extract_tables(spark, data_dir))


def run_assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_row_ids(extract_tables(spark, data_dir))


def run_assign_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_user_ids(extract_tables(spark, data_dir))


def run_assign_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_item_ids(extract_tables(spark, data_dir))


def run_prepare_interactions_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_interactions_per_row(extract_tables(spark, data_dir))


def run_build_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ratings(prepare_interactions(extract_tables(spark, data_dir)))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(extract_tables(spark, data_dir))


def run_repartition_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_by_content_type(extract_tables(spark, data_dir))


def run_repartition_even(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_even(extract_tables(spark, data_dir))


def run_repartition_by_visitor_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_by_visitor_kind(extract_tables(spark, data_dir))


def run_extend_visitor_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = extend_visitor_dictionary(spark.read.parquet(table_path(data_dir, "visitor_ids")),
                                       extract_tables(spark, data_dir))
    return save_dictionary(merged, new_run_dir(spark, "visitor-ids"))


def run_extend_item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = extend_item_dictionary(spark.read.parquet(table_path(data_dir, "item_ids")),
                                    extract_tables(spark, data_dir))
    return save_dictionary(merged, new_run_dir(spark, "item-ids"))


# --- SQL statements of the same results, for checking in other engines --------

_BOTH = ("(SELECT _uid, _type, _nid, _views FROM extract_library "
         "UNION ALL SELECT _uid, _type, _nid, _views FROM extract_community)")

# Whether a line repeats; row ids put such lines behind the others.
_AGAIN = "count(*) OVER (PARTITION BY _uid, _type, _nid, _views) > 1 AS again"

PARSE_VIEW_COUNTS_SQL = f"""
SELECT _uid, _type, _nid, _views,
       TRY_CAST(NULLIF(regexp_extract(_views, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') AS BIGINT) AS views
FROM {_BOTH} x
"""
VISITOR_PREFIX_FLAGS_SQL = f"SELECT _uid, starts_with(_uid, 'u') AS is_u, starts_with(_uid, 'd') AS is_d FROM {_BOTH} x"
PREVIEW_ROWS_SQL = f"""
SELECT * FROM {_BOTH} x
ORDER BY _uid ASC NULLS FIRST, _type ASC NULLS FIRST, _nid ASC NULLS FIRST, _views ASC NULLS FIRST LIMIT 20
"""
# With ids as ranks in key order, the numbering itself has a SQL statement.
ASSIGN_USER_IDS_SQL = f"""
SELECT x.*, CAST(d.user_id AS BIGINT) AS user_id FROM {_BOTH} x
JOIN (SELECT _uid, row_number() OVER (ORDER BY _uid ASC NULLS FIRST) - 1 AS user_id
      FROM (SELECT DISTINCT _uid FROM {_BOTH} y) k) d ON x._uid IS NOT DISTINCT FROM d._uid
"""
ASSIGN_ITEM_IDS_SQL = f"""
SELECT x.*, CAST(d.nid AS BIGINT) AS nid FROM {_BOTH} x
JOIN (SELECT _type, _nid, row_number() OVER (ORDER BY _type ASC NULLS FIRST, _nid ASC NULLS FIRST) - 1 AS nid
      FROM (SELECT DISTINCT _type, _nid FROM {_BOTH} y) k) d
  ON x._type IS NOT DISTINCT FROM d._type AND x._nid IS NOT DISTINCT FROM d._nid
"""
ASSIGN_ROW_IDS_SQL = f"""
SELECT _uid, _type, _nid, _views, CAST(row_number() OVER (ORDER BY again, _uid ASC NULLS FIRST, _type ASC NULLS FIRST,
                                  _nid ASC NULLS FIRST, _views ASC NULLS FIRST) - 1 AS BIGINT) AS id
FROM (SELECT *, {_AGAIN} FROM {_BOTH} x) y
"""
EXTEND_VISITOR_DICTIONARY_SQL = f"""
WITH new_keys AS (
  SELECT DISTINCT _uid AS distinct_id FROM {_BOTH} x
  WHERE _uid IS NOT NULL AND _uid NOT IN (SELECT distinct_id FROM visitor_ids))
SELECT user_id, distinct_id, first_seen FROM visitor_ids
UNION ALL
SELECT CAST((SELECT max(user_id) FROM visitor_ids) + row_number() OVER (ORDER BY distinct_id) AS BIGINT),
       distinct_id, DATE '2018-09-10' FROM new_keys
"""
EXTEND_ITEM_DICTIONARY_SQL = f"""
WITH new_keys AS (
  SELECT DISTINCT _type, _nid FROM {_BOTH} x
  WHERE _nid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item_ids i WHERE i._type = x._type AND i._nid = x._nid))
SELECT nid, _type, _nid, first_seen FROM item_ids
UNION ALL
SELECT CAST((SELECT max(nid) FROM item_ids) + row_number() OVER (ORDER BY _type, _nid) AS BIGINT),
       _type, _nid, DATE '2018-09-10' FROM new_keys
"""

# Ids as ranks in key order (NULL first), over a table of extract lines ``x``.
RANKED_IDS_SQL = f"""
u AS (SELECT _uid, row_number() OVER (ORDER BY _uid ASC NULLS FIRST) - 1 AS user_id
      FROM (SELECT DISTINCT _uid FROM x) d),
i AS (SELECT _type, _nid, row_number() OVER (ORDER BY _type ASC NULLS FIRST, _nid ASC NULLS FIRST) - 1 AS nid
      FROM (SELECT DISTINCT _type, _nid FROM x) d),
r AS (SELECT *, row_number() OVER (ORDER BY again, _uid ASC NULLS FIRST, _type ASC NULLS FIRST,
                                   _nid ASC NULLS FIRST, _views ASC NULLS FIRST) - 1 AS id FROM (SELECT *, {_AGAIN} FROM x) y),
p AS (SELECT r._uid, r._type, r._nid, r._views, CAST(r.id AS BIGINT) AS id, CAST(u.user_id AS BIGINT) AS user_id,
             CAST(i.nid AS BIGINT) AS nid
      FROM r JOIN u ON r._uid IS NOT DISTINCT FROM u._uid
             JOIN i ON r._type IS NOT DISTINCT FROM i._type AND r._nid IS NOT DISTINCT FROM i._nid)
"""
PREPARED_INTERACTIONS_SQL_TEMPLATE = "WITH x AS ({lines}), " + RANKED_IDS_SQL + " SELECT * FROM p"
BUILD_RATINGS_SQL = f"""
WITH x AS {_BOTH}, {RANKED_IDS_SQL}
SELECT user_id, nid, TRY_CAST(NULLIF(regexp_extract(_views, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') AS BIGINT) AS _views
FROM p
WHERE _nid IS NOT NULL
  AND TRY_CAST(NULLIF(regexp_extract(_views, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') AS BIGINT) IS NOT NULL
"""
PREPARE_INTERACTIONS_PER_ROW_SQL = f"""
SELECT *, id AS user_id, id AS nid FROM (
  SELECT _uid, _type, _nid, _views, CAST(row_number() OVER (ORDER BY again, _uid ASC NULLS FIRST, _type ASC NULLS FIRST,
                                    _nid ASC NULLS FIRST, _views ASC NULLS FIRST) - 1 AS BIGINT) AS id
  FROM (SELECT *, {_AGAIN} FROM {_BOTH} x) y) n
"""
