"""Checks and duties around stored data: extracts against the log, and deletion requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.content import counted_views_sql
from viewrec.functions.counts import parse_view_count
from viewrec.plans.extracts import all_content_views
from viewrec.plans.interactions import extract_tables
from viewrec.sources.events import page_views_table

LOG_FROM, LOG_TO = "2018-09-02", "2018-09-09"
#: Column that names the visitor in each stored table.
VISITOR_COLUMNS = {"page_views": "distinct_id", "extract_library": "_uid", "extract_community": "_uid",
                   "visitor_ids": "distinct_id"}


def reconcile_extracts_with_log(extracts: DataFrame, events: DataFrame, date_from=LOG_FROM, date_to=LOG_TO) -> DataFrame:
    """Every (visitor, type, item) of the extracts or the log, with both view counts and a status.

    Both sides are reduced to one row per key and stacked, so a missing item
    meets a missing item without a join.  A sum beyond the BIGINT range is NULL.
    """
    key = ["distinct_id", "type", "item_nid"]
    none = F.lit(None).cast("bigint")
    exported = extracts.select(
        F.col("_uid").alias("distinct_id"), F.col("_type").alias("type"), F.col("_nid").alias("item_nid"),
        F.lit(1).cast("bigint").alias("lines"), parse_view_count("_views").alias("extract_views"), none.alias("log_views"))
    logged = all_content_views(events, date_from, date_to).select(
        *key, F.lit(0).cast("bigint").alias("lines"), none.alias("extract_views"), F.col("click").alias("log_views"))
    status = (F.when(F.col("lines") == 0, "missing").when(F.col("log_views").isNull(), "extra")
              .when(F.col("extract_views") == F.col("log_views"), "equal").otherwise("different"))
    return (exported.unionByName(logged).groupBy(*key)
            .agg(F.sum("lines").alias("lines"), F.try_sum("extract_views").alias("extract_views"),
                 F.max("log_views").alias("log_views"))
            .withColumn("status", status))


def erase_visitors(tables: dict[str, DataFrame], requests: DataFrame, out_dir: str) -> DataFrame:
    """Write every table to ``<out_dir>/<name>`` without the rows of the requested visitors.

    ``tables`` maps names of :data:`VISITOR_COLUMNS` to their rows, and
    ``requests`` has one column of visitor keys.  Rows without a visitor stay,
    and so do repeats.  Returns ``table_name, rows_before, rows_erased,
    rows_left``, counted in the inputs and in the written tables.
    """
    spark = requests.sparkSession
    asked = requests.toDF("_asked").where("_asked is not null")
    reports = []
    for name, rows in tables.items():
        path = f"{out_dir}/{name}"
        rows.join(asked, rows[VISITOR_COLUMNS[name]] == asked["_asked"], "left_anti").write.mode("overwrite").parquet(path)
        for table, sign in ((rows, 0), (spark.read.parquet(path), 1)):
            n = F.count("*")
            reports.append(table.agg(F.lit(name).alias("table_name"), (n * (1 - sign)).alias("before"),
                                     (n * sign).alias("left")))
    return (reduce(DataFrame.unionByName, reports).groupBy("table_name")
            .agg(F.sum("before").alias("rows_before"), F.sum("left").alias("rows_left"))
            .select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"),
                    "rows_left"))


def run_reconcile_extracts_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_extracts_with_log(extract_tables(spark, data_dir), page_views_table(spark, data_dir))


# The same comparison as SQL, for checking in other engines.
RECONCILE_EXTRACTS_WITH_LOG_SQL = f"""
WITH x AS (SELECT _uid, _type, _nid, _views FROM extract_library
           UNION ALL SELECT _uid, _type, _nid, _views FROM extract_community),
e AS (SELECT _uid, _type, _nid, count(*) AS lines, CAST(sum(TRY_CAST(NULLIF(regexp_extract(
             _views, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') AS BIGINT)) AS BIGINT) AS extract_views
      FROM x GROUP BY 1, 2, 3),
l AS (SELECT distinct_id, code, item, count(*) AS log_views FROM {counted_views_sql(LOG_FROM, LOG_TO)} GROUP BY 1, 2, 3)
SELECT coalesce(distinct_id, _uid) AS distinct_id, coalesce(code, _type) AS type, coalesce(item, _nid) AS item_nid,
       coalesce(lines, 0) AS lines, extract_views, log_views,
       CASE WHEN lines IS NULL THEN 'missing' WHEN log_views IS NULL THEN 'extra'
            WHEN extract_views = log_views THEN 'equal' ELSE 'different' END AS status
FROM e FULL JOIN l ON _uid = distinct_id AND _type = code AND _nid IS NOT DISTINCT FROM item
"""
