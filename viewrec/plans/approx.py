"""Approximate audience statistics: sketches instead of exact distinct counts.

Distinct visitors are estimated with HyperLogLog sketches (``hll_sketch_agg``),
which are small, mergeable partial aggregates: each task builds one sketch
per group and only sketches cross the shuffle.  Small groups stay in the
sketch's exact list mode, so low counts come out exact.  Quantiles use
Spark's mergeable percentile summary, and heavy items its summary of frequent
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.content import CONTENT_RULES, counted_views, counted_views_sql
from viewrec.operators.cooccurrence import co_viewed_pairs
from viewrec.operators.sketches import heavy_hitters
from viewrec.sources.events import page_views_table

MONTH_FROM, MONTH_TO = "2018-09-01", "2018-09-30"
QUANTILES = (0.5, 0.9, 0.99)


def _items(events: DataFrame, date_from, date_to) -> DataFrame:
    return counted_views(events, date_from, date_to, CONTENT_RULES).where(F.col("item").isNotNull())


def approx_distinct_visitors_per_item(events: DataFrame, date_from=MONTH_FROM, date_to=MONTH_TO,
                                      lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct visitors of every content item (relative error about 1%)."""
    sketch = F.hll_sketch_agg(F.col("distinct_id"), lg_config_k)
    return (_items(events, date_from, date_to).groupBy("code", "item")
            .agg(F.hll_sketch_estimate(sketch).alias("visitors_est")))


def approx_daily_visitors(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per day: exact event count and estimated distinct visitors over all events."""
    rows = events.where(F.col("date").isNotNull() & F.col("distinct_id").isNotNull())
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("distinct_id"), lg_config_k)).alias("visitors_est"))


def approx_views_per_visitor_quantiles(events: DataFrame, date_from=MONTH_FROM, date_to=MONTH_TO,
                                       quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Per code, approximate quantiles of views per visitor (rank error 1/accuracy)."""
    per_visitor = (counted_views(events, date_from, date_to, CONTENT_RULES)
                   .groupBy("code", "distinct_id").agg(F.count(F.lit(1)).alias("views")))
    qs = F.percentile_approx("views", list(quantiles), accuracy)
    est = per_visitor.groupBy("code").agg(qs.alias("_v"))
    return est.select("code", F.posexplode("_v").alias("_i", "value")).select(
        "code", F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def approx_top_items(events: DataFrame, phi: float = 0.001, date_from=MONTH_FROM, date_to=MONTH_TO) -> DataFrame:
    """Items holding more than ``phi`` of all counted views, with over-estimated counts."""
    keys = _items(events, date_from, date_to).select(F.concat_ws(":", "code", "item").alias("key"))
    code = F.substring_index("key", ":", 1)
    return heavy_hitters(keys, "key", phi).select(
        code.alias("code"), F.substr("key", F.length(code) + 2).alias("item"), F.col("estimate").alias("views_est"))


def co_viewed_items(events: DataFrame, min_count: int = 3, date_from=MONTH_FROM, date_to=MONTH_TO) -> DataFrame:
    """Pairs of items viewed by at least ``min_count`` common visitors."""
    cells = _items(events, date_from, date_to).select(F.col("distinct_id").alias("visitor"), "code", "item")
    return co_viewed_pairs(cells, min_count)


def run_approx_distinct_visitors_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_visitors_per_item(page_views_table(spark, data_dir))


def run_approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_visitors(page_views_table(spark, data_dir))


def run_approx_views_per_visitor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_views_per_visitor_quantiles(page_views_table(spark, data_dir))


def run_approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_items(page_views_table(spark, data_dir))


def run_co_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_viewed_items(page_views_table(spark, data_dir))


_COUNTED = counted_views_sql(MONTH_FROM, MONTH_TO)

CO_VIEWED_ITEMS_SQL = f"""
WITH c AS (SELECT DISTINCT distinct_id, code, item FROM {_COUNTED} WHERE item IS NOT NULL)
SELECT a.code AS code_a, a.item AS item_a, b.code AS code_b, b.item AS item_b, count(*) AS together
FROM c a JOIN c b ON a.distinct_id = b.distinct_id
 AND (a.code < b.code OR (a.code = b.code AND a.item < b.item))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
"""
# Exact values the estimates are checked against.
EXACT_DISTINCT_VISITORS_PER_ITEM_SQL = f"""
SELECT code, item, count(DISTINCT distinct_id) AS visitors FROM {_COUNTED} WHERE item IS NOT NULL GROUP BY 1, 2
"""
EXACT_DAILY_VISITORS_SQL = """
SELECT date, count(*) AS events, count(DISTINCT distinct_id) AS visitors FROM page_views
WHERE date IS NOT NULL AND distinct_id IS NOT NULL GROUP BY date
"""
EXACT_ITEM_VIEWS_SQL = f"SELECT code, item, count(*) AS views FROM {_COUNTED} WHERE item IS NOT NULL GROUP BY 1, 2"
EXACT_VIEWS_PER_VISITOR_SQL = f"SELECT code, distinct_id, count(*) AS views FROM {_COUNTED} GROUP BY 1, 2"
