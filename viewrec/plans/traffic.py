"""Days on which an item's views leave its own usual range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrec.functions.content import CONTENT_RULES, counted_views, counted_views_sql
from viewrec.sources.events import page_views_table

MONTH_FROM, MONTH_TO = "2018-09-01", "2018-09-30"
LEAST_SCORE = 4.0


def _median(values: Column) -> Column:
    """Mean of the one or two middle elements of a sorted array, null if it is empty."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def unusual_item_traffic(events: DataFrame, date_from: str = MONTH_FROM, date_to: str = MONTH_TO,
                         limit: float = LEAST_SCORE) -> DataFrame:
    """Items and days whose views jump or collapse against the item's other days of the same weekday.

    ``usual`` is the median of those days, days without views included, and
    ``score`` the difference from it in standard deviations of a random count.
    Copies of an event count once.  Days without another one on their weekday
    are left out.

    Views are dealt by item, day and visitor, so a popular item spreads over
    many tasks.  There they stand in the order of their event ids, so a copy
    follows its original and a visitor's first view counts the visitor.  An
    item's days then form one short array, and only unusual days become rows.
    """
    first, last = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    days = F.sequence(F.lit(0), F.lit((last - first).days))
    item = ["code", "item"]
    by_event = Window.partitionBy(*item, "date", "distinct_id").orderBy("event_id")
    seen = (counted_views(events, date_from, date_to, CONTENT_RULES).where("item is not null")
            .select(*item, "date", "event_id", F.lag("event_id").over(by_event).alias("before"),
                    (F.row_number().over(by_event) == 1).alias("new_visitor"))
            .groupBy(*item, "date").agg(
                F.count_if(F.col("new_visitor") | ~F.col("before").eqNullSafe(F.col("event_id"))).alias("views"),
                F.count_if("new_visitor").alias("visitors")))
    by_day = seen.groupBy(*item).agg(F.map_from_entries(F.collect_list(
        F.struct(F.date_diff("date", F.lit(first)), F.struct("views", "visitors")))).alias("seen"))
    daily = by_day.select(*item, F.transform(days, lambda day: F.struct(
        F.coalesce(F.try_element_at("seen", day)["views"], F.lit(0)).alias("views"),
        F.coalesce(F.try_element_at("seen", day)["visitors"], F.lit(0)).alias("visitors"))).alias("daily"))

    def others(day: Column) -> Column:
        """Sorted views of the other days on the same weekday."""
        same = F.filter(days, lambda other: (other % 7 == day % 7) & (other != day))
        return F.array_sort(F.transform(same, lambda other: F.get("daily", other)["views"]))

    scored = (daily.select(*item, "daily", F.explode(F.transform(days, lambda day: F.struct(
                  day.alias("day"), _median(others(day)).alias("usual")))).alias("at"))
              .select(*item, "at.*", F.get("daily", F.col("at.day")).alias("own"))
              .withColumn("score", (F.col("own.views") - F.col("usual")) / F.sqrt(F.greatest("usual", F.lit(1.0)))))
    return scored.where(F.abs("score") >= limit).select(
        F.col("code").alias("type"), F.col("item").alias("item_nid"), F.date_add(F.lit(first), F.col("day")).alias("date"),
        "own.views", "own.visitors", "usual", "score")


def run_unusual_item_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_item_traffic(page_views_table(spark, data_dir))


UNUSUAL_ITEM_TRAFFIC_SQL = f"""
WITH s AS (SELECT code, item, date, count(DISTINCT event_id) AS views, count(DISTINCT distinct_id) AS visitors
           FROM {counted_views_sql(MONTH_FROM, MONTH_TO)} WHERE item IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT i.code, i.item, CAST(d AS DATE) AS date
      FROM (SELECT DISTINCT code, item FROM s) i,
           generate_series(DATE '{MONTH_FROM}', DATE '{MONTH_TO}', INTERVAL 1 DAY) x(d)),
f AS (SELECT g.*, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors
      FROM g LEFT JOIN s ON g.code = s.code AND g.item = s.item AND g.date = s.date),
u AS (SELECT a.code, a.item, a.date, a.views, a.visitors, CAST(median(b.views) AS DOUBLE) AS usual
      FROM f a JOIN f b ON a.code = b.code AND a.item = b.item AND a.date <> b.date
                       AND dayofweek(a.date) = dayofweek(b.date) GROUP BY 1, 2, 3, 4, 5)
SELECT code AS type, item AS item_nid, date, views, visitors, usual,
       (views - usual) / sqrt(greatest(usual, 1)) AS score
FROM u WHERE abs((views - usual) / sqrt(greatest(usual, 1))) >= {LEAST_SCORE}
"""
