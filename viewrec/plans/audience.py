"""Exact audiences of any span of days, from daily bitmaps of visitors.

Every visitor gets a dense number, and the visitors of a day and content code
are the set bits of small bitmaps, one for every 32,768 numbers.  Bitmaps of
several days or codes are merged bit by bit, so distinct visitors of any range
are counted without reading the log again.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.content import CONTENT_RULES, as_date, counted_views, counted_views_sql
from viewrec.operators.ids import attach_dense_ids
from viewrec.sources.events import page_views_table
from viewrec.workspace import new_run_dir

MONTH_FROM, MONTH_TO = "2018-09-01", "2018-09-30"
ALL_CODES = "all"


def save_daily_audiences(events: DataFrame, out_dir: str, date_from=MONTH_FROM, date_to=MONTH_TO) -> DataFrame:
    """Write who viewed each content code on each day to ``out_dir``, and return what was written.

    Columns: ``date``, ``code``, ``bucket`` and ``visitors``, the bitmap of that
    bucket.  Earlier output is replaced.
    """
    views = counted_views(events, date_from, date_to, CONTENT_RULES).select("date", "code", "distinct_id").distinct()
    numbered = attach_dense_ids(views, ["distinct_id"], "number")
    bitmaps = (numbered.groupBy("date", "code", F.bitmap_bucket_number("number").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors")))
    bitmaps.write.mode("overwrite").parquet(out_dir)
    return events.sparkSession.read.parquet(out_dir)


def _merged(audiences: DataFrame, *keys: str | Column) -> DataFrame:
    return audiences.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("visitors").alias("visitors"))


def count_audience(audiences: DataFrame, date_from, date_to, codes: Sequence[str] | None = None) -> DataFrame:
    """Distinct visitors (one row, ``visitors``) of a range of days and of ``codes``, or all codes."""
    chosen = audiences.where(F.col("date").between(as_date(date_from), as_date(date_to)))
    if codes is not None:
        chosen = chosen.where(F.col("code").isin(*codes))
    return _merged(chosen).agg(F.coalesce(F.sum(F.bitmap_count("visitors")), F.lit(0)).alias("visitors"))


def _trailing(audiences: DataFrame, steps: int, days: int, date_to) -> DataFrame:
    """Each day's audience merged with those of ``steps - 1`` earlier days that lie ``days`` apart."""
    later = F.explode(F.array(*[F.date_add("date", days * i) for i in range(steps)]))
    return _merged(audiences.select("code", "bucket", "visitors", later.alias("date"))
                   .where(F.col("date") <= as_date(date_to)), "date", "code")


def rolling_audience_reach(audiences: DataFrame, date_from=MONTH_FROM, date_to=MONTH_TO) -> DataFrame:
    """Distinct visitors of the last 1, 7 and 28 days, per day and content code and for all codes together.

    Days without views have rows too.  A week is merged from seven days and four
    weeks from four of these weeks, so no bitmap is copied 28 times.
    """
    inside = audiences.where(F.col("date").between(as_date(date_from), as_date(date_to)))
    day = inside.select("date", "code", "bucket", "visitors").unionByName(
        _merged(inside, "date").withColumn("code", F.lit(ALL_CODES)))
    week = _trailing(day, 7, 1, date_to)
    spans = (("visitors_1d", day), ("visitors_7d", week), ("visitors_28d", _trailing(week, 4, 7, date_to)))
    # a zero for every day and code, so that none is missing
    codes = F.array(*[F.lit(rule.code) for rule in CONTENT_RULES], F.lit(ALL_CODES))
    counts = (audiences.sparkSession.range(1)
              .select(F.explode(F.sequence(as_date(date_from), as_date(date_to))).alias("date"), codes.alias("codes"))
              .select("date", F.explode("codes").alias("code"), F.lit("none").alias("span"), F.lit(0).alias("n")))
    for name, audience in spans:
        counts = counts.unionByName(audience.select(
            "date", "code", F.lit(name).alias("span"), F.bitmap_count("visitors").alias("n")))
    return counts.groupBy("date", "code").agg(*[
        F.coalesce(F.sum(F.when(F.col("span") == name, F.col("n"))), F.lit(0)).alias(name) for name, _ in spans])


def run_rolling_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = save_daily_audiences(page_views_table(spark, data_dir), new_run_dir(spark, "audiences"))
    return rolling_audience_reach(saved)


# The same numbers counted from the log.
ROLLING_AUDIENCE_REACH_SQL = f"""
WITH v AS (SELECT DISTINCT date, code, distinct_id FROM {counted_views_sql(MONTH_FROM, MONTH_TO)}),
a AS (SELECT * FROM v UNION ALL SELECT DISTINCT date, '{ALL_CODES}', distinct_id FROM v),
g AS (SELECT CAST(d AS DATE) AS date, code
      FROM generate_series(DATE '{MONTH_FROM}', DATE '{MONTH_TO}', INTERVAL 1 DAY) s(d),
           (VALUES ('1'), ('2'), ('3'), ('4'), ('5'), ('{ALL_CODES}')) c(code))
SELECT g.date, g.code, count(DISTINCT distinct_id) FILTER (WHERE a.date = g.date) AS visitors_1d,
       count(DISTINCT distinct_id) FILTER (WHERE a.date > g.date - 7) AS visitors_7d,
       count(DISTINCT distinct_id) AS visitors_28d
FROM g LEFT JOIN a ON a.code = g.code AND a.date BETWEEN g.date - 27 AND g.date GROUP BY 1, 2
"""
