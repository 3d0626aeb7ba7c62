"""Daily incremental merge of content view counts into a cumulative table.

The table keeps one folder per contributing day (``day=YYYY-MM-DD``).  A
run for a day overwrites exactly that folder, so rerunning a day replaces
its contribution instead of adding it again, and days can run in any
order.  The cumulative counts are the per-key sum over day folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.plans.extracts import ALL_CONTENT_VIEWS_SQL, all_content_views
from viewrec.sources.events import page_views_table
from viewrec.workspace import new_run_dir

KEYS = ("distinct_id", "type", "item_nid")


def merge_day(events: DataFrame, table_dir: str, day) -> None:
    """Count ``day``'s content views and replace that day's part of the table."""
    day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    all_content_views(events, day, day).write.mode("overwrite").parquet(f"{table_dir}/day={day.isoformat()}")


def cumulative_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cumulative interactions table: per key, the sum over merged days (NULL item is a key)."""
    return (spark.read.parquet(table_dir).groupBy(*KEYS)
            .agg(F.sum("click").cast("bigint").alias("click")))


def run_incremental_daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge 2018-09-03 .. 2018-09-10 out of order, rerunning two days, and read the table."""
    events = page_views_table(spark, data_dir)
    table = new_run_dir(spark, "daily-counts")
    days = [_dt.date(2018, 9, d) for d in (7, 3, 10, 5, 4, 9, 6, 8)]
    for day in days + [days[0], days[3]]:
        merge_day(events, table, day)
    return cumulative_counts(spark, table)


# The cumulative table equals the eight-day count.
INCREMENTAL_DAILY_COUNTS_MERGE_SQL = ALL_CONTENT_VIEWS_SQL
