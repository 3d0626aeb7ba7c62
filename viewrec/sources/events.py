"""The tracker's page-view event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrec.workspace import table_path

# Columns of the event log, in stored order.
PAGE_VIEW_COLUMNS = (
    "event_id", "distinct_id", "event", "page", "item_nid", "share_uid",
    "group_uid", "item_type", "type", "date", "ts", "logged_at",
)

PAGE_VIEW_SCHEMA = (
    "event_id BIGINT, distinct_id STRING, event STRING, page STRING, item_nid STRING, "
    "share_uid STRING, group_uid STRING, item_type STRING, type STRING, date DATE, "
    "ts TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ"
)


def read_page_views(spark: SparkSession, path: str) -> DataFrame:
    """Read the event log stored as Parquet (a file or a folder, possibly
    partitioned by ``date``), with its columns in stored order."""
    return spark.read.parquet(path).select(*PAGE_VIEW_COLUMNS)


def page_views_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``page_views`` table of a data folder."""
    return read_page_views(spark, table_path(data_dir, "page_views"))
