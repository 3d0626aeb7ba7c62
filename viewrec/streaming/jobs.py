"""Streaming jobs over a data folder: run to the end of the available log, return the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrec.functions.content import counted_views_sql
from viewrec.plans.extracts import ALL_CONTENT_VIEWS_SQL as _ALL
from viewrec.streaming import views as sv
from viewrec.workspace import new_run_dir


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_run_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.page_view_stream(sv.stream_session(spark), sv.table_stream_path(data_dir))


def run_streaming_content_views(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-content-views")
    sv.start_content_views(_source(spark, data_dir), out, ck).awaitTermination()
    return sv.latest_values(spark, out, list(sv.COUNT_KEYS), ["click"])


def run_streaming_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-dedupe")
    sv.start_dedupe_events(_source(spark, data_dir), out, ck).awaitTermination()
    return spark.read.schema(sv.PAGE_VIEW_SCHEMA).parquet(out)


def run_streaming_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-hourly")
    sv.start_hourly_views(_source(spark, data_dir), out, ck).awaitTermination()
    return sv.hourly_views_table(spark, out)


def run_streaming_late_cutoff_views(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-late-cutoff")
    sv.start_late_cutoff_views(_source(spark, data_dir), out, ck).awaitTermination()
    return sv.latest_values(spark, out, ["date", "code"], ["views"])


def run_streaming_interactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-upsert")
    sv.start_interactions_upsert(_source(spark, data_dir), out, ck).awaitTermination()
    return sv.summed_values(spark, out, list(sv.COUNT_KEYS), ["click"])


def run_streaming_watermark_views(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "stream-watermark")
    sv.start_watermark_views(_source(spark, data_dir), out, ck).awaitTermination()
    return spark.read.schema("window_start TIMESTAMP_NTZ, code STRING, views BIGINT").parquet(out)


# --- SQL statements of the final tables, for checking in other engines --------


_MONTH_COUNTED = counted_views_sql(sv.MONTH_FROM, sv.MONTH_TO)

STREAMING_CONTENT_VIEWS_SQL = _ALL
STREAMING_RESTART_COUNTS_SQL = _ALL
STREAMING_INTERACTIONS_UPSERT_SQL = _ALL.replace("2018-09-03", "2018-09-01").replace("2018-09-10", "2018-09-30")
STREAMING_DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM page_views"
STREAMING_HOURLY_VIEWS_SQL = (f"SELECT date_trunc('hour', ts) AS window_start, code, count(*) AS views, "
                              f"count(DISTINCT distinct_id) AS visitors FROM {_MONTH_COUNTED} GROUP BY 1, 2")
STREAMING_LATE_CUTOFF_VIEWS_SQL = (f"SELECT date, code, count(*) AS views FROM {_MONTH_COUNTED} "
                                   f"WHERE date_diff('microsecond', ts, logged_at) <= 172800000000 GROUP BY 1, 2")
