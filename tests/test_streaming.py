import os

import pytest

from tests.conftest import assert_same_rows, duck_for
from viewrec.functions.content import counted_views_sql
from viewrec.streaming import jobs


def test_hourly_and_cutoff(spark, sf_small):
    con = duck_for(sf_small)
    assert_same_rows(jobs.run_streaming_hourly_views(spark, sf_small), con, jobs.STREAMING_HOURLY_VIEWS_SQL)
    assert_same_rows(jobs.run_streaming_late_cutoff_views(spark, sf_small), con, jobs.STREAMING_LATE_CUTOFF_VIEWS_SQL)
    wm = jobs.run_streaming_watermark_views(spark, sf_small)
    assert wm.count() > 0
    assert dict(wm.dtypes)["window_start"] == "timestamp_ntz"


def test_watermark_emits_closed_windows_once(spark, sf_small):
    con = duck_for(sf_small)
    counted = counted_views_sql("2018-09-01", "2018-09-30")
    want = con.execute(f"""
        WITH c AS (SELECT * FROM {counted}), m AS (SELECT max(ts) AS top FROM c)
        SELECT date_trunc('hour', ts) AS window_start, code, count(*) AS views FROM c, m
        WHERE date_trunc('hour', ts) + INTERVAL 1 HOUR <= m.top - INTERVAL 2 HOUR
        GROUP BY 1, 2""").fetchall()
    got = jobs.run_streaming_watermark_views(spark, sf_small).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
