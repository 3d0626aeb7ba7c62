import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, rows_of
from viewrec.plans import events as ev


@pytest.mark.parametrize("module,name", [
    (ev, "classify_page"), (ev, "resolve_item_id"), (ev, "dedupe_page_views"),
    (ev, "quarantine_bad_events"), (ev, "hot_visitor_report"), (ev, "late_arrival_report"),
    
    
    
])
def test_against_sql(spark, sf_mid, module, name):
    con = duck_for(sf_mid)
    df = getattr(module, f"run_{name}")(spark, sf_mid)
    assert_same_rows(df, con, getattr(module, f"{name.upper()}_SQL"))


def test_visitor_sample_is_per_key_and_repeatable(spark, sf_mid):
    log = ev.page_views_table(spark, sf_mid)
    a = ev.visitor_sample(log, 0.2, seed=3)
    b = ev.visitor_sample(log.repartition(13), 0.2, seed=3)
    assert rows_of(a) == rows_of(b)
    keys = a.select("distinct_id").distinct()
    whole = log.join(keys, "distinct_id", "left_semi")
    assert whole.count() == a.count()
    share = keys.count() / log.where(F.col("distinct_id").isNotNull()).select("distinct_id").distinct().count()
    assert 0.15 < share < 0.25


@pytest.mark.parametrize("rule", ["reason is null", "reason is not null"])
def test_quarantine_of_a_log_with_one_kind_of_rows(spark, sf_small, tmp_path, rule):
    log = spark.read.parquet(f"{sf_small}/page_views.parquet")
    part = ev.quarantine_reason(log).where(rule).drop("reason")
    clean, bad = (spark.read.parquet(t).count() for t in ev.quarantine_bad_events(part, f"{tmp_path}/log"))
    assert (clean, bad) == ((part.count(), 0) if rule == "reason is null" else (0, part.count()))
