import datetime as dt
import math

from pyspark.sql import functions as F

from tests.conftest import duck_for
from viewrec.functions.content import counted_views_sql
from viewrec.plans.returning import predict_returning_visitors
from viewrec.sources.events import page_views_table


def test_better_than_one_share_for_all(spark, sf_mid):
    found = {r[0]: r[1:] for r in predict_returning_visitors(page_views_table(spark, sf_mid)).collect()}
    con = duck_for(sf_mid)

    def readers(first, last):
        return {r[0] for r in con.execute(f"SELECT DISTINCT distinct_id FROM {counted_views_sql(first, last)}").fetchall()}

    before, now, after = (readers(*days) for days in (
        ("2018-09-10", "2018-09-16"), ("2018-09-17", "2018-09-23"), ("2018-09-24", "2018-09-30")))
    assert found.keys() == now and all(returned == (v in after) for v, (_, returned) in found.items())
    share = len(before & now) / len(before)

    def loss(chances):
        return -sum(math.log(p if r else 1 - p) for p, r in chances) / len(found)

    assert loss(found.values()) < loss((share, r) for _, r in found.values()) - 0.01


def test_later_rows_row_order_and_missing_history(spark, sf_small):
    log = page_views_table(spark, sf_small)
    chances = {r[0]: r[1] for r in predict_returning_visitors(log).collect()}
    known = log.where(F.col("date") <= "2018-09-23").repartition(5)
    cut = predict_returning_visitors(known).collect()
    assert {r[0]: r[1] for r in cut} == chances and not any(r[2] for r in cut)
    assert all(0 < p < 1 for p in chances.values())
    first = predict_returning_visitors(log, dt.date(2018, 9, 1)).collect()
    assert first and all(r[1] is None for r in first) and any(r[2] for r in first)
    # one reader a long time before is enough for a chance
    old = log.where("date = '2018-09-03' and event = 'page_view'").withColumn("date", F.lit(dt.date(2015, 1, 1)))
    sparse = predict_returning_visitors(old.union(log.where("date >= '2018-09-17'"))).collect()
    assert sparse and all(0 < r[1] < 1 for r in sparse)
    assert predict_returning_visitors(log.limit(0)).count() == 0
