import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, rows_of
from viewrec.functions.counts import parse_view_count
from viewrec.plans import interactions as it


@pytest.mark.parametrize("name", ["parse_view_counts", "visitor_prefix_flags", "preview_rows",
                                  "assign_user_ids", "assign_item_ids", "assign_row_ids",
                                  "extend_visitor_dictionary", "extend_item_dictionary",
                                  "prepare_interactions_per_row", "build_ratings"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, name, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(it, f"run_{name}")(spark, d), duck_for(d), getattr(it, f"{name.upper()}_SQL"))


def test_count_strings(spark):
    vals = ["3", " 4 ", "+5", "3.7", "-2.9", "1e2", "abc", "", None, ".5", "４２", "2.", "99999999999999999999", "\t7\n"]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [r.n for r in df.select(parse_view_count("v").alias("n")).collect()]
    assert got == [3, 4, 5, 3, -2, None, None, None, None, None, None, None, None, 7]


def test_ids_do_not_depend_on_partitioning(spark, sf_small):
    base = it.extract_tables(spark, sf_small)
    a = it.prepare_interactions(base)
    b = it.prepare_interactions(base.repartition(7, "_views").union(base.limit(0)))
    assert rows_of(a) == rows_of(b)
    n = a.count()
    ids = a.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert tuple(ids) == (0, n - 1, n)


def test_hot_copies_get_distinct_ids(spark, monkeypatch):
    from viewrec.operators import ids as ids_mod
    monkeypatch.setattr(ids_mod, "EXPAND_CHUNK", 4)
    # made-up extract lines for the test: one line copied 23 times
    rows = [("u:1", "1", "9", "1")] * 23 + [("d:2", "2", None, None)] * 3 + [(None, "4", "x", "2")]
    df = spark.createDataFrame(rows, "_uid STRING, _type STRING, _nid STRING, _views STRING")
    out = ids_mod.number_rows(df, "id").collect()
    assert sorted(r.id for r in out) == list(range(len(rows)))
    assert sorted((r._uid or "", r.id) for r in out)[:1] == [("", 0)]


def test_per_row_ids(spark, sf_small):
    df = it.run_prepare_interactions_per_row(spark, sf_small)
    n = df.count()
    for c in ("id", "user_id", "nid"):
        assert df.select(c).distinct().count() == n
        assert df.agg(F.max(c)).first()[0] < 2 ** 31


def test_repartition_by_type_colocates(spark, sf_small):
    df = it.run_repartition_by_content_type(spark, sf_small)
    assert df.groupBy("_type").agg(F.countDistinct("part").alias("p")).where("p > 1").count() == 0
    assert df.count() == it.extract_tables(spark, sf_small).count()


def test_even_and_visitor_kind_layouts(spark, sf_small):
    base = it.extract_tables(spark, sf_small)
    sizes = [r["count"] for r in it.repartition_even(base, 10).groupBy("part").count().collect()]
    assert sum(sizes) == base.count() and len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    even = it.run_repartition_even(spark, sf_small)
    assert even.count() == base.count()
    assert even.select("part").distinct().count() == spark.sparkContext.defaultParallelism
    kind = it.run_repartition_by_visitor_kind(spark, sf_small)
    flags = kind.select(F.col("_uid").startswith("u").alias("u"), F.col("_uid").startswith("d").alias("d"), "part")
    assert flags.groupBy("u", "d").agg(F.countDistinct("part").alias("p")).where("p > 1").count() == 0
    assert kind.count() == base.count()
