import pytest
from pyspark.sql import functions as F

from viewrec.llm import frequent
from viewrec.llm.components import components
from viewrec.llm.simhash import near_duplicates
from tests.llm.test_repeats import expected, found


@pytest.fixture
def every_third_is_frequent(monkeypatch):
    """Count every row, and call a key frequent from three rows on."""
    monkeypatch.setattr(frequent, "SAMPLED", 1)
    monkeypatch.setattr(frequent, "LEAST", 3)


def smallest(rows):
    return rows.groupBy("k").agg(F.min("v").alias("low"))


def test_rows_meet_the_summary_of_their_key(spark, every_third_is_frequent):
    rows = spark.createDataFrame([(k, v) for k in range(6) for v in range(k)] + [(None, 1)] * 4, "k long, v long")
    keys = frequent.frequent_keys(rows, "k")
    assert sorted(r["k"] for r in keys.collect()) == [3, 4, 5]
    joined = frequent.join_summary(rows, "k", smallest, keys)
    assert sorted(map(tuple, joined.collect())) == [(k, v, 0) for k in range(6) for v in range(k)]
    assert sorted(map(tuple, frequent.join_summary(rows, "k", smallest, None).collect())) == sorted(
        map(tuple, joined.collect()))


def test_no_frequent_keys(spark):
    rows = spark.createDataFrame([(1, 1)] * 5, "k long, v long")
    assert frequent.frequent_keys(rows, "k") is None
    assert frequent.frequent_keys(rows.where("false"), "k") is None


def test_frequent_keys_change_no_result(spark, odd_documents, every_third_is_frequent):
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    assert found(odd_documents, 20) == expected(rows, 20)
    star = spark.createDataFrame([(5, i) for i in range(6, 30)] + [(40, 41), (29, 2)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(star).collect()}
    assert roots == {i: 2 for i in [2, *range(5, 30)]} | {40: 40, 41: 40}
    grouped = sorted(map(tuple, near_duplicates(odd_documents).collect()), key=repr)
    assert len(grouped) == len(rows)
    assert {i: c for i, _, c in grouped if i in (1, 3, 4, 6, 7, 10, 11, 14)} == {
        1: 1, 3: 1, 4: 4, 6: 4, 7: 4, 14: 4, 10: 10, 11: 10}
