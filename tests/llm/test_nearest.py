import math

import numpy as np
import pytest

from viewrec.llm import neighbours
from viewrec.llm.neighbours import nearest_neighbours


def exact(rows, query_ids, count):
    usable = [(i, np.array(v, float)) for i, v in rows
              if i is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    out = {}
    for q, x in usable:
        if q in query_ids:
            scored = sorted((-float(x @ v), i) for i, v in usable if i != q and len(v) == len(x))
            out[q] = scored[:count]
    return out


@pytest.mark.parametrize("length", ["1", "exp((vec_id * 37 % 101 - 50) / 60)"])
def test_recall_and_scores(spark, sf_small, length):
    """The second case stretches the vectors to lengths from 0.4 to 2.3."""
    vectors = spark.read.parquet(f"{sf_small}/embeddings.parquet").selectExpr(
        "vec_id", f"transform(embedding, x -> double(x) * {length}) as embedding")
    want = exact([(r[0], r[1]) for r in vectors.select("vec_id", "embedding").collect()], set(range(0, 10**6, 20)), 20)
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for r in got:
        score = {i: -s for s, i in want[r["query_id"]]}
        if r["vec_id"] in score:
            hits += 1
            assert abs(score[r["vec_id"]] - r["score"]) < 1e-9
    assert hits >= 0.9 * sum(map(len, want.values()))
    assert {r["rank"] for r in got} == set(range(1, 21))


def test_blocks_of_queries_change_nothing(spark, sf_small, monkeypatch):
    vectors = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    queries = vectors.where("vec_id % 50 = 0")
    whole = sorted(nearest_neighbours(vectors, queries, count=5).collect())
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 4)
    assert sorted(nearest_neighbours(vectors, queries, count=5).collect()) == whole and whole


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 1.0]), (9, []),
            (10, [1.0, 2.0, 3.0]), (20, [-1.0, 0.5])]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, rank int, score int")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), count=3).collect()
    want = exact(rows, {0, 10, 20}, 3)
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got) == sorted(
        (q, n + 1, i, -s) for q, best in want.items() for n, (s, i) in enumerate(best))
    assert nearest_neighbours(vectors.where("false"), vectors).collect() == []
