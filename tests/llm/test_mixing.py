import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from viewrec.llm import mixing
from viewrec.llm.mixing import capped_targets, mix_sources, route, route_apart
from tests.llm.conftest import prose


def test_targets_stop_and_the_rest_is_shared():
    assert capped_targets([10, 100, 100], [3, 1, 2], 210, 2) == pytest.approx([20, 190 / 3, 380 / 3])
    assert sum(capped_targets([10, 10], [3, 1], 60, 2)) == 40


def test_flow_repeats_only_what_it_must():
    assert sum(route([100, 50], [[0], [0, 1]], [120, 50], 2)) == 170
    # the second source can only be served by the shared pattern
    assert route([100, 50], [[0], [0, 1]], [100, 80], 2) == [100, 80]
    assert route([10], [[0]], [50], 2) == [20]


def cheapest(capacity, members, quotas, passes):
    """Most words that can be routed and their least cost, by trying every way to share every pattern."""
    ways = [[w for w in itertools.product(range(c * passes + 1), repeat=len(own)) if sum(w) <= c * passes]
            for c, own in zip(capacity, members)]
    best = (0, 0)
    for choice in itertools.product(*ways):
        filled = [0] * len(quotas)
        for own, way in zip(members, choice):
            for s, words in zip(own, way):
                filled[s] += words
        if all(f <= q for f, q in zip(filled, quotas)):
            best = min(best, (-sum(filled), sum(cost(sum(w), c, passes) for w, c in zip(choice, capacity))))
    return best


def cost(words, capacity, passes):
    return sum(min(max(words - n * capacity, 0), capacity) * (n + 1) for n in range(passes))


def test_flow_is_the_cheapest():
    rng = random.Random(4)
    for _ in range(60):
        sources = rng.randint(1, 3)
        members = [rng.sample(range(sources), rng.randint(0, min(2, sources))) for _ in range(rng.randint(1, 3))]
        capacity, quotas = [rng.randint(0, 3) for _ in members], [rng.randint(0, 7) for _ in range(sources)]
        for solve in (route, route_apart):
            given = solve(capacity, members, quotas, 2)
            assert (-sum(given), sum(cost(g, c, 2) for g, c in zip(given, capacity))) == cheapest(
                capacity, members, quotas, 2)


def test_many_sources_take_time_in_proportion():
    n, start = 100_000, time.perf_counter()
    assert route_apart([10] * n, [[i] for i in range(n)], [15] * n, 2) == [15] * n
    assert time.perf_counter() - start < 30


def test_more_patterns_than_are_broadcast(spark, monkeypatch):
    rows = [(i, prose(i, 5 + i % 30), str(i % 7)) for i in range(500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    few = sorted(mix_sources(documents, F.array("source")).documents.select("doc_id", "copies").collect())
    monkeypatch.setattr(mixing, "BROADCAST_PATTERNS", 3)
    assert sorted(mix_sources(documents, F.array("source")).documents.select("doc_id", "copies").collect()) == few


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 5 + i % 30), ("a", "b", None)[i % 3]) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(documents, F.array("source"))
    taken = {r["source"]: r["n"] for r in mix.documents.groupBy("source").agg(
        F.sum(F.col("words") * F.col("copies")).alias("n")).collect()}
    targets = mix.sources.collect()
    assert [r["source"] for r in targets] == ["a", "b", None]
    assert all(abs(taken[r["source"]] - r["target"]) <= 20 for r in targets)
    once = sorted(r[0] for r in mix.documents.where("copies = 1").select("doc_id").collect())
    again = mix_sources(documents.repartition(5), F.array("source")).documents.where("copies = 1")
    assert once == sorted(r[0] for r in again.select("doc_id").collect())


def test_overlapping_sources(spark):
    rows = [(i, "w " * 10, [["web"], ["web", "news"], ["news", "web", "web"], []][i % 4]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, held array<string>")
    got = mix_sources(documents, F.col("held"), weights=(1, 1), share=1.0).documents.collect()
    assert all(r["copies"] == 0 for r in got if not r["held"])
    assert sum(r["copies"] * r["words"] for r in got) == 3000


def test_odd_rows(odd_documents, no_documents):
    mixed = mix_sources(odd_documents, F.array("source")).documents
    got = mixed.collect()
    assert len(got) == odd_documents.count() and {c.lower() for c in odd_documents.columns} <= set(mixed.columns)
    assert all(r["words"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in got)
    assert all(0 <= r["copies"] <= 2 for r in got)
    assert mix_sources(no_documents, F.array("source")).documents.collect() == []
