import numpy as np

from viewrec.operators import vectors
from viewrec.operators.vectors import _tiered_order, best_candidates, top_k_lists


def _uneven(seed: int, rows: int) -> np.ndarray:
    """Made-up vectors of very different lengths."""
    random = np.random.default_rng(seed)
    return (random.normal(size=(rows, 6)) * random.lognormal(0, 1.5, (rows, 1))).astype(np.float32)


def test_many_groups_match_brute_force():
    queries, candidates = _uneven(1, 300), _uneven(2, 20_001)
    scores = queries.astype(float) @ candidates.astype(float).T
    # each query's five best, and some others, must not be listed
    hidden = np.hstack((np.argsort(-scores, axis=1)[:, :5], np.arange(300)[:, None] * 3))
    query = np.repeat(np.arange(300), hidden.shape[1])
    scores[query, hidden.ravel()] = -np.inf
    seen = []
    for rows, found, got in best_candidates(queries, candidates, 20, (query, hidden.ravel()), chunk_rows=64):
        seen += rows.tolist()
        np.testing.assert_allclose(np.sort(got), np.sort(scores[rows])[:, -20:])
        np.testing.assert_allclose(np.take_along_axis(scores[rows], found, 1), got)
    assert sorted(seen) == list(range(300))


def test_long_candidates_come_first():
    rows = _uneven(5, 3001)
    lengths = np.linalg.norm(rows, axis=1)
    order = _tiered_order(rows, lengths, 64)
    assert sorted(order.tolist()) == list(range(3001))
    for end in (64, 128, 256, 512, 1024, 2048):
        assert lengths[order[:end]].min() >= lengths[order[end:]].max()


def test_short_candidates_are_passed_over(monkeypatch):
    candidates = _uneven(7, 50_000)
    candidates[1000:] *= 1e-6
    looked_at, places = [], vectors._places
    monkeypatch.setattr(vectors, "_places", lambda order: looked_at.append(len(order)) or places(order))
    list(best_candidates(_uneven(8, 10), candidates, 5, (np.zeros(0, int), np.zeros(0, int))))
    # after the orders of both sides, the groups that were looked at, of 391
    assert sum(looked_at[2:]) < 100


def test_short_candidates_are_not_grouped(monkeypatch):
    candidates = _uneven(7, 50_000)
    candidates[1000:] *= 1e-6
    grouped, similar_order = [], vectors._similar_order
    monkeypatch.setattr(vectors, "_similar_order", lambda rows, size: grouped.append(len(rows)) or similar_order(rows, size))
    list(best_candidates(_uneven(8, 10), candidates, 5, (np.zeros(0, int), np.zeros(0, int))))
    assert sum(grouped) < 5000


def test_scores_that_single_precision_cannot_tell_apart():
    random = np.random.default_rng(6)
    candidates = (1 + random.integers(0, 9, (5000, 6)) * 2.0**-23).astype(np.float32)
    # the last ones are too large or too small for single precision, or score nothing
    queries = np.vstack((random.normal(size=(20, 6)), np.full((1, 6), 3e38), np.full((1, 6), 1e-40), np.zeros((1, 6))))
    queries = queries.astype(np.float32)
    scores = np.sort(queries.astype(float) @ candidates.astype(float).T)[:, -20:]
    nothing = np.zeros(0, int), np.zeros(0, int)
    for rows, _, got in best_candidates(queries, candidates, 20, nothing):
        np.testing.assert_allclose(np.sort(got), scores[rows], rtol=1e-13, atol=1e-15)


def test_each_query_has_one_row_with_its_whole_list(spark):
    def table(rows):
        return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id int, features array<float>")

    queries, candidates = _uneven(3, 30), _uneven(4, 500)
    want = np.argsort(-(queries.astype(float) @ candidates.astype(float).T), axis=1)[:, :7]
    for rows in (100, 1000):
        lists = top_k_lists(table(queries), table(candidates), 7, block_rows=rows).collect()
        assert {r["qid"]: [e["cid"] for e in r["best"]] for r in lists} == dict(enumerate(want.tolist()))
        assert len(lists) == 30
    assert top_k_lists(table(queries), table(candidates).where("false"), 7).count() == 0
