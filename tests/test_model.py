import numpy as np
import pytest
from pyspark.sql import functions as F

from viewrec.plans import interactions as it
from viewrec.plans import model as md


@pytest.fixture(scope="module")
def trained(spark, sf_small):
    return md.train_from_tables(spark, sf_small)


#: Blocks and chunks small enough that both sides have several of each.
SMALL = {"block_rows": 40, "chunk_rows": 16}


def _vectors(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


def test_split_is_repeatable_and_complete(spark, sf_small, trained):
    again = md.train_test_split(trained.ratings.repartition(5)).select("id", "split")
    first = trained.split.select("id", "split")
    assert sorted(first.collect()) == sorted(again.collect())
    assert first.count() == trained.ratings.count()


def test_factors_solve_normal_equations(trained):
    users = _vectors(trained.model.userFactors)
    items = _vectors(trained.model.itemFactors)
    train = trained.train.select("user_id", "nid", "_views").collect()
    by_user = {}
    for r in train:
        by_user.setdefault(r.user_id, []).append((r.nid, float(r._views)))
    assert set(users) == set(by_user)
    for u, cells in list(by_user.items())[:50]:
        y = np.stack([items[i] for i, _ in cells])
        r = np.array([v for _, v in cells])
        a = y.T @ y + md.REG_PARAM * len(cells) * np.eye(md.RANK)
        x = np.linalg.solve(a, y.T @ r)
        assert np.allclose(x, users[u], rtol=1e-3, atol=1e-3)


def test_top_k_matches_brute_force(trained):
    users = _vectors(trained.model.userFactors)
    items = _vectors(trained.model.itemFactors)
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    recs = md.recommend_top_k(trained.model, 5, **SMALL).collect()
    assert len(recs) == len(users)
    for r in recs[:50]:
        scores = mat @ users[r.user_id]
        got = [e.nid for e in r.recommendations]
        assert len(got) == min(5, len(ids))
        kth = np.sort(scores)[::-1][len(got) - 1]
        assert all(scores[np.searchsorted(ids, g)] >= kth - 1e-4 for g in got)


def test_unseen_and_similar_match_brute_force(trained):
    users = _vectors(trained.model.userFactors)
    items = _vectors(trained.model.itemFactors)
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    seen = {}
    for r in trained.ratings.select("user_id", "nid").collect():
        seen.setdefault(r.user_id, set()).add(r.nid)
    unseen = md.recommend_unseen(trained.model, trained.ratings, 7, **SMALL).collect()
    assert sorted(r.user_id for r in unseen) == sorted(users)
    for r in unseen:
        scores = mat @ users[r.user_id]
        allowed = [(s, i) for s, i in zip(scores, ids) if i not in seen.get(r.user_id, set())]
        got = [e.nid for e in r.recommendations]
        assert len(got) == min(7, len(allowed))
        assert not set(got) & seen.get(r.user_id, set())
        ratings = [e.rating for e in r.recommendations]
        assert ratings == sorted(ratings, reverse=True)
        if got:
            best = sorted((s for s, _ in allowed), reverse=True)[len(got) - 1]
            assert min(ratings) >= best - 1e-4
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    sims = md.similar_items(trained.model, 3, **SMALL).collect()
    per = {}
    for r in sims:
        per.setdefault(r.nid, []).append(r)
    for nid, rows in list(per.items())[:50]:
        i = np.searchsorted(ids, nid)
        s = unit @ unit[i]
        s[i] = -np.inf
        want = np.sort(s)[::-1][:3]
        got = sorted((r.similarity for r in rows), reverse=True)
        assert np.allclose(got, want, atol=1e-4)
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_user_who_saw_everything_gets_an_empty_list(trained):
    some = trained.model.userFactors.limit(1).select(F.col("id").cast("long").alias("user_id"))
    all_items = trained.model.itemFactors.select(F.col("id").cast("long").alias("nid"))
    user = some.first().user_id
    ratings = all_items.withColumn("user_id", F.lit(user))
    lists = md.recommend_unseen(trained.model, ratings, 3, **SMALL)
    assert [r.recommendations for r in lists.where(F.col("user_id") == user).collect()] == [[]]


def test_fold_in_matches_brute_force(trained):
    items = _vectors(trained.model.itemFactors)
    known = set(_vectors(trained.model.userFactors))
    out = {r.user_id: np.array(r.features) for r in
           md.fold_in_users(trained.model.itemFactors, trained.ratings, trained.model.userFactors).collect()}
    cells = {}
    for r in trained.ratings.collect():
        if r.user_id not in known and r.nid in items:
            cells.setdefault(r.user_id, []).append((r.nid, float(r._views)))
    assert set(out) == set(cells)
    for u, cs in cells.items():
        y = np.stack([items[i] for i, _ in cs])
        r = np.array([v for _, v in cs])
        x = np.linalg.solve(y.T @ y + md.REG_PARAM * len(cs) * np.eye(md.RANK), y.T @ r)
        assert np.allclose(out[u], x, rtol=1e-3, atol=1e-3)


def test_holdout_and_precision(trained):
    scored = md.cold_start_scoring(trained.model, trained.test)
    assert scored.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    row = md.holdout_rmse(scored, trained.test).first()
    preds = scored.collect()
    assert row.n_test == trained.test.count() and row.n_scored == len(preds)
    if preds:
        want = np.sqrt(np.mean([(p._views - p.prediction) ** 2 for p in preds]))
        assert abs(row.rmse - want) < 1e-4
    p = md.precision_at_k(md.recommend_top_k(trained.model, 10), trained.test, 10).first()
    assert p.users >= 0 and (p.users == 0 or 0 <= p.precision <= 1)


def test_per_row_closed_form(spark):
    # made-up extract lines for the test: one rating per line
    rows = [("u:%d" % i, "1", str(i), str(v)) for i, v in enumerate([1, 2, 3, 4, 5, 1, 2, 0, -2])]
    df = spark.createDataFrame(rows, "_uid STRING, _type STRING, _nid STRING, _views STRING")
    prepared = it.prepare_interactions_per_row(df)
    from viewrec.functions.counts import parse_view_count
    ratings = prepared.withColumn("_views", parse_view_count("_views")).select("id", "user_id", "nid", "_views")
    model = md.fit_als(ratings)
    scored = model.transform(ratings.select("id", F.col("user_id").cast("int"), F.col("nid").cast("int"), "_views"))
    for r in scored.collect():
        assert abs(r.prediction - md.per_row_prediction(r._views)) < 1e-3
    assert abs(md.per_row_prediction(1) - 0.9899) < 1e-4 and abs(md.per_row_prediction(5) - 4.9978) < 1e-4


def test_implicit_model_ranks_viewed_items_higher(spark, trained):
    ratings = trained.ratings.where(F.col("_views") >= 1)
    model = md.fit_als(ratings, md.ModelSettings(implicit=True, alpha=1.0))
    users = _vectors(model.userFactors)
    items = _vectors(model.itemFactors)
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    seen = {}
    for r in ratings.select("user_id", "nid").collect():
        seen.setdefault(r.user_id, set()).add(r.nid)
    wins = []
    for u, vec in users.items():
        scores = mat @ vec
        mask = np.isin(ids, list(seen[u]))
        if mask.all():
            continue
        wins.append(scores[mask].mean() > scores[~mask].mean())
    assert np.mean(wins) > 0.9
    lists = md.recommend_top_k(model, 5).collect()
    assert all(len({e.nid for e in r.recommendations}) == min(5, len(ids)) for r in lists)


def test_precision_at_k_matches_brute_force(trained):
    lists = md.recommend_top_k(trained.model, 10)
    row = md.precision_at_k(lists, trained.test, 10).first()
    held = {}
    for r in trained.test.select("user_id", "nid").collect():
        held.setdefault(r.user_id, set()).add(r.nid)
    precision, recall = [], []
    for r in lists.collect():
        items = held.get(r.user_id)
        if not items:
            continue
        hits = len({e.nid for e in r.recommendations} & items)
        precision.append(hits / 10)
        recall.append(hits / len(items))
    assert row.users == len(precision)
    if precision:
        assert abs(row.precision - np.mean(precision)) < 1e-9 and abs(row.recall - np.mean(recall)) < 1e-9


def test_precision_at_k_finds_the_lists_once(spark):
    found = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            found.add(len(batch))
            yield batch

    lists = spark.createDataFrame([(1, [(5, 2.0), (6, 1.0)]), (2, [(5, 1.0)]), (3, []), (4, [(7, 1.0)])],
                                  "user_id int, recommendations array<struct<nid: int, rating: float>>")
    test = spark.createDataFrame([(1, 6), (1, 6), (1, 8), (2, 9), (3, 5), (9, 5)], "user_id long, nid long")
    row = md.precision_at_k(lists.mapInPandas(count, lists.schema), test, 2).first()
    assert (row.users, round(row.precision, 9), round(row.recall, 9)) == (3, round(0.5 / 3, 9), round(0.5 / 3, 9))
    assert found.value == 4


def test_split_share_on_a_large_table(spark):
    import os
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    split = md.run_train_test_split(spark, sf)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total >= 10000 and abs(counts["test"] / total - 0.2) <= 0.01
