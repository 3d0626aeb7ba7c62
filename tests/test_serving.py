import numpy as np
import pytest
from viewrec.plans import model as md


@pytest.fixture(scope="module")
def trained(spark, sf_small):
    return md.train_from_tables(spark, sf_small)


def test_parameter_search_marks_one_best(spark, trained):
    rows = md.tune_als_params(trained.train, ranks=(2, 4), reg_params=(0.05, 0.5), max_iter=3).collect()
    assert len(rows) == 4 and sum(r.best for r in rows) == 1
    best = next(r for r in rows if r.best)
    assert best.rmse == min(r.rmse for r in rows if r.rmse is not None)


def test_per_row_parity_on_tables(spark, sf_small):
    rows = md.run_als_per_row_parity(spark, sf_small).collect()
    assert rows and len({r.id for r in rows}) == len(rows)
    for r in rows:
        assert abs(r.prediction - md.per_row_prediction(r._views)) < 1e-3


def test_saved_model_scores_like_the_fitted_one(spark, trained, tmp_path):
    path = str(tmp_path / "model")
    md.save_model(trained.model, path)
    again = md.cold_start_scoring(md.load_model(path), trained.test).collect()
    first = md.cold_start_scoring(trained.model, trained.test).collect()
    key = lambda r: (r.user_id, r.nid, r._views, round(r.prediction, 5))
    assert sorted(map(key, again)) == sorted(map(key, first))
