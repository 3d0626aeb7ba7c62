import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import assert_same_rows, duck_for
from viewrec.plans import approx as ap


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_visitors_per_item(spark, folder):
    exact = {(c, i): n for c, i, n in duck_for(folder).execute(ap.EXACT_DISTINCT_VISITORS_PER_ITEM_SQL).fetchall()}
    est = {(r.code, r.item): r.visitors_est for r in ap.run_approx_distinct_visitors_per_item(spark, folder).collect()}
    assert set(est) == set(exact)
    rel = [abs(est[k] - n) / n for k, n in exact.items()]
    assert np.mean([r <= 0.05 for r in rel]) >= 0.95 and max(rel) <= 0.15
    assert all(abs(est[k] - n) <= 1 for k, n in exact.items() if n <= 100)


def test_daily_visitors(spark, folder):
    exact = {d: (e, n) for d, e, n in duck_for(folder).execute(ap.EXACT_DAILY_VISITORS_SQL).fetchall()}
    got = {r.date: (r.events, r.visitors_est) for r in ap.run_approx_daily_visitors(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, (e, n) in exact.items():
        assert got[d][0] == e and abs(got[d][1] - n) <= 0.03 * n


def test_quantiles(spark, folder):
    pop = {}
    for code, _, v in duck_for(folder).execute(ap.EXACT_VIEWS_PER_VISITOR_SQL).fetchall():
        pop.setdefault(code, []).append(v)
    rows = ap.run_approx_views_per_visitor_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(pop)
    for r in rows:
        vals = sorted(pop[r.code])
        n = len(vals)
        lo, hi = (r.q - 0.01) * n, (r.q + 0.01) * n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and any(lo - 1 <= k <= hi + 1 for k in ranks)


def test_top_items_guarantees(spark, folder):
    exact = {(c, i): n for c, i, n in duck_for(folder).execute(ap.EXACT_ITEM_VIEWS_SQL).fetchall()}
    total = sum(exact.values())
    for phi in (0.001, 0.01, 0.05):
        got = {(r.code, r.item): r.views_est for r in
               ap.approx_top_items(ap.page_views_table(spark, folder), phi).collect()}
        for k, n in exact.items():
            if n > phi * total:
                assert k in got
            if n < phi * total / 2:
                assert k not in got
        for k, e in got.items():
            assert exact[k] <= e <= exact[k] + phi * total / 2


def test_co_viewed(spark, folder):
    assert_same_rows(ap.run_co_viewed_items(spark, folder), duck_for(folder), ap.CO_VIEWED_ITEMS_SQL)
