"""Approximate quantiles and distinct counts within their stated error."""

import math

from scoreline.plans import runs as R
from tests.frames import data_folder, duck

from scoreline.plans.sql import LATEST_CTE


def test_quantiles_within_rank_tolerance(spark):
    folder = data_folder("sf0.01")
    got = R.score_quantiles_approx(spark, folder).collect()
    con = duck(folder)
    scores = {}
    for run_id, score in con.execute(f"WITH {LATEST_CTE} SELECT run_id, score FROM valid").fetchall():
        scores.setdefault(run_id, []).append(score)
    assert {r.run_id for r in got} == set(scores)
    for r in got:
        s = sorted(scores[r.run_id])
        n = len(s)
        assert r.n == n
        exact_rank = max(1, math.ceil(r.p * n))
        lo = s.index(r.value) + 1
        hi = n - s[::-1].index(r.value)
        tol = max(1, math.ceil(0.001 * n))
        assert lo - tol <= exact_rank <= hi + tol


def test_distinct_cases_within_five_percent(spark):
    folder = data_folder("sf0.01")
    got = {r.run_id: r.approx_cases for r in R.distinct_cases_approx(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT run_id, count(DISTINCT case_id) FROM predictions GROUP BY run_id").fetchall())
    assert set(got) == set(exact)
    for run, n in exact.items():
        assert (got[run] == 0) if n == 0 else abs(got[run] - n) <= 0.05 * n
