"""Jobs without a SQL statement of their result: brute force and held-out accuracy."""

import numpy as np
import pytest

from scoreline.plans.evaluation import learn_blend, recalibrate_scores, score_cases
from scoreline.plans.params import LATEST_RUN_SQL
from scoreline.plans.sql import LATEST_CTE
from tests.frames import data_folder, duck
from tests.test_evaluation import _pav


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_recalibration_matches_pav_on_tables(spark, sf):
    folder = data_folder(sf)
    con = duck(folder)
    train = con.execute(f"""
        WITH {LATEST_CTE}
        SELECT v.score, o.outcome FROM valid v JOIN cases c USING (case_id)
        JOIN outcomes o USING (case_id)
        WHERE c.split = 'train' AND v.run_id = {LATEST_RUN_SQL}""").fetchall()
    targets = con.execute(f"""
        WITH {LATEST_CTE}
        SELECT v.case_id, v.score FROM valid v JOIN cases c USING (case_id)
        WHERE c.split IN ('public', 'private') AND v.run_id = {LATEST_RUN_SQL}""").fetchall()
    got = {r.case_id: r for r in recalibrate_scores(spark, folder).collect()}
    if not train:
        assert got == {}
        return
    f = _pav(train)
    assert set(got) == {c for c, _ in targets}
    for case_id, score in targets:
        assert got[case_id].score == score
        assert abs(got[case_id].calibrated - f(score)) < 1e-12


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_case_scores_match_pav_on_tables(spark, sf):
    folder = data_folder(sf)
    con = duck(folder)
    blends = dict(con.execute(f"WITH {LATEST_CTE} SELECT case_id, round(avg(score), 12) FROM valid GROUP BY 1").fetchall())
    cases = con.execute("SELECT case_id, split, outcome FROM cases LEFT JOIN outcomes USING (case_id)").fetchall()
    labels = [(c, y) for c, split, y in cases if split == "train" and y is not None]
    f, base = _pav([(blends[c], y) for c, y in labels if c in blends]), np.mean([y for _, y in labels])
    got = {r.case_id: r.score for r in score_cases(spark, folder).collect()}
    assert set(got) == {c for c, *_ in cases}
    for case_id, score in got.items():
        assert abs(score - (f(blends[case_id]) if case_id in blends else base)) < 1e-12


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_learned_blend_is_at_the_minimum(spark, sf):
    folder = data_folder(sf)
    con = duck(folder)
    cases = con.execute("SELECT case_id, split, outcome FROM cases LEFT JOIN outcomes USING (case_id)").fetchall()
    place = {c: i for i, (c, *_) in enumerate(cases)}
    train = np.array([split == "train" and y is not None for _, split, y in cases])
    y = np.array([y == 1 for *_, y in cases])[train].astype(float)
    scores = con.execute(f"WITH {LATEST_CTE} SELECT run_id, case_id, score FROM valid").fetchall()
    runs = sorted({r for r, *_ in scores})
    x = np.full((len(cases), len(runs)), np.nan)
    for run, case_id, score in scores:
        if case_id in place:
            p = min(max(score, 1e-6), 1 - 1e-6)
            x[place[case_id], runs.index(run)] = np.log(p / (1 - p))
    x = x[:, ~np.isnan(x[train]).all(axis=0)]
    x = np.column_stack([np.ones(len(x)), np.nan_to_num(x - np.nanmean(x[train], axis=0))])
    w, penalty = np.zeros(x.shape[1]), np.array([0.0] + [0.01] * (x.shape[1] - 1))
    w[0] = np.log(y.mean() / (1 - y.mean()))
    for _ in range(50):
        s = 1 / (1 + np.exp(-x[train] @ w))
        bend = (x[train].T * (s * (1 - s))) @ x[train] / len(y) + np.diag(penalty)
        w -= np.linalg.solve(bend, x[train].T @ (s - y) / len(y) + penalty * w)
    want = 1 / (1 + np.exp(-x @ w))
    got = {r.case_id: r.score for r in learn_blend(spark, folder).collect()}
    assert set(got) == {c for c, split, _ in cases if split in ("public", "private")}
    assert all(abs(score / want[place[c]] - 1) < 1e-4 for c, score in got.items())


def test_case_scores_rank_held_out_outcomes(spark):
    folder = data_folder("sf0.01")
    scores = {r.case_id: r.score for r in score_cases(spark, folder).collect()}
    con = duck(folder)
    roster = dict(con.execute(
        "SELECT case_id, split FROM cases WHERE split IN ('public', 'private')").fetchall())
    assert set(scores) >= set(roster)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    labels = dict(con.execute("SELECT case_id, outcome FROM outcomes").fetchall())
    held = [(scores[c], labels[c]) for c in roster if c in labels]
    pos = [s for s, y in held if y == 1]
    neg = [s for s, y in held if y == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc > 0.6
