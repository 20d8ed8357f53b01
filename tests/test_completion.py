"""Filled-in scores against the dense normal distribution that the model implies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.operators.completion import complete_scores, fit_scales

SCHEMA = "run_id long, case_id long, score double"


def made_up_scores():
    dice = np.random.default_rng(4)
    level = dice.normal(size=90)
    rows = {(run, case): float(1 / (1 + np.exp(-(base + slope * level[case] + dice.normal(0, noise)))))
            for run, base, slope, noise in [(3, -3, 1.5, 0.3), (5, -1, 1, 0.5), (9, -4, 2, 0.4), (12, 0, -1.5, 0.4)]
            for case in range(90) if dice.random() < 0.8 and case != 7}
    return rows | {(20, 2): 0.0}


def penalised_likelihood(scores, runs, base, slope, variance):
    total = -(np.log(variance) + 1 / variance).sum() / 2
    for case in {case for _, case in scores}:
        own = [i for i, run in enumerate(runs) if (run, case) in scores]
        p = np.clip([scores[runs[i], case] for i in own], 1e-6, 1 - 1e-6)
        gap = np.log(p / (1 - p)) - base[own]
        spread = np.outer(slope[own], slope[own]) + np.diag(variance[own])
        total -= (np.linalg.slogdet(spread)[1] + gap @ np.linalg.solve(spread, gap)) / 2
    return total


def test_missing_scores_come_from_the_likeliest_model(spark):
    scores = made_up_scores()
    valid = spark.createDataFrame([(*key, s) for key, s in scores.items()] + [(3, 500, 0.9), (77, 501, 0.9)], SCHEMA)
    cases = spark.createDataFrame([(i, ("train", "public", "private")[i % 3]) for i in range(90)], "case_id long, split string")
    table = valid.join(cases, "case_id").groupBy("case_id").agg(
        F.map_from_entries(F.collect_list(F.struct("run_id", "score"))).alias("given"))
    fit = fit_scales(table)
    assert fit.run_ids == [3, 5, 9, 12, 20]
    found = np.array([fit.base, fit.slope, fit.variance])
    best = penalised_likelihood(scores, fit.run_ids, *found)
    for place in np.ndindex(found.shape):
        for step in (-0.003, 0.003):
            moved = found.copy()
            moved[place] += step
            assert penalised_likelihood(scores, fit.run_ids, *moved) < best

    got = {(r.run_id, r.case_id): r for r in complete_scores(valid, cases).collect()}
    assert set(got) == {(run, case) for run in fit.run_ids for case in range(90) if case % 3}
    for (run, case), row in got.items():
        assert row.filled == ((run, case) not in scores)
        if not row.filled:
            assert row.score == scores[run, case]
            continue
        own = [i for i, r in enumerate(fit.run_ids) if (r, case) in scores]
        p = np.clip([scores[fit.run_ids[i], case] for i in own], 1e-6, 1 - 1e-6)
        spread = np.outer(fit.slope[own], fit.slope[own]) + np.diag(fit.variance[own])
        level = fit.slope[own] @ np.linalg.solve(spread, np.log(p / (1 - p)) - fit.base[own]) if own else 0.0
        at = fit.run_ids.index(run)
        assert row.score == pytest.approx(1 / (1 + np.exp(-(fit.base[at] + fit.slope[at] * level))), rel=1e-5)


def test_nothing_to_fill_from(spark):
    cases = spark.createDataFrame([(1, "public")], "case_id long, split string")
    assert complete_scores(spark.createDataFrame([], SCHEMA), cases).count() == 0
    valid = spark.createDataFrame([(1, 1, 0.25)], SCHEMA)
    assert [tuple(r) for r in complete_scores(valid, cases).collect()] == [(1, 1, 0.25, False)]
    assert complete_scores(valid, cases.limit(0)).count() == 0
