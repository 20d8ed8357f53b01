"""Inferred outcomes against the same model written out case by case, and against outcomes held back."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.operators.judging import GRADE_WIDTH, LOWEST_GRADE, PRIOR_CASES, infer_outcomes, judge_runs
from scoreline.operators.latest import pick_latest, valid_only
from scoreline.sources.tables import Tables
from tests.frames import data_folder

SCORES, OUTCOMES = "run_id long, case_id long, score double", "case_id long, outcome int"


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def made_up_rows():
    dice = np.random.default_rng(8)
    outcome = {case: int(dice.random() < 0.3) for case in range(400)}
    shared = dice.normal(size=400)
    scores = {(run, case): sigmoid(-2 + 2 * y + shared[case] + dice.normal(0, noise))
              for run, noise in [(4, 0.5), (7, 1.0), (9, 3.0)] for case, y in outcome.items() if dice.random() < 0.8 and case != 5}
    return scores | {(4, 6): 0.0, (7, 6): 1.0}, {case: y for case, y in outcome.items() if case % 4 and case != 5}


def fitted_by_hand(scores, known, cases):
    """Grade shares by plain counting, trust by bisection, repeated until nothing moves."""
    grades = {key: math.floor(math.log((p := min(max(s, 1e-6), 1 - 1e-6)) / (1 - p)) / GRADE_WIDTH) - LOWEST_GRADE
              for key, s in scores.items()}
    share = sum(known.values()) / len(known)
    base = math.log(share / (1 - share))
    belief = {case: known.get(case, share) for case in cases}
    for _ in range(60):
        counts = [Counter(), Counter()]
        for (run, case), grade in grades.items():
            for y, weight in enumerate((1 - belief[case], belief[case])):
                counts[y][run, grade] += weight
        totals = [Counter(), Counter()]
        for y in (0, 1):
            for (run, _), n in counts[y].items():
                totals[y][run] += n

        def shares(run, grade, left_out=None):
            n = [counts[y][run, grade] - (y == left_out) for y in (0, 1)]
            size = [totals[y][run] - (y == left_out) for y in (0, 1)]
            return [(n[y] + PRIOR_CASES * sum(n) / sum(size)) / (size[y] + PRIOR_CASES) for y in (0, 1)]

        evidence = Counter()
        for (run, case), grade in grades.items():
            zero, one = shares(run, grade, known.get(case))
            evidence[case] += math.log(one / zero) if zero > 1e-12 else 0.0
        low, high = 0.0, 1.0
        for _ in range(50):
            trust = (low + high) / 2
            rising = sum((y - sigmoid(base + trust * evidence[case])) * evidence[case] for case, y in known.items()) > 0
            low, high = (trust, high) if rising else (low, trust)
        belief = {case: known.get(case, sigmoid(base + trust * evidence[case])) for case in cases}
    return belief, {(run, grade): shares(run, grade) for (run, _), grade in grades.items()}, trust


def test_the_fit_equals_plain_counting(spark):
    scores, known = made_up_rows()
    valid = spark.createDataFrame([(*key, float(s)) for key, s in scores.items()] + [(4, 9999, 0.5)], SCORES)
    valid = valid.where("case_id < 9999")
    outcomes = spark.createDataFrame(list(known.items()), OUTCOMES)
    cases = spark.range(400).select(F.col("id").alias("case_id"), F.lit("x").alias("outcome"), F.lit(1).alias("votes"))
    belief, table, trust = fitted_by_hand(scores, known, range(400))
    assert 0.05 < trust < 0.95
    got = {r.case_id: r for r in infer_outcomes(valid, outcomes, cases).collect()}
    assert set(got) == set(range(400)) - set(known)
    for case, row in got.items():
        assert row.n_runs == sum(c == case for _, c in scores)
        assert row.probability == pytest.approx(belief[case], abs=1e-5)
    assert got[5].n_runs == 0 and got[5].probability == pytest.approx(sum(known.values()) / len(known))

    rates = {(r.run_id, r.grade): r for r in judge_runs(valid, outcomes, cases).collect()}
    assert set(rates) == set(table)
    for key, row in rates.items():
        assert (row.share_of_0, row.share_of_1) == pytest.approx(table[key], abs=1e-5)
        assert 0 <= row.from_score < row.to_score <= 1


def test_nothing_to_learn_from(spark):
    valid = spark.createDataFrame([(1, 1, 0.2), (1, 2, 0.4)], SCORES)
    cases = spark.range(4).withColumnRenamed("id", "case_id")
    for rows in ([], [(1, 1)], [(1, 0), (2, 0)]):
        outcomes = spark.createDataFrame(rows, OUTCOMES)
        assert infer_outcomes(valid, outcomes, cases).count() == judge_runs(valid, outcomes, cases).count() == 0
    outcomes = spark.createDataFrame([(1, 1), (2, 0)], OUTCOMES)
    got = infer_outcomes(valid.limit(0), outcomes, cases).collect()
    assert sorted(tuple(r) for r in got) == [(0, 0, 0.5), (3, 0, 0.5)]


def test_outcomes_held_back_are_told_better_than_by_their_share(spark):
    # The smaller tables hold back only some ten cases with outcome 1, too few to compare by.
    t = Tables(spark, data_folder("sf0.1"))
    valid = valid_only(pick_latest(t.predictions)).select("run_id", "case_id", "score")
    held = F.crc32(F.col("case_id").cast("string")) % 4 == 0
    inferred = infer_outcomes(valid, t.outcomes.where(~held), t.cases)
    rows = inferred.join(t.outcomes.where(held), "case_id").collect()
    y, p = np.array([r.outcome for r in rows]), np.array([r.probability for r in rows])
    share = t.outcomes.where(~held).agg(F.avg("outcome")).first()[0]

    def loss(q):
        return -np.mean(np.where(y == 1, np.log(q), np.log(1 - q)))

    assert loss(p) < loss(np.full(len(y), share))
    assert 0.5 < p.sum() / y.sum() < 2
