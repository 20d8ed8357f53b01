"""AUC intervals, the choice of runs and outcome delays against direct computation."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from scoreline.operators import intervals, selection
from scoreline.operators.delays import outcome_delay
from scoreline.operators.intervals import auc_intervals
from scoreline.operators.selection import select_runs


def auc(rows):
    pos, neg = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg)) if pos and neg else None


@pytest.mark.parametrize("bins", [1000, 60])
def test_intervals_hold_the_middle_of_plain_draws(spark, monkeypatch, bins):
    monkeypatch.setattr(intervals, "BINS", bins)
    dice = random.Random(5)
    groups = {g: [(round(dice.random() + 0.3 * y, digits), y) for y in (int(dice.random() < share) for _ in range(n))]
              for g, (n, share, digits) in enumerate([(8, 0.4, 1), (150, 0.1, 2), (400, 0.2, 9)])}
    groups[3], groups[4] = [(0.5, 1)], [(0.2, 0), (0.2, 1)]
    rows = [(g, s, y) for g, found in groups.items() for s, y in found]
    got = {r.g: r for r in auc_intervals(spark.createDataFrame(rows, "g int, score double, outcome int"), ["g"]).collect()}
    assert (got[3].auc, got[3].lower, got[3].upper) == (None, None, None)
    assert (got[4].auc, got[4].lower, got[4].upper) == (0.5, 0.5, 0.5)
    for g in (0, 1, 2):
        assert got[g].auc == pytest.approx(auc(groups[g]), abs=1e-12)
        draws = np.array([a for a in (auc(dice.choices(groups[g], k=len(groups[g]))) for _ in range(3000)) if a is not None])
        low, high = got[g].lower, got[g].upper
        assert (draws < low - 1e-9).mean() <= 0.04 and (draws <= low + 1e-9).mean() >= 0.01
        assert (draws > high + 1e-9).mean() <= 0.04 and (draws >= high - 1e-9).mean() >= 0.01


def greedy(rows):
    outcomes = {case: y for _, case, _, y in rows}
    rate = sum(outcomes.values()) / len(outcomes)
    chosen, last = [], None
    while True:
        found = {}
        for run in sorted({r for r, *_ in rows} - set(chosen)):
            scores = {case: [] for case in outcomes}
            for r, case, score, _ in rows:
                if r in (*chosen, run):
                    scores[case].append(score)
            found[run] = auc([(round(sum(s) / len(s) if s else rate, 12), outcomes[case]) for case, s in scores.items()])
        if not found or (last is not None and max(found.values()) <= last + 1e-9):
            return chosen
        run = min(r for r, a in found.items() if a >= max(found.values()) - 1e-9)
        chosen.append(run)
        last = found[run]


def test_runs_are_chosen_greedily(spark):
    dice = random.Random(9)
    outcomes = [int(dice.random() < 0.3) for _ in range(120)]
    rows = [(run, case, round(min(1.0, max(0.0, 0.3 * y + dice.gauss(0.3, noise))), 3), y)
            for run, noise in enumerate([0.2, 0.25, 0.3, 0.6]) for case, y in enumerate(outcomes) if dice.random() < 0.7]
    rows += [(7, case, score, y) for run, case, score, y in rows if run == 0]  # a copy never beats its original
    schema = "run_id long, case_id long, score double, outcome int"
    got = sorted(select_runs(spark.createDataFrame(rows, schema)).collect())
    assert [r.run_id for r in got] == greedy(rows)
    assert len(got) > 1 and [r.step for r in got] == list(range(1, len(got) + 1))
    assert len(select_runs(spark.createDataFrame(rows, schema), max_runs=1).collect()) == 1
    one_sided = spark.createDataFrame([(1, 1, 0.5, 0), (1, 2, 0.6, 0)], schema)
    assert select_runs(one_sided).count() == select_runs(one_sided.limit(0)).count() == 0


@pytest.mark.parametrize("bins", [4, 10_000])
def test_only_runs_that_may_be_best_are_compared_exactly(spark, monkeypatch, bins):
    dice = random.Random(4)
    outcomes = [int(dice.random() < 0.3) for _ in range(150)]
    rows = [(run, case, min(1.0, max(0.0, 0.3 * y + dice.gauss(0.3, noise))), y)
            for run, noise in enumerate([0.1, 0.3, 0.5, 0.9, 0.9]) for case, y in enumerate(outcomes) if dice.random() < 0.6]
    compared, exact = [], selection.binary_metrics
    monkeypatch.setattr(selection, "BINS", bins)
    monkeypatch.setattr(selection, "binary_metrics", lambda found, by: compared.append(
        found.select("candidate").distinct().count()) or exact(found, by))
    got = sorted(select_runs(spark.createDataFrame(rows, "run_id long, case_id long, score double, outcome int")).collect())
    assert [r.run_id for r in got] == greedy(rows)
    if bins > 4:
        assert compared[0] == 1


def test_waiting_cases_count_as_long_as_they_waited(spark):
    start = datetime(2026, 3, 1)
    cases = spark.createDataFrame([(i, "train" if i < 5 else "public", start) for i in range(6)],
                                  "case_id long, split string, opened_at timestamp_ntz")
    hours = {0: -5, 1: 47, 2: 48, 99: 80}  # case 99 is not listed, but sets the end
    outcomes = spark.createDataFrame([(i, start + timedelta(hours=h)) for i, h in hours.items()],
                                     "case_id long, observed_at timestamp_ntz")
    got = sorted(outcome_delay(cases, outcomes).collect())
    assert [(r.split, r.days, r.waiting, r.observed) for r in got] == [("train", 0, 5, 1), ("train", 1, 4, 1), ("train", 2, 3, 1)]
    assert [r.share for r in got] == pytest.approx([0.2, 0.4, 0.6])
    assert outcome_delay(cases, outcomes.limit(0)).count() == 0
