"""AUC, KS and isotonic recalibration against brute force on built rows."""

import bisect
import random
from collections import defaultdict

from scoreline.operators.calibration import apply_blocks, isotonic_blocks
from scoreline.operators.evaluation import binary_metrics
from scoreline.operators.ranking import rank_within_run


def test_auc_matches_all_pairs(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 2), int(rng.random() < 0.3)) for g in (1, 2) for _ in range(300)]
    rows += [(3, 0.5, 1), (3, 0.5, 0)]
    rows += [(4, 0.2, 1)]
    got = {r.g: r for r in binary_metrics(
        spark.createDataFrame(rows, "g long, score double, outcome int"), ["g"]).collect()}
    for g in (1, 2, 3, 4):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        if not pos or not neg:
            assert got[g].auc is None
            continue
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert abs(got[g].auc - wins / (len(pos) * len(neg))) < 1e-12


def test_auc_over_many_short_stretches(spark):
    rng = random.Random(5)
    # Made-up groups, one of them without a name; a task then reads its scores three at a time.
    rows = [(g, rng.random(), int(rng.random() < 0.4)) for g in ("a", "b", None) for _ in range(90)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        got = {r.g: r.auc for r in binary_metrics(
            spark.createDataFrame(rows, "g string, score double, outcome int"), ["g"]).collect()}
    finally:
        spark.conf.set(size, before)
    for g in ("a", "b", None):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        assert abs(got[g] - sum(p > q for p in pos for q in neg) / (len(pos) * len(neg))) < 1e-12


def test_metrics_store_no_copy_of_the_scores(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("the scores were stored")

    rows = spark.createDataFrame([(1, 0.2, 0), (1, 0.7, 1)], "g long, score double, outcome int")
    monkeypatch.setattr(type(rows), "checkpoint", refuse)
    assert binary_metrics(rows, ["g"]).first().auc == 1.0


def test_ranks_share_ties(spark):
    rows = [(1, c, s) for c, s in enumerate([0.5, 0.5, 0.1, 0.9, 0.5])] + [(2, 0, 0.3)]
    got = {(r.run_id, r.case_id): r for r in rank_within_run(
        spark.createDataFrame(rows, "run_id long, case_id long, score double")).collect()}
    assert got[(1, 3)].rank == 1 and got[(1, 0)].rank == 2 and got[(1, 4)].rank == 2
    assert got[(1, 2)].rank == 5 and got[(1, 2)].pct_rank == 0.0
    assert got[(1, 0)].pct_rank == 1 / 4 and got[(1, 3)].pct_rank == 1.0
    assert got[(2, 0)].rank == 1 and got[(2, 0)].pct_rank == 0.0


def _pav(points):
    agg = defaultdict(lambda: [0.0, 0])
    for s, y in points:
        agg[s][0] += y
        agg[s][1] += 1
    xs = sorted(agg)
    blocks = []
    for x in xs:
        blocks.append([agg[x][0], agg[x][1], [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            b = blocks.pop()
            blocks[-1][0] += b[0]
            blocks[-1][1] += b[1]
            blocks[-1][2] += b[2]
    fit = {x: b[0] / b[1] for b in blocks for x in b[2]}
    return lambda s: fit[xs[max(bisect.bisect_right(xs, s) - 1, 0)]]


def test_isotonic_step_map_matches_pav(spark):
    rng = random.Random(11)
    train = [(round(rng.random(), 2), int(rng.random() < 0.2 + 0.5 * i / 500)) for i in range(500)]
    df = spark.createDataFrame(train, "score double, outcome int")
    f = _pav(train)
    probe = [(i, v) for i, v in enumerate([-1.0, 0.0, 0.005, 0.333, 0.5, 0.99, 1.0, 2.0])]
    probe += [(100 + i, s) for i, (s, _) in enumerate(train)]
    for slices, fan_in in [(8, 64), (16, 2), (1, 64)]:
        blocks = isotonic_blocks(df, slices=slices, fan_in=fan_in)
        got = apply_blocks(spark.createDataFrame(probe, "case_id long, score double"), blocks)
        rows = got.collect()
        assert len(rows) == len(probe)
        for r in rows:
            assert abs(r.calibrated - f(r.score)) < 1e-12


def test_ks_drift_matches_direct_ecdf_gap(spark):
    import datetime as dt

    from scoreline.operators.distribution import ks_drift

    rng = random.Random(5)
    t0 = dt.datetime(2026, 1, 1)
    runs = [(10, t0), (20, t0 + dt.timedelta(days=1)), (30, t0 + dt.timedelta(days=2)),
            (40, t0 + dt.timedelta(days=3))]
    scores = {10: [round(rng.random(), 2) for _ in range(200)],
              30: [round(rng.random() ** 2, 2) for _ in range(150)],
              40: [0.5] * 20 + [round(rng.random(), 1) for _ in range(30)]}
    valid = spark.createDataFrame(
        [(r, i, s) for r, ss in scores.items() for i, s in enumerate(ss)],
        "run_id long, case_id long, score double")
    got = {r.run_id: r for r in ks_drift(valid, spark.createDataFrame(
        runs, "run_id long, started_at timestamp_ntz")).collect()}
    # run 20 has no valid scores, so run 30 is compared with run 10
    assert {k: v.prev_run_id for k, v in got.items()} == {30: 10, 40: 30}
    for run, prev in [(30, 10), (40, 30)]:
        a, b = scores[run], scores[prev]
        gap = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b))
                  for v in set(a) | set(b))
        assert abs(got[run].ks - gap) < 1e-12
        assert (got[run].n, got[run].n_prev) == (len(a), len(b))
