"""Probable outcomes of cases that have none yet, with the runs as judges.

A run's score is a vote for a grade, a step of log odds.  A run is judged by how often
it gives each grade to cases with outcome 1 and to those with outcome 0:

    log odds = base + trust * sum over runs of log(share among 1 / share among 0)

Runs resemble one another, so their evidence counts less than that of independent
judges: ``trust``, from 0 to 1, makes the known outcomes as likely as possible, each
by the shares among all other cases, since a case would confirm its own.  The fit is
expectation-maximisation: cases without an outcome count among both, by their present
probability.  Each step is one pass over the cases that returns a few sums per grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.weighted_blend import CLIP
from scoreline.session import shared_root

#: Width of a grade in log odds.
GRADE_WIDTH = 0.5
LOWEST_GRADE = int(np.floor(np.log(CLIP / (1 - CLIP)) / GRADE_WIDTH))
GRADES = -2 * LOWEST_GRADE
#: A run's shares among either outcome start from this many cases graded as all its cases are.
PRIOR_CASES = 10.0
#: The fit ends when no evidence moves further than this in a step.
TOLERANCE = 1e-6
MAX_STEPS = 200
#: Trust changes by no more than this in a step.
_STRIDE = 0.2


@dataclass
class Judges:
    """What the grades of each run say; ``counts`` of cases is (2 outcomes, runs, grades)."""

    run_ids: list[int]
    base: float
    trust: float
    counts: np.ndarray

    def shares(self, without: int | None = None) -> np.ndarray:
        """Share of each grade by outcome and run, leaving out one case of outcome ``without`` in that grade."""
        gone = np.zeros((2, 1, 1))
        if without is not None:
            gone[without] = 1
        counts = np.maximum(self.counts - gone, 0)
        sizes = np.maximum(self.counts.sum(axis=2, keepdims=True) - gone, 0)
        overall = counts.sum(axis=0) / np.maximum(sizes.sum(axis=0), 1)
        return (counts + PRIOR_CASES * overall) / (sizes + PRIOR_CASES)

    def evidence(self, without: int | None = None) -> np.ndarray:
        """Log of share among 1 over share among 0 by run and grade; 0 for grades not given."""
        zero, one = self.shares(without)
        return np.log(np.where(zero > 0, one, 1) / np.where(zero > 0, zero, 1))


def infer_outcomes(valid: DataFrame, outcomes: DataFrame, cases: DataFrame) -> DataFrame:
    """(case_id, n_runs, probability) for every case without an outcome.

    ``valid`` has run_id, case_id and score, one row per run and case.  ``probability``
    is that of outcome 1; a case that no run scored has the share of 1 among the known outcomes.
    Without both outcomes among the known ones there is nothing to learn from and no
    row is returned.
    """
    table, judges = _judged_cases(valid, outcomes, cases)
    if judges is None:
        return table.sparkSession.createDataFrame([], "case_id bigint, n_runs int, probability double")

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = judges.evidence().ravel()
        for batch in batches:
            place, case = _votes(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["case_id"], pa.array(np.bincount(case, minlength=len(batch)), pa.int32()),
                 pa.array(_probability(judges, _add_up(evidence[place], case, len(batch))))],
                names=["case_id", "n_runs", "probability"])

    return table.where(F.col("outcome").isNull()).select(F.col("case_id").cast("bigint"), "votes").mapInArrow(
        infer, "case_id bigint, n_runs int, probability double")


def judge_runs(valid: DataFrame, outcomes: DataFrame, cases: DataFrame) -> DataFrame:
    """(run_id, grade, from_score, to_score, share_of_1, share_of_0) for every grade that a run gives.

    The shares say how many of the cases with outcome 1, and with outcome 0, get this
    grade from the run, which is a score from ``from_score`` up to, not including, ``to_score``.
    There is no row if either outcome is missing among the known ones.
    """
    table, judges = _judged_cases(valid, outcomes, cases)
    rows = []
    if judges is not None:
        bounds = 1 / (1 + np.exp(-GRADE_WIDTH * (np.arange(GRADES + 1) + LOWEST_GRADE)))
        # The outermost grades also hold the scores beyond them.
        bounds[0], bounds[-1] = 0.0, 1.0
        zero, one = judges.shares()
        rows = [(judges.run_ids[run], grade, float(bounds[grade]), float(bounds[grade + 1]),
                 float(one[run, grade]), float(zero[run, grade])) for run, grade in np.argwhere(zero > 0).tolist()]
    return table.sparkSession.createDataFrame(
        rows, "run_id bigint, grade int, from_score double, to_score double, share_of_1 double, share_of_0 double")


def _judged_cases(valid: DataFrame, outcomes: DataFrame, cases: DataFrame) -> tuple[DataFrame, Judges | None]:
    """Cases with their votes (run's place * GRADES + grade) and outcome, and the fitted judges."""
    shared_root(valid.sparkSession)
    p = F.least(F.greatest("score", F.lit(CLIP)), F.lit(1 - CLIP))
    grade = F.least(F.floor(F.log(p / (1 - p)) / GRADE_WIDTH) - LOWEST_GRADE, F.lit(GRADES - 1))
    # A case has at most one vote per run.
    vote = F.struct(F.col("run_id").cast("bigint").alias("run_id"), grade.alias("grade"))
    votes = valid.groupBy("case_id").agg(F.collect_list(vote).alias("votes"))
    table = (cases.select("case_id").join(votes, "case_id", "left")
             .join(outcomes.select("case_id", (F.col("outcome") == 1).cast("double").alias("outcome")), "case_id", "left")
             .select("case_id", "outcome", "votes").checkpoint())
    run_ids = [r.run_id for r in table.select(F.explode("votes.run_id").alias("run_id")).distinct().orderBy("run_id").collect()]
    runs = F.array(*[F.lit(run) for run in run_ids]).cast("array<bigint>")
    places = F.transform("votes", lambda v: ((F.array_position(runs, v.run_id) - 1) * GRADES + v.grade).cast("int"))
    table = table.withColumn("votes", F.coalesce(places, F.array().cast("array<int>")))
    share = table.agg(F.avg("outcome")).first()[0]
    if share is None or share in (0, 1):
        return table, None
    judges = Judges(run_ids, float(np.log(share / (1 - share))), 0.0, np.zeros((2, len(run_ids), GRADES)))
    for _ in range(MAX_STEPS):
        last, judges = judges, _step(table, judges)
        if max(np.abs(judges.evidence() - last.evidence()).max(initial=0), abs(judges.trust - last.trust)) < TOLERANCE:
            break
    return table, judges


def _votes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All votes of a batch, and for each the row of its case."""
    votes = batch["votes"]
    return votes.flatten().to_numpy(), np.repeat(np.arange(len(batch)), np.diff(votes.offsets.to_numpy()))


def _add_up(values: np.ndarray, case: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(case, weights=values, minlength=size)


def _probability(judges: Judges, evidence: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(judges.base + judges.trust * evidence)))


def _step(table: DataFrame, judges: Judges) -> Judges:
    """One step of the fit; only sums per run and grade leave the executors."""
    size = len(judges.run_ids) * GRADES

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By outcome 0, outcome 1, and none.
        evidence = np.array([judges.evidence(without).ravel() for without in (0, 1, None)])
        # The last place holds the slope and the curvature of the likelihood by trust.
        total = np.zeros((2, size + 1))
        for batch in batches:
            place, case = _votes(batch)
            outcome = batch["outcome"].to_numpy(zero_copy_only=False).astype(float)
            known = ~np.isnan(outcome)
            kind = np.where(known, outcome, 2).astype(int)
            found = _add_up(evidence[kind[case], place], case, len(batch))
            expected = _probability(judges, found)
            positive = np.where(known, outcome, expected)
            total[1, :size] += np.bincount(place, weights=positive[case], minlength=size)
            total[0, :size] += np.bincount(place, weights=1 - positive[case], minlength=size)
            total[:, size] += ((positive - expected) * found).sum(), (known * expected * (1 - expected) * found ** 2).sum()
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])],
                                         names=["place", "zero", "one"])

    rows = (table.select("outcome", "votes").mapInArrow(sums, "place bigint, zero double, one double")
            .groupBy("place").agg(F.sum("zero"), F.sum("one")).collect())
    total = np.zeros((2, size + 1))
    for place, zero, one in rows:
        total[:, place] = zero, one
    slope, curvature = total[:, size]
    move = np.clip(slope / curvature, -_STRIDE, _STRIDE) if curvature > 0 else 0.0
    return Judges(judges.run_ids, judges.base, float(np.clip(judges.trust + move, 0, 1)), total[:, :size].reshape(2, -1, GRADES))
