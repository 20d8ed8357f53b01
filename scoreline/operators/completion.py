"""Scores for cases that a run left out, told from what the other runs say.

Every case has a hidden level, normal over all cases with mean 0 and variance 1.
A run turns it into log odds on its own scale:

    log odds = base + slope * level + error,  error normal with the run's variance

Base, slope and variance of every run are fitted by expectation-maximisation.  Each
step is one pass over the cases that returns a few sums per run; letting the
levels' own mean and variance float within a step makes some twenty steps enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.submissions import roster
from scoreline.operators.weighted_blend import CLIP
from scoreline.session import shared_root

#: The fit ends when no parameter moves further than this in a step.
TOLERANCE = 1e-6
MAX_STEPS = 2000
_SUMS = ("n", "z", "zz", "d", "dz", "dd")


@dataclass
class RunScales:
    """How each run turns a level into log odds; arrays in the order of ``run_ids``."""

    run_ids: list[int]
    base: np.ndarray
    slope: np.ndarray
    variance: np.ndarray

    def levels(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected level of each case and its variance, from log odds (cases x runs, NaN if missing)."""
        precision = 1 + ~np.isnan(odds) @ (self.slope ** 2 / self.variance)
        return np.nan_to_num(odds - self.base) @ (self.slope / self.variance) / precision, 1 / precision


def complete_scores(valid: DataFrame, cases: DataFrame) -> DataFrame:
    """(run_id, case_id, score, filled) for every public or private case and every run.

    ``valid`` has run_id, case_id and score, one row per run and case.  A given score
    stays as it is; a missing one is the score at the case's expected level, which is
    the average level if no run scored the case.  Runs without a score for any of the
    ``cases`` are left out.
    """
    shared_root(valid.sparkSession)
    # A case has at most one entry per run.
    by_case = valid.groupBy("case_id").agg(F.map_from_entries(F.collect_list(F.struct("run_id", "score"))).alias("given"))
    table = cases.select("case_id", "split").join(by_case, "case_id", "left").checkpoint()
    scales = fit_scales(table)
    if not scales.run_ids:
        return valid.sparkSession.createDataFrame([], "run_id bigint, case_id bigint, score double, filled boolean")
    runs = F.array(*[F.struct(F.lit(run).cast("bigint").alias("run_id"), F.lit(float(base)).alias("base"),
                              F.lit(float(slope)).alias("slope"))
                     for run, base, slope in zip(scales.run_ids, scales.base, scales.slope)])

    def add_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level, _ = scales.levels(_matrix(batch["odds"], len(scales.run_ids)))
            yield pa.RecordBatch.from_arrays([batch["case_id"], batch["given"], pa.array(level)],
                                             names=["case_id", "given", "level"])

    levels = roster(table).select(F.col("case_id").cast("bigint"), "given", _odds(scales.run_ids).alias("odds")).mapInArrow(
        add_level, "case_id bigint, given map<bigint, double>, level double")
    given = F.try_element_at("given", "run.run_id")
    expected = 1 / (1 + F.exp(-(F.col("run.base") + F.col("run.slope") * F.col("level"))))
    return (levels.select("case_id", "given", "level", F.explode(runs).alias("run"))
            .select("run.run_id", "case_id", F.coalesce(given, expected).alias("score"), given.isNull().alias("filled")))


def fit_scales(table: DataFrame) -> RunScales:
    """Fit the scale of every run on ``table`` (given: map from run_id to score, or null).

    The fit maximises the likelihood of all log odds, less (ln v + 1/v) / 2 for each run's
    variance v, which keeps variances of runs with few scores away from 0.
    """
    log_odds = _log_odds(F.col("score"))
    start = (table.select(F.explode("given").alias("run_id", "score")).groupBy("run_id")
             .agg(F.avg(log_odds).alias("mean"), F.var_pop(log_odds).alias("spread")).orderBy("run_id").collect())
    half = np.array([max(r.spread, 0.01) / 2 for r in start])
    scales = RunScales([r.run_id for r in start], np.array([r.mean for r in start]), np.sqrt(half), half)
    if not start:
        return scales
    odds = table.where(F.size("given") > 0).select(_odds(scales.run_ids).alias("odds")).checkpoint()
    for _ in range(MAX_STEPS):
        last, scales = scales, _step(odds, scales)
        moved = [scales.base - last.base, scales.slope - last.slope, np.log(scales.variance / last.variance)]
        if np.abs(moved).max() < TOLERANCE:
            break
    return scales


def _log_odds(score: F.Column) -> F.Column:
    p = F.least(F.greatest(score, F.lit(CLIP)), F.lit(1 - CLIP))
    return F.log(p / (1 - p))


def _odds(run_ids: list[int]) -> F.Column:
    """Log odds of the scores in ``given``, one for each run, null if missing."""
    wanted = F.array(*[F.lit(run).cast("bigint") for run in run_ids])
    return F.transform(wanted, lambda run: F.when(F.try_element_at("given", run).isNotNull(),
                                                  _log_odds(F.try_element_at("given", run))))


def _matrix(odds: pa.Array, runs: int) -> np.ndarray:
    return odds.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, runs)


def _step(odds: DataFrame, scales: RunScales) -> RunScales:
    """One step of expectation-maximisation; only sums per run leave the executors."""
    runs = len(scales.run_ids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["odds"], runs)
            level, variance = scales.levels(x)
            known, d, square = (~np.isnan(x)).astype(float), np.nan_to_num(x - scales.base), level ** 2 + variance
            by_run = [known.sum(axis=0), level @ known, square @ known, d.sum(axis=0), level @ d, (d ** 2).sum(axis=0)]
            # The last row holds the sums over all cases, whatever their runs.
            overall = [len(x), level.sum(), square.sum(), 0.0, 0.0, 0.0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(runs + 1)), *(pa.array(np.append(a, b)) for a, b in zip(by_run, overall))],
                names=["place", *_SUMS])

    rows = (odds.mapInArrow(sums, "place bigint, " + ", ".join(f"{name} double" for name in _SUMS))
            .groupBy("place").agg(*[F.sum(name).alias(name) for name in _SUMS]).collect())
    *by_run, overall = np.array([[r[name] for name in _SUMS] for r in sorted(rows)])
    n, z, zz, d, dz, dd = np.array(by_run).T
    slope = (n * dz - z * d) / (n * zz - z ** 2)
    shift = (d - slope * z) / n
    variance = (dd - shift * d - slope * dz + 1) / (n + 1)
    centre = overall[1] / overall[0]
    width = np.sqrt(overall[2] / overall[0] - centre ** 2)
    return RunScales(scales.run_ids, scales.base + shift + slope * centre, slope * width, variance)
