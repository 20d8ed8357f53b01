"""Choosing the few runs whose blend orders cases best.

The choice is greedy: each step adds the run that raises the AUC of the blend most.
All candidates of a step are tried in one pass, in which every case gives one blended
score per candidate.  Counts of these scores in narrow bins tell between which bounds
each candidate's AUC lies.  Only the candidates that may still be the best by these
bounds get their exact AUC, which needs all of their scores in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.evaluation import binary_metrics
from scoreline.session import shared_root

#: Averages are rounded, so that the order of adding scores up does not split ties.
BLEND_DECIMALS = 12
#: AUCs closer than this count as equal.
TOLERANCE = 1e-9
#: Bins per unit of score for the bounds; more bins bring the bounds closer together.
BINS = 10_000


def select_runs(labelled: DataFrame, max_runs: int | None = None) -> DataFrame:
    """(step, run_id, auc): the chosen runs in order, with the AUC of the blend so far.

    ``labelled`` has run_id, case_id, score and outcome (0/1), one row per run
    and case.  A case's blend is the mean of its scores in the chosen runs; a case that none
    of them scored gets the share of positives.  The choice ends when no run
    raises the AUC, or after ``max_runs``.  Ties go to the smallest run_id.  Without
    both outcomes there is nothing to choose by and no row is returned.
    """
    spark = labelled.sparkSession
    shared_root(spark)
    # A case has at most one entry per run.
    cases = labelled.groupBy("case_id").agg(
        F.max("outcome").alias("outcome"), F.map_from_entries(F.collect_list(F.struct("run_id", "score"))).alias("scores")).checkpoint()
    n, positives = cases.agg(F.count("*"), F.sum("outcome")).first()
    steps: list[tuple[int, int, float]] = []
    if positives and positives < n:
        left = [r.run_id for r in cases.select(F.explode(F.map_keys("scores")).alias("run_id")).distinct().orderBy("run_id").collect()]
        while left and len(steps) != max_runs:
            chosen, last = [run for _, run, _ in steps], steps[-1][2] if steps else -1.0
            tried = _contenders(cases, chosen, left, positives / n, last)
            aucs = _exact_aucs(cases, chosen, tried, positives / n) if tried else {}
            best = max(aucs.values(), default=last)
            if best <= last + TOLERANCE:
                break
            run = min(r for r, auc in aucs.items() if auc >= best - TOLERANCE)
            steps.append((len(steps) + 1, run, aucs[run]))
            left.remove(run)
    return spark.createDataFrame(steps, "step int, run_id bigint, auc double")


def _try(cases: DataFrame, chosen: Sequence[int], candidates: Sequence[int], base_rate: float,
         take: Callable[[Iterator[tuple[int, np.ndarray, np.ndarray]]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``take`` makes of (candidate, blended scores, outcomes), given for each candidate and batch of cases.

    The blend is that of the ``chosen`` runs and the candidate.
    """
    runs = [*chosen, *candidates]

    def blends(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            outcome, *scores = [column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns]
            for candidate, score in zip(candidates, scores[len(chosen):]):
                # Scores are added up in sorted order, so equal sets of scores have equal sums; missing ones sort last.
                together = np.sort([*scores[:len(chosen)], score], axis=0)
                found = (~np.isnan(together)).sum(axis=0)
                total = np.zeros(len(outcome))
                for row in np.nan_to_num(together, nan=0.0):
                    total += row
                mean = np.divide(total, found, out=np.full(len(outcome), base_rate), where=found > 0)
                yield candidate, np.round(mean, BLEND_DECIMALS), outcome

    return cases.select("outcome", *[F.try_element_at("scores", F.lit(run).cast("bigint")).alias(f"run_{i}")
                                     for i, run in enumerate(runs)]).mapInArrow(lambda batches: take(blends(batches)), schema)


def _exact_aucs(cases: DataFrame, chosen: Sequence[int], candidates: Sequence[int], base_rate: float) -> dict[int, float]:
    """The AUC of the blend of the ``chosen`` runs and each of the ``candidates``."""
    def rows(blends: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for candidate, score, outcome in blends:
            yield pa.RecordBatch.from_pydict({"candidate": np.full(len(score), candidate, "int64"), "score": score,
                                              "outcome": outcome.astype("int32")})

    blended = _try(cases, chosen, candidates, base_rate, rows, "candidate bigint, score double, outcome int")
    return {r.candidate: r.auc for r in binary_metrics(blended, ["candidate"]).select("candidate", "auc").collect()}


def _contenders(cases: DataFrame, chosen: Sequence[int], candidates: Sequence[int], base_rate: float, last: float) -> list[int]:
    """The candidates that may have the highest AUC, if it can be above ``last``.

    Pairs of cases in different bins are in a known order.  Cases without any score share one
    value, which has a bin of its own: its pairs are ties.  Other pairs within a bin
    leave the AUC open by what they could add.
    """
    base = np.round(base_rate, BLEND_DECIMALS)

    def counts(blends: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        found = {candidate: np.zeros((2, 3 * BINS + 3), "int64") for candidate in candidates}
        for candidate, score, outcome in blends:
            # Three bins for each stretch of scores: below, at and above the shared value.
            place = 3 * np.clip(np.floor(score * BINS), 0, BINS).astype("int64") + np.sign(score - base).astype("int64") + 1
            for label in (0, 1):
                found[candidate][label] += np.bincount(place[outcome == label], minlength=3 * BINS + 3)
        for candidate, (neg, pos) in found.items():
            used = np.flatnonzero(neg + pos)
            yield pa.RecordBatch.from_pydict({"candidate": np.full(len(used), candidate, "int64"), "bin": used,
                                              "pos": pos[used], "neg": neg[used]})

    bins = _try(cases, chosen, candidates, base_rate, counts, "candidate bigint, bin bigint, pos bigint, neg bigint").groupBy(
        "candidate", "bin").agg(F.sum("pos").cast("double").alias("pos"), F.sum("neg").cast("double").alias("neg"))
    lower = Window.partitionBy("candidate").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sure, inside = F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0.0)), F.col("pos") * F.col("neg")
    tied = F.col("bin") == int(3 * np.clip(np.floor(base * BINS), 0, BINS) + 1)
    pairs = F.sum("pos") * F.sum("neg")
    bounds = bins.select("candidate", "pos", "neg", (sure + F.when(tied, inside / 2).otherwise(0.0)).alias("least"),
                         (sure + F.when(tied, inside / 2).otherwise(inside)).alias("most")).groupBy("candidate").agg(
        (F.sum("least") / pairs).alias("least"), (F.sum("most") / pairs).alias("most")).collect()
    # Twice the tolerance also covers the rounding of the bounds themselves.
    enough = max(last, *[b.least - 2 * TOLERANCE for b in bounds])
    return sorted(b.candidate for b in bounds if b.most >= enough)
