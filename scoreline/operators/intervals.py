"""How much of an AUC may be chance: bootstrap intervals.

A bootstrap draw takes as many rows as there are, with replacement, and has an AUC
of its own.  A draw only needs the counts of positives and negatives by rank, so
each group is reduced to at most ``BINS`` stretches of equal size first.  Drawing
from those takes the same time and memory for any number of rows.  Up to
``BINS`` rows every row is a stretch of its own.  Beyond that, rows of one
stretch count as ties; this moves the centre of the draws a little, which is
put right, and hardly changes their spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.ordered import running_totals

BINS = 1000
DRAWS = 4000
COVERAGE = 0.95
_DRAWS_AT_ONCE = 500


def auc_of_counts(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """AUC of each row of counts by rising score; NaN without positives or negatives."""
    below = np.cumsum(negatives, axis=-1) - negatives
    credit = (positives * (2 * below + negatives)).sum(axis=-1)
    pairs = 2 * positives.sum(axis=-1) * negatives.sum(axis=-1)
    return np.divide(credit, pairs, out=np.full(np.shape(pairs), np.nan), where=pairs > 0)


def bootstrap_interval(positives: np.ndarray, negatives: np.ndarray, coverage: float, draws: int,
                       seed: int) -> tuple[float, float]:
    """The middle ``coverage`` of the AUCs of ``draws`` draws with both outcomes."""
    dice = np.random.default_rng(seed)
    cells = np.concatenate([positives, negatives])
    total, found, size = int(cells.sum()), [], 0
    while size < draws:
        drawn = dice.multinomial(total, cells / total, _DRAWS_AT_ONCE)
        aucs = auc_of_counts(drawn[:, :len(positives)], drawn[:, len(positives):])
        found.append(aucs[~np.isnan(aucs)])
        size += len(found[-1])
    tail = (1 - coverage) / 2
    low, high = np.quantile(np.concatenate(found), [tail, 1 - tail], method="inverted_cdf")
    return float(low), float(high)


def auc_intervals(rows: DataFrame, by: Sequence[str], score: str = "score", label: str = "outcome",
                  coverage: float = COVERAGE, draws: int = DRAWS) -> DataFrame:
    """One row per group: auc and the bounds ``lower`` and ``upper`` of its bootstrap interval.

    All three are null when a group has no positives or no negatives.  The same
    rows always give the same interval.
    """
    by = list(by)
    distinct = rows.groupBy(*by, score).agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        (F.count(F.lit(1)) - F.sum(F.col(label))).cast("bigint").alias("neg"))
    ranked = running_totals(distinct, by, [score], ["pos", "neg"])
    place = (F.col("pos_before") + F.col("neg_before")) * BINS / (F.col("pos_total") + F.col("neg_total"))
    stretches = ranked.groupBy(*by, F.floor(place).alias("stretch")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * (2 * F.col("neg_before") + F.col("neg"))).alias("credit"))

    def interval(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("stretch")
        pos, neg = group["pos"].to_numpy(), group["neg"].to_numpy()
        values = [None, None, None]
        if pos.sum() and neg.sum():
            auc = group["credit"].sum() / (2 * int(pos.sum()) * int(neg.sum()))
            moved = auc - float(auc_of_counts(pos, neg))
            moved = moved if abs(moved) > 1e-12 else 0.0
            low, high = bootstrap_interval(pos, neg, coverage, draws, crc32(repr(key).encode()))
            values = [auc, max(0.0, low + moved), min(1.0, high + moved)]
        return pd.DataFrame([[*key, *values]], columns=[*by, "auc", "lower", "upper"])

    types = dict(rows.select(*by).dtypes)
    schema = ", ".join([*(f"{c} {types[c]}" for c in by), "auc double, lower double, upper double"])
    return stretches.groupBy(*by).applyInPandas(interval, schema)
