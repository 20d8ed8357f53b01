"""Isotonic recalibration of scores, fitted and applied on the executors.

The map from score to outcome rate is the isotonic least-squares fit: of all
non-decreasing functions of the score, the one minimizing the squared error
on the training rows, with equal scores getting one value.  Its value on a
training score is the mean outcome of the block the pool-adjacent-violators
algorithm puts the score in, and pooling adjacent violators gives the same
blocks whatever order they are pooled in.  So the fit runs in levels:

1. training rows collapse to one row per distinct score (count, outcome sum);
2. the distinct scores are range-partitioned into slices and each slice is
   pooled on its own (``applyInPandas``, one slice per group);
3. the blocks of ``fan_in`` consecutive groups are pooled together, level by
   level, until one group is left; its blocks are the fit.

Only blocks travel between levels.  With 0/1 outcomes, blocks have distinct
rational means, so their number is at most of order n^(2/3) for n training
rows, and in practice far fewer; no level runs on the Spark driver.

A score s maps to the value of the block holding the greatest training score
at or below s, or of the first block if s is below every training score.  That
is a forward fill over block starts and scores sorted together
(``ordered.running_last``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.ordered import SLICE, range_slices, running_last
from scoreline.session import shared_root

BLOCK_SCHEMA = "g long, lo double, hi double, w long, sy double"
FAN_IN = 64


def isotonic_blocks(train: DataFrame, score: str = "score", label: str = "outcome",
                    slices: int | None = None, fan_in: int = FAN_IN) -> DataFrame:
    """The fit's blocks: lo, hi (first and last training score), w (rows), value (mean label).

    The pooling function is nested so that it travels to the Python workers by
    value and needs only pandas there.
    """
    spark = train.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = train.groupBy(score).agg(
        F.count(F.lit(1)).alias("w"), F.sum(F.col(label).cast("double")).alias("sy"))
    ranged = range_slices(points, [], [score], n)
    blocks = ranged.select(F.col(SLICE).cast("long").alias("g"), F.col(score).alias("lo"),
                           F.col(score).alias("hi"), "w", "sy")
    def pool(pdf):
        """Pool adjacent violators over one group's blocks (sorted by lo)."""
        import pandas as pd

        pdf = pdf.sort_values("lo", kind="mergesort")
        lo, hi, w, sy = [], [], [], []
        for a, b, c, d in zip(pdf["lo"], pdf["hi"], pdf["w"], pdf["sy"]):
            lo.append(a)
            hi.append(b)
            w.append(int(c))
            sy.append(float(d))
            while len(w) > 1 and sy[-2] * w[-1] > sy[-1] * w[-2]:
                last_w, last_sy, last_hi = w.pop(), sy.pop(), hi.pop()
                lo.pop()
                w[-1] += last_w
                sy[-1] += last_sy
                hi[-1] = last_hi
        g = int(pdf["g"].iloc[0]) if len(pdf) else 0
        return pd.DataFrame({"g": [g] * len(lo), "lo": lo, "hi": hi, "w": w, "sy": sy})

    groups = n
    while True:
        blocks = blocks.groupBy("g").applyInPandas(pool, BLOCK_SCHEMA)
        if groups <= 1:
            break
        groups = math.ceil(groups / fan_in)
        blocks = blocks.withColumn("g", F.floor(F.col("g") / F.lit(fan_in)).cast("long"))
    return blocks.select("lo", "hi", "w", (F.col("sy") / F.col("w")).alias("value"))


def apply_blocks(rows: DataFrame, blocks: DataFrame, score: str = "score") -> DataFrame:
    """Add ``calibrated`` to ``rows``: the value of the last block starting at or below the score."""
    starts = blocks.select(F.col("lo").alias("_x"), F.lit(0).alias("_kind"),
                           F.col("value").alias("_v"))
    keys = [c for c in rows.columns]
    targets = rows.select(*keys, F.col(score).alias("_x"), F.lit(1).alias("_kind"),
                          F.lit(None).cast("double").alias("_v"))
    for c in keys:
        starts = starts.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    both = targets.unionByName(starts)
    # Many rows can share a score; the other columns let them spread over slices.
    filled = running_last(both, ["_x", "_kind", *[c for c in keys if c != score]], "_v")
    first = blocks.select(F.min_by("value", "lo")).scalar()
    return filled.where(F.col("_kind") == 1).select(
        *keys, F.coalesce(F.col("_v_last"), first).alias("calibrated"))


def recalibrate(valid: DataFrame, outcomes: DataFrame, cases: DataFrame, run_id: int) -> DataFrame:
    """Train on the run's train cases with outcomes; score its public and private cases."""
    # The run's rows feed both the fit and the scoring pass: read them once.
    shared_root(valid.sparkSession)
    run = valid.where(F.col("run_id") == F.lit(run_id)).select("case_id", "score").checkpoint(eager=True)
    split = cases.select("case_id", "split")
    train = run.join(split.where(F.col("split") == "train"), "case_id").join(
        outcomes.select("case_id", "outcome"), "case_id")
    target = run.join(split.where(F.col("split").isin("public", "private")), "case_id").select(
        "case_id", "score")
    if train.isEmpty():
        return target.where(F.lit(False)).withColumn("calibrated", F.lit(None).cast("double"))
    return apply_blocks(target, isotonic_blocks(train).checkpoint()).select("case_id", "score", "calibrated")
