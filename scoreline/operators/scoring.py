"""Scoring all cases: one calibrated probability per case, whatever its split.

Each case's valid current scores across runs are averaged (``compare.blend``);
the average is mapped to an outcome rate by an isotonic fit learned on train
cases with outcomes (``calibration``), so the blended score becomes a calibrated
probability.  Cases that no run scored validly get the outcome rate of the train
cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.calibration import apply_blocks, isotonic_blocks
from scoreline.operators.compare import blend
from scoreline.session import shared_root


#: Averages are rounded, so that the order of adding scores up does not split ties.
BLEND_DECIMALS = 12


def score_all_cases(valid: DataFrame, outcomes: DataFrame, cases: DataFrame) -> DataFrame:
    """(case_id, score) for every case; null only if no train case has an outcome."""
    # One row per case, read by the fit, the base rate and the scoring pass.
    shared_root(valid.sparkSession)
    blended = blend(valid).select("case_id", F.round("blended", BLEND_DECIMALS).alias("score")).checkpoint(eager=True)
    train = (blended.join(cases.where(F.col("split") == "train").select("case_id"), "case_id")
             .join(outcomes.select("case_id", "outcome"), "case_id"))
    base_rate = (cases.where(F.col("split") == "train").select("case_id")
                 .join(outcomes.select("case_id", "outcome"), "case_id")
                 .agg(F.avg(F.col("outcome").cast("double"))).first()[0])
    target = cases.select("case_id").join(blended, "case_id", "left")
    scored = target.where(F.col("score").isNotNull())
    scored = (scored.withColumn("calibrated", F.lit(base_rate).cast("double")) if train.isEmpty()
              else apply_blocks(scored, isotonic_blocks(train).checkpoint()))
    unscored = target.where(F.col("score").isNull()).select(
        "case_id", F.lit(base_rate).cast("double").alias("calibrated"))
    return scored.select("case_id", "calibrated").unionByName(unscored).select(
        F.col("case_id").cast("bigint"), F.col("calibrated").cast("double").alias("score"))
