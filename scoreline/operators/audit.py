"""Per-run audits of raw prediction rows and of roster coverage.

All counts are grouped aggregates that Spark combines map-side.  Distinct ids
per run are counted with Spark's two-level distinct aggregation (first by
(run_id, case_id), then by run_id), so a run holding a large share of the rows
is spread over many tasks rather than gathered into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.scores import count_if, is_out_of_range, is_valid_score


def audit_score_table(df: DataFrame, lo: float = 0.0, hi: float = 1.0,
                      by: Sequence[str] = ()) -> DataFrame:
    """Audit a (case_id, score) table: n_rows, null_ids, duplicate_ids, null_scores, out_of_range.

    One row for the whole table, or one per group of ``by``.  duplicate_ids
    counts non-null ids beyond the first per distinct id; out_of_range counts
    non-null scores that are NaN or outside [lo, hi].  It reports instead of
    rejecting: nothing is dropped or fixed.
    """
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("case_id").isNull()).alias("null_ids"),
        (F.count("case_id") - F.count_distinct("case_id")).alias("duplicate_ids"),
        count_if(F.col("score").isNull()).alias("null_scores"),
        count_if(is_out_of_range("score", lo, hi)).alias("out_of_range"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def audit_rows(predictions: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Per run of raw prediction rows: the score-table audit, rescoring and repeats included."""
    return audit_score_table(predictions, lo, hi, ["run_id"])


def distinct_cases_estimate(predictions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null case ids per run with HyperLogLog++.

    The sketch merges map-side and its size does not grow with the data.  With
    ``rsd`` 0.01 the estimate stays well within 5% of the exact count.
    """
    return predictions.groupBy("run_id").agg(
        F.approx_count_distinct("case_id", rsd).cast("bigint").alias("approx_cases"))


def coverage(latest: DataFrame, predictions: DataFrame, cases: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run in ``runs``: scored, valid, missing, unknown_ids, null_id_rows.

    scored and valid count roster cases with a current score (valid: usable);
    missing is the roster size minus scored; unknown_ids counts distinct scored
    ids absent from the roster; null_id_rows counts raw rows without an id.
    """
    roster = cases.select("case_id")
    tagged = latest.join(roster.withColumn("known", F.lit(True)), "case_id", "left")
    per_run = tagged.groupBy("run_id").agg(
        count_if(F.col("known").isNotNull()).alias("scored"),
        count_if(F.col("known").isNotNull() & is_valid_score("score")).alias("valid"),
        count_if(F.col("known").isNull()).alias("unknown_ids"),
    )
    null_ids = predictions.where(F.col("case_id").isNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("null_id_rows"))
    n_cases = roster.select(F.count(F.lit(1))).scalar()
    out = runs.select("run_id").join(per_run, "run_id", "left").join(null_ids, "run_id", "left")
    scored = F.coalesce(F.col("scored"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id",
        scored.alias("scored"),
        F.coalesce(F.col("valid"), F.lit(0)).cast("bigint").alias("valid"),
        (n_cases - scored).cast("bigint").alias("missing"),
        F.coalesce(F.col("unknown_ids"), F.lit(0)).cast("bigint").alias("unknown_ids"),
        F.coalesce(F.col("null_id_rows"), F.lit(0)).cast("bigint").alias("null_id_rows"),
    )


def arrival_delays(predictions: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Per run: how long rows took to arrive after they were scored.

    n_rows; late_rows (arrived more than ``late_after_seconds`` after scoring);
    early_rows (ingested before scored, a clock or pipeline fault);
    mean_delay_s and max_delay_s (ingested_at - scored_at in seconds).  Plain
    grouped aggregates, combined map-side.
    """
    # Wall-clock difference of the two zone-less timestamps, independent of the session zone.
    delay = F.expr("timestampdiff(MICROSECOND, scored_at, ingested_at)") / F.lit(1_000_000.0)
    return predictions.select("run_id", delay.alias("d")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("d") > F.lit(float(late_after_seconds))).alias("late_rows"),
        count_if(F.col("d") < F.lit(0.0)).alias("early_rows"),
        F.avg("d").alias("mean_delay_s"),
        F.max("d").alias("max_delay_s"),
    )
