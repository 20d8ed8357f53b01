"""Ranks, top-k lists and equal-count bins of current scores within runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.ordered import running_totals
from scoreline.session import shared_root


def rank_within_run(valid: DataFrame) -> DataFrame:
    """rank (1 + scores strictly greater) and pct_rank (share strictly smaller).

    Equal scores share a rank.  Scores are collapsed to one row per distinct
    (run, score) with a count, ranked with skew-safe running totals, and the
    ranks are joined back to the cases on (run_id, score).  The (run, case,
    score) rows are checkpointed first because both the collapse and the join
    read them; the upstream pick of current scores then runs once.
    """
    shared_root(valid.sparkSession)
    valid = valid.select("run_id", "case_id", "score").checkpoint(eager=True)
    distinct = valid.groupBy("run_id", "score").agg(F.count(F.lit(1)).alias("c"))
    t = running_totals(distinct, ["run_id"], ["score"], ["c"])
    n = F.col("c_total")
    ranked = t.select(
        "run_id", "score",
        (F.lit(1) + n - F.col("c_before") - F.col("c")).cast("bigint").alias("rank"),
        F.when(n > 1, F.col("c_before") / (n - F.lit(1))).otherwise(F.lit(0.0)).alias("pct_rank"),
    )
    return valid.select("run_id", "case_id", "score").join(ranked, ["run_id", "score"]).select(
        "run_id", "case_id", "score", "rank", "pct_rank")


def top_k(valid: DataFrame, k: int = 100) -> DataFrame:
    """The k highest scores per run, ties to the smaller case id, with rank 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most k rows per run.
    """
    order = Window.partitionBy("run_id").orderBy(F.col("score").desc(), F.col("case_id").asc())
    return (
        valid.select("run_id", "case_id", "score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("run_id", F.col("rank").cast("int").alias("rank"), "case_id", "score")
    )


def equal_count_bins(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Per run, split rows sorted by (score, case_id) into ``bins`` equal-count bins.

    The row at 0-based position i of n goes to bin floor(bins * i / n).  Output:
    run_id, bin, n, mean_score, observed_rate, min_score, max_score, where
    observed_rate is the mean ``outcome``.
    """
    t = running_totals(rows.select("run_id", "case_id", "score", "outcome", F.lit(1).alias("one")),
                       ["run_id"], ["score", "case_id"], ["one"])
    b = F.floor(F.col("one_before") * F.lit(bins) / F.col("one_total")).cast("int")
    return t.withColumn("bin", b).groupBy("run_id", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("outcome").cast("double")).alias("observed_rate"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
