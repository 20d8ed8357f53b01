"""Cross-run views of current scores: comparisons, blends, histories, flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_two_runs(latest: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Case-by-case status of run B against run A: only_a, only_b, same or changed.

    ``same`` means bit-for-bit equal scores: two nulls or two NaN are equal, but
    0.0 and -0.0 differ (their text forms differ while Spark's ``=`` equates them).
    """
    a = latest.where(F.col("run_id") == F.lit(run_a)).select(
        "case_id", F.col("score").alias("score_a"), F.lit(True).alias("in_a"))
    b = latest.where(F.col("run_id") == F.lit(run_b)).select(
        "case_id", F.col("score").alias("score_b"), F.lit(True).alias("in_b"))
    j = a.join(b, "case_id", "full_outer")
    same = F.col("score_a").eqNullSafe(F.col("score_b")) & F.col("score_a").cast("string").eqNullSafe(
        F.col("score_b").cast("string"))
    status = (F.when(F.col("in_b").isNull(), F.lit("only_a"))
              .when(F.col("in_a").isNull(), F.lit("only_b"))
              .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return j.select("case_id", "score_a", "score_b",
                    (F.col("score_b") - F.col("score_a")).alias("diff"), status.alias("status"))


def blend(valid: DataFrame, run_ids: Iterable[int] | None = None) -> DataFrame:
    """Mean of the valid current scores per case over the chosen runs (all when None)."""
    rows = valid if run_ids is None else valid.where(F.col("run_id").isin([int(r) for r in run_ids]))
    return rows.groupBy("case_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_runs"), F.avg("score").alias("blended"))


def score_history(latest: DataFrame, runs: DataFrame) -> DataFrame:
    """Per case, its current score in every run that scored it, by run start time.

    A case has at most one current row per run, so each list is bounded by
    the number of runs.  Elements are ordered by started_at (nulls last), then
    run_id.
    """
    rows = latest.select("case_id", "run_id", "score").join(
        runs.select("run_id", "started_at"), "run_id", "left")
    item = F.struct(F.col("started_at").isNull().alias("k"), F.col("started_at").alias("t"),
                    F.col("run_id").alias("r"), F.col("score").alias("s"))
    grouped = rows.groupBy("case_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    history = F.transform("items", lambda e: F.struct(
        e["r"].alias("run_id"), e["t"].alias("started_at"), e["s"].alias("score")))
    return grouped.select("case_id", F.size("items").cast("int").alias("n_runs"),
                          history.alias("history"))


def flag(valid: DataFrame, cases: DataFrame, run_id: int, threshold: float = 0.05) -> DataFrame:
    """Roster cases whose valid current score in the run is at least ``threshold``."""
    hits = valid.where((F.col("run_id") == F.lit(run_id)) & (F.col("score") >= F.lit(threshold)))
    return hits.select("case_id", "score").join(
        cases.select("case_id", "split", "opened_at"), "case_id").select(
        "case_id", "split", "opened_at", "score")
