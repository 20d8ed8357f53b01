"""Queries that look behind the metrics: chance, choice of runs, and missing outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import completion, delays, intervals, judging, selection
from scoreline.operators.latest import pick_latest, valid_only
from scoreline.plans.evaluation import labelled_scores
from scoreline.sources.tables import Tables


def auc_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and split: AUC with its 95% bootstrap interval."""
    return intervals.auc_intervals(labelled_scores(Tables(spark, folder)), ["run_id", "split"])


def select_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The few runs whose blended scores together order the train outcomes best."""
    labelled = labelled_scores(Tables(spark, folder)).where(F.col("split") == "train")
    return selection.select_runs(labelled.select("run_id", "case_id", "score", "outcome"))


def outcome_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: the share of cases that have their outcome after so many days."""
    t = Tables(spark, folder)
    return delays.outcome_delay(t.cases, t.outcomes)


def complete_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's score for each public and private case, missing ones told from the other runs."""
    t = Tables(spark, folder)
    valid = valid_only(pick_latest(t.predictions)).select("run_id", "case_id", "score")
    return completion.complete_scores(valid, t.cases)


def infer_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The probable outcome of every case that has none yet, from all runs' scores."""
    t = Tables(spark, folder)
    valid = valid_only(pick_latest(t.predictions)).select("run_id", "case_id", "score")
    return judging.infer_outcomes(valid, t.outcomes, t.cases)


def judge_runs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each run gives each grade of score to cases with outcome 1 and with outcome 0."""
    t = Tables(spark, folder)
    valid = valid_only(pick_latest(t.predictions)).select("run_id", "case_id", "score")
    return judging.judge_runs(valid, t.outcomes, t.cases)


OUTCOME_DELAY_SQL = """
WITH waits AS (
    SELECT c.split, o.case_id IS NOT NULL AS has_outcome,
           greatest(0, floor(epoch_us(coalesce(o.observed_at, l.latest) - c.opened_at) / 86400000000)) AS days
    FROM cases c LEFT JOIN outcomes o ON c.case_id = o.case_id
    CROSS JOIN (SELECT max(observed_at) AS latest FROM outcomes) l
),
daily AS (
    SELECT split, days, count(*) AS n, count(*) FILTER (WHERE has_outcome) AS observed FROM waits GROUP BY split, days
),
waiting AS (SELECT *, sum(n) OVER (PARTITION BY split ORDER BY days DESC) AS waiting FROM daily)
SELECT split, CAST(days AS INTEGER) AS days, waiting, observed,
       1 - product(1 - observed / waiting) OVER (PARTITION BY split ORDER BY days) AS share
FROM waiting WHERE observed > 0"""
