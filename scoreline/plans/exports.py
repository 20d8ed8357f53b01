"""Queries that write and read score files and stored score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.latest import pick_latest
from scoreline.operators.submissions import roster
from scoreline.plans.params import LATEST_RUN_SQL, latest_run
from scoreline.plans.sql import LATEST_CTE
from scoreline.session import fresh_folder
from scoreline.sinks.score_csv import export_version
from scoreline.sinks import score_store
from scoreline.sources.score_csv import read_scores
from scoreline.sources.tables import Tables

MERGE_CUTOFF_SHARE = 0.8


def export_run(spark: SparkSession, folder: str, run_id: int, root: str,
               num_files: int | None = None) -> DataFrame:
    """Export a run's current score per public or private case; return the folder read back."""
    t = Tables(spark, folder)
    run_rows = t.predictions.where(F.col("run_id") == F.lit(run_id))
    latest = pick_latest(run_rows).select("case_id", "score")
    rows = latest.join(roster(t.cases).select("case_id"), "case_id", "left_semi")
    path = export_version(rows, root, num_files)
    return read_scores(spark, path)


def export_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's submission-ready score folder, written and read back."""
    t = Tables(spark, folder)
    return export_run(spark, folder, latest_run(t.runs), fresh_folder(spark, "export"))


EXPORTED_SCORES_SQL = f"""
WITH {LATEST_CTE}
SELECT case_id, score FROM latest
WHERE run_id = {LATEST_RUN_SQL}
  AND case_id IN (SELECT case_id FROM cases WHERE split IN ('public', 'private'))"""


def merge_cutoff(predictions: DataFrame):
    """A cutoff time 80% of the way from the first to the last arrival; null for an empty table."""
    bounds = predictions.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    return None if bounds.lo is None else bounds.lo + (bounds.hi - bounds.lo) * MERGE_CUTOFF_SHARE


def merge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Store current scores as of a cutoff, then merge in every row that arrived after it."""
    t = Tables(spark, folder)
    cutoff = merge_cutoff(t.predictions)
    store = fresh_folder(spark, "current-scores")
    before = t.predictions.where(F.col("ingested_at") <= F.lit(cutoff))
    after = t.predictions.where(F.col("ingested_at") > F.lit(cutoff))
    score_store.create(pick_latest(before).drop("n_rows"), store)
    score_store.merge(after, store)
    return score_store.read(spark, store)


MERGED_SCORES_SQL = f"""
WITH {LATEST_CTE}
SELECT run_id, case_id, score, scored_at, ingested_at FROM latest"""
