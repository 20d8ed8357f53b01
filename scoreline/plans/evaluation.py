"""Queries that score runs and uploads against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators import submissions as sub_ops
from scoreline.operators.calibration import recalibrate
from scoreline.operators.evaluation import binary_metrics, monthly_metrics
from scoreline.operators.latest import latest_per_family, pick_latest, scores_on_hand, valid_only
from scoreline.operators.ranking import equal_count_bins
from scoreline.operators.scoring import score_all_cases
from scoreline.operators.weighted_blend import learned_blend
from scoreline.plans.params import latest_run
from scoreline.plans.sql import LATEST_CTE, LINES_CTE, metrics_ctes
from scoreline.session import fresh_folder, shared_root
from scoreline.sinks.score_csv import write_scores
from scoreline.sources.score_csv import read_scores
from scoreline.sources.tables import Tables

CALIBRATION_BINS = 10


def labelled_scores(t: Tables) -> DataFrame:
    """Valid current scores of roster cases with an outcome: run_id, case_id, split, score, outcome."""
    valid = valid_only(pick_latest(t.predictions)).select("run_id", "case_id", "score")
    return valid.join(t.cases.select("case_id", "split"), "case_id").join(
        t.outcomes.select("case_id", "outcome"), "case_id")


def evaluate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and split: AUC, log loss and Brier score of valid current scores."""
    return binary_metrics(labelled_scores(Tables(spark, folder)), ["run_id", "split"])


LABELLED_CTE = f"""{LATEST_CTE},
labelled AS (
    SELECT v.run_id, v.case_id, c.split, v.score, o.outcome
    FROM valid v JOIN cases c ON v.case_id = c.case_id JOIN outcomes o ON v.case_id = o.case_id
)"""

RUN_METRICS_SQL = (f"WITH {LABELLED_CTE},{metrics_ctes('run_id, split', 'labelled', 'metrics')}\n"
                   "SELECT * FROM metrics")


def evaluate_runs_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per model family and split: AUC, log loss and Brier score of its latest run's score per case."""
    t = Tables(spark, folder)
    scores = latest_per_family(valid_only(pick_latest(t.predictions)), t.runs)
    labelled = scores.join(t.cases.select("case_id", "split"), "case_id").join(
        t.outcomes.select("case_id", "outcome"), "case_id")
    return binary_metrics(labelled, ["family", "split"])


FAMILY_METRICS_SQL = f"""
WITH {LATEST_CTE},
families AS (SELECT run_id, started_at, regexp_replace(model, '-r[0-9]+$', '') AS family FROM runs),
family_scores AS (
    SELECT f.family, c.split, v.score, o.outcome,
           row_number() OVER (PARTITION BY f.family, v.case_id ORDER BY f.started_at DESC, v.run_id DESC) AS i
    FROM valid v JOIN families f ON v.run_id = f.run_id
    JOIN cases c ON v.case_id = c.case_id JOIN outcomes o ON v.case_id = o.case_id
),
family_labelled AS (SELECT * FROM family_scores WHERE i = 1),{metrics_ctes('family, split', 'family_labelled', 'metrics')}
SELECT * FROM metrics"""


def performance_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: how well the scores on hand before each outcome was observed predicted it."""
    t = Tables(spark, folder)
    return monthly_metrics(scores_on_hand(t.predictions, t.outcomes))


MONTHLY_METRICS_SQL = f"""
WITH candidates AS (
    SELECT o.outcome, CAST(date_trunc('month', o.observed_at) AS DATE) AS month, p.score,
           row_number() OVER (PARTITION BY o.case_id ORDER BY p.scored_at DESC NULLS LAST,
                              p.ingested_at DESC, p.score DESC) AS i
    FROM outcomes o LEFT JOIN predictions p
      ON p.case_id = o.case_id AND p.ingested_at < o.observed_at
     AND NOT isnan(p.score) AND p.score BETWEEN 0 AND 1
),
on_hand AS (SELECT * FROM candidates WHERE i = 1),
scored AS (SELECT * FROM on_hand WHERE score IS NOT NULL),{metrics_ctes('month', 'scored', 'metrics')}
SELECT t.month, t.n_outcomes, coalesce(m.n, 0) AS n, coalesce(m.positives, 0) AS positives,
       m.auc, m.log_loss, m.brier
FROM (SELECT month, count(*) AS n_outcomes FROM on_hand GROUP BY month) t
LEFT JOIN metrics m ON t.month = m.month"""


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: predicted against observed outcome rate over ten equal-count score bins."""
    return equal_count_bins(labelled_scores(Tables(spark, folder)), CALIBRATION_BINS)


CALIBRATION_BINS_SQL = f"""
WITH {LABELLED_CTE},
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score, case_id) - 1 AS i,
           count(*) OVER (PARTITION BY run_id) AS total
    FROM labelled
)
SELECT run_id, CAST(floor({CALIBRATION_BINS} * i / total) AS INTEGER) AS bin, count(*) AS n,
       avg(score) AS mean_score, avg(outcome) AS observed_rate,
       min(score) AS min_score, max(score) AS max_score
FROM positioned GROUP BY ALL"""


def recalibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's public and private scores mapped through an isotonic fit on train cases."""
    t = Tables(spark, folder)
    valid = valid_only(pick_latest(t.predictions))
    return recalibrate(valid, t.outcomes, t.cases, latest_run(t.runs))


def labelled_submissions(t: Tables, audited: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Scores of accepted uploads for cases with an outcome: submission_id, case_id, split, score, outcome."""
    rows = sub_ops.accepted_rows(t.submission_lines, audited, files).select(
        "submission_id", "case_id", "score")
    return rows.join(sub_ops.roster(t.cases).select("case_id", "split"), "case_id").join(
        t.outcomes.select("case_id", "outcome"), "case_id")


def submission_metrics(t: Tables, audited: DataFrame, files: DataFrame | None = None) -> DataFrame:
    return binary_metrics(labelled_submissions(t, audited, files), ["submission_id", "split"])


def evaluate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted upload and split: AUC, log loss and Brier score against outcomes."""
    t = Tables(spark, folder)
    files = sub_ops.file_table(t.submission_lines)
    return submission_metrics(t, sub_ops.audit(t.submission_lines, t.cases, files), files)


SUBMISSION_LABELLED_CTE = f"""{LINES_CTE},
sub_labelled AS (
    SELECT p.submission_id, p.case_id, c.split, p.score, o.outcome
    FROM parsed p
    JOIN audited a ON p.submission_id = a.submission_id AND a.accepted
    JOIN cases c ON p.case_id = c.case_id AND c.split IN ('public', 'private')
    JOIN outcomes o ON p.case_id = o.case_id
)"""

SUBMISSION_METRICS_SQL = (
    f"WITH {SUBMISSION_LABELLED_CTE},{metrics_ctes('submission_id, split', 'sub_labelled', 'evals')}\n"
    "SELECT * FROM evals")


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Teams ranked by the best public AUC of their accepted uploads."""
    t = Tables(spark, folder)
    files = sub_ops.file_table(t.submission_lines)
    # The per-upload audit is small and read by two branches: materialize it once.
    shared_root(spark)
    audited = sub_ops.audit(t.submission_lines, t.cases, files).checkpoint(eager=True)
    return sub_ops.leaderboard(t.submissions, audited, submission_metrics(t, audited, files))


LEADERBOARD_SQL = f"""
WITH {SUBMISSION_LABELLED_CTE},{metrics_ctes('submission_id, split', 'sub_labelled', 'evals')},
status AS (
    SELECT s.submission_id, s.team, s.submitted_at, coalesce(a.accepted, false) AS accepted
    FROM submissions s LEFT JOIN audited a ON s.submission_id = a.submission_id
),
counts AS (
    SELECT team, count(*) AS entries, count(*) FILTER (WHERE accepted) AS accepted
    FROM status GROUP BY team
),
cand AS (
    SELECT st.team, st.submission_id, st.submitted_at, pu.auc AS public_auc, pr.auc AS private_auc
    FROM status st
    LEFT JOIN evals pu ON pu.submission_id = st.submission_id AND pu.split = 'public'
    LEFT JOIN evals pr ON pr.submission_id = st.submission_id AND pr.split = 'private'
    WHERE st.accepted
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY team ORDER BY public_auc DESC NULLS LAST,
                                     submitted_at ASC, submission_id ASC) AS i
        FROM cand) x
    WHERE i = 1
)
SELECT b.team, rank() OVER (ORDER BY b.public_auc DESC NULLS LAST) AS rank,
       b.submission_id AS best_submission_id, b.public_auc, b.private_auc,
       c.entries, c.accepted
FROM best b JOIN counts c ON b.team = c.team"""



def score_cases(spark: SparkSession, folder: str) -> DataFrame:
    """A calibrated score for every case, written as an ordered score-file folder and read back."""
    t = Tables(spark, folder)
    path = fresh_folder(spark, "case-scores")
    write_scores(score_all_cases(valid_only(pick_latest(t.predictions)), t.outcomes, t.cases), path)
    return read_scores(spark, path)


def learn_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Public and private cases scored by a blend that weighs runs by what train outcomes taught."""
    t = Tables(spark, folder)
    return learned_blend(valid_only(pick_latest(t.predictions)), t.outcomes, t.cases)
