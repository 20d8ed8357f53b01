"""Queries that compare accepted uploads with one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators import contest
from scoreline.operators import submissions as sub_ops
from scoreline.operators.evaluation import binary_metrics
from scoreline.plans.evaluation import LEADERBOARD_SQL, SUBMISSION_LABELLED_CTE, labelled_submissions
from scoreline.plans.sql import LINES_CTE, metrics_ctes
from scoreline.session import shared_root
from scoreline.sources.tables import Tables


def _audited(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The per-file and per-upload tables, both small and read by several branches."""
    shared_root(t.spark)
    files = sub_ops.file_table(t.submission_lines)
    return files, sub_ops.audit(t.submission_lines, t.cases, files).checkpoint()


def submission_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: accepted uploads in order with their public AUC and the best one so far."""
    t = Tables(spark, folder)
    files, audited = _audited(t)
    evaluated = binary_metrics(labelled_submissions(t, audited, files), ["submission_id", "split"])
    return contest.submission_history(t.submissions, audited, evaluated)


SUBMISSION_HISTORY_SQL = f"""
WITH {SUBMISSION_LABELLED_CTE},{metrics_ctes('submission_id, split', 'sub_labelled', 'evals')},
entries AS (
    SELECT s.team, s.submission_id, s.submitted_at, e.auc AS public_auc,
           row_number() OVER (PARTITION BY s.team ORDER BY s.submitted_at, s.submission_id) AS entry
    FROM submissions s JOIN audited a ON s.submission_id = a.submission_id AND a.accepted
    LEFT JOIN evals e ON s.submission_id = e.submission_id AND e.split = 'public'
)
SELECT *, (SELECT max(b.public_auc) FROM entries b WHERE b.team = e.team AND b.entry <= e.entry) AS best_auc
FROM entries e"""


def leaderboard_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and split: the gap of its best upload to the leader's, with its standard error."""
    t = Tables(spark, folder)
    files, audited = _audited(t)
    labelled = labelled_submissions(t, audited, files).checkpoint()
    board = sub_ops.leaderboard(t.submissions, audited, binary_metrics(labelled, ["submission_id", "split"]))
    return contest.leaderboard_gaps(board, labelled)


LEADERBOARD_GAPS_SQL = f"""
WITH board AS ({LEADERBOARD_SQL}),
{SUBMISSION_LABELLED_CTE},
leader AS (SELECT best_submission_id AS id FROM board ORDER BY rank, best_submission_id LIMIT 1),
best_rows AS (SELECT b.team, l.* FROM sub_labelled l JOIN board b ON l.submission_id = b.best_submission_id),
placed AS (
    SELECT a.team, a.submission_id, a.split, a.case_id, a.outcome,
           avg(CASE WHEN b.score IS NULL THEN NULL WHEN a.score = b.score THEN 0.5
                    WHEN (b.score < a.score) = (a.outcome = 1) THEN 1.0 ELSE 0.0 END) AS placement
    FROM best_rows a LEFT JOIN best_rows b
      ON a.submission_id = b.submission_id AND a.split = b.split AND a.outcome <> b.outcome
    GROUP BY ALL
),
apart AS (
    SELECT t.team, t.split, t.outcome, l.placement - t.placement AS d
    FROM placed t JOIN placed l ON t.case_id = l.case_id AND l.submission_id IN (SELECT id FROM leader)
    WHERE t.submission_id NOT IN (SELECT id FROM leader)
)
SELECT team, split, avg(d) FILTER (outcome = 1) AS auc_gap,
       sqrt(var_samp(d) FILTER (outcome = 1) / count(*) FILTER (outcome = 1)
            + var_samp(d) FILTER (outcome <> 1) / count(*) FILTER (outcome <> 1)) AS std_error
FROM apart GROUP BY team, split"""


def compare_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of accepted uploads: same team, equal scores and rank correlation."""
    t = Tables(spark, folder)
    files, audited = _audited(t)
    return contest.compare_submissions(t.submissions, sub_ops.accepted_rows(t.submission_lines, audited, files))


SUBMISSION_PAIRS_SQL = f"""
WITH {LINES_CTE},
ranked AS (
    SELECT p.submission_id, p.case_id, p.score,
           rank() OVER (PARTITION BY p.submission_id ORDER BY p.score)
             + (count(*) OVER (PARTITION BY p.submission_id, p.score) - 1) / 2.0 AS place
    FROM parsed p JOIN audited a ON p.submission_id = a.submission_id AND a.accepted
)
SELECT a.submission_id AS submission_a, b.submission_id AS submission_b,
       (SELECT team FROM submissions WHERE submission_id = a.submission_id)
         = (SELECT team FROM submissions WHERE submission_id = b.submission_id) AS same_team,
       count(*) FILTER (a.score = b.score) AS equal_scores,
       CASE WHEN min(a.place) < max(a.place) AND min(b.place) < max(b.place)
            THEN corr(a.place, b.place) END AS rank_correlation
FROM ranked a JOIN ranked b ON a.case_id = b.case_id AND a.submission_id < b.submission_id
GROUP BY a.submission_id, b.submission_id"""
