"""Queries over model runs' prediction rows and their current scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import audit as audit_ops
from scoreline.operators import compare, distribution, ranking
from scoreline.operators.latest import pick_latest, valid_only
from scoreline.plans.params import LATEST_RUN_SQL, PREVIOUS_RUN_SQL, latest_run, latest_two_runs
from scoreline.plans.sql import LATEST_CTE
from scoreline.sources.tables import Tables

TOP_K = 100
FLAG_THRESHOLD = 0.05
BLEND_RUNS = None  # every run


def _latest(t: Tables) -> DataFrame:
    return pick_latest(t.predictions)


def project_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's raw prediction rows as (case_id, score), unchanged and complete."""
    t = Tables(spark, folder)
    run = latest_run(t.runs)
    return t.predictions.where(F.col("run_id") == F.lit(run)).select(
        F.col("case_id").cast("bigint"), F.col("score").cast("double"))


RAW_SCORES_OF_LATEST_RUN_SQL = f"""
SELECT case_id, score FROM predictions WHERE run_id = {LATEST_RUN_SQL}"""


def audit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, null ids, duplicate ids, null scores and scores outside [0, 1]."""
    return audit_ops.audit_rows(Tables(spark, folder).predictions, 0.0, 1.0)


RAW_SCORE_AUDIT_SQL = """
SELECT run_id,
       count(*) AS n_rows,
       count(*) - count(case_id) AS null_ids,
       count(case_id) - count(DISTINCT case_id) AS duplicate_ids,
       count(*) - count(score) AS null_scores,
       count(*) FILTER (WHERE score IS NOT NULL
                          AND (isnan(score) OR score < 0 OR score > 1)) AS out_of_range
FROM predictions
GROUP BY run_id"""


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The current score per run and case, with the number of raw rows behind it."""
    return _latest(Tables(spark, folder))


CURRENT_SCORES_SQL = f"WITH {LATEST_CTE}\nSELECT * FROM latest"


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: current-score count, valid count, min, max, mean and stddev of valid scores."""
    return distribution.summarize(_latest(Tables(spark, folder)))


SCORE_SUMMARY_SQL = f"""
WITH {LATEST_CTE},
flagged AS (
    SELECT *, (score IS NOT NULL AND NOT isnan(score) AND score >= 0 AND score <= 1) AS v
    FROM latest
)
SELECT run_id, count(*) AS n_cases, count(*) FILTER (WHERE v) AS n_valid,
       min(score) FILTER (WHERE v) AS min_score, max(score) FILTER (WHERE v) AS max_score,
       avg(score) FILTER (WHERE v) AS mean_score,
       stddev_samp(score) FILTER (WHERE v) AS stddev_score
FROM flagged GROUP BY run_id"""


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: counts of valid current scores in fifty equal bins of [0, 1]."""
    return distribution.histogram(valid_only(_latest(Tables(spark, folder))), 50)


SCORE_HISTOGRAM_SQL = f"""
WITH {LATEST_CTE}
SELECT run_id, CAST(least(floor(score * 50.0), 49) AS INTEGER) AS bin,
       CAST(least(floor(score * 50.0), 49) AS INTEGER) / 50.0 AS bin_low, count(*) AS n
FROM valid GROUP BY ALL"""


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: approximate quantiles of valid current scores (rank error under 0.1%)."""
    return distribution.approx_quantiles(valid_only(_latest(Tables(spark, folder))))


def distinct_cases_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: approximate number of distinct case ids in its raw rows."""
    return audit_ops.distinct_cases_estimate(Tables(spark, folder).predictions)


def top_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the hundred cases with the highest valid current scores."""
    return ranking.top_k(valid_only(_latest(Tables(spark, folder))), TOP_K)


TOP_CASES_SQL = f"""
WITH {LATEST_CTE}
SELECT run_id, CAST(rank AS INTEGER) AS rank, case_id, score FROM (
    SELECT run_id, case_id, score,
           row_number() OVER (PARTITION BY run_id ORDER BY score DESC, case_id ASC) AS rank
    FROM valid) t
WHERE rank <= {TOP_K}"""


def rank_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid current score ranked within its run, with a percentile rank."""
    return ranking.rank_within_run(valid_only(_latest(Tables(spark, folder))))


RANK_CASES_SQL = f"""
WITH {LATEST_CTE}
SELECT run_id, case_id, score,
       rank() OVER (PARTITION BY run_id ORDER BY score DESC) AS rank,
       percent_rank() OVER (PARTITION BY run_id ORDER BY score ASC) AS pct_rank
FROM valid"""


def flag_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Roster cases whose valid current score in the latest run is at least 0.05."""
    t = Tables(spark, folder)
    return compare.flag(valid_only(_latest(t)), t.cases, latest_run(t.runs), FLAG_THRESHOLD)


FLAGGED_CASES_SQL = f"""
WITH {LATEST_CTE}
SELECT c.case_id, c.split, c.opened_at, v.score
FROM valid v JOIN cases c ON v.case_id = c.case_id
WHERE v.run_id = {LATEST_RUN_SQL} AND v.score >= {FLAG_THRESHOLD}"""


def blend_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One blended score per case: the mean of its valid current scores over all runs."""
    return compare.blend(valid_only(_latest(Tables(spark, folder))), BLEND_RUNS)


BLENDED_SCORES_SQL = f"""
WITH {LATEST_CTE}
SELECT case_id, CAST(count(*) AS INTEGER) AS n_runs, avg(score) AS blended
FROM valid GROUP BY case_id"""


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run against the run started before it, case by case."""
    t = Tables(spark, folder)
    a, b = latest_two_runs(t.runs)
    return compare.compare_two_runs(_latest(t), a, b)


RUN_COMPARISON_SQL = f"""
WITH {LATEST_CTE},
a AS (SELECT case_id, score AS score_a FROM latest WHERE run_id = {PREVIOUS_RUN_SQL}),
b AS (SELECT case_id, score AS score_b FROM latest WHERE run_id = {LATEST_RUN_SQL})
SELECT coalesce(a.case_id, b.case_id) AS case_id, score_a, score_b, score_b - score_a AS diff,
       CASE WHEN b.case_id IS NULL THEN 'only_a'
            WHEN a.case_id IS NULL THEN 'only_b'
            WHEN (score_a IS NULL AND score_b IS NULL)
              OR (isnan(score_a) AND isnan(score_b))
              OR (CAST(score_a AS VARCHAR) = CAST(score_b AS VARCHAR)) THEN 'same'
            ELSE 'changed' END AS status
FROM a FULL OUTER JOIN b ON a.case_id = b.case_id"""


def case_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per case: its current score in every run that scored it, by run start time."""
    t = Tables(spark, folder)
    return compare.score_history(_latest(t), t.runs)


CASE_HISTORY_SQL = f"""
WITH {LATEST_CTE}
SELECT l.case_id, CAST(count(*) AS INTEGER) AS n_runs,
       list({{'run_id': l.run_id, 'started_at': r.started_at, 'score': l.score}}
            ORDER BY r.started_at ASC NULLS LAST, l.run_id ASC) AS history
FROM latest l LEFT JOIN runs r ON l.run_id = r.run_id
GROUP BY l.case_id"""


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: roster cases scored, validly scored and missed; unknown and null ids."""
    t = Tables(spark, folder)
    return audit_ops.coverage(_latest(t), t.predictions, t.cases, t.runs)


RUN_COVERAGE_SQL = f"""
WITH {LATEST_CTE},
per_run AS (
    SELECT l.run_id,
           count(*) FILTER (WHERE c.case_id IS NOT NULL) AS scored,
           count(*) FILTER (WHERE c.case_id IS NOT NULL AND l.score IS NOT NULL
                            AND NOT isnan(l.score) AND l.score BETWEEN 0 AND 1) AS valid,
           count(*) FILTER (WHERE c.case_id IS NULL) AS unknown_ids
    FROM latest l LEFT JOIN cases c ON l.case_id = c.case_id
    GROUP BY l.run_id
),
nulls AS (
    SELECT run_id, count(*) AS null_id_rows FROM predictions WHERE case_id IS NULL GROUP BY run_id
)
SELECT r.run_id, coalesce(p.scored, 0) AS scored, coalesce(p.valid, 0) AS valid,
       (SELECT count(*) FROM cases) - coalesce(p.scored, 0) AS missing,
       coalesce(p.unknown_ids, 0) AS unknown_ids, coalesce(n.null_id_rows, 0) AS null_id_rows
FROM runs r LEFT JOIN per_run p ON r.run_id = p.run_id LEFT JOIN nulls n ON r.run_id = n.run_id"""


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: KS distance of its valid scores from the previous run's."""
    t = Tables(spark, folder)
    return distribution.ks_drift(valid_only(_latest(t)), t.runs)


SCORE_DRIFT_SQL = f"""
WITH {LATEST_CTE},
ordered AS (
    SELECT r.run_id, lag(r.run_id) OVER (ORDER BY r.started_at, r.run_id) AS prev_run_id
    FROM runs r WHERE r.run_id IN (SELECT run_id FROM valid)
),
pairs AS (SELECT * FROM ordered WHERE prev_run_id IS NOT NULL),
sides AS (
    SELECT p.run_id AS pair, v.score, 1 AS a, 0 AS b FROM pairs p JOIN valid v ON v.run_id = p.run_id
    UNION ALL
    SELECT p.run_id AS pair, v.score, 0 AS a, 1 AS b FROM pairs p JOIN valid v ON v.run_id = p.prev_run_id
),
collapsed AS (SELECT pair, score, sum(a) AS a, sum(b) AS b FROM sides GROUP BY pair, score),
cdf AS (
    SELECT pair,
           sum(a) OVER (PARTITION BY pair ORDER BY score) AS ca, sum(a) OVER (PARTITION BY pair) AS na,
           sum(b) OVER (PARTITION BY pair ORDER BY score) AS cb, sum(b) OVER (PARTITION BY pair) AS nb
    FROM collapsed
)
SELECT c.pair AS run_id, p.prev_run_id, max(na) AS n, max(nb) AS n_prev,
       max(abs(ca / na - cb / nb)) AS ks
FROM cdf c JOIN pairs p ON c.pair = p.run_id
GROUP BY c.pair, p.prev_run_id"""


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, rows arriving over two hours after scoring, and arrival delays."""
    return audit_ops.arrival_delays(Tables(spark, folder).predictions, 7200)


ARRIVAL_DELAYS_SQL = """
WITH d AS (
    SELECT run_id, (epoch_us(ingested_at) - epoch_us(scored_at)) / 1000000.0 AS d FROM predictions
)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE d > 7200) AS late_rows,
       count(*) FILTER (WHERE d < 0) AS early_rows, avg(d) AS mean_delay_s, max(d) AS max_delay_s
FROM d GROUP BY run_id"""
