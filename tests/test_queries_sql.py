"""Every query that SQL can state, against DuckDB over the same tables.

Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

import pytest

from scoreline.plans import contest as C
from scoreline.plans import evaluation as E
from scoreline.plans import exports as X
from scoreline.plans import runs as R
from scoreline.plans import studies as S
from scoreline.plans import uploads as U
from tests.frames import assert_same_rows, data_folder, duck, duck_rows, spark_rows

PAIRS = {
    "project_scores": (R.project_scores, R.RAW_SCORES_OF_LATEST_RUN_SQL),
    "audit_scores": (R.audit_scores, R.RAW_SCORE_AUDIT_SQL),
    "latest_scores": (R.latest_scores, R.CURRENT_SCORES_SQL),
    "score_summary": (R.score_summary, R.SCORE_SUMMARY_SQL),
    "score_histogram": (R.score_histogram, R.SCORE_HISTOGRAM_SQL),
    "top_cases": (R.top_cases, R.TOP_CASES_SQL),
    "rank_cases": (R.rank_cases, R.RANK_CASES_SQL),
    "flag_cases": (R.flag_cases, R.FLAGGED_CASES_SQL),
    "blend_scores": (R.blend_scores, R.BLENDED_SCORES_SQL),
    "compare_runs": (R.compare_runs, R.RUN_COMPARISON_SQL),
    "case_score_history": (R.case_score_history, R.CASE_HISTORY_SQL),
    "run_coverage": (R.run_coverage, R.RUN_COVERAGE_SQL),
    "score_drift": (R.score_drift, R.SCORE_DRIFT_SQL),
    "arrival_delays": (R.arrival_delays, R.ARRIVAL_DELAYS_SQL),
    "evaluate_runs": (E.evaluate_runs, E.RUN_METRICS_SQL),
    "calibration_bins": (E.calibration_bins, E.CALIBRATION_BINS_SQL),
    "evaluate_submissions": (E.evaluate_submissions, E.SUBMISSION_METRICS_SQL),
    "leaderboard": (E.leaderboard, E.LEADERBOARD_SQL),
    "evaluate_runs_by_model": (E.evaluate_runs_by_model, E.FAMILY_METRICS_SQL),
    "performance_over_time": (E.performance_over_time, E.MONTHLY_METRICS_SQL),
    "outcome_delay": (S.outcome_delay, S.OUTCOME_DELAY_SQL),
    "submission_history": (C.submission_history, C.SUBMISSION_HISTORY_SQL),
    "leaderboard_gaps": (C.leaderboard_gaps, C.LEADERBOARD_GAPS_SQL),
    "compare_submissions": (C.compare_submissions, C.SUBMISSION_PAIRS_SQL),
    "validate_submission_files": (U.validate_submission_files, U.FILE_CHECKS_SQL),
    "quarantine_submission_lines": (U.quarantine_submission_lines, U.QUARANTINED_LINES_SQL),
    "audit_submissions": (U.audit_submissions, U.SUBMISSION_AUDIT_SQL),
    "team_submission_stats": (U.team_submission_stats, U.TEAM_STATS_SQL),
    "repair_submissions": (U.repair_submissions, U.REPAIRED_ROWS_SQL),
    "export_scores": (X.export_scores, X.EXPORTED_SCORES_SQL),
    "merge_scores": (X.merge_scores, X.MERGED_SCORES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, folder, name):
    fn, sql = PAIRS[name]
    df = fn(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(duck(folder), sql, df.columns))


def test_export_round_trips_bit_for_bit(spark):
    import struct

    folder = data_folder("odd")
    df = X.export_scores(spark, folder)

    def bits(row):
        cid, s = row
        return cid, (None if s is None else "NaN" if s == "NaN" else struct.pack(">d", s))

    got = sorted(map(bits, spark_rows(df)), key=str)
    want = sorted(map(bits, duck_rows(duck(folder), X.EXPORTED_SCORES_SQL, df.columns)), key=str)
    assert got == want
