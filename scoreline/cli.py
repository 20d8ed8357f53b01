"""Run a named query over a folder of tables and write its result.

    python -m scoreline.cli QUERY TABLES_FOLDER OUTPUT [--format parquet|csv|json]
    python -m scoreline.cli --list

The result is written with Spark (one part file per task) to OUTPUT, which
must not exist yet.  Use ``spark-submit`` with your cluster's settings, or run
it directly for a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from scoreline.plans import contest, evaluation, exports, runs, studies, uploads

QUERIES = {
    "project_scores": runs.project_scores,
    "audit_scores": runs.audit_scores,
    "latest_scores": runs.latest_scores,
    "score_summary": runs.score_summary,
    "score_histogram": runs.score_histogram,
    "score_quantiles_approx": runs.score_quantiles_approx,
    "distinct_cases_approx": runs.distinct_cases_approx,
    "top_cases": runs.top_cases,
    "rank_cases": runs.rank_cases,
    "flag_cases": runs.flag_cases,
    "blend_scores": runs.blend_scores,
    "compare_runs": runs.compare_runs,
    "case_score_history": runs.case_score_history,
    "run_coverage": runs.run_coverage,
    "score_drift": runs.score_drift,
    "arrival_delays": runs.arrival_delays,
    "auc_intervals": studies.auc_intervals,
    "select_runs": studies.select_runs,
    "outcome_delay": studies.outcome_delay,
    "complete_scores": studies.complete_scores,
    "infer_outcomes": studies.infer_outcomes,
    "judge_runs": studies.judge_runs,
    "evaluate_runs": evaluation.evaluate_runs,
    "calibration_bins": evaluation.calibration_bins,
    "recalibrate_scores": evaluation.recalibrate_scores,
    "score_cases": evaluation.score_cases,
    "evaluate_submissions": evaluation.evaluate_submissions,
    "leaderboard": evaluation.leaderboard,
    "leaderboard_gaps": contest.leaderboard_gaps,
    "submission_history": contest.submission_history,
    "compare_submissions": contest.compare_submissions,
    "repair_submissions": uploads.repair_submissions,
    "evaluate_runs_by_model": evaluation.evaluate_runs_by_model,
    "performance_over_time": evaluation.performance_over_time,
    "learn_blend": evaluation.learn_blend,
    "validate_submission_files": uploads.validate_submission_files,
    "quarantine_submission_lines": uploads.quarantine_submission_lines,
    "audit_submissions": uploads.audit_submissions,
    "team_submission_stats": uploads.team_submission_stats,
    "export_scores": exports.export_scores,
    "merge_scores": exports.merge_scores,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scoreline", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="output path (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in QUERIES.items():
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("QUERY, TABLES_FOLDER and OUTPUT are required")
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = SparkSession.builder.appName(f"scoreline-{args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
