"""Upload audit and leaderboard on hand-made uploads (all made up for the test)."""

import datetime as dt

from scoreline.operators.submissions import audit, leaderboard, team_stats
from scoreline.operators.evaluation import binary_metrics

CASES = [(1, "public"), (2, "public"), (3, "private"), (9, "train")]
GOOD = ["case_id,score", "1,0.9", "2,0.1", "3,0.5"]
UPLOADS = {
    10: {"a.csv": GOOD},                                                      # clean
    11: {"a.csv": GOOD + ["2,0.2"]},                                          # duplicate id
    12: {"a.csv": GOOD + ["9,0.3"]},                                          # train case = unknown
    13: {"a.csv": GOOD[:3]},                                                  # case 3 missing
    14: {"a.csv": ["case_id,score", "1,", "2,1.5", "3,NaN"]},                 # null and out of range
    15: {"a.csv": ["score,case_id", "0.9,1"], "b.csv": GOOD},                 # bad header file
    16: {"a.csv": GOOD + ["x,0.1", "", "4,0,1"]},                             # bad lines, empty line
    17: {"a.csv": ["case_id,score", "1,0.2"], "b.csv": ["case_id,score", "2,0.8", "3,0.4"]},
}


def _lines(spark):
    rows = [(sub, name, i + 1, line + "\r")
            for sub, files in UPLOADS.items() for name, lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "submission_id long, file_name string, line_no int, line string")


def _cases(spark):
    return spark.createDataFrame(CASES, "case_id long, split string")


def test_each_check_counts_its_own_problem(spark):
    got = {r.submission_id: r for r in audit(_lines(spark), _cases(spark)).collect()}
    cols = ["n_files", "bad_files", "bad_lines", "n_rows", "null_scores", "out_of_range",
            "duplicate_ids", "unknown_ids", "missing_cases", "accepted"]
    expect = {
        10: (1, 0, 0, 3, 0, 0, 0, 0, 0, True),
        11: (1, 0, 0, 4, 0, 0, 1, 0, 0, False),
        12: (1, 0, 0, 4, 0, 0, 0, 1, 0, False),
        13: (1, 0, 0, 2, 0, 0, 0, 0, 1, False),
        14: (1, 0, 0, 3, 1, 2, 0, 0, 0, False),
        15: (2, 1, 1, 3, 0, 0, 0, 0, 0, False),   # its swapped line also fails to parse
        16: (1, 0, 2, 3, 0, 0, 0, 0, 0, False),
        17: (2, 0, 0, 3, 0, 0, 0, 0, 0, True),
    }
    for sub, want in expect.items():
        assert tuple(getattr(got[sub], c) for c in cols) == want, sub


def test_leaderboard_and_team_stats(spark):
    lines, cases = _lines(spark), _cases(spark)
    audited = audit(lines, cases)
    t0 = dt.datetime(2026, 2, 1, 9)
    subs = spark.createDataFrame(
        [(10, "red", t0), (17, "red", t0 + dt.timedelta(hours=2)), (11, "blue", t0),
         (12, "Red", t0 + dt.timedelta(days=1))],
        "submission_id long, team string, submitted_at timestamp_ntz")
    outcomes = [(10, "public", 0.9, 1), (10, "public", 0.1, 0), (17, "public", 0.2, 1),
                (17, "public", 0.8, 0), (10, "private", 0.5, 1)]
    evaluated = binary_metrics(spark.createDataFrame(
        outcomes, "submission_id long, split string, score double, outcome int"),
        ["submission_id", "split"])
    board = {r.team: r for r in leaderboard(subs, audited, evaluated).collect()}
    assert set(board) == {"red"}
    assert (board["red"].best_submission_id, board["red"].public_auc, board["red"].rank) == (10, 1.0, 1)
    assert (board["red"].entries, board["red"].accepted) == (2, 2)
    stats = {r.team: r for r in team_stats(subs, audited).collect()}
    assert (stats["red"].uploads, stats["red"].accepted, stats["red"].max_per_day) == (2, 2, 2)
    assert (stats["Red"].uploads, stats["Red"].accepted) == (1, 0)
    assert stats["blue"].accepted == 0
