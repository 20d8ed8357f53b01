"""Which rejected uploads can be mended, on small uploads made up for the test."""

from scoreline.operators.repair import repaired_rows
from scoreline.sinks.score_csv import write_score_folders

CASES = [(1, "public"), (2, "private"), (3, "train")]
UPLOADS = {
    1: ["case_id,score", "1,0.5", "2,0.25"],                                  # accepted: nothing to mend
    2: ["\ufeffscore,case_id\r", "0.5,1\r", "0.25,2\r"],
    3: ['n, "case_id" ,score', '0, "1" ,0.5', "1,2, 5e-1 ", "", "2,3,0.5", "3,77,9"],
    4: ["case_id,score", "1,0.5", "1,0.5", "2,0.25", "2,0.250"],
    5: ["case_id,score", "1,0.5", "1,0.6", "2,0.25"],                         # two scores for a case
    6: ["case_id,score", "1,0.5"],                                           # a case is missing
    7: ["case_id,score", "1,50", "2,0.25"],                                  # out of range
    8: ["case_id,score,score", "1,0.5,0.5", "2,0.25,0.25"],                   # which score?
    9: ["score,case_id", "0.5,1", "0.25,2", "abc,3"],                         # a line does not parse
    10: ["score,case_id", "0.5,1", "0.25,2,"],                                # a field too many
    11: ["score,case_id", "0.5,1", ",1", "0.25,2"],                           # a score and none
}


def test_only_uploads_beyond_doubt_are_mended(spark, scratch):
    lines = spark.createDataFrame([(u, "part-0.csv", i + 1, line) for u, found in UPLOADS.items() for i, line in enumerate(found)]
                                  + [(6, "part-1.csv", 1, "id,score"), (6, "part-1.csv", 2, "2,0.1")],
                                  "submission_id long, file_name string, line_no int, line string")
    cases = spark.createDataFrame(CASES, "case_id long, split string")
    rows = repaired_rows(lines, cases)
    assert sorted(tuple(r) for r in rows.collect()) == [
        (2, 1, 0.5), (2, 2, 0.25), (3, 1, 0.5), (3, 2, 0.5), (4, 1, 0.5), (4, 2, 0.25)]
    write_score_folders(rows, scratch, "submission_id")
    text = spark.read.text(scratch + "/submission_id=2", wholetext=True)
    assert "".join(sorted(r.value.replace("case_id,score\r\n", "") for r in text.collect())) == "1,0.5\r\n2,0.25\r\n"
    assert repaired_rows(lines.limit(0), cases).count() == 0
