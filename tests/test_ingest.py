"""Ingesting landed score files: typed rows, quarantine, file checks, restarts."""

import glob
import os
import time

from pyspark.sql import functions as F

from scoreline.operators.submissions import parsed_rows, quarantine, validate_files
from scoreline.sources.score_csv import with_origin
from scoreline.streaming import ingest
from scoreline.streaming.ingest import file_checks, ingested_rows, quarantined_lines, start_ingest

# Made-up uploads: a clean CRLF file, an LF file with a trailing empty line, a file
# with a byte-order mark, a swapped header, and a file with unparsable lines.
UPLOADS = {
    (1, "part-00000.csv"): b"case_id,score\r\n1,0.5\r\n2,5.0E-4\r\n",
    (1, "part-00001.csv"): b"case_id,score\n3,\n4,NaN\n\n",
    (2, "part-00000.csv"): b"\xef\xbb\xbfcase_id,score\r\n1,0.1\r\n",
    (3, "part-00000.csv"): b"score,case_id\r\n0.2,1\r\n",
    (4, "part-00000.csv"): b"case_id,score\r\n1,abc\r\n2,0,5\r\n\"3\",0.1\r\n4,0.25\r\n",
}


def _land(scratch, keys):
    root = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    for sub, name in keys:
        d = os.path.join(root, "landing", f"submission_id={sub}", f"file_name={name}")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, "part-00000.txt"), "wb") as f:
            f.write(UPLOADS[(sub, name)])


def _as_lines(spark):
    rows = []
    for (sub, name), data in UPLOADS.items():
        text = data.decode("utf-8")
        parts = text.split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        rows += [(sub, name, i + 1, line) for i, line in enumerate(parts)]
    return spark.createDataFrame(rows, "submission_id long, file_name string, line_no int, line string")


def _key(df, cols):
    return sorted(tuple(repr(r[c]) for c in cols) for r in df.collect())


def test_ingest_matches_batch_rules_across_restart(spark, scratch):
    keys = list(UPLOADS)
    _land(scratch, keys[:2])
    root, ckpt, landing = f"{scratch}/tables", f"{scratch}/ckpt", f"{scratch}/landing"
    start_ingest(spark, landing, root, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(scratch, keys[2:])
    start_ingest(spark, landing, root, ckpt, max_files_per_trigger=2).awaitTermination()
    lines = _as_lines(spark)
    cols = ["submission_id", "file_name", "line_no", "case_id", "score"]
    assert _key(ingested_rows(spark, root), cols) == _key(parsed_rows(lines), cols)
    qcols = ["submission_id", "file_name", "line_no", "line", "reason"]
    assert _key(quarantined_lines(spark, root), qcols) == _key(quarantine(lines), qcols)
    fcols = ["submission_id", "file_name", "header_ok", "crlf", "data_lines", "bad_lines"]
    assert _key(file_checks(spark, root), fcols) == _key(validate_files(lines), fcols)
    reasons = {r.reason for r in quarantined_lines(spark, root).collect()}
    assert reasons == {"bad_header", "bad_score", "field_count", "bad_case_id"}
    assert quarantined_lines(spark, root).where(F.col("submission_id") == 2).first().line.startswith("﻿")


def test_old_files_are_read_and_clean_uploads_leave_an_empty_quarantine(spark, scratch):
    keys = list(UPLOADS)
    root, ckpt, landing = f"{scratch}/tables", f"{scratch}/ckpt", f"{scratch}/landing"
    _land(scratch, keys[:1])
    start_ingest(spark, landing, root, ckpt).awaitTermination()
    _land(scratch, keys[1:2])
    late = glob.glob(f"{landing.removeprefix('file:')}/*/file_name={keys[1][1]}/*.txt")
    os.utime(late[0], (time.time() - 10 * 86400,) * 2)
    start_ingest(spark, landing, root, ckpt).awaitTermination()
    assert {r.case_id for r in ingested_rows(spark, root).collect()} == {1, 2, 3, 4}
    assert quarantined_lines(spark, root).count() == 0


def test_rows_of_a_micro_batch_are_written_without_a_shuffle(spark, scratch, monkeypatch):
    _land(scratch, UPLOADS)
    plans = {}

    def keep_plan(df, path, batch_id):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(ingest, "append_batch", keep_plan)
    landed = spark.read.schema(ingest.LANDING_SCHEMA).option("lineSep", "\n").text(f"{scratch}/landing")
    ingest.process_batch(with_origin(landed), "tables", 0)
    assert set(plans) == {"tables/files", "tables/quarantine", "tables/rows"}
    assert "hashpartitioning" not in plans["tables/rows"]


def test_uploads_without_an_id_and_files_in_two_parts(spark, scratch):
    # Made-up uploads: one without a submission id, and one whose second part has no header.
    folder = f"{scratch.removeprefix('file:')}/landing"
    for place, data in {"submission_id=__HIVE_DEFAULT_PARTITION__/file_name=a.csv/part-00000.txt": "case_id,score\n1,0.5\n2,x\n",
                        "submission_id=7/file_name=a.csv/part-00000.txt": "case_id,score\n1,0.5\n2,0.25\n",
                        "submission_id=7/file_name=a.csv/part-00001.txt": "3,0.5\n2,0.25\n\n"}.items():
        os.makedirs(os.path.dirname(f"{folder}/{place}"), exist_ok=True)
        with open(f"{folder}/{place}", "w") as f:
            f.write(data)
    root = f"{scratch}/tables"
    start_ingest(spark, f"{scratch}/landing", root, f"{scratch}/ckpt").awaitTermination()
    assert sorted(map(tuple, ingested_rows(spark, root).collect())) == [
        (7, "a.csv", 2, 1, 0.5), (7, "a.csv", 2, 2, 0.25), (7, "a.csv", 3, 2, 0.25)]
    assert {tuple(r) for r in quarantined_lines(spark, root).collect()} == {
        (None, "a.csv", 3, "2,x", "bad_score"), (7, "a.csv", 1, "3,0.5", "bad_header")}
    assert {tuple(r) for r in file_checks(spark, root).collect()} == {
        (None, "a.csv", True, False, 2, 1), (7, "a.csv", True, False, 3, 0)}
