"""Writing and strictly reading score files (ids and scores are made up for the test)."""

import glob
import os
import struct

import pytest

from scoreline.sinks.score_csv import write_scores
from scoreline.sources.score_csv import ScoreFileError, number_text_lines, read_scores, with_origin


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write_text(folder, name, data: bytes):
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), name), "wb") as f:
        f.write(data)


def test_round_trip_format(spark, scratch):
    rows = [(101, 0.30000000000000004), (104, 0.0033333333333333335), (105, 0.0625),
            (3000000000, 1.0), (2, 0.0005), (3, None), (4, float("nan")), (7, float("inf")), (8, float("-inf")), (5, -0.0), (6, 1e-300)]
    df = spark.createDataFrame(rows, "case_id long, score double")
    path = f"{scratch}/one"
    write_scores(df, path, num_files=1)
    parts = sorted(glob.glob(_local(path) + "/part-*.csv"))
    assert len(parts) == 1
    data = open(parts[0], "rb").read()
    lines = data.split(b"\r\n")
    assert lines[0] == b"case_id,score" and lines[-1] == b""
    assert b"\n" not in data.replace(b"\r\n", b"")
    ids = [int(x.split(b",")[0]) for x in lines[1:-1]]
    assert ids == sorted(ids)
    assert b"3,\r\n" in data and b"4,NaN\r\n" in data and b'"' not in data
    back = {r.case_id: r.score for r in read_scores(spark, path).collect()}
    for cid, s in rows:
        if s is None:
            assert back[cid] is None
        elif s != s:
            assert back[cid] != back[cid]
        else:
            assert struct.pack(">d", back[cid]) == struct.pack(">d", s)


def test_many_files_ascend_in_name_order(spark, scratch):
    df = spark.range(0, 5000).selectExpr("id * 7919 % 100003 AS case_id", "rand(3) AS score")
    path = f"{scratch}/many"
    write_scores(df, path, num_files=4)
    parts = sorted(glob.glob(_local(path) + "/part-*.csv"))
    assert len(parts) > 1
    ids = []
    for p in parts:
        lines = open(p, "rb").read().split(b"\r\n")
        assert lines[0] == b"case_id,score"
        ids += [int(x.split(b",")[0]) for x in lines[1:-1]]
    assert ids == sorted(ids) and len(ids) == 5000


def test_lf_files_and_trailing_empty_line_read_alike(spark, scratch):
    _write_text(scratch, "a.csv", b"case_id,score\n1,0.5\n2,\n\n")
    _write_text(scratch, "b.csv", b"case_id,score\r\n3,5e-05\r\n")
    got = sorted((r.case_id, r.score) for r in read_scores(spark, scratch).collect())
    assert got == [(1, 0.5), (2, None), (3, 5e-05)]


@pytest.mark.parametrize("data", [
    b"score,case_id\r\n0.5,1\r\n",
    b"\xef\xbb\xbfcase_id,score\r\n1,0.5\r\n",
    b"case_id,score\r\n1,abc\r\n2,0.5\r\n",
    b"case_id,score\r\n1,0,5\r\n",
    b",case_id,score\r\n0,1,0.5\r\n",
    b"case_id,score\r\n1,0.5\r\ncase_id,score\r\n",
    b"1,0.5\r\ncase_id,score",
    b"\xef\xbb\xbfcase_id,score\n1,0.5",
])
def test_strict_read_fails_whole_read(spark, scratch, data):
    _write_text(scratch, "good.csv", b"case_id,score\r\n9,0.1\r\n")
    _write_text(scratch, "bad.csv", data)
    with pytest.raises(ScoreFileError):
        read_scores(spark, scratch)


def test_line_numbers_span_file_splits(spark, scratch):
    body = b"case_id,score\n" + b"".join(b"%d,0.%d\n" % (i, i % 10) for i in range(1, 20001))
    _write_text(scratch, "big.csv", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = number_text_lines(with_origin(spark.read.text(scratch)).checkpoint()).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20001
    for r in rows:
        expect = "case_id,score" if r.line_no == 1 else f"{r.line_no - 1},0.{(r.line_no - 1) % 10}"
        assert r.line == expect


def test_paths_with_spaces_and_non_ascii_names(spark, scratch):
    folder = f"{scratch}/sub dir é"
    _write_text(folder, "a b.csv", b"case_id,score\r\n1,0.5\r\n")
    assert [(r.case_id, r.score) for r in read_scores(spark, folder).collect()] == [(1, 0.5)]
    _write_text(folder, "c%20d.csv", b"\xef\xbb\xbfcase_id,score\r\n2,0.5\r\n")
    with pytest.raises(ScoreFileError):
        read_scores(spark, folder)


def test_rows_do_not_depend_on_file_splits(spark, scratch):
    _write_text(scratch, "big.csv", b"case_id,score\n" + b"".join(b"%d,0.5\n" % i for i in range(900_000)))
    spark.conf.set("spark.sql.files.minPartitionNum", "2")
    try:
        rows = read_scores(spark, scratch)
        spark.conf.set("spark.sql.files.minPartitionNum", "40")
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        assert rows.agg({"case_id": "sum"}).first()[0] == sum(range(900_000))
        assert read_scores(spark, scratch).count() == 900_000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
