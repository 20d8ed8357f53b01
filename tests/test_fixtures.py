"""Hand-made score files and tables with known answers (all values made up for the test)."""

import glob
import os

import pytest

from scoreline.operators.audit import audit_score_table
from scoreline.sinks.score_csv import to_scores, write_scores
from scoreline.sources.score_csv import ScoreFileError, read_scores
from scoreline.sources.tables import load
from tests.frames import data_folder

WELL_FORMED = (b"case_id,score\r\n101,0.30000000000000004\r\n104,0.0033333333333333335\r\n"
               b"105,0.0625\r\n")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _put(folder, name, data):
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), name), "wb") as f:
        f.write(data)


def _audit(df):
    r = audit_score_table(df).first()
    return (r.n_rows, r.null_ids, r.duplicate_ids, r.null_scores, r.out_of_range)


def test_well_formed_file_round_trips_byte_for_byte(spark, scratch):
    _put(f"{scratch}/in", "scores.csv", WELL_FORMED)
    write_scores(read_scores(spark, f"{scratch}/in"), f"{scratch}/out", num_files=1)
    (part,) = glob.glob(_local(f"{scratch}/out") + "/part-*.csv")
    assert open(part, "rb").read() == WELL_FORMED


def test_lf_endings_and_header_only(spark, scratch):
    _put(f"{scratch}/lf", "s.csv", WELL_FORMED.replace(b"\r\n", b"\n"))
    _put(f"{scratch}/crlf", "s.csv", WELL_FORMED)
    lf = sorted(read_scores(spark, f"{scratch}/lf").collect())
    assert lf == sorted(read_scores(spark, f"{scratch}/crlf").collect()) and len(lf) == 3
    _put(f"{scratch}/empty", "s.csv", b"case_id,score\r\n")
    empty = read_scores(spark, f"{scratch}/empty")
    assert empty.count() == 0 and _audit(empty) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("data", [b"score,case_id\r\n1,7\r\n", b"case_id,score\r\n1,abc\r\n2,0.5\r\n"])
def test_wrong_header_or_value_fails(spark, scratch, data):
    _put(scratch, "s.csv", data)
    with pytest.raises(ScoreFileError):
        read_scores(spark, scratch)


def test_numeric_edges_round_trip(spark, scratch):
    _put(f"{scratch}/in", "s.csv", b"case_id,score\r\n1,0.001\r\n2,0.0005\r\n3,0.0\r\n3000000000,1.0\r\n")
    rows = read_scores(spark, f"{scratch}/in")
    write_scores(rows, f"{scratch}/out", num_files=1)
    (part,) = glob.glob(_local(f"{scratch}/out") + "/part-*.csv")
    text = open(part, "rb").read()
    assert b"2,5.0E-4\r\n" in text
    back = dict(read_scores(spark, f"{scratch}/out").collect())
    assert back == {1: 0.001, 2: 0.0005, 3: 0.0, 3000000000: 1.0}


def test_dirty_values_audit(spark):
    rows = [(1, 0.5), (1, 0.25), (None, 0.5), (2, None), (3, float("nan")), (4, 1.5), (5, -0.5)]
    assert _audit(spark.createDataFrame(rows, "case_id long, score double")) == (7, 1, 1, 1, 3)


@pytest.mark.parametrize("sf,expect", [("sf0.001", (1500, 15, 30, 60, 75))])
def test_audit_of_derived_dirty_scores(spark, sf, expect):
    orders = load(spark, data_folder(sf), "orders")
    dirty = orders.selectExpr(
        "CASE WHEN o_orderkey % 100 = 0 THEN NULL WHEN o_orderkey % 50 = 2 THEN o_orderkey - 1 "
        "ELSE o_orderkey END AS case_id",
        "CASE WHEN o_orderkey % 25 = 3 THEN NULL WHEN o_orderkey % 20 = 4 THEN -o_totalprice "
        "ELSE o_totalprice / 500000 END AS score")
    assert _audit(to_scores(dirty)) == expect
    clean = to_scores(orders.selectExpr("o_orderkey AS case_id", "o_totalprice / 500000 AS score"))
    assert _audit(clean) == (1500, 0, 0, 0, 0)
