"""Exact duplicates against SQL and on odd rows."""

import os

import duckdb

from scoreline.llm.exact_duplicates import (DOCUMENT_COPIES_SQL, document_copies,
                                            drop_exact_duplicates, exact_duplicates)


def test_matches_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = sorted(con.sql(DOCUMENT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, document_copies(spark, folder).collect())) == expected


ROWS = [
    (1, "a b", "x"), (2, "ab ", "y"), (3, "a  b", "z"),          # 3 is the longest
    (4, None, None), (5, "", "e"), (6, "\n", "e"),               # all empty; 6 is the longest
    (7, "c", "r"), (7, "c", "r"),                                # a repeated row
    (None, "d", "n"), (8, "d", "n"),                             # a row without an id
    (9, "a\u00a0b", "nbsp"),                                       # other white space counts
]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, best string")
    found = exact_duplicates(docs)
    got = {(r.doc_id, r.keep_id, r.group_size) for r in found.collect()}
    assert got == {(1, 3, 3), (2, 3, 3), (3, 3, 3), (4, 6, 3), (5, 6, 3), (6, 6, 3), (7, 7, 2),
                   (None, 8, 2), (8, 8, 2), (9, 9, 1)}
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [
        (3, "a  b", "z"), (6, "\n", "e"), (7, "c", "r"), (8, "d", "n"), (9, "a\u00a0b", "nbsp")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
