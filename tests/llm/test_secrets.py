"""Secret spans against a plain reading with Python's regular expressions.

All credentials below are made up for the tests.
"""

import os
import re
from hashlib import sha256

import pyarrow.parquet as pq

from scoreline.llm.secrets import document_secrets, find_secrets, mask_secrets

BASE = [("assign", re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 6),
        ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
        ("hex", re.compile(r"([0-9a-f]+)"), 24)]


def spans_of(text):
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
             for order, (kind, pattern, least) in enumerate(BASE)
             for m in pattern.finditer(text or "") if len(m[1]) >= least]
    return [name for _, _, name in sorted(found)]


def test_base_spans_of_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    expected = {i: spans_of(t) for i, t in zip(table["doc_id"], table["text"])}
    rows = document_secrets(spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        spans = expected[row.doc_id]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(filter(None, row.spans.split(",")))
        counts = [sum(s.startswith(kind) for s in spans) for kind, _, _ in BASE]
        assert [row.n_assign, row.n_access, row.n_hex] == counts


LIVE = "Zk3x9QwL7vTb2RmP5yNc"
EXAMPLE = "Ab1Cd2Ef3Gh4Ij5Kl6Mn"
TEXTS = ["\U0001f600 password = '" + LIVE + "' PASSWD:short token: abc",
         "AKIA" + "A1B2C3D4E5F6G7H8" + " then " + "0123456789abcdef01234567" + "\n" * 3, None, "",
         "ghp_" + "a1B2c3D4e5F6g7H8i9J0" * 2] + [f"{i} api_key={EXAMPLE} end" for i in range(8)]


def test_odd_rows_and_masking(spark):
    docs = spark.createDataFrame([(i, t, f"owner{i}", len(t or ""), "s") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None, 1, "s")],
                                 "doc_id long, text string, source string, n_chars long, spans string")
    found = find_secrets(docs).collect()
    assert len(found) == docs.count()
    names = list(("assign", "access", "hex", "vendor"))
    for row in found:
        got = [f"{names[s.kind]}:{s.start}:{s.end}" for s in row.spans if s.kind < 3]
        assert got == spans_of(TEXTS[row.doc_id])
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert masked[0].text == "\U0001f600 [secret]' PASSWD:short token: abc"
    assert masked[0].n_chars == len(masked[0].text)
    assert masked[1].text == "[secret] then [secret]\n\n\n"
    assert masked[4].text == "[secret]"
    assert [masked[i].text for i in (2, 3, 5, 12)] == [TEXTS[i] for i in (2, 3, 5, 12)]
    assert mask_secrets(docs).columns == docs.columns
    assert mask_secrets(docs).count() == docs.count()
    assert find_secrets(docs.limit(0)).count() == 0


def test_assigned_values_of_any_length_and_kind(spark):
    # All of these passwords are made up for the test.
    secret = ["Xk7pQ2", "hunter2", "846291", "QwErTyUiOp", "kXqPwZ", "qmxkvotrjl", "BCDFGHKL", "7391048265012"]
    plain = ["required", "Password", "REQUIRED", "getUserName", "userId", "process.env.DB_PASSWORD", "Rechtschreibung",
             "contrasena", "quelquefois", "000000", "------", "APIKey"]
    docs = spark.createDataFrame([(i, f"password = {value}", f"owner{i}") for i, value in enumerate(secret + plain)]
                                 + [(100 + i, "password = Ab3dE6", f"owner{i}") for i in range(5)],
                                 "doc_id long, text string, source string")
    masked = [r.text for r in mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == (["[secret]"] * len(secret) + [f"password = {value}" for value in plain]
                      + ["password = Ab3dE6"] * 5)
