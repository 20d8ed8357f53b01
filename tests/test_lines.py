"""Score-file line rules on hand-made lines (all lines are made up for the test)."""

from pyspark.sql import functions as F

from scoreline.functions.lines import classify_lines


def _classify(spark, lines):
    rows = [(i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_no int, line string")
    return {r.line_no: r for r in classify_lines(df).collect()}


def test_header_rules(spark):
    for header, ok in [("case_id,score", True), ("case_id,score\r", True),
                       ("﻿case_id,score", False), ("score,case_id", False),
                       (",case_id,score", False), ("case_id,score ", False), ("", False)]:
        got = _classify(spark, [header])[1]
        assert got.header_ok == ok, header


def test_data_line_grammar(spark):
    cases = {
        "1,0.5": (1, 0.5), "1,0.5\r": (1, 0.5), "-7,.5": (-7, 0.5), "007,5.": (7, 5.0),
        "1,+1e-3": (1, 1e-3), "1,5.0E-4": (1, 5e-4), "1,": (1, None), "1,NaN": (1, "nan"),
        "9223372036854775807,1": (9223372036854775807, 1.0),
        "-9223372036854775808,0": (-9223372036854775808, 0.0),
        "1,0.30000000000000004": (1, 0.30000000000000004),
    }
    bad = {
        "9223372036854775808,1": "bad_case_id", '"1",0.5': "bad_case_id", " 1,0.5": "bad_case_id",
        "１,0.5": "bad_case_id", "1,abc": "bad_score", "1,Infinity": "bad_score",
        "1,0.5 ": "bad_score", "1,--0.2": "bad_score", "1,nan": "bad_score", "1,0,5": "field_count",
        "10,1,0.5": "field_count", "1;0.5": "field_count", "1,1e": "bad_score", "1,.": "bad_score",
    }
    lines = ["case_id,score", *cases, *bad, "", "\r"]
    got = _classify(spark, lines)
    for i, line in enumerate(lines[1:], start=2):
        row = got[i]
        if line in cases:
            cid, score = cases[line]
            assert row.reason is None and row.case_id == cid, line
            if score == "nan":
                assert row.score != row.score
            else:
                assert row.score == score, line
        elif line in bad:
            assert row.reason == bad[line] and row.case_id is None, line
        else:
            assert not row.is_data and row.reason is None


def test_empty_lines_are_not_data(spark):
    df = spark.createDataFrame([(1, "case_id,score"), (2, ""), (3, "\r"), (4, "5,0.1")],
                               "line_no int, line string")
    out = classify_lines(df).where(F.col("is_data")).collect()
    assert [r.line_no for r in out] == [4]


def test_column_helpers_agree_with_classification(spark):
    from scoreline.functions.lines import bad_line_reason, parsed_case_id, parsed_score

    # made-up data lines
    df = spark.createDataFrame([("1,0.5",), ("1,abc",), ("x,1",), ("1,2,3",), ("7,",)], "text string")
    got = df.select("text", bad_line_reason().alias("r"), parsed_case_id().alias("c"),
                    parsed_score().alias("s")).collect()
    assert [(r.r, r.c if r.r is None else None) for r in got] == [
        (None, 1), ("bad_score", None), ("bad_case_id", None), ("field_count", None), (None, 7)]
    assert got[0].s == 0.5 and got[4].s is None


def _digits(text):
    return text != "" and all(ch in "0123456789" for ch in text)


def _reference_parse(line):
    """An independent reading of the data-line rules: (reason, case_id, score)."""
    text = line[:-1] if line.endswith("\r") else line
    if text.count(",") != 1:
        return "field_count", None, None
    id_text, score_text = text.split(",")
    if not _digits(id_text[1:] if id_text.startswith("-") else id_text):
        return "bad_case_id", None, None
    case_id = int(id_text)
    if not -(2 ** 63) <= case_id < 2 ** 63:
        return "bad_case_id", None, None
    if score_text == "":
        return None, case_id, None
    if score_text == "NaN":
        return None, case_id, "nan"
    body = score_text[1:] if score_text[:1] in "+-" else score_text
    mantissa, has_exp, exponent = body.replace("E", "e").partition("e")
    if has_exp and not _digits(exponent[1:] if exponent[:1] in "+-" else exponent):
        return "bad_score", None, None
    whole, point, frac = mantissa.partition(".")
    if _digits(whole) and (frac == "" or _digits(frac)):
        return None, case_id, float(score_text)
    if whole == "" and point and _digits(frac):
        return None, case_id, float(score_text)
    return "bad_score", None, None


def test_grammar_matches_independent_reading(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    part = st.text(st.sampled_from(list("0123456789-+.eEN a")), max_size=8)
    ident = st.one_of(st.from_regex(r"-?[0-9]{1,20}", fullmatch=True), part)
    shaped = st.builds(lambda a, b, cr: f"{a},{b}" + ("\r" if cr else ""), ident, part, st.booleans())
    anything = st.text(st.sampled_from(list("0123456789-+.eE,N a\r")), min_size=1, max_size=12)
    lines = st.lists(st.one_of(shaped, shaped, shaped, anything), min_size=60, max_size=120)

    @settings(max_examples=6, deadline=None)
    @given(lines)
    def check(texts):
        rows = [(1, "case_id,score")] + [(i + 2, t) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, "line_no int, line string")
        got = {r.line_no: r for r in classify_lines(df).collect()}
        for i, t in enumerate(texts, start=2):
            r = got[i]
            if (t[:-1] if t.endswith("\r") else t) == "":
                assert not r.is_data
                continue
            reason, case_id, score = _reference_parse(t)
            assert r.reason == reason, t
            if reason is None:
                assert r.case_id == case_id, t
                assert (r.score != r.score) if score == "nan" else r.score == score, t

    check()


def test_only_one_trailing_carriage_return_is_removed(spark):
    # made-up lines with doubled carriage returns and a CR inside the id field
    rows = [(1, "case_id,score\r"), (2, "\r\r"), (3, "1,0.5\r\r"), (4, "12\r,0.5"), (5, "8,\r\r")]
    got = {r.line_no: r for r in classify_lines(
        spark.createDataFrame(rows, "line_no int, line string")).collect()}
    assert got[1].header_ok
    assert [got[i].reason for i in (2, 3, 4, 5)] == ["field_count", "bad_score", "bad_case_id",
                                                     "bad_score"]
