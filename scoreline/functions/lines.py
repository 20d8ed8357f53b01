"""Rules for the lines of an uploaded score file.

A score file is ``case_id,score`` text: a header line, then one data line per
case.  Lines are compared after removing one trailing carriage return, so CRLF
and LF files read alike.  The header is good only if it is exactly
``case_id,score`` (a byte-order mark makes it bad).  Empty lines after the
header are skipped.  A data line parses if it is exactly ``I,S`` where

* ``I`` is an optional minus and ASCII digits within the signed 64-bit range;
* ``S`` is empty (a null score), ``NaN``, or an optional sign, ASCII digits with
  an optional point and fraction digits (or a point and digits), then
  optionally ``e``/``E``, an optional sign and digits; it is read as the
  nearest double.

Each rule is written once, as a Spark SQL expression over the column ``text``
(the line without its trailing carriage return).  The rules are Catalyst
expressions (regular expressions and casts), so they run inside the scan's
codegen stage with no Python per line, and each output column is built with
a single call into the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "case_id,score"

# Grammar of the two fields of a data line (ASCII only; Java's [0-9] is ASCII).
# \z anchors at the true end of input; Java's $ would also accept a final "\r".
CASE_ID_PATTERN = r"^-?[0-9]+\z"
SCORE_PATTERN = r"^(|NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# Reasons a line cannot be used, in the order they are tested.
REASON_BAD_HEADER = "bad_header"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_CASE_ID = "bad_case_id"
REASON_BAD_SCORE = "bad_score"


def _sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


ID_FIELD_SQL = "substring_index(text, ',', 1)"
SCORE_FIELD_SQL = "substring_index(text, ',', -1)"
# Why a non-empty data line does not parse; null when it parses.
REASON_SQL = (
    "CASE WHEN length(text) - length(replace(text, ',', '')) <> 1 "
    f"THEN {_sql_text(REASON_FIELD_COUNT)} "
    f"WHEN NOT ({ID_FIELD_SQL} RLIKE {_sql_text(CASE_ID_PATTERN)}) "
    f"OR try_cast({ID_FIELD_SQL} AS BIGINT) IS NULL THEN {_sql_text(REASON_BAD_CASE_ID)} "
    f"WHEN NOT ({SCORE_FIELD_SQL} RLIKE {_sql_text(SCORE_PATTERN)}) "
    f"THEN {_sql_text(REASON_BAD_SCORE)} END"
)
# Parsed values of a data line that parses.
CASE_ID_SQL = f"try_cast({ID_FIELD_SQL} AS BIGINT)"
SCORE_SQL = (f"CASE WHEN {SCORE_FIELD_SQL} = 'NaN' THEN double('NaN') "
             f"WHEN {SCORE_FIELD_SQL} <> '' THEN try_cast({SCORE_FIELD_SQL} AS DOUBLE) END")
# One trailing carriage return removed (a suffix test: a regex `$` would also
# match before a final line terminator and strip "\r\r" down to nothing).
TEXT_SQL = "CASE WHEN endswith({line}, '\\r') THEN substring({line}, 1, length({line}) - 1) ELSE {line} END"


def ends_in_cr(line: str = "line") -> Column:
    return F.endswith(F.col(line), F.lit("\r"))


def bad_line_reason() -> Column:
    """Why the data line in column ``text`` does not parse, or null when it parses.

    ``field_count`` when the line does not hold exactly one comma, else
    ``bad_case_id`` when the id field is not a valid id, else ``bad_score``.
    """
    return F.expr(REASON_SQL)


def parsed_case_id() -> Column:
    """The id of the parsing data line in column ``text``."""
    return F.expr(CASE_ID_SQL)


def parsed_score() -> Column:
    """The score of the parsing data line in column ``text`` (null when empty)."""
    return F.expr(SCORE_SQL)


def classify_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Add the per-line facts every submission job needs.

    Adds ``text`` (line without trailing CR), ``is_header`` (line 1),
    ``header_ok``, ``is_data`` (a non-empty line after the header), ``reason``
    (why a data line fails, null if it parses), ``case_id`` and ``score``
    (parsed values of data lines that parse).
    """
    staged = lines.selectExpr(
        "*", f"{TEXT_SQL.format(line=f'`{line}`')} AS text", f"`{line_no}` = 1 AS is_header")
    staged = staged.selectExpr(
        "*",
        f"is_header AND coalesce(text = {_sql_text(HEADER)}, false) AS header_ok",
        "NOT is_header AND text <> '' AS is_data",
        f"CASE WHEN NOT is_header AND text <> '' THEN {REASON_SQL} END AS reason",
    )
    parses = "is_data AND reason IS NULL"
    return staged.selectExpr(
        "*",
        f"CASE WHEN {parses} THEN {CASE_ID_SQL} END AS case_id",
        f"CASE WHEN {parses} THEN {SCORE_SQL} END AS score",
    )
