"""Mending rejected uploads whose faults leave every score beyond doubt.

Some uploads are rejected for their form alone: a byte-order mark, other columns,
another column order, spaces, quotes, repeated lines or scores of unknown cases.
Their scores can be read without guessing.  An upload with any other fault stays
rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.lines import CASE_ID_PATTERN, SCORE_PATTERN, TEXT_SQL
from scoreline.functions.scores import is_valid_score
from scoreline.operators.sizing import broadcast_if_small
from scoreline.operators.submissions import FILE, audit, roster
from scoreline.session import shared_root

#: Fields between commas, without spaces around them and then without one pair of quotes.
FIELDS_SQL = r"""transform(split(text, ','), field -> regexp_replace(trim(BOTH ' ' FROM field), '(?s)^"(.*)"\\z', '$1'))"""


def tolerant_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Uploaded lines read by column name, and the uploads with a header that names no such columns.

    The rows have submission_id, case_id, score and ``passes``: whether the line has
    as many fields as its header and both values parse.
    """
    texts = lines.selectExpr(*FILE, "line_no", f"{TEXT_SQL.format(line='line')} AS text")
    heads = texts.where("line_no = 1").withColumn("text", F.regexp_replace("text", "^\ufeff", "")).selectExpr(
        *FILE, f"{FIELDS_SQL} AS names").selectExpr(
        *FILE, "size(names) AS width", "array_position(names, 'case_id') AS id_at", "array_position(names, 'score') AS score_at",
        "size(filter(names, n -> n = 'case_id')) = 1 AND size(filter(names, n -> n = 'score')) = 1 AS named")
    heads = broadcast_if_small(heads)
    good = heads.where("named")
    data = texts.where("line_no <> 1 AND text <> ''").selectExpr(*FILE, f"{FIELDS_SQL} AS fields").join(good, list(FILE))
    values = data.selectExpr("submission_id", "size(fields) = width AS whole", "get(fields, int(id_at) - 1) AS id_text",
                             "get(fields, int(score_at) - 1) AS score_text")
    case_id = F.when(F.col("id_text").rlike(CASE_ID_PATTERN), F.col("id_text").try_cast("bigint"))
    parses = F.col("whole") & case_id.isNotNull() & F.col("score_text").rlike(SCORE_PATTERN)
    rows = values.select("submission_id", case_id.alias("case_id"), F.col("score_text").try_cast("double").alias("score"),
                         F.coalesce(parses, F.lit(False)).alias("passes"))
    return rows, heads.where("NOT named").select("submission_id").distinct()


def repaired_rows(lines: DataFrame, cases: DataFrame) -> DataFrame:
    """(submission_id, case_id, score) of every rejected upload that can be mended.

    A mended upload has exactly one score in [0, 1] for each public and private case once rows of
    other cases are dropped and rows of equal id and score count once.  Scores
    are never scaled or rounded.
    """
    shared_root(lines.sparkSession)
    rejected = broadcast_if_small(audit(lines, cases).where(~F.col("accepted")).select("submission_id"))
    rows, unnamed = tolerant_rows(lines.join(rejected, "submission_id", "left_semi"))
    wanted = roster(cases).select("case_id", F.lit(True).alias("wanted"))
    # One row per upload, case and pass; failed lines stay, as they spoil the upload.
    by_case = (rows.join(wanted, "case_id", "left").where(~F.col("passes") | F.col("wanted"))
               .groupBy("submission_id", "case_id", "passes")
               .agg(F.min("score").alias("score"), F.max("score").alias("highest"), F.count_if(F.col("score").isNull()).alias("nulls"))
               .withColumn("fine", F.col("passes") & (F.col("score") == F.col("highest")) & (F.col("nulls") == 0)
                           & is_valid_score("score")).checkpoint())
    mended = (by_case.groupBy("submission_id").agg(F.bool_and("fine").alias("fine"), F.count("*").alias("n"))
              .where(F.col("fine") & (F.col("n") == roster(cases).select(F.count("*")).scalar()))
              .join(unnamed, "submission_id", "left_anti"))
    return by_case.join(broadcast_if_small(mended), "submission_id", "left_semi").select("submission_id", "case_id", "score")
