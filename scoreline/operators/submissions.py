"""Checks and rankings of uploaded score files.

Uploads arrive as lines: (submission_id, file_name, line_no, line).  The line
rules of ``functions.lines`` decide headers and parsing; everything else is
grouped aggregation.  File-level facts (is the header good?) reach the data
lines through a join on (submission_id, file_name) with the one-row-per-file
table, broadcast after counting it (``operators.sizing``), so the lines are not
shuffled for it; no file is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.lines import REASON_BAD_HEADER, classify_lines, ends_in_cr
from scoreline.functions.scores import count_if, is_out_of_range
from scoreline.operators.sizing import broadcast_if_small, materialize_and_count

FILE = ("submission_id", "file_name")
ROSTER_SPLITS = ("public", "private")


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: header_ok, crlf (every line ends in CR), data_lines, bad_lines."""
    c = classify_lines(lines)
    return c.groupBy(*FILE).agg(
        F.coalesce(F.bool_or("header_ok"), F.lit(False)).alias("header_ok"),
        F.bool_and(ends_in_cr("line")).alias("crlf"),
        count_if(F.col("is_data")).alias("data_lines"),
        count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every unusable line with its reason: bad_header, field_count, bad_case_id, bad_score."""
    c = classify_lines(lines)
    reason = F.when(F.col("is_header") & ~F.col("header_ok"), F.lit(REASON_BAD_HEADER)).otherwise(
        F.col("reason"))
    return c.select(*FILE, "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def parsed_rows(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The parsed data lines of files whose header is good.

    Columns: submission_id, file_name, line_no, case_id, score.  ``files`` is
    an already computed ``validate_files`` result, if the caller has one.
    """
    c = classify_lines(lines)
    headers = files if files is not None else c
    good_files = broadcast_if_small(headers.where(F.col("header_ok")).select(*FILE))
    data = c.where(F.col("is_data") & F.col("reason").isNull())
    return data.join(good_files, list(FILE), "left_semi").select(
        *FILE, "line_no", "case_id", "score")


def roster(cases: DataFrame) -> DataFrame:
    """Public and private cases: the ones a submission must score."""
    return cases.where(F.col("split").isin(*ROSTER_SPLITS))


def file_table(lines: DataFrame) -> DataFrame:
    """``validate_files`` materialized once (one row per file), for jobs that read it twice."""
    files, _ = materialize_and_count(validate_files(lines))
    return files


def audit(lines: DataFrame, cases: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per submission: file and line checks against the roster, and ``accepted``.

    Rows are deduplicated to one per (submission, case) with their counts
    before the roster join, so repeated ids are counted without a second
    distinct aggregation and the join carries at most one row per case.
    """
    # One row per file, read by the file counts and by the good-header filter.
    files = files if files is not None else file_table(lines)
    per_sub_files = files.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        count_if(~F.col("header_ok")).alias("bad_files"),
        F.sum("bad_lines").alias("bad_lines"),
    )
    rows = parsed_rows(lines, files)
    per_id = rows.groupBy("submission_id", "case_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        count_if(F.col("score").isNull()).alias("nulls"),
        count_if(is_out_of_range("score")).alias("oor"),
    )
    known = roster(cases).select("case_id", F.lit(True).alias("known"))
    per_id = per_id.join(known, "case_id", "left")
    per_sub_rows = per_id.groupBy("submission_id").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum("nulls").alias("null_scores"),
        F.sum("oor").alias("out_of_range"),
        (F.sum("cnt") - F.count(F.lit(1))).alias("duplicate_ids"),
        F.sum(F.when(F.col("known").isNull(), F.col("cnt")).otherwise(F.lit(0))).alias("unknown_ids"),
        count_if(F.col("known").isNotNull()).alias("known_cases"),
    )
    n_roster = roster(cases).select(F.count(F.lit(1))).scalar()
    j = per_sub_files.join(per_sub_rows, "submission_id", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    out = j.select(
        "submission_id", zero("n_files").alias("n_files"), zero("bad_files").alias("bad_files"),
        zero("bad_lines").alias("bad_lines"), zero("n_rows").alias("n_rows"),
        zero("null_scores").alias("null_scores"), zero("out_of_range").alias("out_of_range"),
        zero("duplicate_ids").alias("duplicate_ids"), zero("unknown_ids").alias("unknown_ids"),
        (n_roster - zero("known_cases")).cast("bigint").alias("missing_cases"),
    )
    checks = ["bad_files", "bad_lines", "null_scores", "out_of_range", "duplicate_ids",
              "unknown_ids", "missing_cases"]
    accepted = F.lit(True)
    for c in checks:
        accepted = accepted & (F.col(c) == 0)
    return out.withColumn("accepted", accepted)


def accepted_rows(lines: DataFrame, audited: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Parsed rows of accepted submissions only."""
    ok = broadcast_if_small(audited.where(F.col("accepted")).select("submission_id"))
    return parsed_rows(lines, files).join(ok, "submission_id", "left_semi")


def team_stats(submissions: DataFrame, audited: DataFrame) -> DataFrame:
    """Per team: uploads, accepted, first_at, last_at, max_per_day (by calendar date)."""
    s = submissions.select("submission_id", "team", "submitted_at").join(
        audited.select("submission_id", "accepted"), "submission_id", "left")
    per_day = s.groupBy("team", F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).groupBy("team").agg(F.max("n").alias("max_per_day"))
    base = s.groupBy("team").agg(
        F.count(F.lit(1)).alias("uploads"),
        count_if(F.coalesce(F.col("accepted"), F.lit(False))).alias("accepted"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )
    return base.join(per_day, "team").select(
        "team", "uploads", "accepted", "first_at", "last_at", F.col("max_per_day").cast("bigint"))


def leaderboard(submissions: DataFrame, audited: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Teams ranked by the best public AUC among their accepted submissions.

    The windows run over one row per submission or team, which the uploads
    table bounds.  Ties go to the earlier upload, then the smaller id; teams
    without a public AUC share the rank after all others.
    """
    subs = submissions.select("submission_id", "team", "submitted_at")
    status = subs.join(audited.select("submission_id", "accepted"), "submission_id", "left")
    counts = status.groupBy("team").agg(
        F.count(F.lit(1)).alias("entries"),
        count_if(F.coalesce(F.col("accepted"), F.lit(False))).alias("n_accepted"))
    pub = evaluated.where(F.col("split") == "public").select("submission_id", F.col("auc").alias("public_auc"))
    priv = evaluated.where(F.col("split") == "private").select("submission_id", F.col("auc").alias("private_auc"))
    cand = status.where(F.col("accepted")).join(pub, "submission_id", "left").join(priv, "submission_id", "left")
    pick = Window.partitionBy("team").orderBy(
        F.col("public_auc").desc_nulls_last(), F.col("submitted_at").asc(), F.col("submission_id").asc())
    best = cand.withColumn("i", F.row_number().over(pick)).where(F.col("i") == 1)
    order = Window.orderBy(F.col("public_auc").desc_nulls_last())
    ranked = best.withColumn("rank", F.rank().over(order).cast("bigint"))
    return ranked.drop("accepted").join(counts, "team").select(
        "team", "rank", F.col("submission_id").alias("best_submission_id"), "public_auc",
        "private_auc", "entries", F.col("n_accepted").alias("accepted"))
