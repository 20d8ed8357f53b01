"""Queries over uploaded score files (submission lines) and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators import submissions as sub_ops
from scoreline.operators.repair import repaired_rows
from scoreline.plans.sql import LINES_CTE
from scoreline.session import fresh_folder
from scoreline.sinks.score_csv import write_score_folders
from scoreline.sources.tables import Tables


def validate_submission_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: header ok, CRLF endings, data lines and unparsable lines."""
    return sub_ops.validate_files(Tables(spark, folder).submission_lines)


FILE_CHECKS_SQL = f"""
WITH {LINES_CTE}
SELECT submission_id, file_name, header_ok, crlf, data_lines, bad_lines FROM files"""


def quarantine_submission_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every unusable uploaded line with the reason it cannot be used."""
    return sub_ops.quarantine(Tables(spark, folder).submission_lines)


QUARANTINED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT submission_id, file_name, line_no, line,
       CASE WHEN is_header AND NOT header_ok THEN 'bad_header' ELSE reason END AS reason
FROM classified
WHERE (is_header AND NOT header_ok) OR reason IS NOT NULL"""


def audit_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: file, line and roster checks, and whether it is accepted."""
    t = Tables(spark, folder)
    return sub_ops.audit(t.submission_lines, t.cases)


SUBMISSION_AUDIT_SQL = f"WITH {LINES_CTE}\nSELECT * FROM audited"


def team_submission_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: uploads, accepted uploads, first and last upload, most uploads in a day."""
    t = Tables(spark, folder)
    return sub_ops.team_stats(t.submissions, sub_ops.audit(t.submission_lines, t.cases))


TEAM_STATS_SQL = f"""
WITH {LINES_CTE},
s AS (
    SELECT s.*, coalesce(a.accepted, false) AS accepted
    FROM submissions s LEFT JOIN audited a ON s.submission_id = a.submission_id
),
per_day AS (
    SELECT team, max(n) AS max_per_day FROM (
        SELECT team, CAST(submitted_at AS DATE) AS day, count(*) AS n FROM s GROUP BY ALL) d
    GROUP BY team
)
SELECT s.team, count(*) AS uploads, count(*) FILTER (WHERE accepted) AS accepted,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at, max(p.max_per_day) AS max_per_day
FROM s JOIN per_day p ON s.team = p.team
GROUP BY s.team"""


def ingest_rows_sql() -> str:
    """Parsed rows of all good-header uploaded files (what an ingest ends with)."""
    return f"""
WITH {LINES_CTE}
SELECT submission_id, file_name, line_no, case_id, score FROM parsed"""


INGESTED_ROWS_SQL = ingest_rows_sql()


def repair_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected uploads whose scores are beyond doubt, written as clean score folders and read back."""
    t = Tables(spark, folder)
    path = fresh_folder(spark, "repaired-uploads")
    write_score_folders(repaired_rows(t.submission_lines, t.cases), path, "submission_id")
    rows = spark.read.csv(path, header=True, mode="FAILFAST", schema="case_id bigint, score double, submission_id bigint")
    return rows.select("submission_id", "case_id", "score")


REPAIRED_ROWS_SQL = f"""
WITH {LINES_CTE},
fields AS (
    SELECT l.submission_id, l.file_name, l.line_no, l.text,
           list_transform(string_split(CASE WHEN l.line_no = 1 THEN ltrim(l.text, chr(65279)) ELSE l.text END, ','),
                          lambda f: regexp_replace(trim(f, ' '), '^"(.*)"$', '\\1', 's')) AS f
    FROM lines0 l JOIN audited a ON l.submission_id = a.submission_id AND NOT a.accepted
),
heads AS (
    SELECT submission_id, file_name, len(f) AS width,
           list_position(f, 'case_id') AS id_at, list_position(f, 'score') AS score_at,
           len(list_filter(f, lambda x: x = 'case_id')) = 1 AND len(list_filter(f, lambda x: x = 'score')) = 1 AS ok
    FROM fields WHERE line_no = 1
),
read AS (
    SELECT d.submission_id, try_cast(d.f[h.id_at] AS BIGINT) AS case_id, try_cast(d.f[h.score_at] AS DOUBLE) AS score,
           h.ok AND len(d.f) = h.width AND regexp_full_match(d.f[h.id_at], '-?[0-9]+')
               AND try_cast(d.f[h.id_at] AS BIGINT) IS NOT NULL
               AND regexp_full_match(d.f[h.score_at], '(|NaN|[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)') AS ok
    FROM fields d JOIN heads h ON d.submission_id = h.submission_id AND d.file_name = h.file_name
    WHERE d.line_no <> 1 AND d.text <> ''
),
known AS (
    SELECT DISTINCT submission_id, case_id, score FROM read
    WHERE ok AND case_id IN (SELECT case_id FROM cases WHERE split IN ('public', 'private'))
),
mended AS (
    SELECT submission_id FROM known GROUP BY submission_id
    HAVING count(*) = (SELECT count(*) FROM cases WHERE split IN ('public', 'private'))
       AND count(DISTINCT case_id) = count(*) AND bool_and(coalesce(score BETWEEN 0 AND 1, false))
)
SELECT k.* FROM known k JOIN mended m ON k.submission_id = m.submission_id
WHERE k.submission_id NOT IN (SELECT submission_id FROM read WHERE ok IS NOT TRUE)
  AND k.submission_id NOT IN (SELECT submission_id FROM heads WHERE NOT ok)"""
