"""SQL building blocks shared by the check queries (DuckDB dialect)."""

# Current score per (run, case) and the usable subset of them.
LATEST_CTE = """
latest AS (
    SELECT run_id, case_id, score, scored_at, ingested_at, n_rows
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY run_id, case_id
                                  ORDER BY scored_at DESC, ingested_at DESC,
                                           score DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY run_id, case_id) AS n_rows
        FROM predictions
        WHERE case_id IS NOT NULL
    ) AS ranked
    WHERE rn = 1
),
valid AS (
    SELECT * FROM latest
    WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 0 AND score <= 1
)"""

# Per-line facts of uploaded score files, following the score-file line rules.
LINES_CTE = r"""
lines0 AS (
    SELECT submission_id, file_name, line_no, line,
           regexp_replace(line, '\r$', '') AS text
    FROM submission_lines
),
lines1 AS (
    SELECT *,
           line_no = 1 AS is_header,
           line_no = 1 AND text = 'case_id,score' AS header_ok,
           line_no <> 1 AND text <> '' AS is_data,
           length(text) - length(replace(text, ',', '')) AS commas,
           split_part(text, ',', 1) AS id_text,
           split_part(text, ',', 2) AS score_text
    FROM lines0
),
classified AS (
    SELECT *,
           CASE WHEN NOT is_data THEN NULL
                WHEN commas <> 1 THEN 'field_count'
                WHEN NOT regexp_full_match(id_text, '-?[0-9]+')
                     OR TRY_CAST(id_text AS BIGINT) IS NULL THEN 'bad_case_id'
                WHEN NOT regexp_full_match(score_text,
                     '(|NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN 'bad_score'
           END AS reason
    FROM lines1
),
parsed AS (
    SELECT c.submission_id, c.file_name, c.line_no,
           CAST(c.id_text AS BIGINT) AS case_id,
           CASE WHEN c.score_text = '' THEN NULL
                WHEN c.score_text = 'NaN' THEN CAST('NaN' AS DOUBLE)
                ELSE CAST(c.score_text AS DOUBLE) END AS score
    FROM classified c
    WHERE c.is_data AND c.reason IS NULL
      AND (c.submission_id, c.file_name) IN (
          SELECT submission_id, file_name FROM classified WHERE header_ok)
),
files AS (
    SELECT submission_id, file_name,
           coalesce(bool_or(header_ok), false) AS header_ok,
           bool_and(suffix(line, chr(13))) AS crlf,
           count(*) FILTER (WHERE is_data) AS data_lines,
           count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
    FROM classified
    GROUP BY submission_id, file_name
),
per_id AS (
    SELECT p.submission_id, p.case_id, count(*) AS cnt,
           count(*) FILTER (WHERE p.score IS NULL) AS nulls,
           count(*) FILTER (WHERE p.score IS NOT NULL AND (isnan(p.score) OR p.score < 0 OR p.score > 1)) AS oor,
           bool_or(r.case_id IS NOT NULL) AS known
    FROM parsed p
    LEFT JOIN (SELECT case_id FROM cases WHERE split IN ('public', 'private')) r
           ON p.case_id = r.case_id
    GROUP BY p.submission_id, p.case_id
),
audit AS (
    SELECT f.submission_id, f.n_files, f.bad_files, f.bad_lines,
           coalesce(r.n_rows, 0) AS n_rows,
           coalesce(r.null_scores, 0) AS null_scores,
           coalesce(r.out_of_range, 0) AS out_of_range,
           coalesce(r.duplicate_ids, 0) AS duplicate_ids,
           coalesce(r.unknown_ids, 0) AS unknown_ids,
           (SELECT count(*) FROM cases WHERE split IN ('public', 'private'))
               - coalesce(r.known_cases, 0) AS missing_cases
    FROM (SELECT submission_id, count(*) AS n_files,
                 count(*) FILTER (WHERE NOT header_ok) AS bad_files,
                 sum(bad_lines) AS bad_lines
          FROM files GROUP BY submission_id) f
    LEFT JOIN (SELECT submission_id, sum(cnt) AS n_rows, sum(nulls) AS null_scores,
                      sum(oor) AS out_of_range, sum(cnt) - count(*) AS duplicate_ids,
                      sum(CASE WHEN known THEN 0 ELSE cnt END) AS unknown_ids,
                      count(*) FILTER (WHERE known) AS known_cases
               FROM per_id GROUP BY submission_id) r
           ON f.submission_id = r.submission_id
),
audited AS (
    SELECT *, (bad_files = 0 AND bad_lines = 0 AND null_scores = 0 AND out_of_range = 0
               AND duplicate_ids = 0 AND unknown_ids = 0 AND missing_cases = 0) AS accepted
    FROM audit
)"""


def metrics_ctes(group: str, rows: str, name: str) -> str:
    """CTEs ``<name>_ranked`` and ``<name>``: AUC (mid-rank form), log loss and Brier per group."""
    return f"""
{name}_ranked AS (
    SELECT {group}, score, outcome,
           rank() OVER (PARTITION BY {group} ORDER BY score)
             + (count(*) OVER (PARTITION BY {group}, score) - 1) / 2.0 AS midrank,
           greatest(least(score, 1 - 1e-15), 1e-15) AS p
    FROM {rows}
),
{name} AS (
    SELECT {group}, count(*) AS n, sum(outcome) AS positives,
           CASE WHEN sum(outcome) > 0 AND count(*) - sum(outcome) > 0 THEN
                (sum(CASE WHEN outcome = 1 THEN midrank ELSE 0 END)
                 - sum(outcome) * (sum(outcome) + 1) / 2.0)
                / (sum(outcome) * (count(*) - sum(outcome))) END AS auc,
           avg(-(outcome * ln(p) + (1 - outcome) * ln(1 - p))) AS log_loss,
           avg((score - outcome) * (score - outcome)) AS brier
    FROM {name}_ranked
    GROUP BY {group}
)"""
