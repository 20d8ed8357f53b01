"""Writing score files: ``case_id,score`` CSV with a header and CRLF lines.

A score folder holds one or more CSV files.  Every file starts with the header
``case_id,score``; every line ends in CRLF; fields are unquoted; ``case_id`` is
a decimal integer; ``score`` is written with Java's shortest round-trip
representation (``5.0E-4`` style for small values), an empty field for null,
``NaN`` for NaN and ``1e999`` for infinity, so it reads back to the same double.  Ids ascend within
each file and across files in name order: the rows are range-partitioned on
``case_id`` and sorted within each partition, and Spark names part files by
partition index.

A single file (``num_files=1``) means one task writes every row; it is opt-in
and meant for folders of a size one task can write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.sinks.versioned import next_version_path

SCORE_COLUMNS = ("case_id", "score")


#: What to do if a folder exists already.  Nothing that exists is ever replaced.
MODES = ("error", "ignore")
_CSV = {"header": True, "lineSep": "\r\n", "quoteAll": False, "nullValue": "", "emptyValue": ""}


def to_scores(df: DataFrame, case_id: str | Column = "case_id", score: str | Column = "score") -> DataFrame:
    """Project any table to the two-column score schema, converting nothing lossily.

    ``case_id`` and ``score`` are column names or expressions such as
    ``F.col("total") / 500000``.
    """
    case_id, score = (F.col(c) if isinstance(c, str) else c for c in (case_id, score))
    return df.select(case_id.cast("bigint").alias("case_id"), score.cast("double").alias("score"))


def _score_text() -> Column:
    score = F.col("score")
    return F.when(score == float("inf"), "1e999").when(score == float("-inf"), "-1e999").otherwise(score.cast("string"))


def write_scores(df: DataFrame, path: str, num_files: int | None = None, mode: str = "error") -> None:
    """Write (case_id, score) rows as an ordered CSV folder at ``path``.

    If ``path`` exists, ``mode`` "error" fails and "ignore" leaves it as it is.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    rows = to_scores(df).withColumn("score", _score_text())
    n = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartition(1) if n == 1 else rows.repartitionByRange(n, "case_id")
    spread.sortWithinPartitions("case_id").write.mode(mode).options(**_CSV).csv(path)


def write_score_folders(df: DataFrame, path: str, by: str) -> None:
    """Write (``by``, case_id, score) rows as one ordered score folder ``<by>=<value>`` each below ``path``."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(by, F.col("case_id").cast("bigint"), _score_text().alias("score"))
    (rows.repartitionByRange(n, by, "case_id").sortWithinPartitions(by, "case_id")
     .write.mode("error").partitionBy(by).options(**_CSV).csv(path))


def export_version(df: DataFrame, root: str, num_files: int | None = None) -> str:
    """Write the scores as the next committed version folder under ``root``; returns its path.

    A rerun after a stop writes a fresh version; the stopped attempt never got
    its ``_SUCCESS`` marker and is not current.
    """
    path = next_version_path(df.sparkSession, root)
    write_scores(df, path, num_files)
    return path
