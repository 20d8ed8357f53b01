"""Ingest uploaded score files as they land, quarantining unusable lines.

Uploads land as text files in ``<landing>/submission_id=<id>/file_name=<name>/``.
The file stream source hands each new file to exactly one micro-batch and
records that in the checkpoint, and a micro-batch always holds whole files.
Each micro-batch then numbers its lines per file (``sources.score_csv``),
applies the score-file line rules, and appends three outputs:

* ``rows``       -- typed rows (submission_id, file_name, line_no, case_id, score)
                    of the data lines that parse, in files whose header is good;
* ``quarantine`` -- unusable lines with their reason (bad_header, field_count,
                    bad_case_id, bad_score);
* ``files``      -- one validation record per file (header_ok, crlf,
                    data_lines, bad_lines).

Repeated cases, unknown ids, null, NaN and out-of-range scores are kept: the
ingest records what was uploaded and leaves acceptance to the audit.  A batch
replayed after a stop appends the same rows again under the same batch id;
the readers drop those copies by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.functions.lines import REASON_BAD_HEADER, classify_lines, ends_in_cr
from scoreline.functions.scores import count_if
from scoreline.operators.sizing import DEFAULT_MAX_ROWS, materialize_and_count
from scoreline.sources.score_csv import number_text_lines, with_origin
from scoreline.streaming import MAX_FILE_AGE
from scoreline.streaming.changelog import append_batch, distinct_rows

LANDING_SCHEMA = "value string, submission_id bigint, file_name string"
FILE = ("submission_id", "file_name")
ROW_COLUMNS = ("submission_id", "file_name", "line_no", "case_id", "score")
ROW_SCHEMA = "submission_id bigint, file_name string, line_no int, case_id bigint, score double"
QUARANTINE_SCHEMA = "submission_id bigint, file_name string, line_no int, line string, reason string"
FILE_SCHEMA = ("submission_id bigint, file_name string, header_ok boolean, crlf boolean, "
               "data_lines bigint, bad_lines bigint")


def process_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    reason = F.when(F.col("is_header") & ~F.col("header_ok"), F.lit(REASON_BAD_HEADER)).otherwise(F.col("reason"))
    # Three outputs read these lines, but only the quarantine needs text, and only that of unusable lines.
    lines = classify_lines(number_text_lines(batch)).select(
        *ROW_COLUMNS, "header_ok", "is_data", ends_in_cr("line").alias("crlf"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line")).persist()
    try:
        # One row per file, so the good ones are sent to the rows and the rows need no shuffle.
        files, n_files = materialize_and_count(lines.groupBy(*FILE).agg(
            F.coalesce(F.bool_or("header_ok"), F.lit(False)).alias("header_ok"),
            F.bool_and("crlf").alias("crlf"),
            count_if(F.col("is_data")).alias("data_lines"),
            count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("bad_lines"),
        ))
        good = files.where(F.col("header_ok")).select(*FILE)
        if n_files <= DEFAULT_MAX_ROWS:
            good = F.broadcast(good)
        rows = lines.where(F.col("is_data") & F.col("reason").isNull()).join(
            good, list(FILE), "left_semi").select(*ROW_COLUMNS)
        bad = lines.where(F.col("reason").isNotNull()).select(*FILE, "line_no", "line", "reason")
        append_batch(files, f"{root}/files", batch_id)
        append_batch(bad, f"{root}/quarantine", batch_id)
        append_batch(rows, f"{root}/rows", batch_id)
    finally:
        lines.unpersist()


def start_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start ingesting score files from ``landing`` into the tables under ``root``."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = with_origin(reader.format("text").load(landing))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(df, root, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(spark, f"{root}/rows", ROW_SCHEMA)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def file_checks(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(spark, f"{root}/files", FILE_SCHEMA)
