"""Append-only changelog sinks for ``foreachBatch`` and their resolved views.

Each micro-batch appends its rows under ``<root>/batch_id=<n>``.  A read
resolves the log: one row per key from the newest batch (``newest_per_key``),
or the distinct rows (``distinct_rows``).  Reads name the schema, so a log whose
batches were all empty is an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Add one micro-batch's rows to the changelog at ``root``."""
    df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")).write.mode("append").partitionBy(
        BATCH).parquet(root)


def _log(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(root)


def newest_per_key(spark: SparkSession, root: str, key: Sequence[str], schema: str) -> DataFrame:
    """The changelog resolved to one row per key: the row of the newest batch.

    Rows of one key within one batch are identical (a replayed batch repeats
    its first attempt), so any of them is the answer.  The pick is a grouped
    max over (batch_id, row), which Spark combines map-side.
    """
    log = _log(spark, root, schema)
    columns = [c for c in log.columns if c != BATCH]
    values = [c for c in columns if c not in key]
    best = log.groupBy(*key).agg(F.max(F.struct(BATCH, *values)).alias("_row"))
    return best.select(*key, *[F.col("_row").getField(c).alias(c) for c in values]).select(*columns)


def distinct_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The changelog's rows without the batch column and without replay copies."""
    return _log(spark, root, schema).drop(BATCH).distinct()
