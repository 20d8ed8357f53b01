"""Streaming views of prediction rows as they arrive.

``current_scores_stream`` keeps the current score per (run, case).  Late rows
are never dropped: the state holds the best row seen so far per pair and a
late row only wins if it ranks higher (greater scored_at, then ingested_at,
then score), exactly as in the batch job, so no watermark applies.  State is
one small row per pair.  Spark's default store holds all of it in memory and copies
it in every micro-batch, so a new stream uses the RocksDB store instead, which keeps
it on local disk and saves only what changed.

``hourly_counts_stream`` counts rows per run and clock hour of ``scored_at``.
A row is late when it arrives more than the allowed lateness after it was
scored; late rows are counted apart in their own hour.  Because lateness is a
property of each row (its own two timestamps) and late rows must still land in
their hour, no hour can be closed by a watermark; the state is one row per
run and hour, which grows with elapsed time, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.functions.scores import is_valid_score
from scoreline.operators.latest import KEY, rank_key
from scoreline.streaming import MAX_FILE_AGE
from scoreline.streaming.changelog import append_batch, newest_per_key

PREDICTIONS_SCHEMA = ("run_id bigint, case_id bigint, score double, "
                      "scored_at timestamp_ntz, ingested_at timestamp_ntz")
ALLOWED_LATENESS = "2 hours"
WINDOW = "1 hour"
COUNT_KEY = ("run_id", "window_start")
COUNT_SCHEMA = ("run_id bigint, window_start timestamp_ntz, n_rows bigint, n_valid bigint, "
                "mean_score double, late_rows bigint")
CURRENT_SCHEMA = PREDICTIONS_SCHEMA + ", n_rows bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STORES = "org.apache.spark.sql.execution.streaming.state."


def read_prediction_stream(spark: SparkSession, landing: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PREDICTIONS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def current_scores_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: best row and row count per (run_id, case_id)."""
    agg = stream.where(F.col("case_id").isNotNull()).groupBy(*KEY).agg(
        F.max(rank_key()).alias("best"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        *KEY, F.col("best.score").alias("score"), F.col("best.scored_at").alias("scored_at"),
        F.col("best.ingested_at").alias("ingested_at"), "n_rows")


def hourly_counts_updates(stream: DataFrame, lateness: str = ALLOWED_LATENESS,
                          window: str = WINDOW) -> DataFrame:
    """Streaming aggregate per (run_id, hour of scored_at): on-time counts, mean, late rows."""
    late = F.col("ingested_at") > F.col("scored_at") + F.expr(f"INTERVAL {lateness}")
    on_time_valid = ~late & is_valid_score("score")
    agg = stream.groupBy("run_id", F.window("scored_at", window).alias("w")).agg(
        F.count(F.when(~late, F.lit(1))).alias("n_rows"),
        F.count(F.when(on_time_valid, F.lit(1))).alias("n_valid"),
        F.avg(F.when(on_time_valid, F.col("score"))).alias("mean_score"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )
    return agg.select("run_id", F.col("w.start").alias("window_start"), "n_rows", "n_valid",
                      "mean_score", "late_rows")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names a store of its own.

    A stream copies the session's settings when it starts; a restarted one keeps the
    store that its checkpoint was written with.
    """
    before = spark.conf.get(STATE_STORE)
    if before == f"{STORES}HDFSBackedStateStoreProvider":
        spark.conf.set(STATE_STORE, f"{STORES}RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _start(updates: DataFrame, sink: str, checkpoint: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: append_batch(df, sink, batch_id)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_on_disk(updates.sparkSession):
        return writer.start()


def start_current_scores(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the current score per (run, case) of prediction files landing in ``landing``."""
    stream = read_prediction_stream(spark, landing, max_files_per_trigger)
    return _start(current_scores_updates(stream), sink, checkpoint, available_now, None)


def start_hourly_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per run and hour the on-time and late row counts of landing prediction files."""
    stream = read_prediction_stream(spark, landing, max_files_per_trigger)
    return _start(hourly_counts_updates(stream), sink, checkpoint, available_now, None)


def current_scores_table(spark: SparkSession, sink: str) -> DataFrame:
    return newest_per_key(spark, sink, KEY, CURRENT_SCHEMA)


def hourly_counts_table(spark: SparkSession, sink: str) -> DataFrame:
    return newest_per_key(spark, sink, COUNT_KEY, COUNT_SCHEMA)
