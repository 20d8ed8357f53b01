"""Run metrics kept current while predictions and outcomes both keep arriving.

One stream reads both kinds of rows.  Each micro-batch appends its best row per run
and case and its outcomes to two logs, and then writes the metrics of all that has
arrived.  The logs resolve to the same tables in whatever order and batches
the rows came, so a late row needs no watermark and a repeated batch changes nothing.

A new score changes the metrics of its own run only, so a micro-batch without outcomes
measures just the runs it has scores of, and takes over the other runs' metrics from the
micro-batch before.  An outcome may change every run that scored its case, so a micro-batch
with outcomes measures all runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.operators.evaluation import binary_metrics
from scoreline.operators.latest import LATEST_COLUMNS, pick_latest, rank_key, valid_only
from scoreline.streaming import MAX_FILE_AGE
from scoreline.streaming.changelog import BATCH, append_batch, newest_per_key
from scoreline.streaming.scores import CURRENT_SCHEMA, read_prediction_stream

OUTCOMES_SCHEMA = "case_id bigint, outcome int, observed_at timestamp_ntz"
METRICS_KEY = ("run_id", "split")
METRICS_SCHEMA = ("run_id bigint, split string, n bigint, positives bigint, auc double, log_loss double, "
                  "brier double")


def current_metrics(spark: SparkSession, sink: str, cases: DataFrame, runs: Sequence[int] | None = None) -> DataFrame:
    """AUC, log loss and Brier score per run and split over all logged rows, or over those of ``runs``."""
    scored = spark.read.schema(CURRENT_SCHEMA).parquet(f"{sink}/scores")
    if runs is not None:
        scored = scored.where(F.col("run_id").isin(runs))
    # Dealt and sorted by case once, for the pick and for the joins.  Each batch logged a pair at most once.
    logged = scored.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "case_id")
    best = logged.groupBy("case_id", "run_id").agg(F.max(rank_key()).alias("best"))
    scores = valid_only(best.select("run_id", "case_id", "best.score"))
    outcomes = newest_per_key(spark, f"{sink}/outcomes", ["case_id"], OUTCOMES_SCHEMA)
    labelled = (scores.select("run_id", "case_id", "score").join(cases.select("case_id", "split"), "case_id")
                .join(outcomes.select("case_id", "outcome"), "case_id"))
    return binary_metrics(labelled, METRICS_KEY)


def start_evaluation(spark: SparkSession, predictions: str, outcomes: str, cases: DataFrame, sink: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Evaluate the prediction and outcome files landing in two folders against the roster ``cases``.

    The current result is ``metrics_table(spark, sink)``.
    """
    reader = spark.readStream.schema(OUTCOMES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = read_prediction_stream(spark, predictions, max_files_per_trigger).unionByName(
        reader.parquet(outcomes), allowMissingColumns=True)

    def take(batch: DataFrame, batch_id: int) -> None:
        is_outcome = F.col("outcome").isNotNull()
        seen = Observation()
        watched = batch.observe(seen, F.count_if(is_outcome).alias("outcomes"), F.collect_set("run_id").alias("runs"))
        append_batch(pick_latest(watched.where(~is_outcome)).select(*LATEST_COLUMNS), f"{sink}/scores", batch_id)
        outcomes_came, runs = seen.get["outcomes"] > 0, seen.get["runs"]
        arrived = batch.where(is_outcome).select("case_id", "outcome", "observed_at")
        # Without outcomes there is no need to read the batch again.
        append_batch(arrived if outcomes_came else arrived.limit(0), f"{sink}/outcomes", batch_id)
        if outcomes_came or batch_id == 0:
            metrics = current_metrics(batch.sparkSession, sink, cases)
        else:
            others = _metrics_after(batch.sparkSession, sink, batch_id - 1).where(~F.col("run_id").isin(runs))
            metrics = current_metrics(batch.sparkSession, sink, cases, runs).unionByName(others)
        # The row without a run marks the batch as the newest even if there is nothing to measure.
        marker = batch.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("run_id"))
        append_batch(metrics.unionByName(marker, allowMissingColumns=True), f"{sink}/metrics", batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _metrics_log(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(f"{METRICS_SCHEMA}, {BATCH} bigint").parquet(f"{sink}/metrics")


def _metrics_after(spark: SparkSession, sink: str, batch_id: int | Column) -> DataFrame:
    """The metrics that one micro-batch wrote, one row per run and split."""
    log = _metrics_log(spark, sink)
    rows = log.where((F.col(BATCH) == batch_id) & F.col("run_id").isNotNull())
    # A repeated batch may have written its rows twice.
    values = [c for c in log.columns if c not in (*METRICS_KEY, BATCH)]
    return rows.groupBy(*METRICS_KEY).agg(F.max(F.struct(*values)).alias("row")).select(*METRICS_KEY, "row.*")


def metrics_table(spark: SparkSession, sink: str) -> DataFrame:
    """The metrics after the newest micro-batch, one row per run and split."""
    return _metrics_after(spark, sink, _metrics_log(spark, sink).select(F.max(BATCH)).scalar())
