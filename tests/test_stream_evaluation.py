"""The streaming evaluation against the batch one, with stops and rows in any order."""

import os
import random
from datetime import datetime, timedelta

from scoreline.operators.evaluation import binary_metrics
from scoreline.operators.latest import pick_latest, valid_only
from scoreline.streaming import evaluation
from scoreline.streaming.evaluation import OUTCOMES_SCHEMA, metrics_table, start_evaluation
from scoreline.streaming.scores import PREDICTIONS_SCHEMA
from tests.frames import assert_same_rows, spark_rows


def test_equals_the_batch_result_after_every_stop(spark, scratch):
    dice, start = random.Random(3), datetime(2026, 4, 1)
    rows = [(dice.randrange(2), dice.randrange(40), dice.choice([dice.random(), dice.random(), None, 7.0]),
             start + timedelta(hours=dice.randrange(50)), start + timedelta(hours=60 + i)) for i in range(200)]
    rows += rows[:20] + [(5, 1, 0.5, start, start)]
    observed = [(i, int(dice.random() < 0.4), start) for i in range(0, 45)]
    cases = spark.createDataFrame([(i, "train" if i % 3 else "public") for i in range(38)], "case_id long, split string")
    dice.shuffle(rows)
    # The last score of run 5 becomes invalid in the end, and its row goes.
    parts = [(rows[:90], observed[30:]), ([], observed[:30]), (rows[90:], []), ([(5, 1, -1.0, start + timedelta(1), start)], [])]
    predictions, outcomes = [], []
    for i, (scores, seen) in enumerate(parts):
        for name, found, schema, known in (("p", scores, PREDICTIONS_SCHEMA, predictions), ("o", seen, OUTCOMES_SCHEMA, outcomes)):
            known.extend(found)
            spark.createDataFrame(found, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        start_evaluation(spark, f"{scratch}/p", f"{scratch}/o", cases, f"{scratch}/sink", f"{scratch}/ckpt", 1).awaitTermination()
        labelled = (valid_only(pick_latest(spark.createDataFrame(predictions, PREDICTIONS_SCHEMA))).join(cases, "case_id")
                    .join(spark.createDataFrame(outcomes, OUTCOMES_SCHEMA), "case_id"))
        got = metrics_table(spark, f"{scratch}/sink")
        assert_same_rows(spark_rows(got), spark_rows(binary_metrics(labelled, ["run_id", "split"])))
    assert 5 not in {r.run_id for r in got.collect()}


def test_new_scores_measure_only_their_own_runs(spark, scratch, monkeypatch):
    measured, measure = [], evaluation.current_metrics

    def noted(spark, sink, cases, runs=None):
        measured.append(runs and sorted(runs))
        return measure(spark, sink, cases, runs)

    monkeypatch.setattr(evaluation, "current_metrics", noted)
    start = datetime(2026, 4, 1)
    cases = spark.createDataFrame([(i, "public") for i in range(6)], "case_id long, split string")
    outcomes = [(i, i % 2, start) for i in range(6)] + [(7, None, start), (None, 1, start)]
    spark.createDataFrame(outcomes, OUTCOMES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/o")
    arrivals = [[(run, i, 0.1 * i, start, start) for run in (1, 2, 3) for i in range(6)],
                [(2, i, 0.9 - 0.1 * i, start + timedelta(1), start) for i in range(4)] + [(None, 1, 0.5, start, start)],
                [(3, i, None, start + timedelta(1), start) for i in range(6)] + [(4, None, 0.5, start, start)],
                [(None, 2, 0.5, start, start)]]
    known = []

    def result():
        start_evaluation(spark, f"{scratch}/p", f"{scratch}/o", cases, f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
        return spark_rows(metrics_table(spark, f"{scratch}/sink"))

    for rows in arrivals:
        known += rows
        spark.createDataFrame(rows, PREDICTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/p")
        labelled = (valid_only(pick_latest(spark.createDataFrame(known, PREDICTIONS_SCHEMA))).join(cases, "case_id")
                    .join(spark.createDataFrame(outcomes, OUTCOMES_SCHEMA), "case_id").where("run_id IS NOT NULL"))
        got = result()
        assert_same_rows(got, spark_rows(binary_metrics(labelled, ["run_id", "split"])))
    assert measured == [None, [2], [3, 4], []]
    # A micro-batch whose end was not recorded runs again.
    for name in ("3", ".3.crc"):
        os.remove(f"{scratch.removeprefix('file:')}/ckpt/commits/{name}")
    assert_same_rows(result(), got)
    assert len(measured) == 5
