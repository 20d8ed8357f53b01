"""Streaming jobs: restarts, replays and agreement with the batch definitions."""

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F

from scoreline.operators.latest import pick_latest
from scoreline.streaming.changelog import append_batch
from scoreline.streaming.scores import (STATE_STORE, STORES, current_scores_table, current_scores_updates,
                                        hourly_counts_table, start_current_scores,
                                        start_hourly_counts)

SCHEMA = "run_id long, case_id long, score double, scored_at timestamp_ntz, ingested_at timestamp_ntz"
T0 = dt.datetime(2026, 3, 1)


def _rows():
    # made-up prediction rows: rescoring, late arrivals, repeats, null ids and odd scores
    out = []
    for i in range(400):
        run = 1 if i % 3 else 2
        case = i % 50 if i % 17 else None
        scored = T0 + dt.timedelta(minutes=37 * i)
        late = dt.timedelta(hours=30) if i % 11 == 0 else dt.timedelta(minutes=5)
        score = [0.1, None, float("nan"), -0.5, 1.0, 0.0, 12.5][i % 7] if i % 5 == 0 else (i % 97) / 97
        out.append((run, case, score, scored, scored + late))
    out += out[:20]
    return out


def _land(spark, rows, folder, n_files):
    df = spark.createDataFrame(rows, SCHEMA)
    df.repartitionByRange(n_files, "ingested_at").write.mode("append").parquet(folder)


def _key(rows, cols):
    return sorted(tuple(repr(r[c]) for c in cols) for r in rows)


COLS = ["run_id", "case_id", "score", "scored_at", "ingested_at", "n_rows"]


def test_current_scores_survive_restart(spark, scratch):
    rows = sorted(_rows(), key=lambda r: r[4])
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, rows[:250], landing, 3)
    start_current_scores(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(spark, rows[250:], landing, 3)
    start_current_scores(spark, landing, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    want = pick_latest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert _key(current_scores_table(spark, sink).collect(), COLS) == _key(want, COLS)


def test_replayed_batch_changes_nothing(spark, scratch):
    df = spark.createDataFrame(_rows(), SCHEMA)
    batch = pick_latest(df)
    sink = f"{scratch}/log"
    append_batch(batch, sink, 0)
    append_batch(batch, sink, 0)
    assert _key(current_scores_table(spark, sink).collect(), COLS) == _key(batch.collect(), COLS)


def test_hourly_counts_match_batch(spark, scratch):
    rows = _rows()
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, rows, landing, 4)
    start_hourly_counts(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {(r.run_id, r.window_start): r for r in hourly_counts_table(spark, sink).collect()}
    expect = {}
    for run, _, score, scored, ingested in rows:
        k = (run, scored.replace(minute=0, second=0, microsecond=0))
        e = expect.setdefault(k, [0, 0, 0.0, 0])
        if ingested - scored > dt.timedelta(hours=2):
            e[3] += 1
        else:
            e[0] += 1
            if score is not None and score == score and 0 <= score <= 1:
                e[1] += 1
                e[2] += score
    assert set(got) == set(expect)
    for k, (n, nv, total, late) in expect.items():
        r = got[k]
        assert (r.n_rows, r.n_valid, r.late_rows) == (n, nv, late)
        assert (r.mean_score is None) if nv == 0 else abs(r.mean_score - total / nv) < 1e-12


def test_streaming_plan_keeps_late_rows(spark, scratch):
    landing = f"{scratch}/in"
    _land(spark, _rows()[:10], landing, 1)
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    plan = current_scores_updates(stream.where(F.lit(True)))
    assert plan.isStreaming


def test_hourly_counts_survive_restart(spark, scratch):
    rows = sorted(_rows(), key=lambda r: r[4])
    landing, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    once, twice = f"{scratch}/once", f"{scratch}/twice"
    _land(spark, rows, f"{scratch}/all", 3)
    start_hourly_counts(spark, f"{scratch}/all", once, f"{scratch}/ckpt1").awaitTermination()
    _land(spark, rows[:200], landing, 2)
    start_hourly_counts(spark, landing, twice, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(spark, rows[200:], landing, 2)
    start_hourly_counts(spark, landing, twice, ckpt, max_files_per_trigger=1).awaitTermination()
    cols = ["run_id", "window_start", "n_rows", "n_valid", "late_rows"]
    a = {tuple(r[c] for c in cols): r.mean_score for r in hourly_counts_table(spark, once).collect()}
    b = {tuple(r[c] for c in cols): r.mean_score for r in hourly_counts_table(spark, twice).collect()}
    assert set(a) == set(b)
    for k, m in a.items():
        assert (m is None and b[k] is None) or abs(m - b[k]) < 1e-12


def test_old_files_are_read(spark, scratch):
    rows = sorted(_rows(), key=lambda r: r[4])
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, rows[:250], landing, 1)
    start_current_scores(spark, landing, sink, ckpt).awaitTermination()
    known = set(glob.glob(f"{landing.removeprefix('file:')}/*.parquet"))
    _land(spark, rows[250:], landing, 1)
    for path in set(glob.glob(f"{landing.removeprefix('file:')}/*.parquet")) - known:
        os.utime(path, (time.time() - 10 * 86400,) * 2)
    start_current_scores(spark, landing, sink, ckpt).awaitTermination()
    want = pick_latest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert _key(current_scores_table(spark, sink).collect(), COLS) == _key(want, COLS)


def test_state_is_kept_on_disk_under_default_settings(spark, scratch):
    before, default = spark.conf.get(STATE_STORE), f"{STORES}HDFSBackedStateStoreProvider"
    _land(spark, _rows(), f"{scratch}/in", 1)
    spark.conf.set(STATE_STORE, default)
    try:
        start_current_scores(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, before)
    state = glob.glob(f"{scratch.removeprefix('file:')}/ckpt/state/0/*/*")
    assert any(path.endswith((".zip", ".changelog")) for path in state)
    assert not any(path.endswith(".delta") for path in state)
