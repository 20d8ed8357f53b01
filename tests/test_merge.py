"""Upserting prediction rows into a stored table of current scores."""

import datetime as dt
import os

from scoreline.operators.latest import merge_latest, pick_latest
from scoreline.sinks import score_store
from scoreline.sinks.versioned import current_version_path

SCHEMA = "run_id long, case_id long, score double, scored_at timestamp_ntz, ingested_at timestamp_ntz"
T0 = dt.datetime(2026, 3, 1)


def _t(h):
    return T0 + dt.timedelta(hours=h)


def _rows():
    # made-up prediction rows: rescoring, a late row, exact repeats, null and NaN scores
    return [
        (1, 10, 0.1, _t(0), _t(1)), (1, 10, 0.2, _t(2), _t(3)), (1, 10, 0.9, _t(1), _t(40)),
        (1, 11, None, _t(0), _t(1)), (1, 11, 0.3, _t(0), _t(1)), (1, 11, float("nan"), _t(0), _t(1)),
        (1, 12, 0.5, _t(0), _t(1)), (1, 12, 0.5, _t(0), _t(1)), (2, 10, 0.4, _t(5), _t(6)),
        (2, None, 0.4, _t(5), _t(6)), (2, 13, 0.7, _t(5), _t(50)),
    ]


def _key(rows):
    return sorted((r.run_id, r.case_id, repr(r.score), r.scored_at, r.ingested_at) for r in rows)


def test_merge_equals_latest_for_every_cutoff(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    want = _key(pick_latest(df).drop("n_rows").collect())
    for h in [0, 1, 3, 6, 40, 60]:
        before = df.where(df.ingested_at <= _t(h))
        after = df.where(df.ingested_at > _t(h))
        merged = merge_latest(pick_latest(before).drop("n_rows"), after)
        assert _key(merged.collect()) == want
        again = merge_latest(merged, after)
        assert _key(again.collect()) == want


def test_store_merges_deltas_and_ignores_uncommitted_attempt(spark, scratch):
    df = spark.createDataFrame(_rows(), SCHEMA)
    want = _key(pick_latest(df).drop("n_rows").collect())
    before = df.where(df.ingested_at <= _t(3))
    middle = df.where((df.ingested_at > _t(3)) & (df.ingested_at <= _t(40)))
    after = df.where(df.ingested_at > _t(40))
    score_store.create(pick_latest(before).drop("n_rows"), scratch)
    first = _key(score_store.read(spark, scratch).collect())
    # an attempt stopped midway: a version folder that never got its success marker
    stopped = current_version_path(spark, scratch).replace("v00000001-base", "v00000002-delta")
    os.makedirs(stopped[len("file:"):] if stopped.startswith("file:") else stopped)
    assert _key(score_store.read(spark, scratch).collect()) == first
    score_store.merge(middle, scratch)
    score_store.merge(after, scratch)
    assert current_version_path(spark, scratch).endswith("v00000004-delta")
    assert _key(score_store.read(spark, scratch).collect()) == want
    score_store.merge(after, scratch)
    assert _key(score_store.read(spark, scratch).collect()) == want
