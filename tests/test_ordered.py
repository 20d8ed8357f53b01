"""Skew-safe running totals against a direct computation."""

import random

from pyspark.sql import functions as F

from scoreline.operators.ordered import running_totals


def test_running_totals_match_direct_sums(spark):
    rng = random.Random(7)
    rows = []
    for g, size in [(1, 3000), (2, 40), (3, 1), (4, 0)]:
        for i in range(size):
            rows.append((g, rng.random(), i, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "g long, s double, k long, w long")
    out = running_totals(df, ["g"], ["s", "k"], ["w"]).collect()
    by_group = {}
    for g, s, k, w in rows:
        by_group.setdefault(g, []).append((s, k, w))
    expect = {}
    for g, items in by_group.items():
        items.sort()
        total, acc = sum(w for _, _, w in items), 0
        for s, k, w in items:
            expect[(g, s, k)] = (acc, total)
            acc += w
    assert len(out) == len(rows)
    for r in out:
        assert (r.w_before, r.w_total) == expect[(r.g, r.s, r.k)]


def test_descending_order(spark):
    df = spark.createDataFrame([(1, float(i), 1) for i in range(100)], "g long, s double, c long")
    out = running_totals(df, ["g"], [F.col("s").desc()], ["c"]).collect()
    for r in out:
        assert r.c_before == 99 - int(r.s)


def test_hot_group_is_spread_over_slices(spark):
    from scoreline.operators.ordered import range_slices

    # half of all rows belong to one group, as a hot run would
    df = spark.range(0, 40000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 1 ELSE id % 50 + 2 END AS g", "rand(5) AS s", "id AS k")
    sizes = [r["count"] for r in range_slices(df, ["g"], ["s", "k"], 16).groupBy("_slice").count().collect()]
    assert len(sizes) == 16
    assert max(sizes) <= 2 * (40000 / 16)
    hot = range_slices(df, ["g"], ["s", "k"], 16).where("g = 1").select("_slice").distinct().count()
    assert hot >= 6


def test_running_totals_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.integers(0, 3), st.integers(-5, 5), st.integers(0, 3))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
    def check(rows):
        df = spark.createDataFrame(rows, "g long, s long, w long")
        got = {(r.g, r.s): (r.w_before, r.w_total) for r in running_totals(df, ["g"], ["s"], ["w"], 4).collect()}
        for g, s, _ in rows:
            before = sum(w for gg, ss, w in rows if gg == g and ss < s)
            total = sum(w for gg, _, w in rows if gg == g)
            assert got[(g, s)] == (before, total)

    check()


def test_running_last_fills_across_empty_slices(spark):
    from scoreline.operators.ordered import running_last

    rows = [(float(i), 0, None) for i in range(300)]
    rows += [(5.0, -1, 1.5), (5.0, 2, None), (250.5, -1, 7.0)]
    df = spark.createDataFrame(rows, "x double, k int, v double")
    got = running_last(df, ["x", "k"], "v", slices=12).collect()
    assert len(got) == len(rows)
    for r in got:
        if (r.x, r.k) < (5.0, -1):
            assert r.v_last is None
        elif (r.x, r.k) < (250.5, -1):
            assert r.v_last == 1.5
        else:
            assert r.v_last == 7.0
