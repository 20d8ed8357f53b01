"""The current-score pick against a direct Python reading of its order."""

import datetime as dt
import math

from scoreline.operators.latest import pick_latest

SCHEMA = "run_id long, case_id long, score double, scored_at timestamp_ntz, ingested_at timestamp_ntz"
T0 = dt.datetime(2026, 4, 1)


def _score_key(s):
    if s is None:
        return (0, 0.0)
    if math.isnan(s):
        return (2, 0.0)
    return (1, s)


def test_pick_matches_direct_order(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    score = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.1, 0.5, 1.0, -0.3, 12.0]))
    row = st.tuples(st.integers(1, 2), st.one_of(st.none(), st.integers(1, 4)), score,
                    st.integers(0, 3), st.integers(0, 3))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(row, min_size=1, max_size=80))
    def check(raw):
        rows = [(r, c, s, T0 + dt.timedelta(hours=a), T0 + dt.timedelta(hours=a + b))
                for r, c, s, a, b in raw]
        rows += rows[:5]  # exact repeats
        got = {(x.run_id, x.case_id): x for x in pick_latest(spark.createDataFrame(rows, SCHEMA)).collect()}
        want = {}
        for r in rows:
            if r[1] is None:
                continue
            key = (r[0], r[1])
            rank = (r[3], r[4], _score_key(r[2]))
            best, n = want.get(key, (None, 0))
            want[key] = (r if best is None or rank > (best[3], best[4], _score_key(best[2])) else best, n + 1)
        assert set(got) == set(want)
        for key, (best, n) in want.items():
            g = got[key]
            assert (g.scored_at, g.ingested_at, g.n_rows) == (best[3], best[4], n)
            assert _score_key(g.score) == _score_key(best[2])

    check()
