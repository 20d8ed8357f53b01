"""Packing keeps every token once and never overfills a bin."""

import numpy as np

from scoreline.llm.packing import LENGTHS, pack


def check(spark, rows):
    packed = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long, bin_id string")).toPandas()
    tokens = sum(n or 0 for _, n, _ in rows)
    assert packed["n_tokens"].sum() == tokens
    for _, doc in packed.groupby("doc_id"):
        assert doc["start"].min() == 0
    for _, contents in packed.groupby("bin_id"):
        contents = contents.sort_values("bin_start")
        assert list(contents["bin_start"]) == [0, *np.cumsum(contents["n_tokens"])[:-1]]
        length, used = contents["bin_length"].iloc[0], contents["n_tokens"].sum()
        assert length == min(size for size in LENGTHS if size >= used)
        assert (contents["bin_tokens"] == used).all()
    return packed


def test_odd_rows(spark):
    packed = check(spark, [(1, 20000, "a"), (2, None, "b"), (3, 0, "c"), (4, 1, None), (5, 8192, "e"), (6, 5, "f"), (6, 5, "f")])
    assert sorted(packed[packed["doc_id"] == 1]["start"]) == [0, 8192, 16384]
    assert set(packed["doc_id"]) == {1, 4, 5, 6}


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_fills_bins(spark):
    lengths = np.random.default_rng(3).lognormal(7, 1, 3000).astype(int) + 1
    packed = check(spark, [(i, int(n), None) for i, n in enumerate(lengths)])
    bins = packed.drop_duplicates("bin_id")
    assert bins["bin_tokens"].sum() / bins["bin_length"].sum() > 0.98
