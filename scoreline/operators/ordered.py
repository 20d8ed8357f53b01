"""Running totals within groups, without gathering a group into one task.

Ranks, equal-count bins, AUC and empirical distribution functions all need, for
each row, a sum over the rows of its group that sort before it.  A window
``partitionBy(group).orderBy(key)`` would do that, but Spark evaluates each
window partition in a single task, so a run that holds a third of all rows
would run in one task.

Instead the rows are range-partitioned on the full (group, key) order.  Spark
samples the composite key to choose the range bounds, so slices are balanced
whatever the skew of the group.  Each slice then holds a contiguous stretch of
one or more groups, and a row's running total is

    (total of its group in earlier slices) + (running total inside its slice).

The inside-slice totals come from a window partitioned by (group, slice), which
is bounded by one slice.  That result is checkpointed (a reliable checkpoint in
``spark.checkpoint.dir``) before it is read a second time: the range bounds are
sampled once, the upstream plan runs once, and a lost executor cannot make the
two reads disagree about which slice a row is in.  The per-slice totals form a
small table (about one row per slice plus one per group) whose running offsets
come from an ordinary window; it is joined back on (group, slice), and Spark's
adaptive execution broadcasts it once its real size is known to be small.

Order keys must be unique within a group: callers collapse ties first (for
instance to one row per distinct score with a count), which also shrinks the
data before the range shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import shared_root

SLICE = "_slice"


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_slices(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                 slices: int | None = None) -> DataFrame:
    """``df`` range-partitioned on (by, order) with each row's slice number in ``_slice``."""
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in by], *_names(order)).withColumn(
        SLICE, F.spark_partition_id())


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                   sums: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total`` for every column ``c`` in ``sums``.

    ``<c>_before`` is the sum of ``c`` over the rows of the same ``by`` group
    that come strictly earlier in ``order`` (0 for the first row);
    ``<c>_total`` is the group's sum.  ``order`` entries may be column names or
    sort expressions such as ``F.col("score").desc()``.
    """
    spark = df.sparkSession
    by = list(by)
    order_cols = _names(order)
    ranged = range_slices(df, by, order_cols, slices)

    inside = Window.partitionBy(*by, SLICE).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{c}") for c in sums])
    shared_root(spark)
    local = local.checkpoint(eager=True)

    per_slice = local.groupBy(*by, SLICE).agg(*[F.sum(c).alias(f"_slice_{c}") for c in sums])
    earlier = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_slice.select(
        *by, SLICE,
        *[F.coalesce(F.sum(f"_slice_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_slice_{c}").over(whole).alias(f"{c}_total") for c in sums],
    )

    joined = local.join(offsets, [*by, SLICE], "inner")
    keep = [c for c in df.columns]
    return joined.select(
        *keep,
        *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"{c}_before") for c in sums],
        *[F.col(f"{c}_total") for c in sums],
    )


def counts_around(rows: DataFrame, by: Sequence[str], score: str, counts: dict[str, Column]) -> DataFrame:
    """Add to every row, for each named aggregate ``c``, its value over rows of other and equal scores.

    ``<c>`` covers the rows of the same ``by`` group with the same score,
    ``<c>_before`` those with a lower one and ``<c>_total`` the whole group.
    ``rows`` is read twice and should be a checkpoint or a table.
    """
    distinct = rows.groupBy(*by, score).agg(*[value.alias(name) for name, value in counts.items()])
    return rows.join(running_totals(distinct, by, [score], list(counts)), [*by, score])


def running_last(df: DataFrame, order: Sequence[str], value: str,
                 slices: int | None = None) -> DataFrame:
    """Add ``<value>_last``: the last non-null ``value`` at or before each row in ``order``.

    Rows with equal order keys land in the same slice; the fill inside a slice
    comes from a window over the slice, and rows before the slice's first
    non-null value take the last value of the earlier slices (a table of one
    row per slice, broadcast).  Like ``running_totals``, the sliced data is
    checkpointed so both reads agree on the slices.
    """
    spark = df.sparkSession
    ranged = range_slices(df, [], order, slices)
    inside = Window.partitionBy(SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    shared_root(spark)
    local = ranged.select("*", F.last(value, ignorenulls=True).over(inside).alias("_fill")).checkpoint(
        eager=True)
    last_key = F.struct(*[F.col(c) for c in order])
    per_slice = local.groupBy(SLICE).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), last_key)).alias("_slice_last"))
    earlier = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(SLICE, F.last("_slice_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carry), SLICE, "left")
    return joined.select(*df.columns,
                         F.coalesce(F.col("_fill"), F.col("_carry")).alias(f"{value}_last"))
