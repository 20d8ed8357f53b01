"""Binary-outcome metrics per group: AUC, log loss and Brier score.

AUC is the Mann-Whitney statistic: over all (positive, negative) pairs, the
share where the positive scores higher, ties counting one half.  It is computed
without forming pairs: rows are collapsed to one row per distinct score with
its positive and negative counts, and each positive is credited with the
negatives strictly below its score plus half the negatives at its score.

The distinct scores are range-partitioned by group and score, so a group of any size
is spread over tasks, and each task sorts its slice by score alone.  Each short stretch of the order is summed up as it streams by:
its own credit, positives and negatives.  Only these sums, thousands of times
fewer than the scores, are put in order once more, to credit the positives of a
stretch with the negatives of all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.operators.ordered import SLICE, range_slices
from scoreline.session import shared_root

CLIP = 1e-15
STRETCH = "_stretch"
SUMS = ("pos", "neg", "loss", "sq", "credit")


def _sum_stretches(by: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum up each batch of a slice in score order per group, with the credit earned inside the batch."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            # A stable sort: each group's rows come together and stay in score order.
            rows = pa.Table.from_batches([batch]).sort_by([(c, "ascending") for c in by])
            neg = pc.fill_null(rows["neg"], 0)
            below = pc.subtract(pc.cumulative_sum(neg), neg)
            credit = pc.multiply(pc.cast(rows["pos"], pa.float64()),
                                 pc.add(pc.cast(below, pa.float64()), pc.multiply(pc.cast(rows["neg"], pa.float64()), 0.5)))
            rows = rows.append_column("credit", credit).append_column("below", below)
            found = rows.group_by([*by, SLICE], use_threads=False).aggregate(
                [(c, "sum") for c in SUMS] + [("below", "min")])
            # The running count spans the batch; what lies below a group's first row belongs to other groups.
            others = pc.multiply(pc.cast(found["pos_sum"], pa.float64()), pc.cast(found["below_min"], pa.float64()))
            columns = {c: found[c] for c in (*by, SLICE)} | {STRETCH: pa.array([number] * len(found), pa.int64())}
            columns |= {c: found[f"{c}_sum"] for c in SUMS} | {"credit": pc.subtract(found["credit_sum"], others)}
            yield from pa.table(columns).combine_chunks().to_batches()
    return sums


def binary_metrics(rows: DataFrame, by: Sequence[str], score: str = "score",
                   label: str = "outcome") -> DataFrame:
    """One row per group: n, positives, auc, log_loss, brier.

    auc is null when a group has no positives or no negatives.  log_loss clips
    p to [1e-15, 1 - 1e-15].  Every metric is a sum over distinct scores of
    (positives, negatives) at that score, so the rows are read once and the
    grouped pass works on the collapsed table.
    """
    by = list(by)
    distinct = rows.groupBy(*by, score).agg(
        F.sum(F.col(label)).cast("bigint").alias("pos"),
        (F.count(F.lit(1)) - F.sum(F.col(label))).cast("bigint").alias("neg"),
    )
    s = F.col(score)
    p = F.least(F.greatest(s, F.lit(CLIP)), F.lit(1.0 - CLIP))
    pos, neg = F.col("pos"), F.col("neg")
    loss = pos * -F.log(p) + neg * -F.log(F.lit(1.0) - p)
    brier = pos * (s - F.lit(1.0)) * (s - F.lit(1.0)) + neg * s * s
    ordered = range_slices(distinct, by, [score]).sortWithinPartitions(score).select(
        *by, SLICE, "pos", "neg", loss.cast("double").alias("loss"), brier.cast("double").alias("sq"))
    schema = StructType([ordered.schema[c] for c in (*by, SLICE)]).add(STRETCH, "long")
    for c in SUMS:
        schema = schema.add(c, "long" if c in ("pos", "neg") else "double")
    stretches = ordered.mapInArrow(_sum_stretches(by), schema)
    earlier = Window.partitionBy(*by).orderBy(SLICE, STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("neg").over(earlier), F.lit(0))
    sums = stretches.withColumn("credit", F.col("credit") + pos * before.cast("double")).groupBy(*by).agg(
        (F.sum(pos) + F.sum(neg)).alias("n"),
        F.sum(pos).alias("positives"),
        F.sum("loss").alias("loss"),
        F.sum("sq").alias("sq"),
        F.sum("credit").alias("credit"),
    )
    n, q = F.col("n"), F.col("n") - F.col("positives")
    auc = F.when((F.col("positives") > 0) & (q > 0), F.col("credit") / (F.col("positives") * q))
    return sums.select(
        *by, n.cast("bigint").alias("n"), F.col("positives").cast("bigint").alias("positives"),
        auc.alias("auc"), (F.col("loss") / n).alias("log_loss"), (F.col("sq") / n).alias("brier"))


def monthly_metrics(on_hand: DataFrame) -> DataFrame:
    """Per month of ``observed_at``: outcomes, those with a score, and the metrics of these."""
    shared_root(on_hand.sparkSession)
    rows = on_hand.select(F.trunc(F.to_date("observed_at"), "month").alias("month"), "score", "outcome").checkpoint()
    months = rows.groupBy("month").agg(F.count("*").alias("n_outcomes"))
    metrics = binary_metrics(rows.where(F.col("score").isNotNull()), ["month"])
    none = F.lit(0).cast("bigint")
    return months.join(metrics, "month", "left").select(
        "month", "n_outcomes", F.coalesce("n", none).alias("n"), F.coalesce("positives", none).alias("positives"),
        "auc", "log_loss", "brier")
