"""Distribution summaries of current scores per run.

Summary statistics, histograms and sketches are grouped aggregates that Spark
combines map-side, so a run holding a large share of the rows costs no more
than its partial aggregates.  The KS statistic needs the empirical
distribution functions of two runs at every distinct score, which comes from
the skew-safe running totals of ``operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.scores import count_if, is_valid_score
from scoreline.operators.ordered import running_totals
from scoreline.session import shared_root

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def summarize(latest: DataFrame) -> DataFrame:
    """Per run: n_cases, n_valid, min, max, mean and sample stddev of valid scores."""
    valid = is_valid_score("score")
    s = F.when(valid, F.col("score"))
    return latest.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_cases"),
        count_if(valid).alias("n_valid"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("stddev_score"),
    )


def histogram(valid: DataFrame, bins: int = 50) -> DataFrame:
    """Counts per run over ``bins`` equal bins of [0, 1]; 1.0 falls in the last bin."""
    b = F.least(F.floor(F.col("score") * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return (
        valid.select("run_id", b.alias("bin"))
        .groupBy("run_id", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("run_id", "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"), "n")
    )


def approx_quantiles(valid: DataFrame, probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per run from a mergeable Greenwald-Khanna sketch.

    The answer is always one of the run's scores, and its rank is within
    ``n / accuracy`` of the exact rank; the sketch size does not grow with n.
    """
    probs = [float(p) for p in probabilities]
    per_run = valid.groupBy("run_id").agg(
        F.percentile_approx("score", probs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_run.select(
        "run_id",
        F.posexplode("values").alias("i", "value"),
        "n",
    ).select(
        "run_id",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "value",
        "n",
    )


def previous_run_pairs(run_ids: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run with valid scores and the nearest earlier such run (by started_at, then id).

    ``run_ids`` lists the runs that have valid scores.  The window runs over
    one row per run, which the runs table bounds.
    """
    with_scores = runs.select("run_id", "started_at").join(run_ids, "run_id", "left_semi")
    order = Window.orderBy(F.col("started_at"), F.col("run_id"))
    return with_scores.select(
        "run_id", F.lag("run_id").over(order).alias("prev_run_id")).where(
        F.col("prev_run_id").isNotNull())


def ks_drift(valid: DataFrame, runs: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic of each run against its previous run.

    Both empirical distribution functions are step functions that only change
    at observed scores, so the largest gap is found at the distinct scores of
    the pair.  Scores are first collapsed to one row per (run, distinct score)
    with a count, checkpointed once because three branches read it (the
    current-score pick over raw rows then runs once); every run's collapsed
    scores then enter two pairs (as the
    current and as the previous run), and the pair is part of the grouping key
    of the ordered pass, so no join is needed after it.
    """
    shared_root(valid.sparkSession)
    counts = valid.groupBy("run_id", "score").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    pairs = previous_run_pairs(counts.select("run_id").distinct(), runs)
    current = counts.join(pairs, "run_id").select(
        F.col("run_id").alias("pair"), "prev_run_id", "score",
        F.col("c").alias("a"), F.lit(0).cast("bigint").alias("b"))
    previous = counts.withColumnRenamed("run_id", "prev_run_id").join(pairs, "prev_run_id").select(
        F.col("run_id").alias("pair"), "prev_run_id", "score",
        F.lit(0).cast("bigint").alias("a"), F.col("c").alias("b"))
    collapsed = current.unionByName(previous).groupBy("pair", "prev_run_id", "score").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    t = running_totals(collapsed, ["pair", "prev_run_id"], ["score"], ["a", "b"])
    gap = F.abs((F.col("a_before") + F.col("a")) / F.col("a_total")
                - (F.col("b_before") + F.col("b")) / F.col("b_total"))
    stats = t.groupBy("pair", "prev_run_id").agg(
        F.max(gap).alias("ks"), F.max("a_total").alias("n"), F.max("b_total").alias("n_prev"))
    return stats.select(
        F.col("pair").alias("run_id"), "prev_run_id",
        F.col("n").cast("bigint").alias("n"), F.col("n_prev").cast("bigint").alias("n_prev"), "ks")
