"""A blend of runs whose weights are learned from observed outcomes.

The blend is a logistic regression with one weight per run on the log odds of
its scores, fitted by Spark ML over all training cases.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.submissions import roster
from scoreline.session import shared_root

CLIP = 1e-6
#: The loss has this times the sum of squared weights added.
PENALTY = 0.005


def learned_blend(valid: DataFrame, outcomes: DataFrame, cases: DataFrame) -> DataFrame:
    """(case_id, score) for every public and private case.

    ``valid`` has run_id, case_id and score.  Log odds are centred per run on
    its training cases, so a run without a score for a case counts as average;
    runs that scored no training case are left out.  Without both outcomes among
    the training cases there is nothing to learn and no row is returned.
    """
    spark = valid.sparkSession
    shared_root(spark)
    p = F.least(F.greatest("score", F.lit(CLIP)), F.lit(1 - CLIP))
    odds = valid.select("run_id", "case_id", F.log(p / (1 - p)).alias("x"))
    observed = cases.select("case_id", "split").join(
        outcomes.select("case_id", (F.col("outcome") == 1).cast("double").alias("y")), "case_id", "left")
    training = (F.col("split") == "train") & F.col("y").isNotNull()

    # One entry per run and case; a case has at most one per run.
    by_case = odds.groupBy("case_id").agg(F.map_from_entries(F.collect_list(F.struct("run_id", "x"))).alias("odds"))
    table = observed.join(by_case, "case_id", "left").checkpoint()
    means = dict(table.where(training).select(F.explode("odds").alias("run_id", "x"))
                 .groupBy("run_id").agg(F.avg("x")).orderBy("run_id").collect())
    columns = [F.coalesce(F.try_element_at("odds", F.lit(run).cast("bigint")) - mean, F.lit(0.0))
               for run, mean in means.items()]
    table = table.select("case_id", "split", "y", array_to_vector(F.array(*columns or [F.lit(0.0)])).alias("features"))

    low, high = table.where(training).agg(F.min("y"), F.max("y")).first()
    if low == high:
        return spark.createDataFrame([], "case_id bigint, score double")
    # Spark ML halves the penalty.
    model = LogisticRegression(labelCol="y", regParam=2 * PENALTY, standardization=False, maxIter=1000,
                               tol=1e-12).fit(table.where(training))
    return model.transform(roster(table)).select(
        F.col("case_id").cast("bigint"), vector_to_array("probability")[1].alias("score"))
