"""How long outcomes take to arrive, with cases still waiting taken into account.

The plain share of outcomes that came within so many days is too high while recent
cases still wait.  The Kaplan-Meier estimate counts a waiting case for as long
as it has waited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def outcome_delay(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per split and delay in whole days: cases waiting that long, outcomes then, share so far.

    ``cases`` has case_id, split and opened_at, ``outcomes`` case_id and observed_at.
    A case without an outcome has waited until the latest ``observed_at``.  Outcomes
    before the case was opened count as day 0.  Rows are days on which an outcome came;
    ``share`` is the estimated share of cases with an outcome by the end of that day.
    """
    latest = outcomes.select(F.max("observed_at")).scalar()
    seen = cases.select("case_id", "split", "opened_at").join(outcomes.select("case_id", "observed_at"), "case_id", "left")
    wait = F.coalesce("observed_at", latest) - F.col("opened_at")
    waits = seen.select("split", F.col("observed_at").isNotNull().cast("int").alias("has_outcome"),
                        F.greatest(F.lit(0), F.extract(F.lit("DAY"), wait)).alias("days"))
    # One row per split and day from here on.
    days = waits.groupBy("split", "days").agg(F.count("*").alias("n"), F.sum("has_outcome").alias("observed"))
    from_here = Window.partitionBy("split").orderBy(F.desc("days"))
    so_far = Window.partitionBy("split").orderBy("days")
    waiting = days.withColumn("waiting", F.sum("n").over(from_here)).where(F.col("observed") > 0)
    return waiting.select(
        "split", F.col("days").cast("int"), "waiting", "observed",
        (1 - F.product(1 - F.col("observed") / F.col("waiting")).over(so_far)).alias("share"))
