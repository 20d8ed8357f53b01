"""The current score per run and case.

Prediction rows arrive in any order, late rows included, and a case can be
scored again in the same run.  The current score of a (run, case) pair is the
row with the greatest ``scored_at``; ties go to the greatest ``ingested_at``,
then to the greatest score, with null below and NaN above every number.  That
order is exactly Spark's ordering of ``struct(scored_at, ingested_at, score)``,
so a single ``max`` of the struct picks the row.  ``max`` and ``count`` combine
map-side, so a pair that is rescored many times, or a run that holds a large
share of all rows, is reduced before the shuffle on (run_id, case_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.scores import is_valid_score
from scoreline.operators.sizing import broadcast_if_small

KEY = ("run_id", "case_id")
LATEST_COLUMNS = ("run_id", "case_id", "score", "scored_at", "ingested_at", "n_rows")


def rank_key() -> F.Column:
    """The order in which a prediction row supersedes another for the same pair."""
    return F.struct("scored_at", "ingested_at", "score")


def pick_latest(predictions: DataFrame) -> DataFrame:
    """One row per (run_id, case_id) with a non-null case_id: the current score.

    Columns: run_id, case_id, score, scored_at, ingested_at, n_rows (all rows of
    the pair, exact repeats included).
    """
    best = (
        predictions.where(F.col("case_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(rank_key()).alias("best"), F.count(F.lit(1)).alias("n_rows"))
    )
    return best.select(
        "run_id", "case_id",
        F.col("best.score").alias("score"),
        F.col("best.scored_at").alias("scored_at"),
        F.col("best.ingested_at").alias("ingested_at"),
        "n_rows",
    )


def valid_only(latest: DataFrame) -> DataFrame:
    """Rows whose current score is usable: not null, not NaN, within [0, 1]."""
    return latest.where(is_valid_score("score"))


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert newly arrived prediction rows into a table of current scores.

    ``stored`` has run_id, case_id, score, scored_at, ingested_at.  The batch's
    best row per pair replaces the stored row only if it ranks higher; new pairs
    are inserted and nothing is deleted.  Merging the same batch again changes
    nothing, because an equal row never ranks higher.

    Only the stored rows whose pair occurs in the batch take part in the
    comparison; the rest pass through unchanged.
    """
    incoming = (
        batch.where(F.col("case_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(rank_key()).alias("new"))
    )
    old = stored.select(*KEY, rank_key().alias("old"))
    joined = old.join(incoming, list(KEY), "full_outer")
    chosen = F.when(F.col("new").isNull(), F.col("old")).when(
        F.col("old").isNull() | (F.col("new") > F.col("old")), F.col("new")).otherwise(F.col("old"))
    return joined.select(
        *KEY,
        chosen.getField("score").alias("score"),
        chosen.getField("scored_at").alias("scored_at"),
        chosen.getField("ingested_at").alias("ingested_at"),
    )


def latest_per_family(valid: DataFrame, runs: DataFrame) -> DataFrame:
    """(family, case_id, score): each model family's score from its most recently started run.

    A family is a model name without one trailing revision such as ``-r4``.
    Only runs that have a valid score for a case compete for it; ties go to the
    larger run_id.  Runs that ``runs`` does not list are left out.
    """
    family = F.regexp_replace("model", r"-r[0-9]+\z", "").alias("family")
    listed = broadcast_if_small(runs.select("run_id", "started_at", family))
    return (valid.join(listed, "run_id").groupBy("family", "case_id")
            .agg(F.max(F.struct("started_at", "run_id", "score")).alias("best"))
            .select("family", "case_id", "best.score"))


def scores_on_hand(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every outcome with the valid score that was current when it was observed, or null.

    A row that arrived at or after ``observed_at`` was not on hand.  Columns:
    case_id, observed_at, outcome, score.
    """
    arrived = predictions.where(is_valid_score("score")).select(
        "case_id", "ingested_at", rank_key().alias("candidate"))
    known = outcomes.select("case_id", "observed_at", "outcome").alias("o").join(
        arrived.alias("a"), (F.col("o.case_id") == F.col("a.case_id"))
        & (F.col("a.ingested_at") < F.col("o.observed_at")), "left")
    return (known.groupBy("o.case_id", "observed_at", "outcome").agg(F.max("candidate").alias("best"))
            .select("case_id", "observed_at", "outcome", "best.score"))
