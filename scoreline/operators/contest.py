"""Comparisons between accepted uploads: progress, gaps to the leader, likeness.

Ranks and placements come from counts per distinct score
(``ordered.counts_around``), so no upload is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.ordered import counts_around
from scoreline.operators.sizing import broadcast_if_small
from scoreline.session import shared_root


def submission_history(submissions: DataFrame, audited: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Accepted uploads of each team in upload order, with public AUC and the best one so far."""
    public = evaluated.where(F.col("split") == "public").select("submission_id", F.col("auc").alias("public_auc"))
    order = Window.partitionBy("team").orderBy("submitted_at", "submission_id")
    return (submissions.select("team", "submission_id", "submitted_at")
            .join(audited.where("accepted").select("submission_id"), "submission_id")
            .join(public, "submission_id", "left")
            .select("team", F.row_number().over(order).cast("bigint").alias("entry"), "submission_id",
                    "submitted_at", "public_auc",
                    F.max("public_auc").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("best_auc")))


def leaderboard_gaps(board: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per other team and split: how far its best upload's AUC trails the leader's, and the error of that.

    ``board`` is a leaderboard; ``labelled`` has submission_id, case_id, split,
    score and outcome.  A case's placement is the share of cases of the other
    outcome that it is on the right side of, ties counting one half.  AUC is the
    mean placement of the positives, and the variances of the placement
    differences give the standard error of the gap between two AUCs measured on
    the same cases.
    """
    shared_root(labelled.sparkSession)
    best = broadcast_if_small(board.select("team", "rank", F.col("best_submission_id").alias("submission_id")))
    leader = F.broadcast(best.orderBy("rank", "submission_id").limit(1).select("submission_id"))
    rows = labelled.join(best.drop("rank"), "submission_id").checkpoint()

    positive = F.col("outcome") == 1
    counted = counts_around(rows, ["submission_id", "split"], "score",
                            {"pos": F.count_if(positive), "neg": F.count_if(~positive)})
    placement = F.when(positive, F.try_divide(F.col("neg_before") + F.col("neg") / 2, F.col("neg_total"))).otherwise(
        F.try_divide(F.col("pos_total") - F.col("pos_before") - F.col("pos") / 2, F.col("pos_total")))
    placed = counted.select("team", "submission_id", "split", "case_id", "outcome", placement.alias("placement"))
    leading = placed.join(leader, "submission_id", "left_semi").select(
        "case_id", "split", F.col("placement").alias("leading"))
    apart = (placed.join(leader, "submission_id", "left_anti").join(leading, ["case_id", "split"])
             .withColumn("d", F.col("leading") - F.col("placement")))

    def error(members):
        return F.try_divide(F.var_samp(F.when(members, F.col("d"))), F.count_if(members))

    return apart.groupBy("team", "split").agg(
        F.avg(F.when(positive, F.col("d"))).alias("auc_gap"),
        F.sqrt(error(positive) + error(~positive)).alias("std_error"))


def compare_submissions(submissions: DataFrame, rows: DataFrame) -> DataFrame:
    """Every pair of accepted uploads: same team, number of equal scores, rank correlation.

    ``rows`` (submission_id, case_id, score) has one row per upload and case.  A
    case's scores lie side by side, one per upload, and each task adds up its
    cases into one small matrix over the uploads, so rows are never paired up.
    """
    shared_root(rows.sparkSession)
    rows = rows.select("submission_id", "case_id", "score").checkpoint()
    counted = counts_around(rows, ["submission_id"], "score", {"n": F.count("*")})
    # The average rank of the score, as a share of all cases, from the middle rank.
    place = (F.col("n_before") + F.col("n") / 2 - F.col("n_total") / 2) / F.col("n_total")
    per_case = (counted.groupBy("case_id")
                .agg(F.sort_array(F.collect_list(F.struct("submission_id", "score", place.alias("place")))).alias("u"))
                .select(F.col("u.submission_id").alias("ids"), F.col("u.score").alias("scores"),
                        F.col("u.place").alias("places")))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, equal, products = None, 0, 0
        for batch in batches:
            if len(batch):
                ids = batch["ids"].iloc[0]
                scores, places = np.stack(batch["scores"].to_numpy()), np.stack(batch["places"].to_numpy())
                equal = equal + np.stack([(scores == column[:, None]).sum(axis=0) for column in scores.T])
                products = products + places.T @ places
        if ids is not None:
            a, b = np.triu_indices(len(ids), 1)
            spread = np.diag(products)
            yield pd.DataFrame({"submission_a": ids[a], "submission_b": ids[b], "equal": equal[a, b],
                                "product": products[a, b], "spread_a": spread[a], "spread_b": spread[b]})

    pairs = (per_case.mapInPandas(add_up, "submission_a bigint, submission_b bigint, equal bigint, "
                                          "product double, spread_a double, spread_b double")
             .groupBy("submission_a", "submission_b")
             .agg(F.sum("equal").alias("equal_scores"),
                  F.try_divide(F.sum("product"), F.sqrt(F.sum("spread_a")) * F.sqrt(F.sum("spread_b")))
                  .alias("rank_correlation")))
    for side in "ab":
        teams = submissions.select(F.col("submission_id").alias(f"submission_{side}"), F.col("team").alias(f"team_{side}"))
        pairs = pairs.join(teams, f"submission_{side}", "left")
    return pairs.select("submission_a", "submission_b", (F.col("team_a") == F.col("team_b")).alias("same_team"),
                        "equal_scores", "rank_correlation")
