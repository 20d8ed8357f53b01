"""Connected components of a link table, kept on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other).

    The component is its smallest node.  Every round hands each node the
    smallest label among its neighbours and then that label's own label, which
    halves the remaining distance, so chains take a logarithmic number of
    rounds.  Each round's labels are checkpointed.
    """
    edges = (links.select("node", "other")
             .unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
             .where("node != other").distinct().checkpoint())
    labels = edges.groupBy("node").agg(F.min("other").alias("lowest")).select(
        "node", F.least("node", "lowest").alias("component")).checkpoint()
    while True:
        offered = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                   .groupBy("node").agg(F.min("component").alias("offer")))
        lowered = labels.join(offered, "node").select(
            "node", "component", F.least("component", "offer").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("beyond"))
        moved = (lowered.join(jump, "lower", "left")
                 .select("node", F.least("lower", "beyond").alias("component"),
                         (F.least("lower", "beyond") < F.col("component")).alias("changed"))
                 .checkpoint())
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
