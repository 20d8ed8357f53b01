"""A stored table of current scores that takes upserts in time proportional to the batch.

A row replaces the stored row of its (run_id, case_id) pair only if it ranks
higher (greater scored_at, then ingested_at, then score), so the stored table
is the per-pair maximum over every row ever merged.  A maximum does not care
about order or repeats, which gives a simple layout:

* the store is a folder of committed versions (``sinks.versioned``);
* a *base* version holds one row per pair;
* a merge appends a *delta* version holding only the batch's best row per
  pair, without reading or rewriting the stored rows;
* the table is the per-pair maximum over all of them, a grouped max that
  Spark combines map-side.

Merging the same batch twice changes nothing, because the maximum already
holds its rows.  A merge stopped midway never commits its version, so the
table is as before; once committed it is as after.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.latest import KEY, rank_key
from scoreline.sinks.versioned import committed_versions, next_version_path

STORED_COLUMNS = ("run_id", "case_id", "score", "scored_at", "ingested_at")
BASE, DELTA = "base", "delta"


def _best_per_pair(rows: DataFrame) -> DataFrame:
    best = rows.where(F.col("case_id").isNotNull()).groupBy(*KEY).agg(F.max(rank_key()).alias("b"))
    return best.select(*KEY, *[F.col("b").getField(c).alias(c)
                               for c in ("score", "scored_at", "ingested_at")])


def _write(df: DataFrame, root: str, kind: str) -> str:
    path = f"{next_version_path(df.sparkSession, root)}-{kind}"
    df.select(*STORED_COLUMNS).write.mode("errorifexists").parquet(path)
    return path


def create(rows: DataFrame, root: str) -> str:
    """Start a store from current-score rows (one per pair) as its first base."""
    return _write(rows, root, BASE)


def merge(batch: DataFrame, root: str) -> str:
    """Upsert raw prediction rows: append the batch's best row per pair as a delta."""
    return _write(_best_per_pair(batch), root, DELTA)


def read(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: one row per pair, the highest-ranking row merged so far."""
    paths = [path for path, _ in committed_versions(spark, root)]
    if not paths:
        raise FileNotFoundError(f"no committed version under {root}")
    rows = spark.read.parquet(*paths)
    if len(paths) == 1:
        return rows.select(*STORED_COLUMNS)
    return _best_per_pair(rows)

