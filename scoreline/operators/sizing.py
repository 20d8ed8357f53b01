"""Broadcasting derived tables only behind a counted size bound.

Spark's planner broadcasts a join side when its size estimate is small, but a
table derived by aggregation or filtering often has no useful estimate, and
adaptive execution can only switch to a broadcast after both sides have been
shuffled.  For a side that is small by construction (one row per file, per
upload, per file split), ``broadcast_if_small`` materializes it once as a
reliable checkpoint, counts its rows, and marks it for broadcast only if the
count is within the bound.  Beyond the bound the join is left to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import shared_root

DEFAULT_MAX_ROWS = 500_000


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` as a reliable checkpoint, and its row count."""
    shared_root(df.sparkSession)
    small = df.checkpoint(eager=True)
    return small, small.count()


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    small, n = materialize_and_count(df)
    return F.broadcast(small) if n <= max_rows else small
