"""Loading the project's tables.

Every table is one Parquet dataset named after it inside a data folder.  Loading
is lazy: Catalyst prunes the columns a query uses and pushes its filters into
the Parquet scan, so callers select from the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.session import table_path

TABLES = ("runs", "cases", "outcomes", "predictions", "submissions", "submission_lines")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, folder).predictions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.folder, name)
        raise AttributeError(name)
