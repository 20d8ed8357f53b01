"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.llm.exact_duplicates import drop_exact_duplicates
from scoreline.llm.near_duplicates import drop_near_duplicates
from scoreline.llm.packing import pack_texts
from scoreline.llm.secrets import mask_secrets
from scoreline.llm.toxicity import drop_toxic, fit_severity
from scoreline.session import fresh_folder, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the severity model rejects; it learns from the labels table."""
    original = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return drop_toxic(docs, fit_severity(original, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts by a marker."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out all texts, secrets masked, as training sequences of the permitted lengths."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table and return the packed sequences.

    There is a row per piece of a text with its bytes (``tokens``) and its place in its
    sequence (``bin_id``, ``bin_start``).  Null and empty texts pass the first stages, except
    that only one of them stays, and have no piece.  An empty table gives no rows.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = fresh_folder(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
