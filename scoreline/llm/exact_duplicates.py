"""Exact duplicates with the frequent digests taken out before the shuffle.

A frequent-items pass (Misra-Gries counters, one per partition, merged) names
every digest that could hold more than ``SUPPORT`` of the rows.  An exact count
keeps the true ones, at most ``1 / SUPPORT`` of them, and these winners are
broadcast: their rows are settled where they are.  All other digests are small
groups and go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators.sizing import broadcast_if_small
from scoreline.session import shared_root, table_path

#: ASCII white space, which does not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
SUPPORT = 0.001
MAX_BROADCAST_ROWS = 1_000_000

DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       text_sha256
FROM texts WINDOW best AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def _digest() -> Column:
    return F.sha2(F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, ""), 256)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after ASCII white space is deleted; a null
    text counts as empty.  The row with the longest original text stays, then
    the one with the smallest doc_id (null last).  Of rows that repeat both,
    exactly one is kept.  Only ``doc_id`` and ``text`` are read.
    """
    shared_root(documents.sparkSession)
    length = F.char_length(F.coalesce("text", F.lit("")))
    rows = documents.select(
        "doc_id", _digest().alias("text_sha256"),
        F.struct((-length).alias("longest"), F.col("doc_id").isNull().alias("unnamed"),
                 F.col("doc_id"), F.monotonically_increasing_id().alias("row")).alias("place"),
    ).checkpoint()
    winners = F.broadcast(_frequent(rows))
    settled = rows.join(winners, "text_sha256")
    group = Window.partitionBy("text_sha256")
    shuffled = (rows.join(winners, "text_sha256", "left_anti")
                .withColumn("best", F.min("place").over(group))
                .withColumn("group_size", F.count("*").over(group)))
    return settled.unionByName(shuffled).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("place.row") == F.col("best.row")).alias("kept"), "text_sha256")


def _frequent(rows: DataFrame) -> DataFrame:
    """(text_sha256, best, group_size) of digests with more than SUPPORT of all rows."""
    candidates = rows.stat.freqItems(["text_sha256"], SUPPORT).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    least = rows.count() * SUPPORT
    return (rows.join(F.broadcast(candidates), "text_sha256")
            .groupBy("text_sha256")
            .agg(F.min("place").alias("best"), F.count("*").alias("group_size"))
            .where(F.col("group_size") > least))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, one of each group of equal texts, all columns kept.

    Rows that repeat a doc_id and its text are reduced to one as well.
    """
    decided = exact_duplicates(documents)
    # Longer than any column of the documents, so the names are free.
    digest, gone_doc, gone_text, stay = ("_".join([*documents.columns, part]) for part in ("digest", "doc", "text", "stay"))
    gone = broadcast_if_small(
        decided.groupBy(F.col("doc_id").alias(gone_doc), F.col("text_sha256").alias(gone_text))
        .agg(F.count_if("kept").alias(stay), F.count("*").alias("rows"))
        .where((F.col(stay) == 0) | (F.col("rows") > 1)).drop("rows"), MAX_BROADCAST_ROWS)
    digested = documents.withColumn(digest, _digest())
    matches = F.col("doc_id").eqNullSafe(F.col(gone_doc)) & (F.col(digest) == F.col(gone_text))
    unique = digested.join(gone, matches, "left_anti")
    repeated = digested.join(gone.where(F.col(stay) > 0), matches, "left_semi").dropDuplicates(["doc_id", digest])
    return unique.unionByName(repeated).drop(digest)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(spark.read.parquet(table_path(folder, "documents")))
