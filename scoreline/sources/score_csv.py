"""Reading score files with the strict line rules.

Score files are read as text, split on ``\\n`` only, so a CRLF line keeps its
``\\r`` for the rules to remove.  Hadoop's line reader drops a UTF-8 byte-order
mark at the start of a file, but a header with one is not a good header.  The
mark shows in the sizes: an uncompressed file without it has as many bytes as
its lines and their line feeds, less one if the last line has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.lines import HEADER, classify_lines
from scoreline.operators.sizing import materialize_and_count

BROADCAST_SPLITS = 500_000
BOM_TEXT = "\ufeff"


def with_origin(lines: DataFrame) -> DataFrame:
    """A text-source DataFrame, batch or stream, with the file and split of each line."""
    return lines.select("*", F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_size").alias("file_size"),
                        F.col("_metadata.file_block_start").alias("split_start"))


def _has_mark(file_size: Column, line_bytes: Column) -> Column:
    return file_size - line_bytes >= 2


def number_text_lines(lines: DataFrame) -> DataFrame:
    """Replace the origin of each line by its 1-based number in its file.

    ``lines`` comes from ``with_origin`` and must have fixed partitions, as a
    micro-batch or a checkpoint has: it is read once to count the lines of each
    file split and once to number them.  The lines themselves are not shuffled;
    the table of splits is broadcast if it has at most ``BROADCAST_SPLITS`` rows.
    Returns the other columns, ``line_no`` and ``line``.
    """
    tagged = lines.withColumn("_pos", F.monotonically_increasing_id())
    splits = tagged.groupBy("file", "split_start").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"), F.first("file_size").alias("_size"),
        F.sum(F.octet_length("value") + F.lit(1)).alias("_bytes"))
    whole = Window.partitionBy("file")
    earlier = whole.orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits, n_splits = materialize_and_count(splits.select(
        "file", "split_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        _has_mark(F.col("_size"), F.sum("_bytes").over(whole)).alias("_mark")))
    if n_splits <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    number = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    line = F.when((number == 1) & F.col("_mark"), F.concat(F.lit(BOM_TEXT), F.col("value"))).otherwise(F.col("value"))
    kept = [c for c in lines.columns if c not in ("value", "file", "file_size", "split_start")]
    return tagged.join(splits, ["file", "split_start"]).select(*kept, number.alias("line_no"), line.alias("line"))


class ScoreFileError(ValueError):
    """A score folder with a bad header or an unparsable data line."""


def read_scores(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a folder of score files strictly: (case_id, score), one row per data line.

    The whole read fails with ``ScoreFileError`` if any file does not begin with
    the line ``case_id,score``, has that line again, or has a data line that does
    not parse.  The check is one aggregate over all lines, run before the rows
    are returned.  The rows need no line numbers, so they do not depend on how
    Spark splits the files in either pass.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    # A line that reads like the header is taken for it; the check allows one, at the top.
    marked = with_origin(raw).withColumn("line_no", F.when(
        F.col("value").isin(HEADER, HEADER + "\r"), F.lit(1)).otherwise(F.lit(2)))
    lines = classify_lines(marked, line="value")
    files = lines.withColumn("_pos", F.monotonically_increasing_id()).groupBy("file").agg(
        F.min_by("is_header", F.struct("split_start", "_pos")).alias("starts_well"),
        F.count_if("is_header").alias("headers"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        _has_mark(F.first("file_size"), F.sum(F.octet_length("value") + F.lit(1))).alias("mark"))
    problems = files.agg(
        F.count_if(~F.col("starts_well") | (F.col("headers") != 1) | F.col("mark")).alias("files"),
        F.coalesce(F.sum("bad_lines"), F.lit(0)).alias("lines")).first()
    if problems.files or problems.lines:
        raise ScoreFileError(f"{problems.files} bad header(s) and {problems.lines} unparsable line(s) in {path}")
    return lines.where(F.col("is_data")).select("case_id", "score")
