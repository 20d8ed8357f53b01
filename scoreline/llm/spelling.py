"""Spelling variants: words that differ by one letter, grouped under the frequent one.

Every word is marked with its end and turned around at each letter (a permuterm
index).  Two words that differ in one place then begin alike up to their last
letter, so near words are neighbours once all turned words are sorted.  A group
of such neighbours has at most one word per letter of the alphabet, however large
the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.session import shared_root, table_path

MIN_LENGTH = 5
MIN_COUNT = 3
#: A word's form has to be this many times as frequent as the word.
MIN_RATIO = 2
#: One in so many words of a document loses a letter.
DELETE_ONE_IN = 97
#: Letters a-z and U+00C0 to U+00FF, in UTF-8.
_WORD = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])++")
_FLUSH = 500_000


def _with_gap(word: bytes, draw: int) -> bytes:
    letters = word.decode()
    gap = draw % len(letters)
    return (letters[:gap] + letters[gap + 1:]).encode()


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                delete_one_in: int | None = DELETE_ONE_IN) -> DataFrame:
    """(word, n) for the words of ``documents`` (doc_id, text) that occur ``min_count`` times.

    Words are runs of Latin letters, A to Z in lower case, of at least
    ``min_length`` code points.  With ``delete_one_in``, the words of a document
    whose checksum with the doc_id is divisible by it lose one letter first, which
    plants spelling errors to find; a null doc_id counts as an empty one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= min_length and (w.isascii() or len(w.decode()) >= min_length)]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()),
                                               pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                found = _WORD.findall((text.as_py() or b"").lower())
                if delete_one_in:
                    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word, n in Counter(found).items():
                        draw = crc32(word, start)
                        seen[word if draw % delete_one_in else _with_gap(word, draw)] += n
                else:
                    seen.update(found)
                if len(seen) > _FLUSH:
                    yield table()
                    seen.clear()
        yield table()

    return (documents.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near): number of near words, and the most frequent one with its count.

    ``words`` has distinct words of letters with their counts ``n``; those without a near word
    are left out.  Ties go to the first word in code-point order.
    """
    places = F.sequence(F.lit(0), F.length("word"))
    turned = words.select("word", "n", F.explode(places).alias("cut")).selectExpr(
        # The turned word without its last letter is shared by all that differ in that letter.
        "word", "n", "concat(substr(word, cut + 1), '$', left(word, cut)) AS whole", "cut > 0 AS edited")
    turned = turned.selectExpr(
        "word", "n", "explode(if(edited, array(left(whole, length(whole) - 1), whole), array(whole))) AS start",
        "whole", "right(whole, 1) AS letter")
    # A letter added to a run of the same letter counts once, at the start of the run.
    member = "named_struct('rarity', -n, 'word', word, 'longer', start <> whole, 'first', right(start, 1) <> letter)"
    groups = (turned.groupBy("start").agg(F.expr(f"sort_array(collect_list({member}))").alias("members"))
              .where(F.size("members") > 1))
    near = groups.select(F.explode("members").alias("own"), "members").selectExpr(
        "own.word AS word", """filter(members, other -> other.word <> own.word AND CASE
            WHEN other.longer AND own.longer THEN true
            WHEN own.longer THEN own.first
            ELSE other.first END) AS others""").where("size(others) > 0")
    return near.groupBy("word").agg(
        F.sum(F.size("others")).alias("n_near"),
        F.min(F.struct(F.col("others")[0]["rarity"], F.col("others")[0]["word"])).alias("best")).selectExpr(
        "word", "n_near", "-best.rarity AS near_n", "best.word AS near")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form), following forms to the last one.

    Each round doubles the steps taken; a form is more frequent than its word by a
    factor, so few rounds are needed.
    """
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        beyond = found.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = found.join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        found = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word, if it is ``min_ratio`` times as
    frequent as the word, else null; ``root`` follows the forms to the last.
    """
    shared_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = words.join(near_words(words), "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0) AS n_near", f"if(near_n >= {min_ratio} * n, near_n, NULL) AS form_n",
        f"if(near_n >= {min_ratio} * n, near, NULL) AS form").checkpoint()
    roots = _roots(near.where(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the documents table, some of them with a letter taken out."""
    return spelling_variants(count_words(spark.read.parquet(table_path(folder, "documents"))))
