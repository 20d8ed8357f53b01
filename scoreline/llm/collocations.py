"""Phrases whose words occur together more often than their parts suggest.

Counts are kept as stripes: one associative counter per prefix, from each next word to
how often it follows, with the prefix's own count under ``TOTAL``.  Every task
builds stripes of its texts, and stripes of one prefix are merged entry by entry.
Stripes travel in blocks, each with those of many prefixes, so that rows do not become more
numerous with every prefix that a larger corpus makes frequent.  Merged stripes hold all that a phrase needs: its count, those of its parts, and
those of the longer phrases that contain it.

A phrase is only as frequent as its least frequent part.  So words are counted
first, then pairs of frequent words, then three words whose pairs are frequent, and then
longer phrases.
What is frequent is looked up in a bitmap of fixed size, which may let a rare part
through but never drops a frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.packed import pack, unpack
from scoreline.llm.shingles import WordHashes, mix
from scoreline.session import shared_root, table_path

MAX_WORDS = 5
MIN_COUNT = 100
#: A phrase is dropped if a longer one with it has at least this percentage of its count.
SUBSUMED_PERCENT = 100
TOP = 2000
UNKNOWN_LANGUAGE = "und"
#: Entry of a stripe that holds the count of the prefix itself.
TOTAL = 0
#: Stripes of frequent prefixes are cut into so many parts by next word.
PARTS = 64
#: Frequent prefixes have only words that make up one in so many of all words.
HOT_ONE_IN = 2000
FILTER_BITS = 2**27
#: A language has a block of stripes for so many of its words, up to ``_MANY_BLOCKS``, and more for every ``_LARGE_BLOCK`` words.
_SMALL_BLOCK, _MANY_BLOCKS, _LARGE_BLOCK = 250_000, 1000, 4_000_000
_CHUNK, _DISTINCT = 5_000_000, 500_000
_BREAK = b"\xff"
#: Maps A-Z to lower case, ends of pieces to a byte that UTF-8 never has, and tabs to spaces.
_BYTES = bytes(_BREAK[0] if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _words(text: bytes) -> list[bytes]:
    """Words and ends of pieces of a text in UTF-8."""
    return text.translate(_BYTES).replace(_BREAK, b" \xff ").split()


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) for every word of ``texts`` (lang, text); a null word has the total."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> Iterator[pa.RecordBatch]:
            for lang, counts in seen.items():
                del counts[_BREAK]
                words = [*counts, None]
                n = [*counts.values(), counts.total()]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                                                  pa.array(n)], names=["lang", "word", "n"])

        seen: dict[str, Counter[bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                seen.setdefault(lang, Counter()).update(_words(text.as_py() or b""))
            if sum(map(len, seen.values())) > _DISTINCT:
                yield from table()
                seen.clear()
        yield from table()

    return (texts.mapInArrow(count, "lang string, word string, n bigint")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _with_keys(words: DataFrame) -> DataFrame:
    """``words`` (lang, word, n) with the hash of each word as ``key``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys = np.array([hashes[w] for w in batch["word"].cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["lang", "word", "n", "key"])

    return words.select("lang", "word", "n").mapInArrow(add, "lang string, word string, n bigint, key bigint")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Word hashes of many texts of one language at a time, with 0 at the end of a piece."""
    hashes = WordHashes()
    end = np.uint64(hashes[_BREAK])
    waiting: dict[str, list[np.ndarray]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            words = [*_words(text.as_py() or b""), _BREAK]
            values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            values[values == end] = 0
            waiting.setdefault(lang, []).append(values)
            size += len(values)
            if size >= _CHUNK:
                yield from ((lang, np.concatenate(parts)) for lang, parts in waiting.items())
                waiting, size = {}, 0
    yield from ((lang, np.concatenate(parts)) for lang, parts in waiting.items())


def _phrase_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Hash of each phrase, given its words' hashes place by place."""
    value = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        value = mix(value + part)
    return value


def _bits(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Bit of each phrase, given its words' hashes place by place."""
    return (_phrase_hashes(parts) % np.uint64(FILTER_BITS)).astype(np.int64)


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all ``phrases`` (words) set; all have the same number of words."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = batch["words"].flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(_bits(words.T))], names=["bit"])

    found = (phrases.select("words").mapInArrow(places, "bit bigint")
             .groupBy(F.expr("bit div 32768").alias("block")).agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")))
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for block, bits in found.collect():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _stripes_of(lang: str, keys: np.ndarray, values: np.ndarray, good: np.ndarray, hot: np.ndarray,
                size: int, span: int, blocks: int) -> pa.RecordBatch:
    """The stripes of all prefixes of ``size`` words in a row of words, dealt into ``blocks``.

    ``values`` are places in ``keys``; ``good`` tells where ``span`` frequent words begin.
    """
    good = np.concatenate([good, np.zeros(MAX_WORDS, bool)])
    n = len(good) - MAX_WORDS
    begins = np.all([good[i:i + n] for i in range(size - span + 1)], axis=0)
    at = np.flatnonzero(begins)
    prefix = values[at]
    for i in range(1, size):
        prefix = np.unique(prefix * len(keys) + values[at + i], return_inverse=True)[1]
    goes_on = good[at + size - span + 1]
    entry = prefix * (len(keys) + 1)
    entry = np.concatenate([entry, entry[goes_on] + values[at[goes_on] + size] + 1])
    entry, first, count = np.unique(entry, return_index=True, return_counts=True)
    is_total = first < len(at)
    at = np.concatenate([at, at[goes_on]])[first]
    words = [values[at + i] for i in range(size)]
    after = np.where(is_total, np.uint64(TOTAL), keys[values[np.where(is_total, at, at + size)]])
    part = np.where(np.all([hot[word] for word in words], axis=0) & ~is_total, after % np.uint64(PARTS), np.uint64(0))
    columns = np.stack([*(keys[word] for word in words), after, count.astype(np.uint64)])
    block = (mix(_phrase_hashes(columns[:size]) + part) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    found, starts = np.unique(block[order], return_index=True)
    stripes = [pack(columns[:, places].tobytes()) for places in np.split(order, starts[1:])] if len(found) else []
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()), pa.array(found),
         pa.array(stripes, pa.binary())], names=["lang", "size", "block", "stripes"])


def merged_stripes(texts: DataFrame, frequent: np.ndarray, hot_words: np.ndarray, span: int,
                   sizes: Sequence[int], tokens: dict[str, int], min_count: int) -> DataFrame:
    """(lang, prefix, next, n): entries with at least ``min_count`` of all stripes with prefixes of ``sizes`` words.

    ``tokens`` has the number of words of each language.  Only phrases whose every ``span`` words in a row are in the bitmap ``frequent``
    are counted.  ``next`` is ``TOTAL`` for the count of the prefix itself.  Stripes
    that begin with ``hot_words`` alone are merged in parts.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, hashes in _chunks(batches):
            # Places of words among the distinct ones are exact and short enough to combine.
            keys, values = np.unique(hashes, return_inverse=True)
            n = len(values) - span + 1
            if n <= 0:
                continue
            runs = [keys[values[i:i + n]] for i in range(span)]
            good = _is_set(frequent, _bits(runs)) & np.all([run != 0 for run in runs], axis=0)
            hot = np.isin(keys, hot_words)
            blocks = 1 + min(tokens[lang] // _SMALL_BLOCK, _MANY_BLOCKS) + tokens[lang] // _LARGE_BLOCK
            for size in sizes:
                yield _stripes_of(lang, keys, values, good, hot, size, span, blocks)

    def merge(group: pa.Table) -> pa.Table:
        lang, size = group["lang"][0].as_py(), group["size"][0].as_py()
        columns = np.concatenate([np.frombuffer(unpack(stripes.as_py()), np.int64).reshape(size + 2, -1)
                                  for stripes in group["stripes"]], axis=1)
        phrase = [f"word{i}" for i in range(size + 1)]
        entries = pa.table([*columns], names=[*phrase, "n"]).group_by(phrase, use_threads=False).aggregate([("n", "sum")])
        entries = entries.filter(pc.field("n_sum") >= min_count)
        prefix = np.column_stack([entries[word].to_numpy() for word in phrase[:size]])
        return pa.table({"lang": pa.array([lang] * len(prefix), pa.string()),
                         "prefix": pa.ListArray.from_arrays(pa.array(np.arange(len(prefix) + 1) * size, pa.int32()), prefix.ravel()),
                         "next": entries[phrase[size]], "n": entries["n_sum"]})

    return (texts.mapInArrow(build, "lang string, size int, block int, stripes binary").groupBy("lang", "size", "block")
            .applyInArrow(merge, "lang string, prefix array<bigint>, next bigint, n bigint"))


def _scored(phrases: DataFrame, parts: DataFrame, tokens: DataFrame) -> DataFrame:
    """``phrases`` (lang, words, a) with l, r and score of their lowest-scoring cut, and n.

    ``parts`` (lang, words, f) has the counts of all shorter phrases.
    """
    left = parts.select("lang", F.col("words").alias("first_part"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("words").alias("rest"), F.col("f").alias("r"))
    cuts = phrases.select("lang", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).selectExpr(
        "*", "slice(words, 1, k) AS first_part", "slice(words, k + 1, size(words)) AS rest")
    exact = "(1000BD * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(16, 0))) div (CAST(l AS DECIMAL(16, 0)) * r)"
    scored = (cuts.join(left, ["lang", "first_part"]).join(right, ["lang", "rest"]).join(tokens, "lang")
              .withColumn("cut_score", F.expr(exact)))
    return (scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("cut_score", "k", "l", "r")).alias("cut"))
            .select("lang", "words", "a", "n", "cut.l", "cut.r", F.col("cut.cut_score").alias("score")))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, subsumed_percent: int = SUBSUMED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``documents`` has lang and text; a null lang is ``und``, a null text empty.  Texts are
    split at ``. , ; : ! ?`` and line ends, and then into words at spaces and
    tabs, A to Z in lower case.  Phrases have 2 to 5 words and occur ``a`` times, at
    least ``min_count``; n is the number of words of the language.  Cut in two parts that occur l and r
    times, a phrase scores 1000 * a * n / (l * r), rounded down; its lowest-scoring cut
    counts.  Phrases inside a longer one that is ``subsumed_percent`` as frequent are
    left out.  Ties go to more frequent phrases, then to the first in byte order.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    words = count_words(texts).where(F.col("word").isNull() | (F.col("n") >= min_count)).checkpoint()
    tokens = words.where(F.col("word").isNull()).select("lang", "n")
    common = _with_keys(words.where(F.col("word").isNotNull())).checkpoint()
    in_language = {lang: n for lang, n in tokens.collect()}
    total = sum(in_language.values())
    hot = np.array([r.key for r in common.where(F.col("n") * HOT_ONE_IN >= total).select("key").distinct().collect()],
                   np.int64).view(np.uint64)

    def frequent(span: int, sizes: Sequence[int], known: DataFrame) -> DataFrame:
        return merged_stripes(texts, frequent_filter(known), hot, span, sizes, in_language, min_count).checkpoint()

    whole = F.concat("prefix", F.array("next")).alias("words")
    single = frequent(1, [1], common.select(F.array("key").alias("words")))
    triples = frequent(2, [2], single.where(F.col("next") != TOTAL).select(whole))
    longest = frequent(3, range(3, MAX_WORDS), triples.where(F.col("next") != TOTAL).select(whole))
    entries = single.unionByName(triples).unionByName(longest)
    parts = entries.where(F.col("next") == TOTAL).select("lang", F.col("prefix").alias("words"), F.col("n").alias("f"))
    phrases = entries.where(F.col("next") != TOTAL).select("lang", whole, F.col("n").alias("a"))

    # A longer phrase with enough occurrences has one of just one more word in between.
    longer = (phrases.where(F.size("words") > 2)
              .select("lang", "a", F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))")).alias("words"))
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = phrases.join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("a"))).drop("longer")
    ranked = (_scored(kept, parts, tokens)
              .withColumn("rank", F.expr("rank() OVER (PARTITION BY lang ORDER BY score DESC, a DESC)")).where(F.col("rank") <= top)
              .checkpoint())
    spelled = (ranked.select("lang", "words", F.posexplode("words").alias("i", "key"))
               .join(common.select("lang", "key", "word"), ["lang", "key"])
               .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("i", "word"))).alias("found"))
               .select("lang", "words", F.array_join("found.word", " ").alias("phrase")))
    place = F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")
    return (ranked.drop("rank").join(spelled, ["lang", "words"]).withColumn("rank", place.cast("bigint"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
