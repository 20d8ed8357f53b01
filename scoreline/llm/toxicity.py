"""Toxicity as an ordered severity, by cumulative-link regression.

The model gives each text a score from sparse features, the terms it contains,
and cuts that score at ordered thresholds: grade 0 is clean, 1 toxic, 2 severe.
All thresholds share the term weights.  The expected grade is the severity.

Labels only say toxic or not.  A toxic text counts as severe if it holds more
terms that are clearly typical of toxic texts than the median toxic text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scoreline.session import table_path

#: Labelled documents that a fit reads at most, in the order of a hash of their ids.
MAX_LABELLED = 10_000
#: Terms in fewer labelled documents are ignored.
MIN_DOCUMENTS = 3
#: A text is rejected from this severity on.  It lies below 0.5 because held-out
#: clean texts stay far lower, while toxic ones with a single slur do not.
REJECT_FROM = 0.35
#: Standard errors taken off a term's log ratio before it counts towards a grade.
SURE = 2.0
_WORD = re.compile(r"\w+")
_PREFIXES = (5, 7)
_MAX_KNOWN_WORDS = 200_000


def stems(word: str) -> list[int]:
    """Hashes of a word and of its beginnings if it is longer; the last two bits are free."""
    return [xxh3_64_intdigest(t) >> 1 & ~3 for t in {word, *(word[:n] + "*" for n in _PREFIXES if len(word) > n)}]


class TermFinder(dict):
    """Sparse features of texts: each stem, and whether two or three distinct words share it.

    Remembers the stems of words, only those in ``known`` if given.
    """

    def __init__(self, known: frozenset[int] | None = None):
        self.known = known

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _MAX_KNOWN_WORDS:
            self.clear()
        found = self[word] = tuple(s for s in stems(word) if self.known is None or s in self.known)
        return found

    def terms(self, text: str | None) -> list[int]:
        words = set(_WORD.findall((text or "").lower()))
        counts = Counter(chain.from_iterable(filter(None, map(self.__getitem__, words))))
        return [stem + level for stem, count in counts.items() for level in range(min(count, 3))]


@dataclass
class SeverityModel:
    weights: dict[int, float]
    thresholds: np.ndarray

    def severity(self, scores: np.ndarray) -> np.ndarray:
        return _above(scores, self.thresholds).sum(axis=1)


def _above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance that the grade is above each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -30, 30)))


def fit_severity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit on the texts of ``documents`` that ``labels`` (doc_id, toxic 0/1) covers.

    Null labels and null ids are ignored; an id labelled twice is toxic if any
    of its labels says so.  At most ``max_labelled`` documents are read.
    Without toxic labels the model finds nothing toxic.
    """
    marked = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32()), pa.array([finder.terms(t.as_py()) for t in batch["text"]],
                                                           pa.list_(pa.int64()))], names=["toxic", "terms"])

    table = (documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("toxic", "text")
             .mapInArrow(features, "toxic int, terms array<bigint>").toArrow())
    column = table["terms"].combine_chunks()
    return fit_terms(table["toxic"].to_numpy(), np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int),
                     column.flatten().to_numpy())


def fit_terms(toxic: np.ndarray, lengths: np.ndarray, found: np.ndarray,
              rounds: int = 200, rate: float = 0.05, penalty: float = 1e-3) -> SeverityModel:
    """Penalised maximum likelihood over documents given as runs of term hashes."""
    if not len(toxic) or toxic.min() == toxic.max():
        return SeverityModel({}, np.array([30.0, 31.0]))
    names, counts = np.unique(found, return_counts=True)
    names = names[counts >= MIN_DOCUMENTS]
    columns = np.searchsorted(names, found).astype(np.int32)
    # No term ends in the bits of 3, so it matches nothing beyond the last name.
    kept = np.append(names, 3)[columns] == found
    columns, rows = columns[kept], np.repeat(np.arange(len(toxic), dtype=np.int32), lengths)[kept]

    # Terms are scaled by how much more often toxic texts have them.
    with_term = np.bincount(columns, weights=toxic[rows], minlength=len(names))
    without = np.bincount(columns, minlength=len(names)) - with_term
    ratio = np.log((with_term + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / ((1 - toxic).sum() + 1))
    clear = np.maximum(ratio - SURE * np.sqrt(1 / (with_term + 0.5) + 1 / (without + 0.5)), 0)
    evidence = np.bincount(rows, clear[columns], len(toxic))
    grades = toxic + (toxic * (evidence > np.median(evidence[toxic == 1]))).astype(int)

    weights, cuts = np.zeros(len(names)), np.array([1.0, 2.0])
    first, second = [np.zeros(len(names) + 2) for _ in range(2)]
    at = np.arange(len(toxic))
    for step in range(1, rounds + 1):
        scores = np.bincount(rows, (weights * ratio)[columns], len(toxic))
        above = np.column_stack([np.ones(len(toxic)), _above(scores, cuts), np.zeros(len(toxic))])
        upper, lower = above[at, grades], above[at, grades + 1]
        pull = 1 - upper - lower
        slope = np.zeros((len(toxic), 4))
        chance = np.maximum(upper - lower, 1e-9)
        slope[at, grades] -= upper * (1 - upper) / chance
        slope[at, grades + 1] += lower * (1 - lower) / chance
        gradient = np.concatenate([
            np.bincount(columns, pull[rows], len(names)) * ratio / len(toxic) - penalty * weights,
            slope[:, 1:3].mean(axis=0)])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, cuts = weights + move[:-2], np.sort(cuts + move[-2:])
    return SeverityModel(dict(zip(names.tolist(), (weights * ratio).tolist())), cuts)


def _severity_column(model: SeverityModel) -> Column:
    known = frozenset(term & ~3 for term in model.weights)

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = TermFinder(known)
        for texts in batches:
            scores = [sum(model.weights.get(term, 0.0) for term in finder.terms(text)) for text in texts]
            yield pd.Series(model.severity(np.array(scores, dtype=float)))

    return severity("text")


def toxic_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: doc_id, severity, grade, toxic.

    ``severity`` is the expected grade (0 to 2), ``grade`` the same rounded, and
    ``toxic`` says that severity reaches ``REJECT_FROM``.  A null or empty text
    has no terms and gets the model's lowest severity.  Only ``doc_id`` and
    ``text`` are read; repeated rows are scored one by one.
    """
    return (documents.select("doc_id", _severity_column(model).alias("severity"))
            .select("doc_id", "severity", F.round("severity").cast("int").alias("grade"),
                    (F.col("severity") >= REJECT_FROM).alias("toxic")))


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents whose severity stays below ``REJECT_FROM``, all columns kept."""
    return documents.where(_severity_column(model) < REJECT_FROM)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of the whole documents table, fitted on its labels."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxic_severity(documents, fit_severity(documents, labels))
