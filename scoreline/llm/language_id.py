"""Language of a text from piece probabilities, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass; a text is the product of its words.  Probabilities come from
expectation-maximisation on labelled texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.piece_tokenizer import MODEL_FILE, SPACE, read_model
from scoreline.operators.sizing import broadcast_if_small
from scoreline.session import table_path

#: Labelled documents per language that a fit reads (on average, drawn by a hash of their ids).
MAX_LABELLED = 2000
UNDETERMINED = "und"
FOLDS, HELD_OUT_FOLD = 4, 2
_WORD = re.compile(r"[^\W\d_]+")
#: Letters after which sums are scaled, since those of long words are too small for a float.
_SCALED_EVERY = 32
#: Letters of words handled together, each counted with the length of the longest.
_LETTERS_AT_ONCE = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Segments:
    """For a list of words, where each vocabulary piece occurs in them."""

    def __init__(self, words: Sequence[str], hashes: np.ndarray, longest: int):
        marked = [SPACE + w for w in words]
        self.lengths = np.array([len(w) for w in marked])
        width = int(self.lengths.max())
        codes = np.frombuffer("".join(w.ljust(width, "\0") for w in marked).encode("utf-32-le", "surrogatepass"),
                              np.uint32).reshape(len(marked), width).astype(np.uint64) + np.uint64(1)
        self.width, self.longest = width, longest
        self.steps: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for start in range(width):
            inside = np.flatnonzero(self.lengths > start)
            value = np.zeros(len(inside), np.uint64)
            for length in range(1, min(longest, width - start) + 1):
                value = value * _BASE + codes[inside, start + length - 1]
                place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
                known = hashes[place] == value
                if length == 1:  # a character outside the vocabulary is a piece of its own
                    self.steps.append((start, 1, inside, np.where(known, place, len(hashes))))
                elif known.any():
                    self.steps.append((start, length, inside[known], place[known]))

    def forward(self, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Summed chance of the first n characters, (width + 1, words, languages), and its log scale.

        The scale is None if no word is long enough to need one.
        """
        sums = np.zeros((self.width + 1, len(self.lengths), chances.shape[1]))
        sums[0] = 1
        scale = np.zeros_like(sums) if self.width > _SCALED_EVERY else None
        for start, length, rows, pieces in self.steps:
            if length == 1 and start and start % _SCALED_EVERY == 0:
                ahead = sums[start:start + self.longest]
                largest = ahead.max(axis=0)
                largest[largest == 0] = 1
                ahead /= largest
                scale[start] = np.log(largest)
            sums[start + length, rows] += sums[start, rows] * chances[pieces]
        return sums, None if scale is None else scale.cumsum(axis=0)

    def log_chance(self, chances: np.ndarray) -> np.ndarray:
        """Log of the summed chance of each word in each language."""
        sums, scale = self.forward(chances)
        ends = self.lengths, np.arange(len(self.lengths))
        return np.log(sums[ends]) + (0 if scale is None else scale[ends])

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, for one language."""
        sums, scale = self.forward(chances)
        ahead, every = sums[:, :, 0], np.arange(len(self.lengths))
        behind = np.zeros_like(ahead)
        behind[self.lengths, every] = 1
        weight, uses = counts / ahead[self.lengths, every], np.zeros(len(chances))
        for start, length, rows, pieces in reversed(self.steps):
            through = chances[pieces, 0] * behind[start + length, rows]
            if scale is not None:
                through *= np.exp(scale[start, rows, 0] - scale[start + length, rows, 0])
            behind[start, rows] += through
            uses += np.bincount(pieces, ahead[start, rows] * through * weight[rows], len(chances))
        return uses


def _by_length(words: Sequence[str]) -> Iterator[np.ndarray]:
    """Places of the words in groups of similar length and bounded size."""
    lengths = np.array([len(w) for w in words])
    order, start = np.argsort(lengths, kind="stable"), 0
    while start < len(order):
        # The longest of a group sets its width, so widen the group while it fits.
        widths = lengths[order[start:start + _LETTERS_AT_ONCE]] + 1
        size = max(1, int((widths * np.arange(1, len(widths) + 1) <= _LETTERS_AT_ONCE).sum()))
        yield order[start:start + size]
        start += size


@dataclass
class LanguageModel:
    languages: list[str]
    hashes: np.ndarray
    longest: int
    chances: np.ndarray

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        found = np.empty((len(words), len(self.languages)))
        for part in _by_length(words):
            found[part] = Segments([words[i] for i in part], self.hashes, self.longest).log_chance(self.chances)
        return found


def _piece_hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * int(_BASE) + ord(character) + 1) % 2 ** 64
    return value


def fit_languages(labelled: DataFrame, pieces: Sequence[str], rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities on ``labelled`` (doc_id, text, lang); null texts and languages are ignored."""
    # The share to read follows from a count, so no text is moved to pick the sample.
    usable = labelled.where("lang is not null and text is not null")
    shares = usable.groupBy("lang").agg((F.lit(MAX_LABELLED) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = usable.join(broadcast_if_small(shares), "lang").where(drawn < F.col("share")).select("lang", "text")
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")).orderBy("lang", "word").toPandas())
    hashes = np.array(sorted(set(map(_piece_hash, pieces))), dtype=np.uint64)
    longest = max(map(len, pieces))
    languages = sorted(words["lang"].unique())
    chances = np.full((len(hashes) + 1, len(languages)), 1 / len(hashes))
    for column, language in enumerate(languages):
        own = words[words["lang"] == language]
        found, n = own["word"].tolist(), own["n"].to_numpy(float)
        groups = [(Segments([found[i] for i in part], hashes, longest), n[part]) for part in _by_length(found)]
        for _ in range(rounds):
            uses = sum(group.expected(chances[:, [column]], counts) for group, counts in groups) + 0.05
            chances[:, column] = uses / uses.sum()
    chances[-1] = 1e-7
    return LanguageModel(languages, hashes, longest, chances)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    ``score`` is the probability of the predicted language given the text.  A
    text that is null or has no letter, and every text if the model knows no
    language, is ``und`` with score 0.  Only ``doc_id`` and ``text`` are read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers: dict[str, int] = {}
            rows = [[numbers.setdefault(w, len(numbers)) for w in _WORD.findall((text.as_py() or "").lower())] for text in batch["text"]]
            chances = model.log_chances(list(numbers)) if model.languages else None
            names, scores = [], []
            for text, row in zip(batch["text"], rows):
                if chances is None or not any(map(str.isalpha, text.as_py() or "")):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = chances[row].sum(axis=0)
                best = int(total.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole documents table, learned from three quarters of its labels."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    pieces = [p.piece for p in read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).pieces if p.type == p.NORMAL]
    model = fit_languages(documents.where(~held_out), pieces)
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
