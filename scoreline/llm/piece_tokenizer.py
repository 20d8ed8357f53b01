"""Encode and decode with a SentencePiece model through the tokenizers library.

The model file is a protobuf message.  Its pieces, scores, normaliser and byte
fallback are rebuilt as a tokenizers pipeline, which encodes whole batches on
several threads.  Before use, the rebuilt pipeline has to give the ids of the
original library on a set of awkward texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from scoreline.session import table_path

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Documents encoded in one call, so that memory does not follow the batch size.
CHUNK = 1000
_MAX_KNOWN_WORDS = 200_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
PROBES = ("", " ", "a", " two  spaces and\ttab\n\nlines ", "é ñ ß 日本語 \U0001f600  ▁x", "<s> </s> <unk> <0x0A>",
          "x" * 70 + " " * 40 + "1234567890 a_b-c.d", "\x00\x01 control", "é ﬁ Ａ", "THE QUICK brown Fox's")


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    with open(path, "rb") as file:
        return sentencepiece_model_pb2.ModelProto.FromString(file.read())


def build_tokenizer(model: sentencepiece_model_pb2.ModelProto) -> Tokenizer:
    """The tokenizers pipeline that does what a unigram or BPE ``model`` does.

    Raises ValueError for other model types, for white space as a suffix, and if
    any probe text gets other ids than from the original library.
    """
    trainer, spec = model.trainer_spec, model.normalizer_spec
    pieces = [p.piece for p in model.pieces]
    if trainer.treat_whitespace_as_suffix or trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
        raise ValueError("only unigram and BPE models with leading white space are supported")
    if trainer.model_type == trainer.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], trainer.unk_id, trainer.byte_fallback)
    else:
        core = models.BPE({p: i for i, p in enumerate(pieces)}, _merges(model), unk_token=pieces[trainer.unk_id],
                          fuse_unk=True, byte_fallback=trainer.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    splits = []
    if trainer.model_type == trainer.UNIGRAM:
        # A text that spells the name of a special piece, such as <0x0A>, is ordinary text.
        special = "|".join(re.escape(p.piece[1:]) for p in model.pieces if p.type != p.NORMAL and p.piece[0] == "<")
        splits.append(pre_tokenizers.Split(Regex(f"<(?=(?:{special}))"), "isolated"))
    if _words_stand_alone(model):
        splits.append(pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated"))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
    strip = [decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    original = SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in PROBES:
        if tokenizer.encode(text, add_special_tokens=False).ids != original.encode(text):
            raise ValueError(f"the rebuilt tokenizer differs on {text!r}")
    return tokenizer


def _words_stand_alone(model: sentencepiece_model_pb2.ModelProto) -> bool:
    """Whether no piece reaches over the start of a word."""
    return not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)


def _merges(model: sentencepiece_model_pb2.ModelProto) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best result first.

    Of the ways to the same piece, the one with the longest left part comes
    first; runs of spaces need that order.
    """
    ranks = {p.piece: -p.score for p in model.pieces if p.type == p.NORMAL}
    joins = [(rank, -cut, piece[:cut], piece[cut:]) for piece, rank in ranks.items()
             for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks]
    return [(left, right) for *_, left, right in sorted(joins)]


class WordEncoder(dict):
    """Encodes texts word by word and remembers words as (ids, decoded text).

    Pieces never reach over the start of a word, so the ids are those of the
    whole text.  If a model has such pieces, a text is one long word.
    """

    def __init__(self, model: bytes):
        parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
        whole = build_tokenizer(parsed)
        self.whole, self.normalize = whole, whole.normalizer.normalize_str
        self.words = Tokenizer.from_str(whole.to_str())
        self.words.normalizer = normalizers.Sequence([])
        self.words.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.by_word = _words_stand_alone(parsed)
        self.prefixed = parsed.normalizer_spec.add_dummy_prefix

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """Ids and decoded text of each of ``texts``."""
        split = _WORD.findall if self.by_word else lambda text: [text] if text else []
        rows = [split(self.normalize(text)) if text else [] for text in texts]
        if len(self) > _MAX_KNOWN_WORDS:
            self.clear()
        fresh = [word for word in set(chain.from_iterable(rows)) if word not in self]
        ids = [e.ids for e in self.words.encode_batch_fast(fresh, add_special_tokens=False)]
        self.update(zip(fresh, zip(ids, self.words.decode_batch(ids, skip_special_tokens=False))))
        found = [[self[word] for word in row] for row in rows]
        return ([np.fromiter(chain.from_iterable(w[0] for w in row), np.int32) for row in found],
                ["".join([w[1] for w in row])[self.prefixed:] for row in found])


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> WordEncoder:
    return WordEncoder(model)


def _use_threads(threads: int) -> None:
    os.environ |= {"TOKENIZERS_PARALLELISM": str(threads > 1).lower(), "RAYON_NUM_THREADS": str(threads)}


def tokenize(documents: DataFrame, model_path: str, threads: int | None = None) -> DataFrame:
    """One row per document: doc_id, ids, n_tokens, round_trip.

    ``ids`` are the token ids of the whole text without special tokens; a null
    text gives none.  ``round_trip`` says that decoding them gives the text
    back, which fails only if the text has the model's own mark for spaces or if
    its normaliser changes the text.  ``threads`` per task default to
    ``spark.task.cpus``.  The model file is read on the Spark driver.  Only
    ``doc_id`` and ``text`` are read.
    """
    threads = threads or int(documents.sparkSession.conf.get("spark.task.cpus", "1"))
    model = read_model(model_path).SerializeToString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_threads(threads)
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                texts = [text or "" for text in part["text"].to_pylist()]
                ids, decoded = _encoder(model).encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()),
                     pa.array([a == b for a, b in zip(decoded, texts)], pa.bool_())],
                    names=["doc_id", "ids", "n_tokens", "round_trip"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean")


def detokenize(tokens: DataFrame, model_path: str, threads: int | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""
    threads = threads or int(tokens.sparkSession.conf.get("spark.task.cpus", "1"))
    model = read_model(model_path).SerializeToString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_threads(threads)
        for batch in batches:
            texts = _encoder(model).whole.decode_batch([ids or [] for ids in batch["ids"].to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the whole documents table; the model lies in ``TOKENIZER_DIR``."""
    return tokenize(spark.read.parquet(table_path(folder, "documents")),
                    os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
