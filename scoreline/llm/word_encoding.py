"""Byte-level BPE over a table of distinct words.

The tokenizer never joins letters with what follows a word, so a text's ids are
those of its words in a row.  Texts are cut into words, each distinct word is
encoded once, and its ids are joined back to where it occurs.

Texts travel in blocks, as the numbers of their words in a list of the block's
distinct words.  These lists are dealt out by word, so that all blocks with a word meet where it is
encoded, and the ids return to the blocks.  No task holds the words of the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from scoreline.llm.packed import pack, pack_numbers, unpack, unpack_numbers
from scoreline.session import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words of the texts that travel together.
BLOCK_WORDS = 1_000_000
#: Words whose ids a task remembers before it starts afresh.
_KNOWN_WORDS = 1_000_000
#: Stands between words; UTF-8 never has this byte.
_BREAK = b"\xff"
_BLOCK = pa.schema({"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
                    "numbers": pa.binary(), "part": pa.binary(), "words": pa.list_(pa.binary())})
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u017f"
#: White space and a word of common letters, or white space and all up to the next white space.
_WORD = re.compile(f"[{_SPACES}]*+(?:[{_LETTERS}]++(?=[\0-@\\[-`{{-\x7f{_SPACES}]|\\Z)|[^{_SPACES}]++)|[{_SPACES}]++")


class _Numbers(dict):
    """Numbers words from 0 in the order in which they first occur."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in the JSON file at ``path``, without truncation and padding.

    Raises ValueError if texts cannot be encoded word by word with it.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"] or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) and _WORD.findall(t["content"]) == [t["content"]]
                and not t["content"][0].isalpha() for t in spec["added_tokens"])
    if (spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or not plain):
        raise ValueError("only plain byte-level tokenizers can encode word by word")
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str | None) -> list[str]:
    """Cut a text where the tokenizer always cuts it; the parts joined are the text."""
    return _WORD.findall(text) if text else []


def encode_texts(documents: DataFrame, tokenizer_path: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id and ids.

    ``ids`` holds the token ids of the whole text as little-endian unsigned 32-bit
    integers; names of special tokens in a text become those tokens, none is
    added.  A null or empty text has no ids.  Repeated rows stay.  Only ``doc_id`` and
    ``text`` are read.  A block of texts ends with the text that brings it to ``block_words`` words.
    """
    model = load_tokenizer(tokenizer_path).to_str()

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            spelled = [word.encode() for word in numbers]
            part = np.fromiter(map(xxh3_64_intdigest, spelled), np.uint64, len(spelled)).astype(np.uint8)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=256)).tolist()
            words = [pack(_BREAK.join([spelled[i] for i in order[start:end]]))
                     for start, end in zip([0, *ends], ends) if end > start]
            key = np.uint64(xxh3_64_intdigest(b"".join(words))).astype(np.int64)
            return pa.RecordBatch.from_pydict({
                "block": [key], "doc_ids": [doc_ids], "lengths": [lengths], "numbers": [pack_numbers(np.concatenate(found))],
                "part": [part.tobytes()], "words": [words]}, _BLOCK)

        numbers, doc_ids, lengths, found, size = _Numbers(), [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = split_words(text.as_py())
                doc_ids.append(doc_id)
                lengths.append(len(words))
                found.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= block_words:
                    yield block()
                    numbers, doc_ids, lengths, found, size = _Numbers(), [], [], [], 0
        if doc_ids:
            yield block()

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, part, words in zip(batch["block"], batch["part"], batch["words"]):
                parts = np.unique(np.frombuffer(part.as_py(), np.uint8)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(parts), pa.int64()), pa.array(parts), words.values],
                                                 names=["block", "part", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, known = Tokenizer.from_str(model), {}
        for batch in batches:
            packed = []
            for words in batch["words"]:
                words = unpack(words.as_py()).split(_BREAK)
                if len(known) > _KNOWN_WORDS:
                    known.clear()
                new = [word for word in words if word not in known]
                for word, encoded in zip(new, encoder.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)):
                    known[word] = np.array(encoded.ids, "<u4").tobytes()
                ids = [known[word] for word in words]
                sizes = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                packed.append(pack_numbers(np.concatenate([sizes, np.frombuffer(b"".join(ids), "<u4")])))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["part"], pa.array(packed, pa.binary())],
                                             names=["block", "part", "ids"])

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = np.frombuffer(batch["part"][row].as_py(), np.uint8)
                in_part = np.bincount(part, minlength=256)
                encoded = {entry["part"]: unpack_numbers(entry["ids"]) for entry in batch["encoded"][row].as_py() or []}
                none = np.zeros(0, np.uint32)
                sizes = np.concatenate([none, *(encoded[i][:in_part[i]] for i in sorted(encoded))]).astype(np.int64)
                ids = np.concatenate([none, *(encoded[i][in_part[i]:] for i in sorted(encoded))])
                place = np.argsort(np.argsort(part, kind="stable"))[unpack_numbers(batch["numbers"][row].as_py())]
                # Each word's ids lie in a row; they are taken one after the other for all words of the texts.
                ends = np.concatenate([[0], sizes[place].cumsum()])
                taken = np.repeat((sizes.cumsum() - sizes)[place] - ends[:-1], sizes[place]) + np.arange(ends[-1])
                lengths = batch["lengths"][row].values.to_numpy()
                offsets = 4 * ends[np.concatenate([[0], lengths.cumsum()])]
                texts = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                          pa.py_buffer(ids[taken].astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][row].values, texts], names=["doc_id", "ids"])

    # Blocks of one key have the same words.  Both uses of the blocks take all their
    # columns, so Spark splits and shuffles texts once.
    blocks = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        number_words, "block bigint, doc_ids array<bigint>, lengths array<bigint>, numbers binary, part binary, "
                      "words array<binary>").repartition("block")
    encoded = (blocks.mapInArrow(list_words, "block bigint, part int, words binary").repartition("part")
               .mapInArrow(encode, "block bigint, part int, ids binary")
               .groupBy("block").agg(F.collect_set(F.struct("part", "ids")).alias("encoded")))
    return blocks.join(encoded, "block", "left").mapInArrow(put_back, "doc_id bigint, ids binary")


def decode_ids(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the text that the ids stand for.

    Each id meets its piece in a table of the vocabulary, which every task holds.
    Bytes that are no valid UTF-8 become U+FFFD; null ids give an empty text.
    Raises KeyError for ids outside the vocabulary.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    byte_of = {char: bytes([value]) for value, char in enumerate(_byte_characters())}
    pieces = {i: b"".join(byte_of.get(c, c.encode()) for c in piece) for piece, i in tokenizer.get_vocab().items()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, text string")


def _byte_characters() -> str:
    """The character by which byte-level vocabularies write each byte value.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    take the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(value if value in printable else next(others)) for value in range(256))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.  The tokenizer lies in
    the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = encode_texts(spark.read.parquet(table_path(folder, "documents")), path)
    return decode_ids(tokens, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
