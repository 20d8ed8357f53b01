"""Word-by-word encoding against the tokenizer on whole texts."""

import os
import random
import struct
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from scoreline.llm.packed import pack_numbers, unpack_numbers
from scoreline.llm.word_encoding import TOKENIZER_FILE, decode_ids, encode_texts, load_tokenizer, split_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
ODD = [None, "", " ", "\n\n", "a", "Don't we'll 'tis I'd  3rd x2,y", "tab\t end \n", "café, naïvé дом hellо",
       "a<|endoftext|> b  <|endoftext|>", "日本語\u3000text\xa0x\u2003 y\x1c\x1dz\x85", "\U0001f600\u200b!? ...", "z" * 3000,
       "word " * 40000, "a  b   c\r\n d", "\x00\x01", "<|endoftext|><|endoftext|>"]


def expected(text):
    whole = Tokenizer.from_file(PATH)
    ids = whole.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), whole.decode(ids, skip_special_tokens=False)


def test_words_are_encoded_as_in_their_text():
    """Every character of the first planes between letters, digits, spaces and marks."""
    whole, dice = Tokenizer.from_file(PATH), random.Random(3)
    characters = [chr(c) for c in range(min(0x20000, sys.maxunicode)) if not 0xD800 <= c < 0xE000]
    around = ["a", "1", " ", "'", "!", "\n", "s", "é"]
    texts = ["".join(c + dice.choice(around) + dice.choice(around) for c in characters[i:i + 50])
             for i in range(0, len(characters), 50)]
    texts += ["".join(dice.choice(around + ["\u3000", "t", "'ll", "  "]) for _ in range(60)) for _ in range(3000)]
    parts = [split_words(text) for text in texts]
    assert ["".join(p) for p in parts] == texts
    by_word = whole.encode_batch([word for part in parts for word in part], add_special_tokens=False)
    found = iter(by_word)
    for text, part, encoded in zip(texts, parts, whole.encode_batch(texts, add_special_tokens=False)):
        assert [i for _ in part for i in next(found).ids] == encoded.ids, text


@pytest.mark.parametrize("held", [0, 20, 10**6])
def test_round_trip_of_odd_rows(spark, held):
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(None, "no id", "x"), (3, "again again", "y"), (3, "again again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = decode_ids(encode_texts(docs, PATH, held), PATH).collect()
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in got), key=str) == sorted(
        ((i, *expected(text)) for i, text, _ in rows), key=str)
    assert encode_texts(docs.limit(0), PATH, held).count() == 0


def test_unfit_tokenizers_are_refused():
    with pytest.raises(ValueError):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_numbers_of_words_travel_in_few_bytes():
    numbers = np.minimum(np.random.default_rng(4).zipf(1.3, 200_000), 60_000).astype(np.uint32)
    packed = pack_numbers(numbers)
    assert (unpack_numbers(packed) == numbers).all() and len(packed) < 2 * len(numbers)
    assert len(unpack_numbers(pack_numbers(numbers[:0]))) == 0
