"""Tokenizer, language and vector operators on odd rows and against direct computation."""

import math
import os
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from scoreline.llm.language_id import Segments, _piece_hash, document_languages, fit_languages, identify_languages
from scoreline.llm.piece_tokenizer import MODEL_FILE, PROBES, build_tokenizer, detokenize, tokenize
from scoreline.llm.vector_search import LEVELS, search_by_impact, top_matches, whole_components

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL_FILE)


def test_tokens_match_the_original_library(spark):
    texts = [*PROBES, None, "long " * 20000, "repeated", "repeated"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    original = SentencePieceProcessor(model_file=MODEL)
    for row in tokenize(docs, MODEL).collect():
        assert row.ids == original.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(row.ids)
        assert row.round_trip == ("▁" not in (texts[row.doc_id] or ""))
    for row in detokenize(tokenize(docs, MODEL), MODEL).collect():
        assert row.text == (texts[row.doc_id] or "").replace("▁", " ")
    assert tokenize(docs.limit(0), MODEL).count() == 0


def test_unigram_model():
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model.trainer_spec.UNIGRAM, True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=6)
    for piece, score in [("▁", -3), ("▁a", -2), ("a", -4), ("b", -4), ("ab", -5), ("ba", -4.5), ("▁ab", -6.5)]:
        model.pieces.add(piece=piece, score=score)
    original = SentencePieceProcessor(model_proto=model.SerializeToString())
    tokenizer = build_tokenizer(model)
    for text in ("abba ab", "a", "  bab a", "aé"):
        assert tokenizer.encode(text, add_special_tokens=False).ids == original.encode(text)


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "aba"]
    hashes = np.array(sorted(map(_piece_hash, pieces)), np.uint64)
    chance = {_piece_hash(p): 1 / (i + 2) for i, p in enumerate(pieces)}
    chances = np.array([[chance[int(h)]] for h in hashes] + [[1e-7]])

    @cache
    def total(text):
        return 1.0 if not text else sum(
            (chance[_piece_hash(text[:n])] if text[:n] in pieces else 1e-7 if n == 1 else 0) * total(text[n:])
            for n in range(1, len(text) + 1))

    words = ["abab", "b", "axba", "abba" * 10, "xyz" * 13]
    segments = Segments(words, hashes, 3)
    assert segments.log_chance(chances)[:, 0] == pytest.approx([math.log(total("▁" + w)) for w in words])
    # The expected uses are the slopes of the log chance.
    counts, step = np.array([1.0, 2, 3, 4, 5]), 1e-6
    for piece in range(len(chances)):
        more = chances.copy()
        more[piece] *= 1 + step
        slope = counts @ (segments.log_chance(more) - segments.log_chance(chances))[:, 0] / step
        assert segments.expected(chances, counts)[piece] == pytest.approx(slope, rel=1e-3, abs=1e-4)
    # Sums of very long words are too small for a float.
    assert Segments(["abba" * 5000], hashes, 3).log_chance(chances)[0, 0] < -5000


def test_language_accuracy_and_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = document_languages(spark, folder).join(documents, "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    rows = [(1, "hello there", "en"), (2, "guten tag", "de"), (3, None, "de"), (4, "12 ² !", None), (5, "", None),
            (None, "guten tag", None), (6, "hello " * 20000 + "x" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, ["▁he", "llo", "gu", "ten", "▁", "t", "a", "g"])
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", None: "de", 6: "en"}


def test_search_matches_every_product(spark):
    dice = np.random.default_rng(2)
    rows = [(i, [float(x) for x in dice.normal(0, 0.2, 8)]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (303, []), (304, [1.0]), (50, rows[7][1]), (8, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_matches(
        table.select("vec_id", whole_components(F.col("embedding")).alias("components")), F.col("vec_id") % 50 == 0).collect()))
    usable = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in rows if v and len(v) == 8 and v[0] is not None and v[0] == v[0]]
    expected = []
    for at, (query, q) in enumerate(usable):
        if query % 50 == 0:
            best = sorted((-int(q @ v), i) for other, (i, v) in enumerate(usable) if other != at)[:5]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_search_stops_early_only_on_proof():
    dice = np.random.default_rng(6)
    # A few large components decide most scores, as in sparse features.
    have = dice.integers(-3, 4, (2000, 24)) + (dice.random((2000, 24)) < 0.1) * dice.integers(-200, 200, (2000, 24))
    ask = have[::100]
    own = np.arange(2000)[:, None] == np.arange(0, 2000, 100)
    depths = []
    for query, rows, scores, read in search_by_impact(ask, have, own, 5):
        exact = have @ ask[query]
        best = [i for i in np.argsort(-exact, kind="stable") if i != 100 * query][:5]
        assert rows.tolist() == best and scores.tolist() == exact[best].tolist()
        depths.append(read)
    assert len(depths) == len(ask) and min(depths) < LEVELS


def test_search_in_an_empty_table_and_with_clashing_columns(spark):
    schema = "vec_id long, components array<long>, row string, width int, a int, b int"
    table = spark.createDataFrame([(i, [i + 1, 2**28 + i], "x", 1, 2, 3) for i in range(3)], schema)
    got = sorted(map(tuple, top_matches(table, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 2, 3 + 2**28 * (2**28 + 2)), (0, 2, 1, 2 + 2**28 * (2**28 + 1))]
    assert top_matches(table.limit(0), F.col("vec_id") == 0).count() == 0
