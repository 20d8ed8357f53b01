"""Collocations against direct counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scoreline.llm import collocations as module
from scoreline.llm.collocations import collocations


def expected(rows, least, percent=100, top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in sorted(counts.items()):
        n = sum(c for phrase, c in found.items() if len(phrase) == 1)
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            if any(len(other) > len(phrase) and 100 * b >= percent * a
                   and any(other[i:i + len(phrase)] == phrase for i in range(len(other))) for other, b in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                 for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top]):
            yield lang, i + 1, phrase.decode(), -a, l, r, n, -score


def sample():
    dice = random.Random(8)
    phrases = ["red kite", "red kite nest", "the old barn door", "the", "the", "a", "of the", "one two three four five six",
               "again again again again", "no", "Été é", "kite, red", "x.y", "tab\tbed", "\xa0odd\x1cspace"]
    rows = [(dice.choice(["en", "en", "fr", None]), dice.choice([" ", ", ", "\n"]).join(dice.choices(phrases, k=40)))
            for _ in range(80)]
    return rows + [("en", None), ("de", ""), ("en", "red kite " * 20000), ("fr", "a of"), ("fr", "a of")]


@pytest.mark.parametrize("percent, top, hot", [(100, 2000, 2000), (60, 7, 1)])
def test_matches_direct_counting(spark, monkeypatch, percent, top, hot):
    monkeypatch.setattr(module, "_CHUNK", 3000)
    monkeypatch.setattr(module, "HOT_ONE_IN", hot)
    rows = sample()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, words int, n int")
    got = sorted(tuple(r) for r in collocations(docs, 10, percent, top).collect())
    assert got == list(expected(rows, 10, percent, top))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_rows_of_stripes_do_not_grow_with_frequent_words():
    def rows(words):
        values = np.random.default_rng(5).integers(0, words, 50_000)
        keys = np.arange(1, words + 1, dtype=np.uint64)
        return module._stripes_of("en", keys, values, np.ones(len(values), bool), np.zeros(words, bool), 1, 1, 30).num_rows

    assert rows(100) <= rows(5000) <= 30
