"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter
from zlib import crc32

from scoreline.llm.spelling import count_words, spelling_variants


def apart_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if apart_by_one(word, other))
        if near and -near[0][0] >= 2 * n:
            forms[word] = near[0][1]
        rows[word] = (n, len(near))
    for word, (n, n_near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        yield word, form, root, n, n_near, counts[form] if form else None


def counted(rows):
    found = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            draw = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if draw % 97 == 0:
                run = run[:draw % len(run)] + run[draw % len(run) + 1:]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def test_matches_every_pair(spark):
    dice = random.Random(2)
    counts = {}
    for _ in range(60):
        word = "".join(dice.choice("aabcéÿ") for _ in range(dice.randrange(5, 9)))
        for _ in range(12):
            counts[word] = dice.choice([3, 4, 6, 8, 20, 50, 400])
            at = dice.randrange(len(word))
            word = word[:at] + dice.choice(["", "a", "b", "é", word[at] * 2]) + word[at + dice.randrange(2):]
    counts = {w: n for w, n in counts.items() if w}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling_variants(words).collect()}
    assert got == set(expected(counts))


def test_words_of_texts(spark):
    dice = random.Random(4)
    vocabulary = ["Étage", "étage", "spelling", "Spelling", "speling", "x×y÷zzz", "four", "sixsix", "longer" * 20]
    rows = [(i, " ".join(dice.choices(vocabulary, k=30))) for i in range(300)]
    rows += [(None, "spelling"), (1, None), (2, ""), (3, "spelling-spellingĀspelling"), (3, "again_again"), (3, "again_again"),
             (4, "spelling " * 30000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    counts = counted(rows)
    assert {tuple(r) for r in count_words(docs).collect()} == set(counts.items())
    assert {tuple(r) for r in spelling_variants(count_words(docs)).collect()} == set(expected(counts))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(count_words(docs)).count() == 0
