"""Near duplicates against comparing every pair of texts."""

import random

from scoreline.llm.near_duplicates import drop_near_duplicates, least_matches, near_duplicates


def shingles(text):
    words = [w.lower() for w in (text or "").split()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """Smallest doc_id reachable over all linked pairs."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    smallest = {doc_id: doc_id for doc_id, _ in rows}
    changed = True
    pairs = [(a, b) for a, x in sets for b, y in sets if a < b and x and 100 * len(x & y) >= 85 * len(x | y)]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def edited(words, edits, dice):
    words = list(words)
    for _ in range(edits):
        at = dice.randrange(len(words))
        words[at:at + 1] = dice.choice([[], [f"new{dice.random()}"], [words[at], "more"]])
    return " ".join(words)


def test_matches_every_pair(spark):
    dice = random.Random(5)
    rows = []
    for base in range(12):
        words = [f"w{dice.randrange(3000)}" for _ in range(dice.choice([4, 40, 150, 400]))]
        for _ in range(dice.choice([1, 2, 5, 90])):
            rows.append((len(rows) + 10, edited(words, dice.randrange(1 + len(words) // 25), dice)))
    dice.shuffle(rows)
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\ttwo"), (6, "word " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    expected = components(rows)
    assert got == {i: (len(shingles(t)), expected[i], expected[i] == i) for i, t in rows}


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame(
        [(None, text, "a"), (7, text, "b"), (7, text, "b"), (8, text + " end", "c"), (9, None, None), (None, "alone", "d")],
        "doc_id long, text string, node string")
    found = near_duplicates(docs)
    assert found.count() == 6
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node or "" for r in kept.collect()) == ["", "b", "b", "d"]


def test_copies_between_80_and_85_percent_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    # Of 100 shingles each, 90 are shared: a similarity of 90 / 110.
    near = words[:50] + ["x"] + words[51:55] + ["y"] + words[56:]
    far = words[:20] + ["x"] + words[21:50] + ["y"] + words[51:80] + ["z"] + words[81:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 3]
    assert near_duplicates(docs).where("kept").count() == 3
    assert (least_matches(80), least_matches(85), least_matches(100)) == (21, 24, 40)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
