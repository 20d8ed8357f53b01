"""Every stage acts on what the previous one kept."""

import os
from collections import defaultdict

import corpus_pipeline


def test_stages(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    texts = defaultdict(bytes)
    for piece in packed.orderBy("doc_id", "start").toLocalIterator():
        texts[piece.doc_id] += piece.tokens
        assert len(piece.tokens) == piece.n_tokens
    assert {i: t.decode() for i, t in texts.items()} == {r.doc_id: r.text for r in docs.where("text <> ''").toLocalIterator()}


def test_odd_rows(spark):
    text = "Plain words of a story that has no secrets in it at all. " * 3
    rows = [(1, None), (2, ""), (None, text), (4, text + "password = Xk7pQ2 "), (4, text + "password = Xk7pQ2 "), (5, "é" * 9000)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, gone_doc int, secret_doc int, secret_spans int"
    docs = spark.createDataFrame([(*r, "en", "s", 1, 1, 1, 1) for r in rows], schema)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = stage(spark, docs, "").checkpoint()
    pieces = sorted(docs.collect(), key=lambda r: (str(r.doc_id), r.start))
    whole = {i: b"".join(r.tokens for r in pieces if r.doc_id == i).decode() for i in {r.doc_id for r in pieces}}
    assert whole[5] == "é" * 9000 and sum(i != 5 for i in whole) >= 1
    assert "Xk7pQ2" not in "".join(whole.values())
