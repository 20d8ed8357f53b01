"""Severity on labelled documents that the fit has not seen, and on odd rows."""

import os

from pyspark.sql import functions as F

from scoreline.llm.toxicity import drop_toxic, fit_severity, toxic_severity


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("toxic", "actual")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 0
    model = fit_severity(documents, labels.where(~held_out).withColumnRenamed("actual", "toxic"))
    found = toxic_severity(documents, model).join(labels.where(held_out), "doc_id").toPandas()
    caught = found[found["actual"] == 1]["toxic"].mean()
    wrong = found[found["actual"] == 0]["toxic"].mean()
    assert caught > 0.8 and wrong < 0.01
    assert found["severity"].between(0, 2).all()


def test_odd_rows(spark):
    # Made-up texts: "nasty" marks the toxic ones.
    rows = [(i, f"some plain text {i}" + " nasty" * (i % 2), i % 2) for i in range(40)]
    rows += [(None, "nasty", 1), (50, None, 0), (51, "", None), (1, rows[1][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_severity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    found = toxic_severity(docs, model)
    assert found.count() == len(rows)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(0, 40, 2), 50, 51}
    nothing = fit_severity(docs.limit(0), docs.select("doc_id", "toxic"))
    assert drop_toxic(docs, nothing).count() == len(rows)
    assert toxic_severity(docs.limit(0), model).count() == 0
