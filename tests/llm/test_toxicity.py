"""Toxicity scores on labels that the training never sees, and on labels that allow no training."""

import pytest
from pyspark.sql import functions as F

from dateledger.llm import toxicity


def test_labels_without_words_or_without_two_classes(spark):
    docs = spark.createDataFrame([(1, None), (2, "..."), (3, ""), (4, "kind words")], "doc_id long, text string")
    for labels, share in [([(1, 1), (2, 0), (3, 0)], 1 / 3), ([(4, 0)], 0), ([(4, 1)], 1), ([], 0.5)]:
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        model = toxicity.train(docs, table)
        scores = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model, docs)).collect()]
        assert scores == pytest.approx([share] * 4, abs=0.01)


def test_training_stops_at_its_bounds(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "vile brute" if i % 2 else "good day") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    nothing = toxicity.train(docs, labels, max_chars=0)
    assert nothing.score(["vile brute"]) == pytest.approx(0.5)
    some = toxicity.train(docs, labels)
    assert some.score(["vile brute"])[0] > 0.5 > some.score(["good day"])[0]


def test_held_out_documents(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    labels = read("labels").filter("toxic is not null")
    report = toxicity.toxicity_report(read("documents").join(labels.select("doc_id"), "doc_id"), labels)
    rows = report.filter("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    toxic, others = ([r for r in rows if r.toxic == t] for t in (1, 0))
    below = sum(b.score < a.score for a in toxic for b in others)
    assert below > 0.9 * len(toxic) * len(others)
    assert sum(r.predicted for r in toxic) > 0.75 * len(toxic)
    assert sum(r.predicted for r in others) < 0.08 * len(others)
