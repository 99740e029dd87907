"""Quality scores: accuracy on held-out documents, and odd rows."""

import random

from pyspark.sql import functions as F

from panelstat.llm.jobs import quality_scores
from panelstat.llm.quality import QualityNetwork, fit_quality, score_quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality_scores(spark, folder)
    known = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null")
    right = known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.96


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "x" * 300_000, None), (2, "short", 1.0), (2, "short", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(2, 1)], "doc_id long, quality int")
    scored = score_quality(docs, QualityNetwork())
    assert scored.columns == ["doc_id", "text", "score"]
    assert scored.where("score between 0 and 1").count() == 5
    assert score_quality(docs.limit(0), QualityNetwork()).count() == 0
    assert score_quality(docs, fit_quality(docs, labels)).where("score < 0.5").count() == 0
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where("score = 0.5").count() == 5


def test_long_texts_are_learned_from(spark):
    # Words against signs, made up for the test; the good texts, then all, are longer than what is fitted on as a whole.
    rng = random.Random(3)
    good = lambda size: " ".join(rng.choices(["the", "river", "was", "cold", "and", "they", "walked", "home"], k=size // 5))
    junk = lambda size: "".join(rng.choices("#$%&*=+<>[]{}|~^0123456789", k=size))
    for short in (500, 30_000):
        rows = [(i, good(30_000) if i % 2 else junk(short), i % 2) for i in range(160)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
        scored = score_quality(docs, fit_quality(docs.drop("quality"), docs.select("doc_id", "quality")))
        assert scored.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() == 160


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(QualityNetwork, "fit", lambda self, texts, *_: seen.extend(texts) or self)
    rows = [(i // 2, f"text {i // 2 % 8}", i // 2 % 2) for i in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fit_quality(docs.drop("quality"), docs.select("doc_id", "quality").distinct(), per_class=4)
    assert sorted(seen) == [f"text {i}".encode() for i in range(8)]
