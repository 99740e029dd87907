"""Language profiles: accuracy on held-out documents, and odd rows."""

from pyspark.sql import functions as F

from panelstat.llm.jobs import document_languages
from panelstat.llm.language import identify_language, learn_profiles


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    known = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert known.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_odd_rows(spark):
    rows = [("the thing that they think", "en"), ("der die das und ein", "de"), (None, "de"), ("", None), ("12 - 3!", "en"), ("THE THING", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = {r.text: (r.lang_pred, r.score) for r in identify_language(docs, learn_profiles(docs)).collect()}
    assert found["THE THING"][0] == "en" and found["der die das und ein"][0] == "de"
    assert found[None] == found[""] == found["12 - 3!"] == ("und", 0.0)
    assert {r.lang_pred for r in identify_language(docs, learn_profiles(docs.limit(0))).collect()} == {"und"}
    assert identify_language(docs.limit(0), learn_profiles(docs)).count() == 0
