"""The corpus pipeline from end to end, on documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline


def test_pipeline_keeps_good_clean_documents_once(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of token models")
    draw = random.Random(5)
    words = ["river", "stone", "green", "morning", "letter", "seldom", "walks", "under", "bright", "houses", "quiet", "market", "bread", "evening"]
    good = lambda: " ".join(draw.choice(words) for _ in range(60)).capitalize() + "."
    junk = lambda: "".join(draw.choice("#%&*{}<>0123456789") for _ in range(300))
    texts = [good() for _ in range(60)] + [junk() for _ in range(60)]
    tested = good()
    texts += [texts[0], tested]
    docs = [(k, text, "en", "made up", len(text)) for k, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", tested)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in found.select("doc_id").collect()} == set(range(60))
    assert found.where("size(ids) = 0").count() == 0
