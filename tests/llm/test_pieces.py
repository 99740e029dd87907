"""SentencePiece ids against the sentencepiece library, and exact round trips."""

import os

import sentencepiece
from pyspark.sql import functions as F

from panelstat.llm.jobs import piece_model
from panelstat.llm.pieces import PieceModel, build_tokenizer, decode_pieces, encode_pieces

ODD = [None, "", " ", "  two  spaces ", "日本語 🙂\n\ttab </s> <unk>", "a b", "naïve café", "x" * 50_000, "\x00\x01"]


def test_ids_match_and_decode_back(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text").unionByName(spark.createDataFrame([(x,) for x in ODD], "text string"))
    encoded = encode_pieces(docs, piece_model()).checkpoint()
    own = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    rows = encoded.collect()
    assert [r.ids for r in rows if r.text is not None] == own.encode([r.text for r in rows if r.text is not None])
    assert all(r.ids is None and r.round_trip is None for r in rows if r.text is None)
    assert encoded.where("not round_trip").count() == 0
    assert decode_pieces(encoded, piece_model(), into="back").where(~F.col("text").eqNullSafe(F.col("back"))).count() == 0
    assert encode_pieces(docs.limit(0), piece_model()).count() == 0


def test_unigram_models():
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("▁ab", -1.0, 1), ("a", -4.0, 1), ("b", -4.0, 1), ("c", -2.0, 1)]
    tokenizer = build_tokenizer(PieceModel(pieces=pieces))
    assert tokenizer.encode("  ab  c ", add_special_tokens=False).ids == [2, 1, 5]
    assert os.path.basename(piece_model()).endswith(".model")
