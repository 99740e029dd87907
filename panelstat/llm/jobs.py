"""Jobs that apply the text operators to the tables of a data folder.

Every job takes a session and the folder, reads whole tables and returns one
row for each row of its table, unless it says otherwise.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstat.llm import winnow
from panelstat.llm.chat import rotate_perspectives
from panelstat.llm.decontaminate import find_overlaps, is_contaminated
from panelstat.llm.importance import bucket_gains, corpus_counts, draw_documents, weigh_documents
from panelstat.llm.language import identify_language, learn_profiles
from panelstat.llm.near import near_duplicates
from panelstat.llm.pages import extract_pages
from panelstat.llm.pieces import encode_pieces
from panelstat.llm.quality import fit_quality, held_out, score_quality
from panelstat.llm.repeats import covered, remove_repeats
from panelstat.llm.shards import kd_shards, number_within
from panelstat.llm.surrogates import replace_personal_data
from panelstat.operators.panel import global_rank
from panelstat.session import work_dir

#: Session setting with the secret that surrogates of personal data depend on.
KEY_SETTING = "panelstat.surrogateKey"
#: Model file in the tokenizer folder (environment variable TOKENIZER_DIR).
PIECES = "piece_bpe_32k.model"
SHARDS = 24


def surrogate_key(spark: SparkSession) -> str:
    """The secret of the session's setting, or else one drawn at random and kept in the shared folder."""
    given = spark.conf.get(KEY_SETTING, None)
    if given:
        return given
    path = f"{work_dir(spark)}/surrogate-key"
    drawn = spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1)
    drawn.write.mode("ignore").parquet(path)
    return spark.read.schema("secret string").parquet(path).agg(F.min("secret")).first()[0]


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    texts = extract_pages(_read(spark, folder, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a third of the ids is held out from learning."""
    docs, apart = _read(spark, folder, "documents"), held_out(1, 3)
    scored = score_quality(docs, fit_quality(docs.where(~apart), _read(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document and its number of links."""
    return near_duplicates(_read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of nearly equal bytes, alike in source, language and length."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint")
    rows = _read(spark, folder, "documents").select("doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), "lang", "source")
    placed = number_within(kd_shards(rows, ["source", "lang", "size"], "size", "doc_id", SHARDS), "shard", "doc_id", "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document and whether they decode to its text."""
    encoded = encode_pieces(_read(spark, folder, "documents"), piece_model(), ["doc_id"])
    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), "round_trip", "ids")


def speaker_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's point of view: a row for each of them."""
    return rotate_perspectives(_read(spark, folder, "conversations"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that benchmark texts cover, and whether they are too many."""
    found = find_overlaps(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        "longest", "longest_item", "longest_at",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of the ids is held out from learning."""
    docs, apart = _read(spark, folder, "documents"), held_out(2, 4)
    found = identify_language(docs, learn_profiles(docs.where(~apart)), ["doc_id"])
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edit of it whose second half comes from the
    next document (in falling order of ids), with their likeness and that to the next."""
    docs = _read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranked = global_rank(docs.select("doc_id", F.length("text").cast("bigint").alias("n_chars")), [F.col("doc_id").desc()], "place", "bigint").checkpoint()
    before = ranked.select(F.col("doc_id").alias("for_id"), "n_chars", F.col("place").alias("_place"))
    last = ranked.agg(F.max("place")).first()[0] or 1
    donors = ranked.select("doc_id", F.when(F.col("place") == 1, last).otherwise(F.col("place") - 1).alias("_place")).join(before, "_place")
    marked = winnow.add_marks(docs, "text", "marks").select("doc_id", "text", winnow.hashes(F.col("marks")).alias("own"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    given = marked.join(donors.drop("_place"), "doc_id").select("for_id", "n_chars", F.substr("text", F.lit(1), half).alias("given"), F.col("own").alias("next"))
    both = marked.join(given, marked.doc_id == given.for_id)
    edited = both.select("doc_id", "n_chars", "own", "next", F.concat(F.substr("text", F.lit(1), (F.col("n_chars") - half).cast("int")), "given").alias("edited"))
    edited = winnow.add_marks(edited, "edited", "marks").withColumn("new", winnow.hashes(F.col("marks")))
    own, new, following = F.col("own"), F.col("new"), F.col("next")
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), winnow.as_text(own).alias("fingerprint"),
        winnow.as_text(new).alias("edited_fingerprint"), winnow.likeness(own, new).alias("near_edited"), winnow.likeness(own, following).alias("near_next"),
    )


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data, and how many were needed."""
    done = replace_personal_data(_read(spark, folder, "documents").select("doc_id", "text"), surrogate_key(spark), found="found")
    return done.select("doc_id", "text", "found.*")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur more than once."""
    done = remove_repeats(_read(spark, folder, "documents"), ["doc_id"])
    removed = covered(F.col("spans"))
    return done.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        (F.size("spans") / 2).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark and, for the quarter drawn by it, its rank."""
    docs = _read(spark, folder, "documents")
    gains = bucket_gains(corpus_counts(_read(spark, folder, "benchmark")), corpus_counts(docs))
    return draw_documents(weigh_documents(docs, gains, ["doc_id"]), 25).select("doc_id", "n_features", "weight", "score", "rank")
