"""A training corpus from raw documents, in stages that each write a table.

Each stage takes the session, the documents that the stage before it kept and
the data folder, and returns the documents to go on with; the last returns
their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstat.llm.decontaminate import remove_contaminated
from panelstat.llm.jobs import piece_model, surrogate_key
from panelstat.llm.near import keep_one_of_each
from panelstat.llm.pieces import encode_pieces
from panelstat.llm.quality import fit_quality, score_quality
from panelstat.llm.surrogates import replace_personal_data
from panelstat.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half."""
    network = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    into = next(name for name in ("score", "_score", "__score") if name not in docs.columns)
    scored = score_quality(docs, network, into=into)
    return scored.where(scored[into] >= 0.5).select(docs.columns)


def keep_different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark texts."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_personal_data(docs, surrogate_key(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of all documents."""
    return encode_pieces(docs, piece_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_different),
    ("benchmark", keep_untested),
    ("personal data", hide_persons),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written below the
    shared folder of the session and read again by the next stage."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
