"""From raw documents to packed training sequences.

Documents in an unknown language go, boilerplate lines are cut, one document of
each group of near copies stays, secrets are masked, and what is left is packed
into sequences of 2048 token ids. Each stage is written as Parquet and read by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.llm.language import keep_known_languages, learn_languages
from doughcast.llm.line_dedup import drop_boilerplate
from doughcast.llm.packing import pack_documents
from doughcast.llm.secret_scan import mask_secrets
from doughcast.llm.simhash import drop_near_copies
from doughcast.llm.token_files import default_tokenizer
from doughcast.session import materialize


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where there is such a column, counted anew."""
    counted = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return docs.withColumns(counted) if counted else docs


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told and name it where it is missing; it is learned from the labelled ones."""
    return keep_known_languages(docs, learn_languages(docs))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that a large share of a source's documents have."""
    return _measured(drop_boilerplate(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_copies(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and random-looking tokens; every document stays."""
    return _measured(mask_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 ids."""
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", language),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
