"""Jobs that apply the text and vector operators to whole tables of a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Results carry digests
(fingerprints, counts, checksums) beside or in place of long values, so that runs can be compared.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.llm import quality, toxicity
from doughcast.llm.columns import fold
from doughcast.llm.language import identify_language, learn_languages
from doughcast.llm.line_dedup import drop_boilerplate
from doughcast.llm.linear import labelled_sample
from doughcast.llm.mixing import mix_sources
from doughcast.llm.neighbours import nearest_neighbours
from doughcast.llm.packing import pack_documents
from doughcast.llm.pieces import codec
from doughcast.llm.quality import judge_quality, learn_quality, term_shares
from doughcast.llm.secret_scan import PATTERNS, find_secrets, written
from doughcast.llm.simhash import near_copies
from doughcast.llm.token_files import default_tokenizer, read_token_files, write_token_files
from doughcast.llm.toxicity import found_words, learn_toxicity, score_toxicity
from doughcast.session import scratch_dir

# Documents whose ids a worker holds at once.
CODED_ROWS = 1_000
WORD_TOKENIZER, BYTE_TOKENIZER, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex, and the smallest doc_id among its near copies."""
    found = near_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word and line counts, and whether it is fit for training."""
    docs = _table(spark, data_dir, "documents")
    sample = labelled_sample(docs, _table(spark, data_dir, "labels"), "quality", F.lit(True), term_shares, quality.MEASURES)
    return judge_quality(docs, learn_quality(sample))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document, with a digest of those found by pattern."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = written(F.filter("secrets", lambda s: s["place"] < len(PATTERNS)))
    spans = written(F.col("secrets")).alias("spans")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(by_pattern.cast("binary"), 256).alias("base_sha256"), spans)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def boilerplate_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without its source's boilerplate lines, and how many those were."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, counted=True)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files; return what the files hold, with checksums."""
    path = os.path.join(scratch_dir(spark, "tokens"), "files")
    write_token_files(_table(spark, data_dir, "documents"), path, default_tokenizer(WORD_TOKENIZER), end_id=1)
    return read_token_files(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being toxic; a third of the labels is held out for checking it."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 3) == 1
    sample = labelled_sample(docs, _table(spark, data_dir, "labels"), "toxic", ~held_out, found_words, toxicity.MEASURES)
    found = score_toxicity(docs, learn_toxicity(sample))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, with whether decoding them gives its text again.

    A null text has no ids. Characters U+2581 decode to spaces, as the vocabulary writes spaces so.
    """
    path = default_tokenizer(PIECES)

    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for frame in (batch[at : at + CODED_ROWS] for batch in frames for at in range(0, len(batch), CODED_ROWS)):
            ids = list(own.encode(frame["text"]))
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"),
                "n_tokens": [len(x) for x in ids],
                "ids": ids,
                "ids_crc32": [zlib.crc32(x.tobytes()) for x in ids],
                "round_trip": [own.decode(x.tolist()) == (text or "") for x, text in zip(ids, frame["text"])],
            })

    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInPandas(coded, "doc_id long, n_tokens long, ids array<int>, ids_crc32 long, round_trip boolean")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 ids."""
    return pack_documents(_table(spark, data_dir, "documents"), default_tokenizer(BYTE_TOKENIZER))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language by its text; a quarter of the labels is held out for checking it."""
    docs, held_out = _table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    samples = learn_languages(docs.where(~held_out))
    return identify_language(docs, samples, keep={"doc_id": F.col("doc_id"), "held_out": held_out})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    mix = mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", size.alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
