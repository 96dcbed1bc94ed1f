"""Preparation of a training corpus in five stages, each working on all that the last one kept.

Quality classifier, near-duplicate removal, secret redaction, source mixing, and sampled
subword encoding. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common, lattice_sampling, quality_model, secret_scan, simhash_dedup, source_mixing
from feedforge.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.keep_good(docs, common.read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text."""
    redacted = secret_scan.redact(docs, secret_scan.train())
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with those of small sources repeated towards equal weights."""
    return source_mixing.repeat_small_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Distinct sampled encodings of each document, with the text that each decodes to."""
    return lattice_sampling.encode_and_decode(docs, lattice_sampling.model_bytes()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored and read again."""
    docs = common.read(spark, sf_dir, "documents").select(common.DOCUMENT_COLUMNS)
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
