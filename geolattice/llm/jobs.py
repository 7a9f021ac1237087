"""Ready jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator to a whole table with production settings and returns one row
per document or vector, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from . import (
    byte_bpe,
    embedding_dedup,
    line_dedup,
    minhash_dedup,
    quality_classifier,
    quality_rules,
    repeated_strings,
    secret_scan,
    sharding,
    source_mixing,
    toxicity,
)
from .text import id_remainder, labelled_sample

RANK_FILE = "byte_bpe_50k.tiktoken"
FIT_CHARS = 20_000
TOXICITY_ROWS, QUALITY_ROWS = 8000, 4000
SHARDS = 16


def rank_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, parts), 256)


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages, whole lines or not, that an earlier document already has."""
    return line_dedup.dedup_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "removed_words", "emptied", "text"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, rank_path()), rank_path())
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, and spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.CHECKSUM)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return secret_scan.scan_secrets(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        _digest(written(base), ",").alias("base_sha256"),
        F.concat_ws(",", written(F.col("secrets"))).alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards whose row counts are at most one apart."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 3-word shingles."""
    return minhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), 3, 85)


def check_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", QUALITY_ROWS, FIT_CHARS)
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rule(sample)).drop("text")


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, fitted without the held-out fifth of the labels."""
    fold = id_remainder("doc_id", 5) != 0
    return toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", TOXICITY_ROWS, FIT_CHARS, fold))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, into="score").select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents of all sources are read at their target shares."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents").drop("text"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fold = id_remainder("doc_id", 4) != 2
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", QUALITY_ROWS, FIT_CHARS, fold)
    return quality_classifier.score_quality(docs, quality_classifier.fit_quality(sample), into="score").select(
        "doc_id",
        (id_remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the bytes of 200-byte strings that also stand elsewhere."""
    return repeated_strings.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
