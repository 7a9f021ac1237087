"""The corpus pipeline: from raw documents to tokens, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolattice.llm import byte_bpe, jobs, line_dedup, minhash_dedup, source_mixing, toxicity
from geolattice.llm.tables import stored
from geolattice.session import read_table

MOST_TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below one half for toxicity."""
    model = jobs.fitted_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model, into="_toxicity").filter(F.col("_toxicity") < MOST_TOXIC).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line runs and passages that stand earlier; those left empty by that go."""
    cleaned = line_dedup.dedup_passages(docs).filter(~F.col("emptied"))
    length = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles: the one with the
    smallest id. Ids may be missing or repeat, so rows are compared under numbers of their own."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = minhash_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    grouped = rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("_place")).join(
        found.select(F.col("doc_id").alias("_row"), "component_id"), "_row"
    )
    first = grouped.groupBy("component_id").agg(F.min("_place")["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in files that read in order hold each source at its target share."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, a digest of the text these decode to, and their
    ``position`` in the mix, sorted by it.

    Files are not read back in the order of their rows, so the place of each document is
    worked out again from the same rows.
    """
    mixed = source_mixing.mix_sources(docs).select(*docs.columns, "position")
    both = byte_bpe.decode_ids(byte_bpe.encode_texts(mixed, jobs.rank_path()), jobs.rank_path())
    return both.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "decoded_sha256": F.sha2("decoded", 256)}
    ).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
