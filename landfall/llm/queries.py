"""The corpus operators applied to whole tables, with the parameters used in production.

Each job takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (byte_bpe, contamination, identifiers, language, merkle, negatives,
                          neighbours, pages, quality, repeats, sharding, simhash)
from landfall.llm.frames import table


def vocabulary() -> str:
    """The rank file of the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, copies together."""
    return sharding.shard_documents(table(spark, folder, "documents"), 24).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in 4 bits at most."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), every=20, k=20)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    return byte_bpe.token_digests(table(spark, folder, "documents"), vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return quality.scored_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return pages.main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents."""
    return language.predicted_languages(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 50 words seen in an earlier one."""
    return repeats.repeat_digests(table(spark, folder, "documents"), window=50)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, checked after a seventh of them had their ``n_chars``
    raised by one."""
    raised = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return merkle.audited(table(spark, folder, "documents"), {
        "n_chars": F.when(raised, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in all documents."""
    return identifiers.listed_data(table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector. A seventh of
    the vectors is moved to the next label first, so that some neighbours are of another one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(table(spark, folder, "embeddings").withColumn("label", moved), every=50)
