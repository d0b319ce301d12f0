"""Prepares a corpus of documents for training, stage by stage.

Every stage reads what the one before it has written, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import workspace
from landfall.llm import byte_bpe, contamination, language, repeats, simhash
from landfall.llm.frames import table
from landfall.llm.queries import vocabulary


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and those in which no language has half of the words."""
    return language.in_known_language(docs, least=0.5)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words that an earlier document has. Documents without any keep their
    text as it is; those with nothing left go."""
    return repeats.cut_repeats(docs, window=50)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return contamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    coded = byte_bpe.encode_decode(docs, vocabulary())
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                        F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("known language", known_language),
    ("near-duplicates", one_of_near_duplicates),
    ("repeated passages", first_passages),
    ("benchmark items", no_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``. Each stage's result is kept in a new
    folder below ``spark.checkpoint.dir``."""
    docs = table(spark, folder, "documents")
    target = workspace.run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
