"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import workspace


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps
    neither recompute it nor depend on an executor that may be lost."""
    workspace.shared_root(df.sparkSession)
    return df.checkpoint()


def map_rows(df: DataFrame, key: str, run: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` with the column ``key`` first in ``schema``, which leaves it out. The key
    travels as text: pandas turns integers with a null among them into inexact floats."""
    kind = df.schema[key].dataType
    return df.withColumn(key, F.col(key).cast("string")).mapInPandas(
        run, f"{key} string, {schema}").withColumn(key, F.col(key).cast(kind))


def row_key() -> Column:
    """What tells documents apart, even without an id or with the same one: id and text.
    Never null, and two keys with null ids are equal if their texts are."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def with_key(docs: DataFrame) -> DataFrame:
    """``row``, the key, and ``doc``, all columns in one, so that no name can clash."""
    return docs.select(row_key().alias("row"), F.struct("*").alias("doc"))


def is_held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id. One without an id
    is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def table(spark, folder: str, name: str) -> DataFrame:
    """One of the corpus tables kept as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
