"""Cheap estimates over the curated transactions, with stated error bounds.

Each estimate is a fixed-size sketch merged across tasks: HyperLogLog++ for distinct
customers, Greenwald-Khanna summaries for quantiles, and a frequent-items sketch for the
top products, so memory per group never grows with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.transactions import curated



def approx_distinct_customers_daily(spark: SparkSession, base: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per day estimated by HyperLogLog++ with relative
    standard deviation ``rsd`` (0.01 keeps every day within 5% by a wide margin)."""
    t = curated(spark, base).where(F.col("txn_date").isNotNull())
    return t.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("txns"),
        F.approx_count_distinct("custno", rsd).cast("double").alias("est_customers"))


def approx_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile per category; each returned amount occurs in the
    category and its rank is within n / ``accuracy`` of the exact rank."""
    t = curated(spark, base).where(
        F.col("category").isNotNull() & F.col("amount").isNotNull())
    g = t.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("category", "n_rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all transactions, with estimated counts.

    One sketch of the most frequent items tracks up to 10,000 products, whatever the number
    of transactions. Rows without a product count towards the total only.
    """
    most = int(2 / share)
    found = curated(spark, base).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(product, {most}, {max(10_000, most)})").alias("top"))
    return found.select("total", F.explode("top").alias("p")).where(
        F.col("p.item").isNotNull() & (F.col("p.count") >= share * F.col("total"))).select(
        F.col("p.item").alias("product"), F.col("p.count").alias("est_txns"))


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = (
    "approx_amount_quantiles",
    "approx_distinct_customers_daily",
    "approx_top_products",
)
