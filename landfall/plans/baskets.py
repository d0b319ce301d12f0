"""Which products customers buy together on one day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import workspace
from landfall.plans import transactions

#: Baskets with more products are counted as matrices. Smaller ones give 496 pairs at most.
SMALL = 32
#: Cells of a matrix of baskets and products, and products along one side of a matrix of pairs.
CELLS, SIDE = 1 << 24, 2048


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts the pairs of many baskets at once: the product of the basket-by-product matrix with
    itself. A pair leaves once for each matrix, not once for each basket."""
    for batch in batches:
        start = 0
        while start < len(batch):
            # At least one basket, and more while the matrix stays within its size.
            taken, names = 0, set()
            for items in batch["items"].iloc[start:]:
                new = set(items) - names
                if taken and (taken + 1) * (len(names) + len(new)) > CELLS:
                    break
                taken += 1
                names |= new
            products = np.array(sorted(names), dtype=object)
            place = {name: i for i, name in enumerate(products)}
            held = np.zeros((taken, len(products)), dtype=np.float32)
            for row, items in enumerate(batch["items"].iloc[start:start + taken]):
                held[row, [place[name] for name in items]] = 1
            start += taken
            for a in range(0, len(products), SIDE):
                for b in range(a, len(products), SIDE):
                    both = held[:, a:a + SIDE].T @ held[:, b:b + SIDE]
                    i, j = np.nonzero(np.triu(both, 1) if a == b else both)
                    yield pd.DataFrame({"product_a": products[a + i], "product_b": products[b + j],
                                        "baskets": both[i, j].astype(np.int64)})


def pairs_bought_together(sales: DataFrame) -> DataFrame:
    """``product_a``, ``product_b``, ``baskets`` (holding both), ``baskets_a``, ``baskets_b`` and
    ``lift`` of all products that share a basket: what one ``custno`` bought on one ``txn_date``.

    ``lift`` is how much more often than by chance they are bought together. Sales without a
    customer, date or product belong to no basket.
    """
    spark = sales.sparkSession
    path = workspace.run_folder(spark, "baskets")
    sales.where("custno is not null and txn_date is not null and product is not null").groupBy(
        "custno", "txn_date").agg(F.array_sort(F.collect_set("product")).alias("items")).select("items") \
        .write.parquet(path)
    baskets = spark.read.parquet(path)
    small = baskets.where(F.size("items").between(2, SMALL)).select("items", F.posexplode("items").alias("at", "product_a"))
    later = F.slice("items", F.col("at") + 2, F.lit(SMALL))
    pairs = small.select("product_a", F.explode(later).alias("product_b"), F.lit(1).cast("bigint").alias("baskets")) \
        .unionByName(baskets.where(F.size("items") > SMALL).mapInPandas(
            count_pairs, "product_a string, product_b string, baskets bigint"))
    counts = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    a, b = (counts.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"baskets_{x}")) for x in "ab")
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets"))
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        (F.col("baskets").cast("double") * F.lit(baskets.count()) / chance).alias("lift"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs of all baskets, for offers and shelf planning."""
    return pairs_bought_together(transactions.curated(spark, base))


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = ("products_bought_together",)
