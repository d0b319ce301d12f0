"""The scale-minded operators give the same answers as their plain formulations, and
the sketches stay within their stated error bounds."""

from __future__ import annotations

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.operators import skew
from landfall.plans import approx, customers, transactions


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rnd.random() < 0.35 else rnd.randint(1, 60)
        day = 1 + rnd.randint(0, 20)
        amount = None if rnd.random() < 0.05 else round(rnd.uniform(-20, 100), 2)
        rows.append((key, i * 37 % 100003, day, amount, f"s{rnd.randint(1, 4)}"))
    return spark.createDataFrame(rows, "k int, seq int, day int, amount double, grp string")


def test_rank_desc_within_equals_window_rank(spark):
    df = _skewed(spark).groupBy("grp", "k").agg(F.round(F.sum("amount"), 0).alias("v"))
    df = df.union(df.limit(5))
    got = skew.rank_desc_within(df, "grp", "v", "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("v"))))
    assert sorted(map(tuple, got.select("grp", "k", "v", "r").collect())) == \
        sorted(map(tuple, want.select("grp", "k", "v", "r").collect()))


def test_running_totals_equal_window_sums(spark):
    df = _skewed(spark)
    got = skew.running_totals(df, "k", "day", "seq", "amount", block_bits=4)
    w = Window.partitionBy("k").orderBy("day", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("txn_seq", F.row_number().over(
        Window.partitionBy("k").orderBy("day", "seq"))).withColumn(
        "running_total", F.sum("amount").over(w))
    g = {r["seq"]: (r["txn_seq"], r["running_total"]) for r in got.collect()}
    for r in want.collect():
        seq, total = g[r["seq"]]
        assert seq == r["txn_seq"]
        assert (total is None and r["running_total"] is None) or \
            abs(total - r["running_total"]) < 1e-6


def test_skew_aware_join_equals_plain_join(spark):
    fact = _skewed(spark).union(spark.createDataFrame([(None, 1, 1, 1.0, "s1")], _skewed(
        spark).schema))
    dim = spark.createDataFrame([(i, f"name{i}") for i in range(1, 50)], "id int, name string")
    got = skew.skew_aware_join(fact, dim, "k", "id", "left", share=0.05)
    want = fact.join(dim, fact.k == dim.id, "left")
    cols = ["k", "seq", "day", "amount", "name"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)
    assert skew.heavy_keys(fact, "k", 0.05) == [7]


def test_duplicate_clusters_chain_through_ages(spark):
    # Made-up customers: ids 1-3 chain by age (40, 41, 42), 4 is too far, 5 has no age.
    df = spark.createDataFrame(
        [(1, "Ann ", "Lee", 40), (2, "ann", "LEE", 41), (3, "Ann", "Lee", 42),
         (4, "Ann", "Lee", 50), (5, "Ann", "Lee", None), (6, "Bo", "Ek", 30)],
        "id int, custfname string, custlname string, custage smallint")
    got = sorted(map(tuple, customers.duplicate_clusters(df).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def _exact(spark, base):
    return transactions.transactions_curated(spark, base)


def test_approx_distinct_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    est = approx.approx_distinct_customers_daily(spark, base)
    exact = _exact(spark, base).where(F.col("txn_date").isNotNull()).groupBy("txn_date").agg(
        F.count_distinct("custno").alias("n"), F.count(F.lit(1)).alias("t"))
    for r in est.join(exact, "txn_date").collect():
        assert r["txns"] == r["t"]
        assert abs(r["est_customers"] - r["n"]) <= 0.05 * r["n"]


def test_approx_quantiles_within_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    t = _exact(spark, base).where(F.col("category").isNotNull() & F.col("amount").isNotNull())
    values = {}
    for r in t.select("category", "amount").collect():
        values.setdefault(r["category"], []).append(r["amount"])
    for r in approx.approx_amount_quantiles(spark, base).collect():
        xs = sorted(values[r["category"]])
        n = len(xs)
        assert r["n_rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_products_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    t = _exact(spark, base)
    n = t.count()
    true = {r["product"]: r["c"] for r in t.where(F.col("product").isNotNull())
            .groupBy("product").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["product"]: r["est_txns"] for r in approx.approx_top_products(spark, base).collect()}
    assert all(p in got for p, c in true.items() if c >= 0.01 * n)
    assert all(true[p] >= 0.005 * n and abs(e - true[p]) <= 0.001 * n for p, e in got.items())


def test_exact_median_of_few_and_repeated_values(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 1.0), ("a", 9.0), ("b", 2.0), ("b", 4.0), ("c", 7.0),
            ("d", None), ("e", 1.0), ("e", 3.0), ("e", 3.0), ("e", 8.0), ("e", None)]
    got = skew.exact_median(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    assert dict(map(tuple, got.collect())) == {"a": 1.0, "b": 3.0, "c": 7.0, "e": 3.0}
