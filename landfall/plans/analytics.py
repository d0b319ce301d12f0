"""Sales analytics over the curated transactions and the current customers.

Aggregations use Spark's partial (map-side) aggregation, so a key that carries a large
share of the rows - the house account - is combined inside each task before the
shuffle. Joins to customers go through ``skew_aware_join``; per-customer sequences use
``running_totals``; rankings within large groups use ``rank_desc_within``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators import skew
from landfall.plans.customers import current_customers
from landfall.plans.transactions import curated


def _sales(group_cols: list, t: DataFrame) -> DataFrame:
    return t.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"),
        F.count_distinct("custno").alias("customers"))


def _with_customers(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    t = curated(spark, base)
    c = current_customers(spark, base).select(F.col("id").alias("_cid"), *cols)
    return skew.skew_aware_join(t, c, "custno", "_cid", "left")


# -------------------------------------------------------------------------- daily

def daily_kpi_report(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(F.col("txn_date").isNotNull())
    return t.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.count_distinct("custno").alias("customers"),
        F.sum("amount").alias("total_amount"), F.avg("amount").alias("avg_amount"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("refunds"),
        (F.count(F.when(F.col("spendby") == "cash", 1)) / F.count(F.lit(1))).alias("cash_share"))


def spend_by_category_daily(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(F.col("txn_date").isNotNull())
    return _sales(["txn_date", "category"], t)


def daily_spend_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Daily net sales over every calendar day of the range, with a 7-day mean.
    One row per day, so the calendar and its window are small."""
    t = curated(spark, base).where(F.col("txn_date").isNotNull())
    daily = t.groupBy("txn_date").agg(F.count(F.lit(1)).alias("txns"),
                                      F.sum("amount").alias("total_amount"))
    bounds = t.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("txn_date"))
    full = days.join(daily, "txn_date", "left").select(
        "txn_date", F.coalesce("txns", F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"))
    w = Window.orderBy("txn_date").rowsBetween(-6, 0)
    return full.withColumn("ma7", F.avg("total_amount").over(w))


def new_vs_returning_daily(spark: SparkSession, base: str) -> DataFrame:
    """Buying customers per day, split into new (first purchase that day) and
    returning. Both counts are per-day aggregates of small tables (distinct
    customer-days, and each customer's first day), joined by day only."""
    t = curated(spark, base).where(
        F.col("custno").isNotNull() & F.col("txn_date").isNotNull())
    days = t.select("custno", "txn_date").distinct()
    buying = days.groupBy("txn_date").agg(F.count(F.lit(1)).alias("customers"))
    first = days.groupBy("custno").agg(F.min("txn_date").alias("txn_date"))
    new = first.groupBy("txn_date").agg(F.count(F.lit(1)).alias("new_customers"))
    return (buying.join(new, "txn_date", "left")
            .select("txn_date", "customers",
                    F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"))
            .withColumn("returning_customers", F.col("customers") - F.col("new_customers")))


# ------------------------------------------------------------------------ monthly

def _month(c: str = "txn_date"):
    return F.date_format(F.col(c), "yyyy-MM")


def spend_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(F.col("txn_date").isNotNull())
    g = t.groupBy(_month().alias("month"), "spendby").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"))
    w = Window.partitionBy("month")
    return g.withColumn("txn_share", F.col("txns") / F.sum("txns").over(w))


def monthly_spendby_pivot(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(F.col("txn_date").isNotNull())
    sb = F.col("spendby")
    return t.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum(F.when(sb == "cash", F.col("amount"))).alias("cash_amount"),
        F.sum(F.when(sb == "credit", F.col("amount"))).alias("credit_amount"),
        F.sum(F.when(sb.isNull() | ~sb.isin("cash", "credit"), F.col("amount")))
        .alias("other_amount"))


def monthly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(
        F.col("custno").isNotNull() & F.col("txn_date").isNotNull())
    months = t.select("custno", F.trunc("txn_date", "month").alias("m")).distinct()
    cohort = months.groupBy("custno").agg(F.min("m").alias("cm"))
    j = months.join(cohort, "custno")
    off = F.months_between("m", "cm").cast("int")
    active = j.groupBy("cm", off.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = cohort.groupBy("cm").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(size, "cm").select(
        F.date_format("cm", "yyyy-MM").alias("cohort_month"), "month_offset", "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


# ------------------------------------------------------------------- by attribute

def spend_by_state_city(spark: SparkSession, base: str) -> DataFrame:
    return _sales(["state", "city"], curated(spark, base))


def refunds_by_category(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base)
    neg = F.col("amount") < 0
    return t.groupBy("category").agg(
        F.count(F.lit(1)).alias("txns"), F.count(F.when(neg, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(neg, -F.col("amount"))), F.lit(0.0)).alias("refund_amount"),
    ).withColumn("refund_share", F.col("refunds") / F.col("txns"))


def category_state_rollup(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base)
    g = t.rollup("state", "category").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("detail"))
             .when(F.col("_gid") == 1, F.lit("state")).otherwise(F.lit("total")))
    return g.select(level.alias("level"), "state", "category", "txns", "total_amount")


def top_products_per_category(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    t = curated(spark, base).where(
        F.col("category").isNotNull() & F.col("product").isNotNull())
    g = t.groupBy("category", "product").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"))
    # With the limit on the row number, each task passes on k rows a category at most.
    w = Window.partitionBy("category").orderBy(
        F.col("txns").desc(), F.col("total_amount").desc_nulls_last(), F.col("product").asc())
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "product", "txns", "total_amount"))


def amount_outliers(spark: SparkSession, base: str, k: float = 5.0) -> DataFrame:
    """Transactions far from their category's median by more than ``k`` median absolute
    deviations. Both medians are exact and come from counts per distinct value."""
    t = curated(spark, base).where(
        F.col("category").isNotNull() & F.col("amount").isNotNull())
    med = skew.exact_median(t, "category", "amount", "median_amount")
    dev = t.join(med, "category").withColumn(
        "_dev", F.abs(F.col("amount") - F.col("median_amount")))
    mad = skew.exact_median(dev, "category", "_dev", "mad")
    j = dev.join(mad, "category")
    return (j.where((F.col("mad") > 0) & (F.col("_dev") > F.lit(k) * F.col("mad")))
            .select("txnno", "category", "amount", "median_amount", "mad",
                    (F.col("_dev") / F.col("mad")).alias("score")))


# ------------------------------------------------------------------- per customer

def spend_by_customer(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(F.col("custno").isNotNull())
    return t.groupBy("custno").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"), F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"))


def top_customers_by_spend(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    s = spend_by_customer(spark, base).where(F.col("total_amount").isNotNull())
    top = s.withColumn("_r", F.round("total_amount", 2)).orderBy(
        F.col("_r").desc(), F.col("custno").asc()).limit(k)
    c = current_customers(spark, base).select(F.col("id").alias("custno"), "custfname",
                                              "custlname")
    w = Window.orderBy(F.col("_r").desc(), F.col("custno").asc())
    return (top.join(c, "custno", "left")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "custno", "total_amount", "txns", "custfname", "custlname"))


def customer_rank_in_state(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(
        F.col("state").isNotNull() & F.col("custno").isNotNull() & F.col("amount").isNotNull())
    g = t.groupBy("state", "custno").agg(F.round(F.sum("amount"), 2).alias("total_amount"))
    r = skew.rank_desc_within(g, "state", "total_amount", "state_rank")
    return r.select("state", "custno", "total_amount", "state_rank")


def running_spend_per_customer(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(
        F.col("custno").isNotNull() & F.col("txn_date").isNotNull())
    r = skew.running_totals(t.select("custno", "txnno", "txn_date", "amount"),
                            "custno", "txn_date", "txnno", "amount")
    return r.select("custno", "txnno", "txn_date", "amount", "txn_seq", "running_total")


def purchase_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps between a customer's distinct purchase dates; a customer holds at most one
    row per calendar day here, so even the busiest customer's window stays small."""
    t = curated(spark, base).where(
        F.col("custno").isNotNull() & F.col("txn_date").isNotNull())
    d = t.select("custno", "txn_date").distinct()
    w = Window.partitionBy("custno").orderBy("txn_date")
    prev = F.lag("txn_date").over(w)
    return d.select("custno", "txn_date", prev.alias("prev_date")).withColumn(
        "gap_days", F.datediff("txn_date", "prev_date"))


def customer_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every current customer with lifetime purchases. Transactions are reduced to one
    row per customer (and per customer and category) before the join, so the house
    account is one row by then."""
    t = curated(spark, base).where(F.col("custno").isNotNull())
    per = t.groupBy("custno").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"),
        F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"))
    cat = t.where(F.col("category").isNotNull()).groupBy("custno", "category").agg(
        F.count(F.lit(1)).alias("n"))
    top = cat.groupBy("custno").agg(
        F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("top_category"))
    c = current_customers(spark, base)
    return (c.join(per, c.id == per.custno, "left").join(top, "custno", "left")
            .select("id", "custfname", "custlname", "custage", "custprofession",
                    F.coalesce("txns", F.lit(0)).cast("bigint").alias("txns"), "total_amount",
                    "first_date", "last_date", "top_category"))


def customers_without_purchases(spark: SparkSession, base: str) -> DataFrame:
    t = curated(spark, base).where(F.col("custno").isNotNull()).select(
        F.col("custno").alias("id")).distinct()
    c = current_customers(spark, base)
    return c.join(t, "id", "left_anti").select("id", "custfname", "custlname", "custage",
                                               "custprofession")


def orphan_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Curated transactions whose custno is null or names no current customer. The
    lookup goes through the skew-aware join, so the house account's rows are matched
    against a broadcast of its one customer row instead of piling into one task."""
    j = _with_customers(spark, base, [])
    return (j.where(F.col("_cid").isNull())
            .select("txnno", "custno", "amount", "batch_dt",
                    F.when(F.col("custno").isNull(), F.lit("missing"))
                    .otherwise(F.lit("unknown")).alias("reason")))


def customer_transaction_enrich(spark: SparkSession, base: str) -> DataFrame:
    j = _with_customers(spark, base, ["custfname", "custlname", "custage", "custprofession"])
    return j.select("txnno", "txn_date", "custno", "amount", "category", "custfname",
                    "custlname", "custage", "custprofession",
                    F.col("_cid").isNotNull().alias("customer_known"))


def _sales_by_trait(spark: SparkSession, base: str, trait: Column) -> DataFrame:
    """Sales per value of a customer trait. Purchases are totalled per customer before the
    join, so each customer is one row in it, however many purchases they have."""
    per = curated(spark, base).groupBy("custno").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"))
    c = current_customers(spark, base).withColumnRenamed("id", "custno")
    return per.join(c, "custno", "left").groupBy(trait).agg(
        F.sum("txns").alias("txns"), F.sum("total_amount").alias("total_amount"),
        F.count("custno").alias("customers"))


def spend_by_age_band(spark: SparkSession, base: str, width: int = 10) -> DataFrame:
    band = (F.floor(F.col("custage") / F.lit(width)) * F.lit(width)).cast("int")
    return _sales_by_trait(spark, base, band.alias("age_band"))


def spend_by_profession(spark: SparkSession, base: str) -> DataFrame:
    return _sales_by_trait(spark, base, F.col("custprofession").alias("profession"))


def customer_spend_segments(spark: SparkSession, base: str) -> DataFrame:
    """Recency / frequency / monetary segments of current customers.

    Each customer gets a 1-4 score per measure from its quartile among buying customers
    (recency: days from the last purchase to the latest date in the data, fewer is
    better); the scores map to a few named segments. Customers without purchases are
    'inactive'.
    """
    t = curated(spark, base).where(F.col("custno").isNotNull())
    per = t.groupBy("custno").agg(
        F.max("txn_date").alias("last_date"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"))
    ref = t.agg(F.max("txn_date").alias("_ref"))
    per = per.crossJoin(F.broadcast(ref)).withColumn(
        "recency_days", F.datediff("_ref", "last_date")).drop("_ref")
    q = per.agg(
        F.percentile_approx(F.col("recency_days"), [0.25, 0.5, 0.75], 10000).alias("rq"),
        F.percentile_approx(F.col("frequency"), [0.25, 0.5, 0.75], 10000).alias("fq"),
        F.percentile_approx(F.col("monetary"), [0.25, 0.5, 0.75], 10000).alias("mq"))

    def score(c: str, qs: str, low_is_good: bool = False):
        v = F.col(c)
        s = (F.when(v <= F.col(qs)[0], 1).when(v <= F.col(qs)[1], 2)
             .when(v <= F.col(qs)[2], 3).otherwise(4))
        if low_is_good:
            s = F.lit(5) - s
        return F.when(v.isNull(), F.lit(1)).otherwise(s)

    scored = per.crossJoin(F.broadcast(q)).select(
        "custno", "last_date", "recency_days", "frequency", "monetary",
        score("recency_days", "rq", True).alias("r_score"),
        score("frequency", "fq").alias("f_score"),
        score("monetary", "mq").alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 3) & (f >= 3) & (m >= 3), F.lit("champions"))
               .when((r >= 3) & (f >= 2), F.lit("loyal"))
               .when((r >= 3), F.lit("new_or_promising"))
               .when((f >= 3) | (m >= 3), F.lit("at_risk"))
               .otherwise(F.lit("hibernating")))
    scored = scored.withColumn("segment", segment)
    c = current_customers(spark, base).select("id")
    j = c.join(scored, c.id == scored.custno, "left")
    return j.select(
        "id", "last_date", "recency_days", F.coalesce("frequency", F.lit(0)).cast("bigint")
        .alias("frequency"), "monetary", "r_score", "f_score", "m_score",
        F.coalesce("segment", F.lit("inactive")).alias("segment"))


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = (
    "amount_outliers",
    "category_state_rollup",
    "customer_lifetime_summary",
    "customer_rank_in_state",
    "customer_spend_segments",
    "customer_transaction_enrich",
    "customers_without_purchases",
    "daily_kpi_report",
    "daily_spend_moving_average",
    "monthly_cohort_retention",
    "monthly_spendby_pivot",
    "new_vs_returning_daily",
    "orphan_transactions",
    "purchase_gaps",
    "refunds_by_category",
    "running_spend_per_customer",
    "spend_by_age_band",
    "spend_by_category_daily",
    "spend_by_customer",
    "spend_by_profession",
    "spend_by_state_city",
    "spend_channel_mix",
    "top_customers_by_spend",
    "top_products_per_category",
)
