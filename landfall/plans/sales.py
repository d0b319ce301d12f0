"""Sales as they were known at a time: the fact table with the customer of that day, how each
day's sales moved after the first night, and what each night changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators import skew
from landfall.plans import customers, transactions
from landfall.plans.jobs import RunArea
from landfall.sinks import tables
from landfall.sources import feeds

FACT_COLUMNS = ["txnno", "txn_date", "custno", "amount", "category", "version", "custage", "custprofession"]


def with_customer_of_the_day(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales with ``version``, ``custage`` and ``custprofession`` of the customer as known on the
    purchase date: the last row of ``history`` that was valid from then or earlier. A change
    delivered on that date counts. All three are null if the customer, the date or such a row is
    missing.

    A customer's versions travel as one row, so the sales are joined once and never sorted. The
    sales of very frequent customers are not shuffled at all.
    """
    timeline = history.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "version", F.to_date("valid_from").alias("since"), "custage", "custprofession"))).alias("versions"))
    joined = skew.skew_aware_join(sales, timeline, "custno", "id")
    valid = F.filter("versions", lambda v: v["since"].isNull() | (v["since"] <= F.col("txn_date")))
    then = F.when(F.col("txn_date").isNotNull(), F.try_element_at(valid, F.lit(-1)))
    return joined.withColumn("then", then).select(
        *sales.columns, "then.version", "then.custage", "then.custprofession")


def sales_fact_build(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Writes the sales fact table: every curated transaction with the customer's age and
    profession on the purchase date. Deliveries after that date never change the row."""
    facts = with_customer_of_the_day(transactions.curated(spark, base).select(*FACT_COLUMNS[:5]),
                                     customers.customer_versions(spark, base))
    name = tables.table_overwrite(facts, table or RunArea(spark, "sales_fact").table("sales_fact"))
    return spark.read.table(name)


def states_by_batch(typed: DataFrame) -> DataFrame:
    """The curated row of each transaction number as it stood after every batch with a line of
    it: ``txnno``, ``since`` (that batch), ``until`` (the next such batch, null for the last) and
    the curated columns. Batches follow each other by name.

    Only the best line of each batch is kept before they are put in order, so a number has a row
    for each batch at most.
    """
    lines = typed.where(F.col("txnno").isNotNull()).repartition("txnno")
    best = lines.groupBy("txnno", F.col("batch_dt").alias("since")).agg(
        F.max(transactions.line_version()).alias("line"))
    order = Window.partitionBy("txnno").orderBy("since")
    states = best.select("txnno", "since", F.lead("since").over(order).alias("until"),
                         F.max("line").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("line"))
    return states.select("txnno", "since", "until", *transactions.curated_columns("line"))


def restated_days(txn_feed: DataFrame) -> DataFrame:
    """``sales_date``, ``first_txns``, ``first_amount``, ``final_txns`` and ``final_amount`` of every
    date with a batch: the day's sales as known that night, from that batch and earlier ones, and
    as known now. One pass answers for all days."""
    states = states_by_batch(transactions.typed_transactions_df(txn_feed))
    day = F.col("txn_date").cast("string")
    that_night = (F.col("since") <= day) & F.coalesce(day < F.col("until"), F.lit(True))
    now = F.col("until").isNull()

    def amount(when: Column) -> Column:
        return F.round(F.sum(F.when(when, F.col("amount"))), 2)

    sums = states.where(F.col("txn_date").isNotNull()).groupBy("txn_date").agg(
        F.count_if(that_night).alias("first_txns"), amount(that_night).alias("first_amount"),
        F.count_if(now).alias("final_txns"), amount(now).alias("final_amount"))
    real = F.when(F.col("batch_dt").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("batch_dt", "yyyy-MM-dd"))
    days = txn_feed.select(real.alias("sales_date")).where("sales_date is not null").distinct()
    found = days.join(sums, days["sales_date"] == sums["txn_date"], "left")
    return found.select("sales_date", *(F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in (
        ("first_txns", "bigint"), ("first_amount", "double"), ("final_txns", "bigint"), ("final_amount", "double"))))


def daily_sales_restatement(spark: SparkSession, base: str) -> DataFrame:
    """How each day's sales moved after the first night, through late, re-sent and corrected
    transactions."""
    return restated_days(feeds.txn_feed(spark, base))


def batch_changes(txn_feed: DataFrame) -> DataFrame:
    """What each batch adds to or changes in the curated transactions: ``batch_dt``, ``txnno``,
    ``change`` (``insert`` or ``update``), ``changed`` (the columns that differ) and the new values.
    Lines that change nothing give no row."""
    values = [c for c in transactions.CURATED_COLUMNS if c not in ("txnno", "batch_dt")]
    states = states_by_batch(transactions.typed_transactions_df(txn_feed))
    before = F.lag(F.struct(*values)).over(Window.partitionBy("txnno").orderBy("since"))
    steps = states.withColumn("before", before)
    differing = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values)))
    insert = F.col("before").isNull()
    steps = steps.withColumn("changed", F.when(insert, F.array().cast("array<string>")).otherwise(differing))
    return steps.where(insert | (F.size("changed") > 0)).select(
        F.col("since").alias("batch_dt"), "txnno", F.when(insert, "insert").otherwise("update").alias("change"),
        "changed", *values)


def transactions_change_feed(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Writes the changes of every batch to a table with a partition for each, so that another
    store can follow the curated transactions night by night."""
    name = table or RunArea(spark, "changes").table("transaction_changes")
    changes = batch_changes(feeds.txn_feed(spark, base))
    tables.table_overwrite_partitioned(changes, name, "batch_dt")
    return spark.read.table(name).select(*changes.columns)


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = ("daily_sales_restatement", "sales_fact_build", "transactions_change_feed")
