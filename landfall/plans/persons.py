"""Customers as persons: one record for each person registered more than once, and the erasure of
a person from every store that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import skew
from landfall.plans import customers, jobs, materialized, transactions
from landfall.sinks import tables
from landfall.sources import feeds

VALUES = ["custfname", "custlname", "custage", "custprofession"]


# ------------------------------------------------------------------- repeated registrations

def newest_versions(cust_master: DataFrame, cust_feed: DataFrame) -> DataFrame:
    """The current record of each customer, with the ``delivered_at`` and ``line_id`` that it came
    with. Both are null for records of the customer table, which count as older."""
    versions = customers.ranked_versions(customers.master_versions(cust_master),
                                         customers.delivered_versions(cust_feed))
    newest = versions.groupBy("id").agg(F.max(F.struct("delivered_at", "line_id", *VALUES)).alias("v"))
    return newest.select("id", "v.*")


def merged_registrations(current: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row for each person: ``id``, ``merged_ids`` (the other ids, ascending) and the values.

    ``clusters`` gives ids of one person the same ``cluster_id``; other customers stay as they are.
    Each value is the newest one that is not null. A lesser id counts as newer where both records
    come from the customer table.
    """
    # As a long, since the least int has no negative.
    age = [F.col("delivered_at"), F.col("line_id"), -F.col("id").cast("bigint")]

    def newest(name: str) -> Column:
        dated = F.struct(*(c.alias(f"_{i}") for i, c in enumerate(age)), F.col(name).alias("value"))
        return F.max(F.when(F.col(name).isNotNull(), dated))["value"].alias(name)

    kept = F.coalesce("cluster_id", "id").alias("kept")
    rows = current.join(clusters.select("id", "cluster_id"), "id", "left").select("*", kept)
    others = F.collect_list(F.when(F.col("id") != F.col("kept"), F.col("id")))
    return rows.groupBy("kept").agg(F.sort_array(others).alias("merged_ids"), *(newest(c) for c in VALUES)) \
        .withColumnRenamed("kept", "id")


def sales_of_persons(sales: DataFrame, merged: DataFrame) -> DataFrame:
    """``sales`` with each ``custno`` that was merged into another id replaced by that id."""
    moved = merged.select(F.col("id").alias("_kept"), F.explode("merged_ids").alias("_merged"))
    joined = skew.skew_aware_join(sales, moved, "custno", "_merged")
    return joined.withColumn("custno", F.coalesce("_kept", "custno")).select(*sales.columns)


def customer_merge_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Writes the customer table with one record for each person, and the curated transactions with
    the ids that remain. Returns the customers with ``txns`` and ``total_amount`` of their sales,
    both read back."""
    area = jobs.RunArea(spark, "merged_customers")
    current = materialized.cached(
        spark, base, "newest_versions", ["cust_master", "cust_feed"],
        lambda: newest_versions(feeds.cust_master(spark, base), feeds.cust_feed(spark, base)))
    people = tables.table_overwrite(
        merged_registrations(current, customers.duplicate_clusters(current)), area.table("customers"))
    merged = spark.read.table(people)
    sold = tables.table_overwrite(
        sales_of_persons(transactions.curated(spark, base), merged), area.table("transactions"))
    totals = spark.read.table(sold).groupBy(F.col("custno").alias("id")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount"))
    return merged.join(totals, "id", "left").withColumn("txns", F.coalesce("txns", F.lit(0)))


# ---------------------------------------------------------------------------------- erasure

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def delivered_for(line: str, ids: list[int]) -> Column:
    """Whether a delivered line is about one of ``ids``: its first field is that number, with any
    sign, zeros and spaces around it, and whatever the rest looks like."""
    field = F.btrim(F.substring_index(F.col(line), ",", 1), F.lit(" "))
    number = F.regexp_replace(F.regexp_replace(field, r"^([+-]?)0+(?=[0-9])", "$1"), r"^(\+|-(?=0\z))", "")
    return field.rlike(r"^[+-]?[0-9]+\z") & number.isin([str(i) for i in ids])


def erase(spark: SparkSession, table: str, by: str, held: Column, blank: str | None = None) -> DataFrame:
    """Deletes the rows of a managed table for which ``held`` is true, or only makes their column
    ``blank`` null. Returns ``partition``, ``rows_before`` and ``erased`` of each changed partition.

    ``by`` is the table's partition column. Partitions without such a row keep their files. Fails
    if the table still holds such a row afterwards. A second run finds nothing to do.
    """
    rows, held = spark.read.table(table), F.coalesce(held, F.lit(False))
    # One short row for each changed partition.
    changed = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.count_if(held).alias("hit")).where("hit > 0").collect()
    if changed:
        known = [r[by] for r in changed if r[by] is not None]
        affected = F.col(by).isin(known)
        if len(known) < len(changed):
            affected = affected | F.col(by).isNull()
        left = rows.where(affected)
        left = left.withColumn(blank, F.when(~held, F.col(blank))) if blank else left.where(~held)
        _replace_partitions(left.hint("rebalance", by), table)
        for r in changed:
            if not blank and r["n"] == r["hit"]:
                value = "null" if r[by] is None else "'" + str(r[by]).replace("\\", "\\\\").replace("'", "\\'") + "'"
                spark.sql(f"ALTER TABLE {table} DROP PARTITION (`{by}` = {value})")
        spark.catalog.refreshTable(table)
        if not spark.read.table(table).where(held).isEmpty():
            raise RuntimeError(f"{table} still holds rows that were to be erased")
    report = [(NULL_PARTITION if r[by] is None else str(r[by]), r["n"], r["hit"]) for r in changed]
    return spark.createDataFrame(report, "partition string, rows_before bigint, erased bigint")


def _replace_partitions(rows: DataFrame, table: str) -> None:
    """Replaces just the partitions that ``rows`` has, which may be read from the same table."""
    setting, conf = "spark.sql.sources.partitionOverwriteMode", rows.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(setting, before)


def customer_erasure(spark: SparkSession, base: str, ids: tuple[int, ...] = tuple(range(11, 21))) -> DataFrame:
    """Erases the customers ``ids`` from copies of the customer table, the kept deliveries and the
    transaction history, and says which partitions changed. Their sales stay, without a customer
    number, so that totals hold."""
    area, wanted = jobs.RunArea(spark, "erasure"), list(ids)
    stores = [
        ("customers", feeds.cust_master(spark, base), "custage", F.col("id").isin(wanted), None),
        ("deliveries", feeds.cust_feed(spark, base), "file_name", delivered_for("line", wanted), None),
        ("history", jobs.transactions_history_rebuild(spark, base), "load_dt", F.col("custno").isin(wanted), "custno"),
    ]
    report = None
    for store, rows, by, held, blank in stores:
        table = tables.table_overwrite_partitioned(rows, area.table(store), by)
        found = erase(spark, table, by, held, blank).select(F.lit(store).alias("store"), "*")
        report = found if report is None else report.unionByName(found)
    return report


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = ("customer_erasure", "customer_merge_duplicates")
