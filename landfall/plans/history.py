"""What the append-only transaction history holds after the logged loads, and its repair.

A daily load first replaces the staging area with a batch and then appends what is staged. If the
first step fails and the second runs all the same, the history gets an old batch under a new
date; a load that runs twice doubles its batch; one that never ran leaves a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import records
from landfall.plans import loads, monitoring, transactions
from landfall.plans.jobs import RunArea
from landfall.sinks import tables
from landfall.sources import feeds


def logged_appends(load_log: DataFrame) -> DataFrame:
    """``load_dt``, ``batch_dt`` and ``appends``: how often the log says that a batch was appended
    under a date. Batches that staging was replaced with stay there until the next one."""
    log = monitoring.distinct_entries(load_log)
    # The log has a few short entries for each day, so its whole order fits one task.
    order = Window.orderBy("logged_at", "entry_id")
    done = F.col("status") == "ok"
    staged = F.last(F.when(done & (F.col("step") == "load"), F.col("load_dt")), ignorenulls=True).over(order)
    return (log.withColumn("batch_dt", staged).where(done & (F.col("step") == "insert") & F.col("batch_dt").isNotNull())
            .groupBy("load_dt", "batch_dt").agg(F.count(F.lit(1)).alias("appends")))


def audited_appends(load_log: DataFrame, txn_feed: DataFrame) -> DataFrame:
    """``load_dt``, ``batch_dt``, ``appends``, ``rows_held`` and ``status`` of every batch under every
    date that it was appended to: ``ok``, ``doubled`` or ``stale`` (under another date). Batches never
    appended under their own date are ``missing``."""
    batches = transactions.batch_line_counts(txn_feed)
    held = logged_appends(load_log).join(batches, "batch_dt")
    own = held.where(F.col("load_dt") == F.col("batch_dt")).select("batch_dt")
    missing = batches.join(own, "batch_dt", "left_anti").select(
        F.col("batch_dt").alias("load_dt"), "batch_dt", F.lit(0).cast("bigint").alias("appends"), "lines")
    status = (F.when(F.col("load_dt") != F.col("batch_dt"), "stale").when(F.col("appends") == 0, "missing")
              .when(F.col("appends") == 1, "ok").otherwise("doubled"))
    return held.select(missing.columns).unionByName(missing).select(
        "load_dt", "batch_dt", "appends", (F.col("appends") * F.col("lines")).alias("rows_held"),
        status.alias("status"))


def history_append_audit(spark: SparkSession, base: str) -> DataFrame:
    """What the history holds after all logged loads, batch by batch."""
    return audited_appends(feeds.load_log(spark, base), feeds.txn_feed(spark, base))


def _contents(rows: DataFrame, name: str) -> DataFrame:
    """Rows of each load date, and a sum over them that ignores their order."""
    return rows.groupBy("load_dt").agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.sum(
        F.xxhash64("value").cast("decimal(20,0)")).alias(f"{name}_sum"))


def repair_history(spark: SparkSession, txn_feed: DataFrame, table: str, location: str) -> DataFrame:
    """Bring the history table to hold every landed line once, under its batch's date: ``load_dt``,
    ``rows_before``, ``rows_after`` (counted in the repaired table) and ``action``.

    Partitions are compared with their batches by content. Only those that differ are written anew;
    readers see the old rows of a partition or the new ones. A second repair changes nothing.
    """
    want = loads.history_rows_of(txn_feed.select("batch_dt", "line")).select(
        records.history_text().alias("value"), "load_dt")
    before = _contents(spark.read.table(table), "held").join(_contents(want, "want"), "load_dt", "full")
    same = F.col("held_rows").eqNullSafe(F.col("want_rows")) & F.col("held_sum").eqNullSafe(F.col("want_sum"))
    action = (F.when(same, "kept").when(F.col("held_rows").isNull(), "added")
              .when(F.col("want_rows").isNull(), "dropped").otherwise("replaced"))
    # One short row for each load date.
    plan = before.select("load_dt", F.coalesce("held_rows", F.lit(0)).alias("rows_before"), action.alias("action")).collect()
    found = spark.createDataFrame(plan, "load_dt string, rows_before bigint, action string")
    wrong = [r["load_dt"] for r in plan if r["action"] in ("added", "replaced")]
    if wrong:
        tables.switch_partitions(spark, want.where(F.col("load_dt").isin(wrong)), table, location)
    for r in plan:
        if r["action"] == "dropped":
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (load_dt = '{r['load_dt']}')")
    spark.catalog.refreshTable(table)
    after = spark.read.table(table).groupBy("load_dt").agg(F.count(F.lit(1)).alias("rows_after"))
    return found.join(after, "load_dt", "left").select(
        "load_dt", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "action")


def write_logged_history(spark: SparkSession, load_log: DataFrame, txn_feed: DataFrame, table: str,
                         location: str) -> None:
    """The history table as the logged loads leave it, stale and doubled batches included."""
    appends = logged_appends(load_log).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("appends").cast("int"))))
    lines = txn_feed.select("batch_dt", "line").join(F.broadcast(appends), "batch_dt")
    rows = loads.history_rows_of(lines.select(F.col("load_dt").alias("batch_dt"), "line"))
    tables.external_partition_append(spark, rows, table, location, many_dates=True)


def history_repair(spark: SparkSession, base: str) -> DataFrame:
    """Writes the history that the logged loads left and repairs it: what was done to each date."""
    area = RunArea(spark, "history_repair")
    table, location, lines = area.table("ext_transactions"), f"{area.root}/history", feeds.txn_feed(spark, base)
    write_logged_history(spark, feeds.load_log(spark, base), lines, table, location)
    return repair_history(spark, lines, table, location)


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = ("history_append_audit", "history_repair")
