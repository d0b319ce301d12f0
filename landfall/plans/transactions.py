"""Transaction jobs: text-table decoding of landed lines, the curated transaction
table, and the checks that watch the batch feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions import records
from landfall.plans import materialized
from landfall.sources import feeds

CONTENT = schemas.TRANSACTION_CONTENT
CURATED_COLUMNS = ["txnno", "txn_date", "custno", "amount", "category", "product", "city",
                   "state", "spendby", "batch_dt"]
LOWERED = ("category", "state", "spendby")


def typed_transactions_df(txn_feed: DataFrame) -> DataFrame:
    """Every landed line decoded by delimited-text rules, with its line metadata."""
    return records.decode_transactions(txn_feed, "line", ["line_id", "batch_dt", "landed_at"])


def transaction_text_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction line decoded into the nine declared columns; no line dropped."""
    return typed_transactions_df(feeds.txn_feed(spark, base))


def curate(typed: DataFrame) -> DataFrame:
    """One current row per transaction number, normalised.

    The latest line (by landed_at, then line_id) wins, so corrections replace earlier
    values and re-sent copies collapse. Transaction numbers are near unique: combining
    before the shuffle would sort every row for nothing, so rows are dealt by txnno first
    and sorted once.
    """
    t = typed.where(F.col("txnno").isNotNull()).repartition("txnno")
    latest = t.groupBy("txnno").agg(F.max(line_version()).alias("w"))
    return latest.select("txnno", *curated_columns("w"))


def line_version() -> Column:
    """A decoded line so that the greatest of several is the one that counts."""
    return F.struct("landed_at", "line_id", *CONTENT, "batch_dt")


def curated_columns(version: str) -> list[Column]:
    """The normalised columns of the curated table, but for ``txnno``, from a line version."""
    out = {}
    for c in CONTENT:
        v = F.col(f"{version}.{c}")
        if c not in ("custno", "amount"):
            v = records.normalized(v)
        out[c] = F.lower(v) if c in LOWERED else v
    return [records.transaction_date(out["txndate"]).alias("txn_date"),
            *[out[c].alias(c) for c in CONTENT if c != "txndate"],
            F.col(f"{version}.batch_dt").alias("batch_dt")]


def curated(spark: SparkSession, base: str, renew: bool = False) -> DataFrame:
    """The cleaned transaction table, written anew where the feed has changed or with
    ``renew``."""
    return materialized.cached(
        spark, base, "transactions_curated", ["txn_feed"],
        lambda: curate(typed_transactions_df(feeds.txn_feed(spark, base))), renew)


def transactions_curated(spark: SparkSession, base: str) -> DataFrame:
    """Writes the cleaned transaction table and reads it back. Later jobs use this copy."""
    return curated(spark, base, renew=True)


# ---------------------------------------------------------------------- feed checks

def transaction_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line texts landed more than once, within or across batches."""
    t = feeds.txn_feed(spark, base).where(F.col("line") != "")
    g = t.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("batch_dt").alias("batches"),
        F.min("batch_dt").alias("first_batch_dt"), F.max("batch_dt").alias("last_batch_dt"),
        F.min("line_id").alias("first_line_id"))
    return g.where(F.col("copies") >= 2)


def txnno_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Transaction numbers that arrive with differing contents."""
    # Rows are dealt by txnno once; the distinct contents, their count per txnno and the
    # final aggregation all work within that partitioning.
    t = transaction_text_parse(spark, base).where(F.col("txnno").isNotNull()).repartition("txnno")
    per_content = t.groupBy("txnno", *CONTENT).agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"))
    counted = per_content.withColumn(
        "versions", F.count(F.lit(1)).over(Window.partitionBy("txnno")))
    conflicts = counted.where(F.col("versions") >= 2)
    return conflicts.groupBy("txnno").agg(
        F.first("versions").cast("bigint").alias("versions"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.min("_first").alias("first_landed"), F.max("_last").alias("last_landed"),
        F.array_sort(F.collect_set("amount")).alias("amounts"))


def txndate_format_profile(spark: SparkSession, base: str) -> DataFrame:
    """Date layouts found in landed lines per batch."""
    t = transaction_text_parse(spark, base)
    k = t.select("batch_dt", records.date_format_kind("txndate").alias("k"))
    return k.groupBy("batch_dt", F.col("k.format").alias("format")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("k.date").alias("min_date"),
        F.max("k.date").alias("max_date"))


def value_variants_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw spellings of category, state and spendby with their normalised values."""
    t = transaction_text_parse(spark, base)
    stacked = t.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in LOWERED
    ])).alias("s")).select("s.*").where(F.col("raw_value").isNotNull())
    g = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select("column_name", "raw_value",
                    F.lower(records.normalized("raw_value")).alias("normalized"), "n_rows")


def batch_landing_lag(spark: SparkSession, base: str) -> DataFrame:
    """When each batch's lines landed and how many landed more than a day late."""
    t = feeds.txn_feed(spark, base)
    cutoff = F.to_timestamp(F.date_add(F.to_date("batch_dt"), 2))
    return t.groupBy("batch_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count(F.when(F.col("landed_at") >= cutoff, 1)).alias("late_lines"))


def batch_line_counts(txn_feed: DataFrame) -> DataFrame:
    return txn_feed.groupBy("batch_dt").agg(F.count(F.lit(1)).alias("lines"))


def daily_volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Batches whose line count departs strongly from the mean of the up to seven
    preceding batches present. One row per batch, so the window is small."""
    c = batch_line_counts(feeds.txn_feed(spark, base))
    w = Window.orderBy("batch_dt").rowsBetween(-7, -1)
    b = c.withColumn("baseline", F.avg("lines").over(w))
    ratio = F.col("lines") / F.col("baseline")
    return b.select("batch_dt", "lines", "baseline", ratio.alias("ratio"),
                    F.coalesce((ratio < 0.5) | (ratio > 1.5), F.lit(False)).alias("flagged"))


def late_transactions(spark: SparkSession, base: str, min_days: int = 2) -> DataFrame:
    """Curated transactions that landed in a batch ``min_days`` or more after their
    purchase date."""
    t = curated(spark, base).where(F.col("txn_date").isNotNull())
    days = F.datediff(F.to_date("batch_dt"), F.col("txn_date"))
    return t.select("txnno", "txn_date", "batch_dt", days.alias("days_late"), "amount") \
        .where(F.col("days_late") >= min_days)


def heavy_customers(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Customer numbers holding at least ``share`` of all curated transactions."""
    t = curated(spark, base)
    total = t.agg(F.count(F.lit(1)).alias("_n"))
    g = t.where(F.col("custno").isNotNull()).groupBy("custno").agg(
        F.count(F.lit(1)).alias("txns"))
    return (g.crossJoin(F.broadcast(total))
            .where(F.col("txns") >= F.lit(share) * F.col("_n"))
            .select("custno", "txns", (F.col("txns") / F.col("_n")).alias("share")))


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = (
    "batch_landing_lag",
    "daily_volume_anomalies",
    "heavy_customers",
    "late_transactions",
    "transaction_duplicate_lines",
    "transaction_text_parse",
    "transactions_curated",
    "txndate_format_profile",
    "txnno_conflicts",
    "value_variants_report",
)
