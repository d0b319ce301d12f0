"""Feed and load monitoring: delivery counts and quality, arrival of daily files,
landing-area decoys and the status log of the daily transaction loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions import records
from landfall.plans import customers, transactions
from landfall.sources import feeds

DAILY_FILE = r"^custs_[0-9]{6}$"
SPAN_START, SPAN_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def _calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


# ------------------------------------------------------------------ delivery counts

def delivery_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines, non-blank lines and distinct texts per customer delivery and per batch."""
    def counts(df: DataFrame, feed: str, name: str) -> DataFrame:
        return df.groupBy(F.col(name).alias("name")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(~records.is_blank_record("line"), 1)).alias("nonempty"),
            F.count_distinct("line").alias("distinct_lines"),
        ).select(F.lit(feed).alias("feed"), "name", "lines", "nonempty", "distinct_lines")
    return counts(feeds.cust_feed(spark, base), "customers", "file_name").unionByName(
        counts(feeds.txn_feed(spark, base), "transactions", "batch_dt"))


def delivery_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Blank, kept and rejected lines per customer delivery, one decode per line."""
    f = feeds.cust_feed(spark, base)
    r = records.decode_customer_lines(f.select("file_name", "line"), "line", ["file_name"])
    g = r.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank"),
        F.count(F.when(~F.col("blank") & F.col("reason").isNull(), 1)).alias("kept"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
    denom = F.col("lines") - F.col("blank")
    return g.withColumn("reject_rate", F.when(denom != 0, F.col("rejected") / denom))


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls and blank strings per column per batch (transactions) or delivery
    (customers). Each feed is read once into one wide aggregation per day (partial
    counts per task); only the small per-day result is unpivoted into rows."""
    blank_chars = r"^[ \t\r]*$"

    def profile(df: DataFrame, dataset: str, day: str, schema) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for fld in schema.fields:
            aggs.append(F.count(F.when(F.col(fld.name).isNull(), 1)).alias(f"{fld.name}__n"))
            blank = (F.count(F.when(F.col(fld.name).rlike(blank_chars), 1))
                     if fld.dataType.typeName() == "string" else F.lit(0).cast("bigint"))
            aggs.append(blank.alias(f"{fld.name}__b"))
        wide = df.groupBy(F.col(day).alias("day")).agg(*aggs)
        cells = [F.struct(F.lit(fld.name).alias("column_name"),
                          F.col(f"{fld.name}__n").alias("nulls"),
                          F.col(f"{fld.name}__b").alias("blanks")) for fld in schema.fields]
        long = wide.select("day", "n_rows", F.explode(F.array(*cells)).alias("c"))
        return long.select(F.lit(dataset).alias("dataset"), "day", "c.column_name", "n_rows",
                           "c.nulls", "c.blanks")

    t = transactions.transaction_text_parse(spark, base)
    c = customers.customer_typed_parse(spark, base)
    return profile(t, "transactions", "batch_dt", schemas.TRANSACTION).unionByName(
        profile(c, "customers", "file_name", schemas.CUSTOMER))


# ---------------------------------------------------------------------- landing area

def landing_decoys(spark: SparkSession, base: str) -> DataFrame:
    """Inbound objects the dated arrival check ignores, with why."""
    lf = feeds.landing_files(spark, base).where(F.col("area") == "inbound")
    n = F.col("name")
    decoy = lf.where(~((n == "custs") | n.rlike(DAILY_FILE)))
    reason = (F.when(n.endswith(".tmp"), F.lit("tmp_upload"))
              .when(n.startswith("custs_"), F.lit("wrong_date_format"))
              .otherwise(F.lit("other")))
    return decoy.select("object_id", "path", "name", "size_bytes", "modified_at",
                        reason.alias("reason"))


def arrivals(landing_files: DataFrame) -> DataFrame:
    """The latest inbound object per exact name."""
    lf = landing_files.where(F.col("area") == "inbound")
    latest = lf.groupBy("name").agg(
        F.max(F.struct("modified_at", "object_id", "is_dir")).alias("o"))
    return latest.select("name", F.col("o.is_dir").alias("is_dir"),
                         F.col("o.modified_at").alias("arrived_at"))


def dated_file_arrival(spark: SparkSession, base: str, start: dt.date = SPAN_START,
                       end: dt.date = SPAN_END) -> DataFrame:
    """For each day, whether that day's customer file has arrived, and its lines."""
    days = _calendar(spark, start, end, "run_date").withColumn(
        "expected_name", F.concat(F.lit("custs_"), F.date_format("run_date", "MMddyy")))
    arr = arrivals(feeds.landing_files(spark, base))
    lines = feeds.cust_feed(spark, base).groupBy(F.col("file_name").alias("expected_name")) \
        .agg(F.count(F.lit(1)).alias("line_count"))
    j = (days.join(arr, days.expected_name == arr.name, "left")
         .join(lines, "expected_name", "left"))
    return j.select("run_date", "expected_name", F.col("name").isNotNull().alias("arrived"),
                    "is_dir", "arrived_at",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Daily customer files whose first line landed after the date they are named for."""
    f = feeds.cust_feed(spark, base).where(F.col("file_name").rlike(DAILY_FILE))
    g = f.groupBy("file_name").agg(
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"), F.count(F.lit(1)).alias("lines"))
    nominal = records.daily_file_date("file_name")
    out = g.select("file_name", nominal.alias("nominal_date"), "first_delivered",
                   "last_delivered", "lines").where(F.col("nominal_date").isNotNull())
    out = out.withColumn("days_late",
                         F.datediff(F.to_date("first_delivered"), F.col("nominal_date")))
    return out.where(F.col("days_late") > 0).select(
        "file_name", "nominal_date", "first_delivered", "last_delivered", "days_late", "lines")


# ----------------------------------------------------------------------- load log

def distinct_entries(load_log: DataFrame) -> DataFrame:
    """Log entries written twice count once."""
    return load_log.dropDuplicates(["entry_id"])


def done_dates(log: DataFrame) -> DataFrame:
    """Load dates for which one run logged 'ok' for both its load and insert steps."""
    per_run = log.groupBy("load_dt", "run_id").agg(
        F.max(((F.col("step") == "load") & (F.col("status") == "ok")).cast("int")).alias("_l"),
        F.max(((F.col("step") == "insert") & (F.col("status") == "ok")).cast("int")).alias("_i"))
    return per_run.groupBy("load_dt").agg(
        F.max((F.col("_l") + F.col("_i") == 2).cast("int")).cast("boolean").alias("done"))


def load_run_summary(spark: SparkSession, base: str) -> DataFrame:
    log = distinct_entries(feeds.load_log(spark, base))
    runs_ok = log.groupBy("load_dt", "run_id").agg(
        F.min((F.col("status") == "ok").cast("int")).alias("_all_ok"))
    g = log.groupBy("load_dt").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.when(F.col("status") == "error", 1)).alias("failed_steps"),
        F.max(F.struct("logged_at", "run_id")).alias("_last"),
        F.min("logged_at").alias("first_logged"), F.max("logged_at").alias("last_logged"))
    g = g.select("*", F.col("_last.run_id").alias("last_run_id")).drop("_last")
    j = (g.join(runs_ok.withColumnRenamed("run_id", "last_run_id"), ["load_dt", "last_run_id"])
         .join(done_dates(log), "load_dt"))
    return j.select("load_dt", "runs", "failed_steps", "last_run_id",
                    F.when(F.col("_all_ok") == 1, F.lit("ok")).otherwise(F.lit("error"))
                    .alias("last_status"), "done", "first_logged", "last_logged")


def missing_load_dates(spark: SparkSession, base: str, start: dt.date = SPAN_START,
                       end: dt.date = SPAN_END) -> DataFrame:
    log = distinct_entries(feeds.load_log(spark, base))
    days = _calendar(spark, start, end, "d").select(
        F.date_format("d", "yyyy-MM-dd").alias("load_dt"))
    done = done_dates(log)
    batches = feeds.txn_feed(spark, base).select(F.col("batch_dt").alias("load_dt")).distinct() \
        .withColumn("has_batch", F.lit(True))
    folders = (feeds.landing_files(spark, base).where(F.col("area") == "staging")
               .select(F.col("name").alias("load_dt")).distinct()
               .withColumn("has_folder", F.lit(True)))
    logged = log.select("load_dt").distinct().withColumn("logged", F.lit(True))
    j = (days.join(done, "load_dt", "left").join(batches, "load_dt", "left")
         .join(folders, "load_dt", "left").join(logged, "load_dt", "left"))
    return j.where(~F.coalesce("done", F.lit(False))).select(
        "load_dt", *[F.coalesce(c, F.lit(False)).alias(c)
                     for c in ("has_batch", "has_folder", "logged")])


def stale_staging_appends(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose load step failed while their insert step succeeded: the insert
    appended whatever staging still held under that run's load date."""
    log = distinct_entries(feeds.load_log(spark, base))
    steps = log.where(F.col("step").isin("load", "insert")).groupBy("run_id", "step").agg(
        F.max(F.struct("logged_at", "entry_id", "status", "load_dt")).alias("e"))
    load = steps.where(F.col("step") == "load").select(
        "run_id", F.col("e.status").alias("load_status"), F.col("e.load_dt").alias("load_dt"),
        F.col("e.logged_at").alias("load_logged_at"))
    ins = steps.where(F.col("step") == "insert").select(
        "run_id", F.col("e.status").alias("insert_status"),
        F.col("e.logged_at").alias("insert_logged_at"))
    j = load.join(ins, "run_id")
    return j.where((F.col("load_status") == "error") & (F.col("insert_status") == "ok")) \
        .select("run_id", "load_dt", "load_logged_at", "insert_logged_at")


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = (
    "column_null_profile",
    "dated_file_arrival",
    "delivery_quality_summary",
    "delivery_row_counts",
    "landing_decoys",
    "late_deliveries",
    "load_run_summary",
    "missing_load_dates",
    "stale_staging_appends",
)
