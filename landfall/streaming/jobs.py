"""Structured Streaming versions of the ingest, aggregation, dedup and merge jobs.

Every job reads a folder of landed files as a stream, keeps its progress in a
checkpoint folder, and writes so that a micro-batch replayed after a failure changes
nothing: each batch is written under a folder named by its batch id, which a replay replaces
or takes up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from landfall import schemas, workspace
from landfall.functions import records
from landfall.plans import customers as cust_plans
from landfall.sinks import tables

TXN_FEED_SCHEMA = "line_id bigint, batch_dt string, landed_at timestamp_ntz, line string"
CUST_FEED_SCHEMA = ("line_id bigint, file_name string, line_no int, "
                    "delivered_at timestamp_ntz, line string")
LANDING_SCHEMA = ("object_id bigint, area string, path string, name string, is_dir boolean, "
                  "size_bytes bigint, modified_at timestamp_ntz")


def file_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int = 1
                ) -> DataFrame:
    """Landed Parquet files read as a stream, oldest file first, however old a file is when
    it arrives."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", "36500d")
            .parquet(source))


def run_to_end(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process everything that has landed, then stop. Keys seen so far are kept by RocksDB, on
    the executors' disks rather than in their memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
    finally:
        spark.conf.set(setting, before)


# ------------------------------------------------------------------------ ingest

def txn_ingest(spark: SparkSession, source: str, table: str, location: str, checkpoint: str,
               files_per_trigger: int = 1) -> None:
    """Decode landed transaction lines and append them to the history by batch date.

    The history is the one that the daily loads append to. A micro-batch is written beside
    the checkpoint first and its finished files are then moved into the partitions. A repeated
    micro-batch moves what is left of those same files, so no line is lost or doubled."""
    tables.ensure_history_table(spark, table, location)

    def append(batch: DataFrame, batch_id: int) -> None:
        written = f"{checkpoint}/written/{batch_id}"
        if not workspace.exists(spark, f"{written}/_SUCCESS"):
            (batch.hint("rebalance", "load_dt").write.mode("overwrite").partitionBy("load_dt")
             .option("lineSep", "\n").text(written))
        tables.join_partitions(spark, written, table, location)

    s = file_stream(spark, source, TXN_FEED_SCHEMA, files_per_trigger)
    rows = records.decode_transactions(s, "line", ["batch_dt"]).withColumnRenamed(
        "batch_dt", "load_dt")
    out = rows.select(records.history_text().alias("value"), "load_dt")
    run_to_end(spark, out.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))


# -------------------------------------------------------------- daily aggregates

def _normalized_rows(typed: DataFrame) -> DataFrame:
    """Typed rows normalised as in the curated table, without collapsing re-sends."""
    out = {c: records.normalized(F.col(c)) for c in ("txndate", "category")}
    return typed.select(
        "txnno", records.transaction_date(out["txndate"]).alias("txn_date"),
        F.lower(out["category"]).alias("category"), "amount")


def daily_spend(spark: SparkSession, source: str, out: str, checkpoint: str,
                lateness: str = "90 days", files_per_trigger: int = 1) -> None:
    """Running daily sales per category; purchases up to ``lateness`` behind the latest
    purchase date seen are accepted, older state is evicted by the watermark.

    Each micro-batch emits the groups it changed (update mode); they are written under
    the batch's id, and the result table is the newest version of every group."""
    s = file_stream(spark, source, TXN_FEED_SCHEMA, files_per_trigger)
    typed = records.decode_transactions(s, "line", [])
    rows = _normalized_rows(typed).where(F.col("txnno").isNotNull()
                                         & F.col("txn_date").isNotNull())
    rows = rows.withColumn("event_time", F.col("txn_date").cast("timestamp"))
    agg = (rows.withWatermark("event_time", lateness)
           .groupBy("event_time", "category")
           .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total_amount")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{out}/updates/batch_id={batch_id}"))

    run_to_end(spark, agg.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", checkpoint))


def read_daily_spend(spark: SparkSession, out: str) -> DataFrame:
    u = spark.read.parquet(f"{out}/updates")
    latest = u.groupBy("event_time", "category").agg(
        F.max_by(F.struct("txns", "total_amount"), "batch_id").alias("v"))
    return latest.select(F.to_date("event_time").alias("txn_date"), "category",
                         F.col("v.txns").alias("txns"), F.col("v.total_amount").alias("total_amount"))


# -------------------------------------------------------------------- first seen

def earliest_per_key(df: DataFrame, key: str, order: list[str], out: str,
                     checkpoint: str) -> None:
    """Keep, for every ``key`` across the whole stream, its earliest row by ``order``.

    A streaming aggregation holds one row per key in checkpointed state (no watermark,
    so nothing is forgotten); each micro-batch emits the keys it touched with their
    earliest row so far (update mode) under a folder named by the batch id, so a
    replayed batch rewrites the same folder. Partial aggregation runs in the JVM
    before the shuffle, so re-sent copies collapse early."""
    values = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.min(F.struct(*order, *[c for c in values if c not in order])).alias("_first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(key, "_first.*").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    run_to_end(df.sparkSession, agg.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", checkpoint))


def read_earliest(spark: SparkSession, out: str, key: str, columns: list[str]) -> DataFrame:
    """The result table: the newest emitted row of every key (its earliest line)."""
    u = spark.read.parquet(out)
    rest = [c for c in columns if c != key]
    latest = u.groupBy(key).agg(F.max_by(F.struct(*rest), "batch_id").alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in rest]).select(*columns)


DEDUP_COLUMNS = ["line_id", "batch_dt", "landed_at", *schemas.TRANSACTION_FIELDS]


def txn_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
              files_per_trigger: int = 1) -> None:
    """Drop re-sent transactions: only the first line of each transaction number."""
    s = file_stream(spark, source, TXN_FEED_SCHEMA, files_per_trigger)
    typed = records.decode_transactions(s, "line", ["line_id", "batch_dt", "landed_at"]) \
        .where(F.col("txnno").isNotNull())
    earliest_per_key(typed.select(*DEDUP_COLUMNS), "txnno", ["landed_at", "line_id"],
                     out, checkpoint)


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    return read_earliest(spark, out, "txnno", DEDUP_COLUMNS)


ARRIVAL_COLUMNS = ["name", "nominal_date", "arrived_at", "is_dir", "on_time"]


def arrival_monitor(spark: SparkSession, source: str, out: str, checkpoint: str,
                    files_per_trigger: int = 1) -> None:
    """Report each daily customer file once, as it first appears in the inbound area."""
    s = file_stream(spark, source, LANDING_SCHEMA, files_per_trigger)
    nominal = records.daily_file_date("name")
    daily = s.where(F.col("area") == "inbound").select(
        "name", F.col("modified_at").alias("arrived_at"), "object_id", "is_dir",
        nominal.alias("nominal_date")).where(F.col("nominal_date").isNotNull())
    earliest_per_key(daily, "name", ["arrived_at", "object_id"], out, checkpoint)


def read_arrivals(spark: SparkSession, out: str) -> DataFrame:
    first = read_earliest(spark, out, "name", ["name", "arrived_at", "object_id", "is_dir",
                                                "nominal_date"])
    return first.select("name", "nominal_date", "arrived_at", "is_dir",
                        (F.to_date("arrived_at") <= F.col("nominal_date")).alias("on_time"))


# ------------------------------------------------------------------ customer merge

UPDATES = ("id int, custfname string, custlname string, custage smallint, custprofession string, "
           "delivered_at timestamp_ntz, line_id bigint, file_name string")


def customer_merge_stream(spark: SparkSession, source: str, master: DataFrame, out: str,
                          checkpoint: str, files_per_trigger: int = 1) -> None:
    """Merge landed customer lines into the customer table as they land.

    A micro-batch keeps the newest version that it brings of each customer, in a folder of its own,
    and puts malformed lines into quarantine. A repeated micro-batch replaces its folders, so it
    changes nothing. ``read_merged`` gives the table as of the last one. From time to time,
    ``publish_merged`` writes it out; a stream with a new ``out`` can start from that."""
    if not workspace.exists(spark, f"{out}/start/_SUCCESS"):
        master.write.mode("overwrite").parquet(f"{out}/start")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Each line is decoded once; the quarantine and the records both read that copy.
        staged = f"{out}/incoming/batch_id={batch_id}"
        cols = ["line_id", "file_name", "delivered_at", "line"]
        records.decode_customer_lines(batch.select(*cols), "line", cols) \
            .write.mode("overwrite").parquet(staged)
        decoded = spark.read.parquet(staged).where(~F.col("blank"))
        (decoded.where(F.col("reason").isNotNull())
         .select("line_id", "file_name", "line", "field_count", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        valid = decoded.where(F.col("reason").isNull() & F.col("id").isNotNull()
                              & F.col("file_name").rlike(cust_plans.DELIVERY_NAME))
        newest = valid.groupBy("id").agg(F.max(F.struct(
            "delivered_at", "line_id", *cust_plans.VALUES, "file_name")).alias("v"))
        newest.select("id", "v.*").write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    s = file_stream(spark, source, CUST_FEED_SCHEMA, files_per_trigger)
    run_to_end(spark, s.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def read_merged(spark: SparkSession, out: str) -> DataFrame:
    """The customer table as of the last finished micro-batch."""
    updates = f"{out}/updates"
    delivered = spark.read.schema(UPDATES).parquet(updates) if workspace.exists(spark, updates) \
        else spark.createDataFrame([], UPDATES)
    return cust_plans.merged_versions(spark.read.parquet(f"{out}/start"), delivered)


def publish_merged(spark: SparkSession, out: str, name: str, versions_db: str) -> str:
    """Write the streamed customer table, partitioned by age, and show it as ``name`` in one
    catalog step."""
    return tables.publish_partitioned_version(spark, read_merged(spark, out), name, "custage", versions_db)
