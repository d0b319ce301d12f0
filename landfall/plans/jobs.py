"""Table-load, export and history jobs run straight from the feed tables.

Each function takes ``(spark, base)``, writes into a fresh run folder under the shared
checkpoint folder (its own database, warehouse and export area), and returns what it
wrote, re-read from the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas, workspace
from landfall.functions import stamps
from landfall.plans import customers, loads, pipelines
from landfall.sinks import files as file_sinks
from landfall.sinks import tables
from landfall.sources import feeds

DEFAULT_RUN_TS = dt.datetime(2024, 3, 5, 14, 7, 9, 876000)
#: What dated and ranged jobs take where their caller gives nothing.
DEFAULTS = {"run_ts": "2024-03-05 14:07:09.876", "run_date": "2024-03-05", "load_dt": "2024-03-05",
            "lo": "30", "hi": "39", "from_dt": "2024-03-01", "to_dt": "2024-03-31"}


class RunArea:
    """A fresh folder, database and history location for one run of one job."""

    def __init__(self, spark: SparkSession, label: str):
        self.root = workspace.run_folder(spark, label)
        self.db = tables.ensure_database(spark, workspace.unique_name("landfall_"),
                                         f"{self.root}/warehouse")
        self.out = f"{self.root}/out"

    def table(self, name: str) -> str:
        return f"`{self.db}`.`{name}`"


def extract_records(spark: SparkSession, base: str) -> DataFrame:
    """Valid records of the full customer extract (file ``custs``)."""
    f = feeds.cust_feed(spark, base).where(F.col("file_name") == "custs")
    return customers.typed_delivery_records(f).select(*schemas.CUSTOMER_FIELDS)


def load_age_partitioned(spark: SparkSession, base: str, area: RunArea) -> str:
    t = area.table("cust_info")
    tables.table_overwrite_partitioned(extract_records(spark, base), t, "custage")
    return t


def age_partition_inventory(spark: SparkSession, base: str) -> DataFrame:
    """The age partitions the partitioned customer load creates, with row counts."""
    area = RunArea(spark, "age_partitions")
    return pipelines.age_partitions(spark, load_age_partitioned(spark, base, area))


def customers_by_age_range(spark: SparkSession, base: str, lo: int = 30, hi: int = 39) -> DataFrame:
    """Customers of an age range read from the age-partitioned table, pruned to the
    partitions in range."""
    area = RunArea(spark, "age_range")
    return pipelines.customers_by_age_range(spark, load_age_partitioned(spark, base, area), lo, hi)


def customer_json_export(spark: SparkSession, base: str, run_ts=DEFAULT_RUN_TS,
                         n: int = 2) -> DataFrame:
    """Current customers exported as JSON Lines under ``cust_output_json_<stamp>``;
    the result holds each written object text with its id, re-read from the files."""
    area = RunArea(spark, "json_export")
    cur = customers.current_customers(spark, base).select(*schemas.CUSTOMER_TABLE_ORDER)
    path = file_sinks.stamped_export(
        cur, area.out, "cust_output_json_", run_ts, "run",
        lambda df, p: file_sinks.json_write_sharded(df, p, n, "errorifexists"))
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.get_json_object("value", "$.id").cast("int").alias("id"),
                       F.col("value").alias("json"))


def _history(spark: SparkSession, base: str, area: RunArea) -> tuple[str, str]:
    table, location = area.table("ext_transactions"), f"{area.root}/history"
    loads.rebuild_history(spark, feeds.txn_feed(spark, base).select("batch_dt", "line"),
                          table, location)
    return table, location


def transactions_history_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """The whole history rebuilt from all landed batches, one partition per date."""
    area = RunArea(spark, "history")
    table, _ = _history(spark, base, area)
    return pipelines.history_rows(spark, table)


def batch_reconciliation(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Landed lines against the rows that the history holds, by load date. Without a history
    ``table``, one is built first."""
    table = table or _history(spark, base, RunArea(spark, "reconcile"))[0]
    return loads.batch_reconciliation(spark, feeds.txn_feed(spark, base), table)


def history_date_range_read(spark: SparkSession, base: str, from_dt: str = "2024-03-01",
                            to_dt: str = "2024-03-31", table: str | None = None) -> DataFrame:
    """The history's rows of a range of load dates. Only their partitions are read. Without a
    history ``table``, one is built first from the batches in that range."""
    if table is None:
        area = RunArea(spark, "history_range")
        table = area.table("ext_transactions")
        batches = feeds.txn_feed(spark, base).where(F.col("batch_dt").between(from_dt, to_dt))
        loads.rebuild_history(spark, batches.select("batch_dt", "line"), table, f"{area.root}/history")
    return pipelines.history_between(spark, table, from_dt, to_dt)


def history_partition_text(spark: SparkSession, base: str, load_dt: str = "2024-03-05") -> DataFrame:
    """One load date's history partition, written and then read as the stored text."""
    stamps.load_date(load_dt)
    area = RunArea(spark, "partition_text")
    table, location = area.table("ext_transactions"), f"{area.root}/history"
    batch = feeds.txn_feed(spark, base).where(F.col("batch_dt") == load_dt)
    tables.external_partition_append(spark, loads.history_rows_of(batch.select("batch_dt", "line")),
                                     table, location)
    return loads.partition_text(spark, table, load_dt)


def transactions_load_resume(spark: SparkSession, base: str) -> DataFrame:
    """Resume the daily loads after a stop: every landed batch not logged as done is
    loaded into its own partition and logged; the rows written are returned."""
    area = RunArea(spark, "resume")
    log_table = area.table("load_log")
    feeds.load_log(spark, base).select(*loads.LOG_COLUMNS).write.saveAsTable(log_table)
    table, location = area.table("ext_transactions"), f"{area.root}/history"
    tables.ensure_history_table(spark, table, location)
    loaded = loads.resume_loads(spark, feeds.txn_feed(spark, base).select("batch_dt", "line"),
                                log_table, table, location)
    return pipelines.history_rows(spark, table).join(loaded, "load_dt", "left_semi") \
        .select(*schemas.HISTORY_FIELDS)


def run_parameters(spark: SparkSession, base: str) -> DataFrame:
    """The default of every dated or ranged parameter, and how many input rows it selects: an empty
    run shows here first. The run time selects none, as it only names outputs."""
    batch, age = F.col("batch_dt"), F.col("custage")
    of_day = F.count_if(batch == DEFAULTS["load_dt"]).alias("load_dt")
    in_range = F.count_if(batch.between(DEFAULTS["from_dt"], DEFAULTS["to_dt"]))
    aged = extract_records(spark, base).agg(F.count_if(age.between(int(DEFAULTS["lo"]), int(DEFAULTS["hi"]))).alias("lo"))
    delivered = feeds.cust_feed(spark, base).agg(F.count_if(
        F.col("file_name") == stamps.daily_name(DEFAULTS["run_date"])).alias("run_date"))
    landed = feeds.txn_feed(spark, base).agg(of_day, in_range.alias("from_dt"))
    counts = delivered.crossJoin(landed).crossJoin(aged).withColumns(  # one row each
        {"hi": F.col("lo"), "to_dt": F.col("from_dt"), "run_ts": F.lit(None).cast("bigint")})
    return counts.select(F.explode(F.array(*(F.struct(
        F.lit(name).alias("parameter"), F.lit(value).alias("value"), F.col(name).alias("input_rows"))
        for name, value in DEFAULTS.items()))).alias("row")).select("row.*")


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = (
    "age_partition_inventory",
    "batch_reconciliation",
    "customer_json_export",
    "customers_by_age_range",
    "history_date_range_read",
    "history_partition_text",
    "run_parameters",
    "transactions_history_rebuild",
    "transactions_load_resume",
)
