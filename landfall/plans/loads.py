"""Whole-history transaction loads: rebuild, resume after a stop, reconciliation,
partition text rendering and compaction of landed batches.

These jobs load many dates in one Spark job: rows carry their load date and one
dynamic-partition write replaces exactly the partitions present, instead of one job
per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas, workspace
from landfall.functions import records
from landfall.plans import monitoring
from landfall.sinks import tables


def history_rows_of(lines: DataFrame) -> DataFrame:
    """Landed lines (``batch_dt``, ``line``) decoded into history rows, load_dt last."""
    d = records.decode_transactions(lines, "line", ["batch_dt"])
    return d.select(*schemas.TRANSACTION_FIELDS, F.col("batch_dt").alias("load_dt"))


def rebuild_history(spark: SparkSession, lines: DataFrame, table: str, location: str) -> None:
    """Load every batch into its own partition, replacing each partition written, so a
    rerun gives the same table and no partition is doubled."""
    tables.external_partition_append(spark, history_rows_of(lines), table, location,
                                     replace=True, many_dates=True)


LOG_COLUMNS = ["entry_id", "run_id", "job", "load_dt", "step", "status", "logged_at", "message"]


def resume_loads(spark: SparkSession, lines: DataFrame, log_table: str, table: str,
                 location: str, job: str = "transactions_resume", dates_per_step: int = 8
                 ) -> DataFrame:
    """Load every landed batch whose load never completed according to ``log_table``, in date
    order. Returns the dates loaded (empty when there was nothing to resume).

    Each step replaces the partitions of ``dates_per_step`` dates in one job and logs them as
    done, so a stopped resume goes on from there. With 1, every date is logged by itself, at the
    price of a job each."""
    log = monitoring.distinct_entries(spark.read.table(log_table))
    done = monitoring.done_dates(log).where(F.col("done")).select(
        F.col("load_dt").alias("batch_dt"))
    dates = lines.select("batch_dt").distinct().join(done, "batch_dt", "left_anti")
    todo = sorted(r[0] for r in dates.where("batch_dt is not null").collect())
    last = log.agg(F.max("entry_id"), F.max("run_id")).first()
    entry, run = last[0] or 0, last[1] or 0
    for at in range(0, len(todo), dates_per_step):
        step = todo[at:at + dates_per_step]
        tables.external_partition_append(
            spark, history_rows_of(lines.where(F.col("batch_dt").isin(step))), table, location,
            replace=True, many_dates=True)
        rows = [(entry + 2 * i + k, run + i, job, day, part, "ok", "resumed load")
                for i, day in enumerate(step, at + 1) for k, part in ((-1, "load"), (0, "insert"))]
        spark.createDataFrame(
            rows, "entry_id long, run_id long, job string, load_dt string, step string, "
                  "status string, message string").withColumn(
            "logged_at", F.current_timestamp()).select(*LOG_COLUMNS).coalesce(1).write.mode(
            "append").insertInto(log_table)
    return spark.createDataFrame([(day,) for day in todo], "load_dt string")


def batch_reconciliation(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Per load date: landed lines against the rows its history partition holds, the
    latter counted by re-reading the table."""
    src = lines.groupBy(F.col("batch_dt").alias("load_dt")).agg(
        F.count(F.lit(1)).alias("source_rows"))
    tgt = spark.read.table(table).groupBy("load_dt").agg(F.count(F.lit(1)).alias("target_rows"))
    j = src.join(tgt, "load_dt", "full")
    return j.select("load_dt", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("target_rows", F.lit(0)).alias("target_rows")) \
        .withColumn("matched", F.col("source_rows") == F.col("target_rows"))


def partition_text(spark: SparkSession, table: str, load_dt: str) -> DataFrame:
    """The lines of one history partition's files, exactly as stored."""
    return spark.read.table(table).where(F.col("load_dt") == load_dt).select(F.col("value").alias("text"))


def _batch_number(batches: list[str]) -> Column:
    """The place of a line's batch folder in ``batches``, from 1. Paths come URL-encoded, and
    folder names may hold any character."""
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    name = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return F.array_position(F.array(*(F.lit(b) for b in batches)), name)


def compact_batches(spark: SparkSession, staging: str, keep_root: str, n: int = 1) -> list[str]:
    """Rewrite every batch folder under ``staging`` into exactly ``n`` files.

    All batches are rewritten by one job into a new folder, one task per (batch, part)
    so each part is one file. Only after that job has completed is each batch folder
    swapped for its rewritten one; the replaced originals are moved under ``keep_root``
    (kept, for a retention job), never deleted. Returns the batches rewritten.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    batches = [b for b in workspace.list_dirs(spark, staging) if not b.startswith(("_", "."))]
    if not batches:
        return []
    lines = (spark.read.option("lineSep", "\n").text(f"{staging.rstrip('/')}/*")
             .select(_batch_number(batches).alias("batch"), "value").where("batch > 0"))
    out = workspace.run_folder(spark, "compaction")
    if n == 1:
        # One task per batch writes the batch's single file.
        (lines.repartition("batch").write.partitionBy("batch").option("maxRecordsPerFile", 0)
         .option("lineSep", "\n").text(out))
    else:
        part = F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
        (lines.withColumn("part", part).repartition("batch", "part").write
         .partitionBy("batch", "part").option("maxRecordsPerFile", 0).option("lineSep", "\n").text(out))
    written = set(workspace.list_names(spark, out))
    done = []
    for number, b in enumerate(batches, 1):
        new_dir = f"{out}/batch={number}"
        if n > 1 or f"batch={number}" not in written:
            ready = f"{out}/ready/{b}"
            workspace.mkdirs(spark, ready)
            for k in range(n):
                pdir = f"{new_dir}/part={k}" if n > 1 else new_dir
                names = workspace.data_files(spark, pdir)
                if names:
                    workspace.rename(spark, f"{pdir}/{names[0]}", f"{ready}/part-{k:05d}.txt")
                else:
                    workspace.touch(spark, f"{ready}/part-{k:05d}.txt")
            new_dir = ready
        workspace.rename(spark, f"{staging}/{b}", f"{keep_root}/{b}")
        workspace.rename(spark, new_dir, f"{staging}/{b}")
        done.append(b)
    return done


def read_batches(spark: SparkSession, staging: str) -> DataFrame:
    return (spark.read.option("lineSep", "\n").text(f"{staging.rstrip('/')}/*")
            .select(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
                    .alias("batch_dt"), F.col("value").alias("line")))
