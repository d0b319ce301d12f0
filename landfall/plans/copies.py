"""Untyped copies of landed records: transfer under another separator, what an untyped read
loses, what a copy alters, and sales that the text-table reading misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions import delimited, records
from landfall.operators import basic
from landfall.plans.jobs import RunArea
from landfall.sinks import tables
from landfall.sources import feeds

STATUS = "source_rows bigint, copy_rows bigint, rows_match boolean, contents_match boolean, target string"


# ------------------------------------------------------------------------- transfer

def landed_records(lines: DataFrame) -> DataFrame:
    """``batch_dt`` and ``fields``, all fields of every line that isn't empty."""
    return lines.where(~records.is_blank_record("line")).select(
        "batch_dt", delimited.landed_fields("line").alias("fields"))


def write_batches(batches: DataFrame, path: str, sep: str = "|") -> str:
    """Records (``batch_dt``, ``fields``) as one text file in a folder for each batch, with ``sep``
    between fields; fails if ``path`` exists."""
    text = batches.select("batch_dt", delimited.joined_fields("fields", sep).alias("value"))
    (text.repartition("batch_dt").write.mode("errorifexists").partitionBy("batch_dt")
     .option("maxRecordsPerFile", 0).option("lineSep", "\n").text(path))
    return path


def read_batches(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """What ``write_batches`` has written."""
    text = spark.read.schema("value string, batch_dt string").option("lineSep", "\n").text(path)
    return text.select("batch_dt", delimited.copied_fields("value", sep).alias("fields"))


def transfer_batches(spark: SparkSession, batches: DataFrame, path: str, sep: str = "|") -> DataFrame:
    """Write records to ``path`` and return them as read back. Raises if their number differs."""
    seen = Observation("transferred")
    write_batches(batches.observe(seen, F.count(F.lit(1)).alias("rows")), path, sep)
    copy = read_batches(spark, path, sep)
    if seen.get["rows"] != (found := copy.count()):
        raise RuntimeError(f"{path} holds {found} of {seen.get['rows']} records")
    return copy


def landed_batches_transfer(spark: SparkSession, base: str, sep: str = "|") -> DataFrame:
    """Copies all landed transaction batches untyped, with ``sep`` between fields, and reads the
    copy back. No column and no character is lost."""
    target = f"{RunArea(spark, 'transfer').out}/transactions"
    return transfer_batches(spark, landed_records(feeds.txn_feed(spark, base)), target, sep)


# --------------------------------------------------------------------- untyped reads

def read_losses(lines: DataFrame) -> DataFrame:
    """What an untyped read of each folder pads and cuts, from ``feed``, ``folder``, ``line_id`` and
    ``line``: ``width``, ``records``, ``padded``, ``cut`` and ``lost_values``.

    The read has as many columns as the folder's first record has fields. Records are counted by
    which of their fields are empty, of which there are few forms; so lines are split once, and
    a large folder is no burden for one task.
    """
    form = F.array_join(F.transform(delimited.landed_fields("line"), lambda f: F.when(f.isNull(), "0").otherwise("1")), "")
    folder = Window.partitionBy("feed", "folder")
    forms = lines.where(~records.is_blank_record("line")).select("feed", "folder", "line_id", form.alias("form")).groupBy(
        "feed", "folder", "form").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first"))
    size = F.length("form")
    forms = forms.withColumn("width", F.min(F.struct("first", size.alias("size"))).over(folder)["size"])
    rest = F.replace(F.substring("form", F.col("width") + 1, size), F.lit("0"))

    def total(value: Column) -> Column:
        return F.sum(value).cast("bigint")

    return forms.groupBy("feed", "folder", "width").agg(
        total(F.col("n")).alias("records"), total(F.when(size < F.col("width"), F.col("n")).otherwise(0)).alias("padded"),
        total(F.when(size > F.col("width"), F.col("n")).otherwise(0)).alias("cut"),
        total(F.col("n") * F.length(rest)).alias("lost_values"))


def untyped_read_loss(spark: SparkSession, base: str) -> DataFrame:
    """What an untyped read of each customer delivery and transaction batch would pad or cut."""
    both = [feed.select(F.lit(name).alias("feed"), F.col(folder).alias("folder"), "line_id", "line")
            for name, folder, feed in (("cust_feed", "file_name", feeds.cust_feed(spark, base)),
                                       ("txn_feed", "batch_dt", feeds.txn_feed(spark, base)))]
    return read_losses(both[0].unionByName(both[1]))


# ---------------------------------------------------------------- comparison of copies

def write_trimmed(rows: DataFrame, path: str) -> str:
    """Headerless CSV of string columns, as the exports write it: characters up to the space are
    taken off both ends of each value, and nothing else changes."""
    ends = "".join(map(chr, range(33)))
    fields = F.array(*(F.call_function("btrim", F.col(c), F.lit(ends)) for c in rows.columns))
    text = rows.select(fields.alias("fields")).select(delimited.joined_fields("fields", ",").alias("value"))
    text.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def read_trimmed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path).select(delimited.copied_fields("value", ",").alias("fields"))
    return text.select(*(F.get("fields", i).alias(c) for i, c in enumerate(columns)))


def differing_records(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Each distinct record that two frames with the same columns hold a different number of times,
    with ``source_rows`` and ``copy_rows``. Neither order nor layout matters."""
    sides = [side.select("*", F.lit(a).alias("_source"), F.lit(b).alias("_copy"))
             for side, a, b in ((source, 1, 0), (copy, 0, 1))]
    return sides[0].unionByName(sides[1]).groupBy(*source.columns).agg(
        F.sum("_source").alias("source_rows"), F.sum("_copy").alias("copy_rows")).where("source_rows <> copy_rows")


def reconcile_contents(source: DataFrame, copy: DataFrame, target: str = "") -> DataFrame:
    """One row that says whether two frames agree in their number of rows and in their contents,
    by a sum of hashes that ignores the order of rows."""
    def summary(rows: DataFrame, name: str) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.sum(
            F.xxhash64(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).cast("decimal(20,0)")).alias(name))

    both = summary(source, "source").crossJoin(summary(copy, "copy"))  # one row each
    return both.select("source_rows", "copy_rows", (F.col("source_rows") == F.col("copy_rows")).alias("rows_match"),
                       (F.col("source").eqNullSafe(F.col("copy")) & (F.col("source_rows") == F.col("copy_rows"))).alias(
                           "contents_match"), F.lit(target).alias("target"))


def copy_content_reconciliation(spark: SparkSession, base: str, status_table: str | None = None) -> DataFrame:
    """Copies all delivered customer records as the exports do, and lists those that the copy altered
    or lost. Whether row counts and contents agree is kept in ``status_table``."""
    area = RunArea(spark, "content")
    source = records.split_raw_customers(feeds.cust_feed(spark, base), "line", [])
    target = write_trimmed(source, f"{area.out}/custdata")
    copy = read_trimmed(spark, target, source.columns)
    tables.table_overwrite(reconcile_contents(source, copy, target), status_table or area.table("copy_status"))
    return differing_records(source, copy)


# --------------------------------------------------------------------------- salvage

def salvaged_transactions(lines: DataFrame) -> DataFrame:
    """Transactions whose values the text-table reading loses or shifts: ``line_id``, ``batch_dt``, the
    nine columns as repaired and normalised, and ``changed``, the columns that differ.

    The repaired reading minds quotes and takes spaces, tabs and carriage returns off all fields
    before they are typed. Lines without a transaction number give no row.
    """
    names, keep = schemas.TRANSACTION_FIELDS, ["line_id", "batch_dt"]

    def normal(rows: DataFrame) -> list[Column]:
        text = {c for c, kind in rows.select(*names).dtypes if kind == "string"}
        return [(F.lower(records.normalized(c)) if c in ("category", "state", "spendby") else records.normalized(c)
                 if c in text else F.col(c)).alias(c) for c in names]

    plain = records.decode_transactions(lines, "line", [*keep, "line"])
    plain = plain.select(*keep, "line", F.struct(*normal(plain)).alias("_plain"))
    cells = F.transform(delimited.landed_fields("line"), lambda f: F.call_function("btrim", f, F.lit(records.TRIMMED)))
    repaired = records.type_text_cells(plain.select(*keep, "_plain", cells.alias("_cells")), "_cells",
                                       schemas.TRANSACTION, [*keep, "_plain"])
    repaired = repaired.select(*keep, "_plain", *normal(repaired))
    changed = F.array_compact(F.array(*(
        F.when(basic.null_safe_differs(F.col(c), F.col(f"_plain.{c}")), F.lit(c)) for c in names)))
    found = repaired.select(*keep, *names, changed.alias("changed"))
    return records.emit_where(found, F.col("txnno").isNotNull() & (F.size("changed") > 0), keep, [*names, "changed"])


def transaction_line_salvage(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Writes the transactions that the plain reading loses or shifts to a table, repaired."""
    name = table or RunArea(spark, "salvage").table("salvaged_transactions")
    tables.table_overwrite(salvaged_transactions(feeds.txn_feed(spark, base)), name)
    return spark.read.table(name)


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = ("copy_content_reconciliation", "landed_batches_transfer", "transaction_line_salvage",
             "untyped_read_loss")
