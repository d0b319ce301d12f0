"""Readers for landed files and catalog tables.

Landed files are read as text lines first and decoded with column expressions
(``landfall.functions``). That keeps the decode rules independent of which columns a
later step selects, keeps trailing carriage returns visible (lines are split on
``\\n`` only) and never needs a schema-inference pass over the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import schemas, workspace
from landfall.functions import records, stamps


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file or of all files in a folder, as column ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def first_record(spark: SparkSession, path: str) -> str | None:
    """The first line that isn't blank of a file, or of the files of a folder in the order of their
    names. Reads no further than that."""
    files = [f"{path.rstrip('/')}/{n}" for n in workspace.data_files(spark, path)] \
        if workspace.is_dir(spark, path) else [path]
    for file in files:
        if row := csv_record_lines(spark, file).first():
            return row["value"]
    return None


def csv_scan_raw(spark: SparkSession, path: str, sep: str = ",", width: int | None = None) -> DataFrame:
    """Headerless CSV read untyped as ``_c0`` ... strings: blank lines are skipped,
    short records padded with null, long ones cut, nothing else dropped.

    There are ``width`` columns, by default as many as the first record has fields, and one if
    there is no record."""
    if width is None:
        first = spark.range(1).select(F.size(records.csv_fields(records.strip_one_cr(
            F.lit(first_record(spark, path) or "")), sep))).first()
        width = first[0]
    lines = text_lines(spark, path)
    return records.split_raw_customers(lines, "value", [], width, sep)


def csv_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that an untyped read takes as records, unchanged and of any width."""
    lines = text_lines(spark, path)
    return lines.where(~records.is_blank_record("value"))


def csv_scan_typed(spark: SparkSession, path: str,
                   schema: T.StructType = schemas.CUSTOMER, sep: str = ",") -> DataFrame:
    """Headerless CSV typed into ``schema`` by position; malformed records are dropped
    (wrong field count, unparsable or out-of-range numbers)."""
    lines = text_lines(spark, path)
    if schema == schemas.CUSTOMER and sep == ",":
        return typed_customers(lines, line="value", keep=[])
    return typed_records(lines, schema, line="value", keep=[], sep=sep)


def typed_records(lines: DataFrame, schema: T.StructType, line: str = "line",
                  keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Well-formed CSV records of a frame of lines, typed into ``schema``."""
    keep = [c for c in (lines.columns if keep is None else keep) if c != line]
    decoded = records.decode_csv_lines(lines, line, schema, keep, sep)
    return records.emit_where(decoded, ~F.col("blank") & F.col("reason").isNull(), keep,
                              schema.fieldNames())


def typed_customers(lines: DataFrame, line: str = "line", keep: list[str] | None = None,
                    ) -> DataFrame:
    """Well-formed customer records of a frame of lines, with the ``keep`` columns
    of the line in front."""
    keep = list(lines.columns if keep is None else keep)
    keep = [c for c in keep if c != line]
    decoded = records.decode_customer_lines(lines, line, keep)
    return records.emit_where(decoded, ~F.col("blank") & F.col("reason").isNull(), keep,
                              schemas.CUSTOMER_FIELDS)


def text_table_scan(spark: SparkSession, path: str,
                    schema: T.StructType = schemas.TRANSACTION, sep: str = ",") -> DataFrame:
    """A delimited text table read by its own rules into ``schema``: no quoting,
    ``\\N`` is null, a bad cell is null, and every line, blank ones included, gives a
    row."""
    return records.decode_text_table(text_lines(spark, path), "value", schema, [], sep)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table; partition columns come last."""
    return spark.read.table(name)


def dated_path(base: str, run_date: dt.date | dt.datetime | str, prefix: str = "custs_") -> str:
    return f"{base.rstrip('/')}/{stamps.daily_name(run_date, prefix)}"


def dated_scan_if_exists(spark: SparkSession, base: str, run_date, prefix: str = "custs_",
                         schema: T.StructType | None = None, sep: str = ",") -> DataFrame | None:
    """Read ``<base>/<prefix>MMddyy`` (a file or a folder of parts) if it has arrived, typed
    into ``schema`` if one is given; otherwise return None without an error."""
    path = dated_path(base, run_date, prefix)
    if not path_exists(spark, path):
        return None
    return csv_scan_typed(spark, path, schema, sep) if schema else csv_scan_raw(spark, path, sep)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists: through Hadoop's FileSystem where the session
    has a JVM gateway, otherwise by resolving a read of it, which fails with
    PATH_NOT_FOUND for a missing path (for remote sessions)."""
    try:
        jvm = spark.sparkContext._jvm
    except Exception:
        jvm = None
    if jvm is not None:
        return workspace.exists(spark, path)
    from pyspark.errors import AnalysisException
    try:
        text_lines(spark, path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
