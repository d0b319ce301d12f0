"""Catalog table loads: managed tables, age-partitioned tables, the text staging table
and the external text history table partitioned by load date.

No Hive support is needed: text tables use Spark's text source, hold raw lines in a
``value`` column, and are decoded with ``landfall.functions.records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas, workspace
from landfall.functions import records


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> str:
    """Create the database if absent (a load into a missing database would fail)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")
    return db


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_overwrite(df: DataFrame, name: str) -> str:
    """Create or wholly replace a managed table."""
    df.write.mode("overwrite").saveAsTable(name)
    return name


def table_overwrite_partitioned(df: DataFrame, name: str, by: list[str] | str) -> str:
    """Create or wholly replace a managed table with one folder per value of ``by``.

    Rows are rebalanced on the partition columns first: each partition value is written
    by few tasks (few files), while adaptive execution splits a value that holds a
    large share of the rows over several tasks instead of one.
    """
    by = [by] if isinstance(by, str) else list(by)
    (df.hint("rebalance", *by).write.mode("overwrite")
     .partitionBy(*by).saveAsTable(name))
    return name


def publish_partitioned_version(spark: SparkSession, df: DataFrame, name: str,
                                by: list[str] | str, versions_db: str) -> str:
    """Replace what ``name`` shows in one catalog step.

    The new contents are written as a fresh versioned table; only when that write has
    completed is the view ``name`` re-pointed to it, so readers see either the old or
    the new table, never a half-written one. Earlier versions stay readable.

    If ``name`` is still a plain table, it is first renamed to become the earliest version.
    Readers that come between these two catalog steps find no table, never a partial one.
    """
    version = workspace.unique_name(name.split(".")[-1] + "__v_")
    target = f"`{versions_db}`.`{version}`"
    table_overwrite_partitioned(df, target, by)
    show = f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {target}"
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW":
        first = ".".join([*name.split(".")[:-1], workspace.unique_name("first_version_")])
        spark.sql(f"ALTER TABLE {name} RENAME TO {first}")
        try:
            spark.sql(show)
        except Exception:
            spark.sql(f"ALTER TABLE {first} RENAME TO {name}")
            raise
    else:
        spark.sql(show)
    return target


def _text_table_ddl(name: str, location: str, partitioned: bool) -> str:
    part = ", load_dt STRING) USING text PARTITIONED BY (load_dt)" if partitioned \
        else ") USING text"
    return (f"CREATE TABLE IF NOT EXISTS {name} (value STRING{part} "
            f"OPTIONS (lineSep '\n') LOCATION '{location}'")


def staging_load(spark: SparkSession, src: str, table: str, staging_root: str,
                 consume_source: bool = False) -> str:
    """Replace the contents of the text staging table with the landed files at ``src``,
    unvalidated.

    Fails before touching staging when ``src`` is missing or has no line. With ``consume_source`` the
    landed folder is moved into staging (a rename, no copy); otherwise its lines are
    copied. Either way the table is re-pointed to the new folder in one catalog step.
    """
    if not workspace.exists(spark, src):
        raise FileNotFoundError(f"no landed batch at {src}")
    from landfall.sources import files
    if files.text_lines(spark, src).isEmpty():
        raise ValueError(f"the landed batch at {src} has no line")
    new_loc = f"{staging_root.rstrip('/')}/{workspace.unique_name('load-')}"
    if consume_source:
        workspace.rename(spark, src, new_loc)
    else:
        files.text_lines(spark, src).write.option("lineSep", "\n").text(new_loc)
    if not table_exists(spark, table):
        spark.sql(_text_table_ddl(table, new_loc, partitioned=False))
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_loc}'")
        spark.catalog.refreshTable(table)
    return new_loc


def staging_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.table(table).select(F.col("value").alias("line"))


def ensure_history_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the external text history table partitioned by load date, if absent.
    Its files live at ``location`` and outlive the table definition."""
    if not table_exists(spark, table):
        spark.sql(_text_table_ddl(table, location, partitioned=True))


#: Set on a history table once a partition of it lies outside the table's own folder.
MOVED = "landfall.moved"


def partition_folder(spark: SparkSession, table: str, location: str, load_dt: str) -> str:
    """Where the files of one partition of the history table are, or will be."""
    default = f"{location.rstrip('/')}/load_dt={load_dt}"
    moved = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if MOVED not in moved or load_dt not in partition_dates(spark, table):
        return default
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (load_dt = '{load_dt}')").collect()
    return next((r["data_type"] for r in about if r["col_name"] == "Location"), default).rstrip("/")


def partition_dates(spark: SparkSession, table: str) -> set[str]:
    return {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def switch_partitions(spark: SparkSession, lines: DataFrame, table: str, location: str) -> set[str]:
    """Replace the partitions of the history table that ``lines`` (``value`` and ``load_dt``) has
    rows for. Returns their dates.

    New files go to a fresh folder under ``location``. Once all are written, the catalog shows each
    partition there, one step for each. So a reader sees a partition's old rows or its new ones, never
    none or both. The old files stay, for readers that have begun; a retention job can remove them.
    """
    fresh = f"{location.rstrip('/')}/_replaced/{workspace.unique_name('load-')}"
    lines.hint("rebalance", "load_dt").write.partitionBy("load_dt").option("lineSep", "\n").text(fresh)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{MOVED}' = 'true')")
    known, dates = partition_dates(spark, table), set()
    for folder in workspace.list_dirs(spark, fresh):
        date = folder.split("=", 1)[1]
        part = f"PARTITION (load_dt = '{date}')"
        spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{fresh}/{folder}'" if date in known else
                  f"ALTER TABLE {table} ADD {part} LOCATION '{fresh}/{folder}'")
        dates.add(date)
    spark.catalog.refreshTable(table)
    return dates


def external_partition_append(spark: SparkSession, df: DataFrame, table: str, location: str,
                              replace: bool = False, many_dates: bool = False) -> None:
    """Append the typed history rows of ``df`` (nine columns plus ``load_dt``) to the
    partitions their ``load_dt`` names, written as comma text with ``\\N`` for null.

    ``replace=True`` replaces the partitions being written, and only those, each in one step for
    readers. The new partitions are registered in the catalog so readers of the table see them.
    """
    ensure_history_table(spark, table, location)
    out = df.select(records.history_text().alias("value"), F.col("load_dt"))
    empty = replace and not any(d.startswith("load_dt=") for d in workspace.list_dirs(spark, location))
    if replace and (not empty or partition_dates(spark, table)):
        switch_partitions(spark, out, table, location)
        return
    if many_dates:
        out = out.hint("rebalance", "load_dt")
    if MOVED in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}:
        # Files are written beside the table first and then join those of their partition.
        written = f"{location.rstrip('/')}/_appended/{workspace.unique_name('load-')}"
        out.write.partitionBy("load_dt").option("lineSep", "\n").text(written)
        join_partitions(spark, written, table, location)
        return
    out.write.partitionBy("load_dt").option("lineSep", "\n").mode("append").text(location)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def join_partitions(spark: SparkSession, written: str, table: str, location: str) -> None:
    """Move the files in the ``load_dt=`` folders of ``written`` to where the history table has
    those partitions. Only new ones are added to the catalog, all in one step: some catalogs would
    take a known one back to its first folder."""
    known, new = partition_dates(spark, table), []
    moved = MOVED in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    for folder in workspace.list_dirs(spark, written):
        date = folder.split("=", 1)[1]
        target = partition_folder(spark, table, location, date) if moved and date in known else \
            f"{location.rstrip('/')}/load_dt={date}"
        for name in workspace.data_files(spark, f"{written}/{folder}"):
            workspace.rename(spark, f"{written}/{folder}/{name}", f"{target}/{name}")
        if date not in known:
            new.append(f"PARTITION (load_dt = '{date}') LOCATION '{target}'")
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    spark.catalog.refreshTable(table)


def history_scan(spark: SparkSession, table: str) -> DataFrame:
    """The history table decoded into its typed columns, ``load_dt`` last."""
    t = spark.read.table(table)
    d = records.decode_transactions(t, "value", ["load_dt"])
    return d.select(*schemas.TRANSACTION_FIELDS, "load_dt")
