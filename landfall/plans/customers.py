"""Customer jobs: typed parsing of deliveries, quarantine, the current-customer
snapshot, change history, merges and key checks.

Every job here is a function of ``(spark, base)`` where ``base`` is the folder holding
the feed tables (see ``landfall.sources.feeds``), or of DataFrames for reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import schemas, workspace
from landfall.functions import records
from landfall.operators import basic
from landfall.sinks import tables
from landfall.sources import feeds
from landfall.sources.files import typed_customers

VALUES = schemas.CUSTOMER_VALUE_FIELDS           # custfname, custlname, custage, custprofession
SNAPSHOT_COLUMNS = ["id", "custfname", "custlname", "custage", "custprofession"]
# Delivery names whose records update customers: the full extract and daily files.
DELIVERY_NAME = r"^custs(_[0-9]{6})?$"


# ----------------------------------------------------------------------------- parsing

def typed_delivery_records(cust_feed: DataFrame) -> DataFrame:
    """Well-formed customer records of every delivered line, with the line's
    ``line_id``, ``file_name`` and ``delivered_at``."""
    return typed_customers(cust_feed.select("line_id", "file_name", "delivered_at", "line"),
                           line="line")


def customer_typed_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered line typed into the declared customer record; malformed lines
    dropped, blank lines skipped, null ids and first names kept."""
    return typed_delivery_records(feeds.cust_feed(spark, base)).drop("delivered_at")


def quarantine_lines(cust_feed: DataFrame) -> DataFrame:
    q = basic.malformed_reasons(cust_feed.select("line_id", "file_name", "line"), "line")
    return q.select("line_id", "file_name", "line", "field_count", "reason")


def customer_malformed_quarantine(spark: SparkSession, base: str,
                                  table: str | None = None) -> DataFrame:
    """Non-blank delivered lines the typed read rejects, with the first failing rule,
    written to a quarantine table so no line vanishes unseen."""
    q = quarantine_lines(feeds.cust_feed(spark, base))
    if table is None:
        root = workspace.run_folder(spark, "quarantine")
        db = tables.ensure_database(spark, workspace.unique_name("landfall_q_"), root)
        table = f"`{db}`.customer_quarantine"
    q.write.mode("overwrite").saveAsTable(table)
    return spark.read.table(table)


def customer_raw_split(spark: SparkSession, base: str) -> DataFrame:
    """Delivered lines split untyped into five strings; only blank lines are skipped."""
    f = feeds.cust_feed(spark, base)
    return records.split_raw_customers(f, "line", ["line_id", "file_name"])


# ---------------------------------------------------------------------------- versions

def master_versions(cust_master: DataFrame) -> DataFrame:
    """One master version per non-null id: the least row by (custfname, custlname,
    custprofession, custage), nulls first, when several rows differ."""
    m = cust_master.where(F.col("id").isNotNull())
    picked = m.groupBy(F.col("id").cast("int").alias("id")).agg(
        F.min(F.struct("custfname", "custlname", "custprofession", "custage")).alias("m"))
    return picked.select("id", *[F.col(f"m.{c}").alias(c) for c in VALUES])


def delivered_versions(cust_feed: DataFrame) -> DataFrame:
    """Valid delivered records with an id from the extract and daily files."""
    d = typed_delivery_records(cust_feed.where(F.col("file_name").rlike(DELIVERY_NAME)))
    return d.where(F.col("id").isNotNull())


def latest_versions(master: DataFrame, delivered: DataFrame) -> DataFrame:
    """The newest version per id: delivered records win over master rows and rank by
    (delivered_at, line_id); one aggregation over the union, shuffled once by id."""
    m = master.select("id", F.lit(None).alias("d"), F.struct(*VALUES).alias("m"))
    d = delivered.select(
        "id", F.struct("delivered_at", "line_id", *VALUES, "file_name").alias("d"),
        F.lit(None).alias("m"))
    u = m.unionByName(d, allowMissingColumns=False)
    agg = u.groupBy("id").agg(F.max("d").alias("d"), F.max("m").alias("m"))
    pick = {c: F.when(F.col("d").isNotNull(), F.col(f"d.{c}")).otherwise(F.col(f"m.{c}"))
            for c in VALUES}
    return agg.select(
        "id", *[pick[c].alias(c) for c in ["custfname", "custlname", "custage", "custprofession"]],
        F.when(F.col("d").isNotNull(), F.col("d.file_name")).otherwise(F.lit("master"))
        .alias("source"))


def current_customers_df(cust_master: DataFrame, cust_feed: DataFrame) -> DataFrame:
    return latest_versions(master_versions(cust_master), delivered_versions(cust_feed))


def customer_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's current record: the customer table plus all deliveries, the
    newest version winning; ``source`` names where it came from."""
    return current_customers_df(feeds.cust_master(spark, base), feeds.cust_feed(spark, base))


def current_customers(spark: SparkSession, base: str) -> DataFrame:
    """The current customers, materialised once per input and session (the base of
    the customer-side joins)."""
    from landfall.plans import materialized
    return materialized.cached(spark, base, "current_customers",
                               ["cust_master", "cust_feed"],
                               lambda: customer_latest_snapshot(spark, base))


# ------------------------------------------------------------------------ delivery diff

def ranked_versions(master: DataFrame, delivered: DataFrame) -> DataFrame:
    """Master versions (rank lowest, no file) and delivered records with their rank."""
    m = master.select("id", F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
                      F.lit(None).cast("long").alias("line_id"),
                      F.lit(None).cast("string").alias("file_name"), *VALUES)
    d = delivered.select("id", "delivered_at", "line_id", "file_name", *VALUES)
    return m.unionByName(d)


def customer_delivery_diff(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery and delivered id: new, changed or unchanged against the newest
    version ranked below all of that delivery's records for the id."""
    v = ranked_versions(master_versions(feeds.cust_master(spark, base)),
                         delivered_versions(feeds.cust_feed(spark, base)))
    rec = F.struct(*VALUES)
    # Records: one event per version. Probes: one per (file, id) at the file's
    # earliest record for the id, sorted just before that record.
    per_file = (v.where(F.col("file_name").isNotNull())
                .groupBy("file_name", "id")
                .agg(F.min(F.struct("delivered_at", "line_id")).alias("first"),
                     F.max(F.struct("delivered_at", "line_id", rec.alias("v"))).alias("last")))
    events = v.select("id", "delivered_at", "line_id", F.lit(1).alias("kind"),
                      rec.alias("v"), F.lit(None).cast("string").alias("probe_file")).unionByName(
        per_file.select("id", F.col("first.delivered_at").alias("delivered_at"),
                        F.col("first.line_id").alias("line_id"), F.lit(0).alias("kind"),
                        F.lit(None).cast(rec_type(v)).alias("v"),
                        F.col("file_name").alias("probe_file")))
    w = (Window.partitionBy("id")
         .orderBy(F.col("delivered_at").asc_nulls_first(), F.col("line_id").asc_nulls_first(),
                  "kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = (events.withColumn("prev", F.last("v", ignorenulls=True).over(w))
            .where(F.col("kind") == 0)
            .select(F.col("probe_file").alias("file_name"), "id", "prev"))
    j = per_file.join(prev, ["file_name", "id"], "inner")
    cur = F.col("last.v")
    diffs = [F.when(basic.null_safe_differs(cur[c], F.col("prev")[c]), F.lit(c)) for c in VALUES]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    status = (F.when(F.col("prev").isNull(), F.lit("new"))
              .when(F.size(changed) > 0, F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return j.select("file_name", "id", status.alias("status"),
                    F.when(F.col("prev").isNotNull(), changed)
                    .otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def rec_type(v: DataFrame) -> str:
    return v.select(F.struct(*VALUES).alias("s")).schema["s"].dataType.simpleString()


# ---------------------------------------------------------------------------- SCD2

HISTORY_COLUMNS = ["id", "version", *VALUES, "valid_from", "valid_to", "is_current"]
#: The stored history also keeps the line that opened a row: with the time it gives the row's
#: place among deliveries.
STORED_HISTORY = [*HISTORY_COLUMNS, "line_id"]


def _versions_to_history(v: DataFrame) -> DataFrame:
    """Collapse ranked versions (id, delivered_at, line_id, values, base) into validity rows:
    a version opens a row only when its values differ from the open row. Numbers count from
    the smallest ``base`` of the id."""
    w = Window.partitionBy("id").orderBy(F.col("delivered_at").asc_nulls_first(),
                                         F.col("line_id").asc_nulls_first())
    rec = F.struct(*VALUES)
    opened = (v.withColumn("_prev", F.lag(rec).over(w))
              .withColumn("_base", F.min("base").over(Window.partitionBy("id")))
              .where(F.col("_prev").isNull() | basic.null_safe_differs(rec, F.col("_prev"))))
    return (opened
            .withColumn("version", (F.row_number().over(w) + F.col("_base") - 1).cast("int"))
            .withColumn("valid_from", F.col("delivered_at"))
            .withColumn("valid_to", F.lead("delivered_at").over(w))
            .withColumn("is_current", F.lead(F.lit(1)).over(w).isNull()))


def customer_versions(spark: SparkSession, base: str) -> DataFrame:
    """The validity rows of all customers, worked out anew and written once per input and
    session, for jobs that join them."""
    from landfall.plans import materialized

    def build() -> DataFrame:
        versions = ranked_versions(master_versions(feeds.cust_master(spark, base)),
                                    delivered_versions(feeds.cust_feed(spark, base)))
        return _versions_to_history(versions.withColumn("base", F.lit(1))).select(*HISTORY_COLUMNS)

    return materialized.cached(spark, base, "customer_versions", ["cust_master", "cust_feed"], build)


def history_changes(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """The history rows that ``delivered`` versions make anew, with ``late``.

    An id's versions after its open row close that row and add others; its closed rows stay.
    A version from before the open row that differs from the row then valid is late: all rows
    of that id are made anew. Versions that say what the history says already do nothing.
    """
    rec = F.struct(*VALUES)
    new = delivered.select("id", "delivered_at", "line_id", *VALUES, F.lit(1).alias("base"),
                           F.lit(False).alias("_stored"), F.lit(False).alias("_open"))
    old = history.join(new.select("id").distinct(), "id", "left_semi").select(
        "id", F.col("valid_from").alias("delivered_at"), "line_id", *VALUES,
        F.col("version").alias("base"), F.lit(True).alias("_stored"),
        F.col("is_current").alias("_open"))
    whole = Window.partitionBy("id")
    w = whole.orderBy(F.col("delivered_at").asc_nulls_first(), F.col("line_id").asc_nulls_first(),
                      F.col("_stored").desc()).rowsBetween(Window.unboundedPreceding, 0)
    held = F.last(F.when(F.col("_stored"), rec), ignorenulls=True).over(w)
    walked = (old.unionByName(new).withColumn("_held", held)
              .withColumn("_known", F.max("_stored").over(whole))
              .withColumn("_after", F.max("_open").over(w) | ~F.col("_known")))
    walked = walked.withColumn("late", F.max(
        ~F.col("_after") & (F.col("_held").isNull() | basic.null_safe_differs(rec, F.col("_held")))
    ).over(whole))
    # New versions carry the number of the row that they follow.
    base = F.when(F.col("_stored") | ~F.col("_known"), F.col("base"))
    return _versions_to_history(
        walked.where("late or _after").withColumn("base", F.when(F.col("late"), 1).otherwise(base))
    ).select(*STORED_HISTORY, "late")


def apply_deliveries(spark: SparkSession, delivered: DataFrame, name: str) -> None:
    """Bring the customer history ``name`` up to date with ``delivered`` versions, creating it
    if absent.

    Closed rows are stored apart from open ones. An update appends the rows that it closes,
    writes the open rows anew, and then shows both by replacing the view ``name`` in one
    catalog step; a stopped update is invisible, and one repeated changes nothing. Only a late
    delivery, which falls between closed rows, has the closed rows written anew. A late
    delivery can't bring back a confirmation that opened no row at its time.
    """
    known = spark.catalog.tableExists(name)
    run = workspace.run_folder(spark, "customer-history")
    if known:
        kept = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        closed, update = kept["history.closed"], int(kept["history.update"]) + 1
        history = spark.read.table(name)
    else:
        closed, update = f"{run}/closed", 0
        history = spark.createDataFrame([], (
            "id int, version int, custfname string, custlname string, custage smallint, "
            "custprofession string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
            "is_current boolean, line_id bigint"))
    history_changes(history, delivered).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    ids = changes.select("id").distinct()
    now_closed = changes.where(~F.col("is_current"))
    if not changes.where("late").isEmpty():
        late = changes.where("late").select("id").distinct()
        now_closed = history.where(~F.col("is_current")).join(late, "id", "left_anti").unionByName(
            now_closed.drop("late"))
        closed = f"{run}/closed"
    now_closed.select(*STORED_HISTORY).write.mode("overwrite").parquet(f"{closed}/applied={update}")
    history.where("is_current").join(ids, "id", "left_anti").unionByName(
        changes.where("is_current").drop("late")).select(*STORED_HISTORY).write.parquet(f"{run}/open")
    columns = ", ".join(STORED_HISTORY)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name}
        TBLPROPERTIES ('history.closed' = '{closed}', 'history.update' = '{update}') AS
        SELECT {columns} FROM parquet.`{closed}` WHERE applied <= {update}
        UNION ALL SELECT {columns} FROM parquet.`{run}/open`""")


def customer_scd2_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Each customer's change history as validity intervals, kept as a table.

    A new history is built from all versions at once, oldest first. With an existing ``table``,
    only what is new to it changes it: deliveries close open rows."""
    master = master_versions(feeds.cust_master(spark, base))
    delivered = delivered_versions(feeds.cust_feed(spark, base))
    if table is None:
        db = tables.ensure_database(spark, workspace.unique_name("landfall_h_"),
                                    workspace.run_folder(spark, "scd2"))
        table = f"`{db}`.customer_history"
    known = spark.catalog.tableExists(table)
    apply_deliveries(spark, delivered if known else ranked_versions(master, delivered), table)
    return spark.read.table(table).select(*HISTORY_COLUMNS)


# ------------------------------------------------------------------------ merge / upsert

def merged_customer_table(cust_master: DataFrame, cust_feed: DataFrame) -> DataFrame:
    """Current customers plus, unchanged, every table row whose id is null."""
    return merged_versions(cust_master, delivered_versions(cust_feed))


def merged_versions(cust_master: DataFrame, delivered: DataFrame) -> DataFrame:
    """The customer table with the newest of the ``delivered`` versions merged in."""
    cur = latest_versions(master_versions(cust_master), delivered).select(*schemas.CUSTOMER_TABLE_ORDER)
    keep_null = cust_master.where(F.col("id").isNull()).select(
        F.col("id").cast("int").alias("id"), "custfname", "custlname", "custprofession",
        F.col("custage").cast("smallint").alias("custage"))
    return cur.unionByName(keep_null)


def customer_upsert_merge(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """Merge all valid deliveries into the customer table by id (latest wins) and
    publish the merged table partitioned by age in one catalog step."""
    root = workspace.run_folder(spark, "merge")
    db = tables.ensure_database(spark, workspace.unique_name("landfall_m_"), root)
    name = name or f"`{db}`.customers"
    merged = merged_customer_table(feeds.cust_master(spark, base), feeds.cust_feed(spark, base))
    tables.publish_partitioned_version(spark, merged, name, "custage", db)
    return spark.read.table(name)


# -------------------------------------------------------------------- reconciliation

def master_extract_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Ids missing on either side, or holding different values, between the customer
    table and the full extract."""
    master = master_versions(feeds.cust_master(spark, base))
    ext_rows = typed_delivery_records(
        feeds.cust_feed(spark, base).where(F.col("file_name") == "custs")
    ).where(F.col("id").isNotNull())
    extract = master_versions(ext_rows.select("id", "custfname", "custlname",
                                              "custprofession", "custage"))
    m = master.select("id", F.struct(*VALUES).alias("m"))
    e = extract.select("id", F.struct(*VALUES).alias("e"))
    j = m.join(e, "id", "full")
    status = (F.when(F.col("e").isNull(), F.lit("only_master"))
              .when(F.col("m").isNull(), F.lit("only_extract"))
              .when(basic.null_safe_differs(F.col("m"), F.col("e")), F.lit("different")))
    return j.select("id", status.alias("status"),
                    F.col("m.custage").alias("master_age"),
                    F.col("e.custage").alias("extract_age")).where(F.col("status").isNotNull())


def master_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the customer table that break its key rules."""
    t = feeds.cust_master(spark, base)
    full = F.struct(*t.columns)
    null_id = t.where(F.col("id").isNull()).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(full).alias("distinct_rows")
    ).where(F.col("n_rows") > 0).select(F.lit("null_id").alias("kind"),
                                        F.lit(None).cast("bigint").alias("id"),
                                        "n_rows", "distinct_rows")
    by_id = t.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(full).alias("distinct_rows"),
        F.max(F.col("custfname").isNull().cast("int")).alias("_nf"))
    dup = by_id.where(F.col("n_rows") >= 2).select(
        F.lit("duplicate_id").alias("kind"), "id", "n_rows", "distinct_rows")
    nf = by_id.where(F.col("_nf") == 1).select(
        F.lit("null_first_name").alias("kind"), "id", "n_rows", "distinct_rows")
    return null_id.unionByName(dup).unionByName(nf)


# ------------------------------------------------------------------------- duplicates

def name_key(c: str) -> F.Column:
    """A name compared without surrounding spaces and without case."""
    return records.case_folded(F.call_function("btrim", F.col(c), F.lit(" ")))


def duplicate_clusters(customers: DataFrame) -> DataFrame:
    """Group ids whose names match and whose ages differ by at most one, chained.

    Ids of one (name, age) are linked with each other, and with those of (name, age+1),
    so each cluster is an unbroken run of ages within one name: an islands computation
    over distinct (name, age) values, never a comparison of id pairs.
    """
    c = customers.where(F.col("custfname").isNotNull() & F.col("custlname").isNotNull()
                        & F.col("custage").isNotNull())
    keyed = c.select("id", F.concat_ws("\u0000", name_key("custfname"), name_key("custlname"))
                     .alias("nk"), F.col("custage").cast("int").alias("age"))
    ages = keyed.select("nk", "age").distinct()
    w = Window.partitionBy("nk").orderBy("age")
    islands = (ages.withColumn("_gap", F.when(F.col("age") - F.lag("age").over(w) <= 1, 0)
                               .otherwise(1))
               .withColumn("island", F.sum("_gap").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .select("nk", "age", "island"))
    members = keyed.join(islands, ["nk", "age"])
    stats = members.groupBy("nk", "island").agg(
        F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("size"))
    return (members.join(stats.where(F.col("size") >= 2), ["nk", "island"])
            .select("id", F.col("cluster_id").cast("int"), F.col("size").cast("bigint")))


def customer_duplicate_clusters(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_clusters(current_customers(spark, base))


# ------------------------------------------------------------------------- age drift

def customer_age_drift(spark: SparkSession, base: str) -> DataFrame:
    """Delivered records whose age is implausible against the customer's previous
    version: lower than before, or more than one year higher.

    Versions are ranked as for the current-customer snapshot (the customer table first,
    then deliveries by delivered_at and line_id); only consecutive versions with both
    ages known are compared. A customer holds one version per delivery, so the window
    per id stays small.
    """
    v = ranked_versions(master_versions(feeds.cust_master(spark, base)),
                         delivered_versions(feeds.cust_feed(spark, base)))
    w = Window.partitionBy("id").orderBy(F.col("delivered_at").asc_nulls_first(),
                                         F.col("line_id").asc_nulls_first())
    d = v.withColumn("prev_age", F.lag("custage").over(w)) \
        .withColumn("prev_source", F.coalesce(F.lag("file_name").over(w), F.lit("master")))
    step = (F.col("custage") - F.col("prev_age")).cast("int")
    out = d.where(F.col("file_name").isNotNull() & F.col("custage").isNotNull()
                  & F.col("prev_age").isNotNull() & ((step < 0) | (step > 1)))
    return out.select("id", "file_name", "line_id", "delivered_at", "prev_source",
                      F.col("prev_age").cast("smallint").alias("prev_age"),
                      F.col("custage").alias("new_age"), step.alias("age_step"),
                      F.when(step < 0, F.lit("decrease")).otherwise(F.lit("jump"))
                      .alias("kind"))


# ---------------------------------------------------------------------------- preview

def preview_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the customer table in a fixed order."""
    t = feeds.cust_master(spark, base)
    order = [F.col(c).asc_nulls_last() for c in
             ["id", "custfname", "custlname", "custprofession", "custage"]]
    return basic.preview(t, n, order)


# Jobs of this module that take (spark, base) and return a frame.
JOB_NAMES = (
    "customer_age_drift",
    "customer_delivery_diff",
    "customer_duplicate_clusters",
    "customer_latest_snapshot",
    "customer_malformed_quarantine",
    "customer_raw_split",
    "customer_scd2_history",
    "customer_typed_parse",
    "customer_upsert_merge",
    "master_extract_reconciliation",
    "master_key_violations",
    "preview_rows",
)
