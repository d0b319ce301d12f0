"""Joins and rankings that stay balanced when one key holds a large share of the rows.

The transaction feed has a house account that carries a tenth of all lines, and any
key may hold far more. Plain shuffle joins and windows send every row of a key to one
task; the operators here bound the work of every task instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall import workspace


def _range_cut(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` range-partitioned on ``order`` with each row's partition id in ``_pid``,
    written once to the shared folder and read back.

    The range bounds come from a sample of the input; writing the cut fixes every row's
    partition id, so the per-partition counts and the rows they offset always agree,
    however often later steps read it and even if a task is retried.
    """
    path = workspace.run_folder(df.sparkSession, "range-cut")
    df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()) \
        .write.parquet(path)
    return df.sparkSession.read.parquet(path)


def heavy_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of the rows of ``df``.

    At most ``1 / share`` keys can qualify, so the collected list has a proven bound.
    Counting is a partial (map-side) aggregation, so the hot key itself never lands on
    one task.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie in (0, 1]")
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("n"))
    hot = counts.crossJoin(F.broadcast(total.withColumnRenamed("n", "total"))) \
        .where(F.col("n") >= F.lit(share) * F.col("total"))
    rows = hot.select(key).limit(int(1 / share) + 1).collect()
    return [r[0] for r in rows]


def skew_aware_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                    how: str = "left", share: float = 0.01) -> DataFrame:
    """Join a large ``fact`` frame to a ``dim`` frame that is unique on ``dim_key``.

    Rows of keys that hold at least ``share`` of the fact rows are joined against a
    broadcast of just their dimension rows (at most ``1 / share`` rows, since the
    dimension is unique on its key); all other rows take the ordinary shuffle join,
    where no key is large any more. The result equals ``fact.join(dim, ...)``.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    hot = heavy_keys(fact, fact_key, share)
    cond = F.col(fact_key) == F.col(dim_key) if fact_key != dim_key else fact_key
    if not hot:
        return fact.join(dim, cond, how)
    fk = F.col(fact_key)
    in_hot = fk.isin(hot)
    hot_dim = dim.where(F.col(dim_key).isin(hot))
    hot_part = fact.where(in_hot).join(F.broadcast(hot_dim), cond, how)
    cold_part = fact.where(fk.isNull() | ~in_hot).join(
        dim.where(~F.col(dim_key).isin(hot)), cond, how)
    return hot_part.unionByName(cold_part)


def rank_desc_within(df: DataFrame, group: str, value: str, rank_col: str = "rank") -> DataFrame:
    """``rank_col`` = 1 + the number of rows of the same ``group`` with a strictly
    greater ``value`` (ties share a rank), without sending a whole group to one task.

    Rows are range-partitioned on (group, value descending) and that cut is written
    once, so equal keys share a partition and partitions follow the sort order. Each row's rank is its rank within
    its own partition plus the number of rows of its group in earlier partitions; those
    per-partition counts form a table of at most (partitions + groups) rows.
    """
    ordered = _range_cut(df, F.col(group), F.col(value).desc())
    local = ordered.withColumn(
        "_local", F.rank().over(Window.partitionBy("_pid", group).orderBy(F.col(value).desc())))
    per_part = ordered.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    before = per_part.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = before.select("_pid", group, "_before")
    return (local.join(offsets, ["_pid", group], "left")
            .withColumn(rank_col, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_before"))


def running_totals(df: DataFrame, key: str, day: str, seq: str, value: str,
                   block_bits: int = 20) -> DataFrame:
    """Per ``key``, rows ordered by (``day``, ``seq``): ``txn_seq`` is the position from 1
    and ``running_total`` the sum of non-null ``value`` up to and including the row,
    null while there is none.

    ``seq`` must be unique per key. Work is split into blocks of (key, day,
    seq >> block_bits), each holding at most 2**block_bits rows; a small table of block
    totals (at most days x blocks rows per key) supplies each block's starting offset.
    """
    blk = F.shiftright(F.col(seq).cast("long"), block_bits)
    d = df.withColumn("_blk", blk)
    fine = Window.partitionBy(key, day, "_blk").orderBy(seq)
    within = (d.withColumn("_pos", F.row_number().over(fine))
              .withColumn("_sum", F.sum(value).over(fine))
              .withColumn("_cnt", F.count(value).over(fine)))
    blocks = d.groupBy(key, day, "_blk").agg(
        F.count(F.lit(1)).alias("_bn"), F.sum(value).alias("_bs"), F.count(value).alias("_bc"))
    prior = Window.partitionBy(key).orderBy(day, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        key, day, "_blk",
        F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_pn"),
        F.sum("_bs").over(prior).alias("_ps"),
        F.coalesce(F.sum("_bc").over(prior), F.lit(0)).alias("_pc"))
    j = within.join(offsets, [key, day, "_blk"], "inner")
    total: Column = F.coalesce(F.col("_ps"), F.lit(0.0)) + F.coalesce(F.col("_sum"), F.lit(0.0))
    return (j.withColumn("txn_seq", (F.col("_pn") + F.col("_pos")).cast("long"))
            .withColumn("running_total",
                        F.when(F.col("_pc") + F.col("_cnt") > 0, total))
            .drop("_blk", "_pos", "_sum", "_cnt", "_pn", "_ps", "_pc"))


def positions_within(df: DataFrame, group: str, value: str | Column,
                     *more: Column) -> DataFrame:
    """Add ``_pos``, each row's 1-based position within its ``group`` in the order of
    ``value`` (ascending for a column name) and then ``more`` (ties in an arbitrary but
    fixed order), and ``_n``, the group's size.

    As in ``rank_desc_within``, rows are range-partitioned on (group, order), numbered
    within their partition, and shifted by the rows of the same group in earlier
    partitions, so no group has to fit in one task.
    """
    order = [F.col(value) if isinstance(value, str) else value, *more]
    ordered = _range_cut(df, F.col(group), *order)
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    per_part = ordered.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy("_pid")
    offsets = per_part.select(
        "_pid", group,
        F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding,
                                       Window.unboundedFollowing)).alias("_n"))
    return (local.join(offsets, ["_pid", group], "left")
            .withColumn("_pos", F.col("_before") + F.col("_local"))
            .drop("_pid", "_local", "_before"))


def exact_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """The exact median of ``value`` per ``group`` (mean of the two middle values for an
    even count). Rows are counted per distinct value before the shuffle, so a common value is
    one row. Running counts locate the middle; they go by ranges of values, so that no group
    has to fit into one task."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_c"))
    ordered = _range_cut(counts, F.col(group), F.col(value))
    ranges = Window.partitionBy(group).orderBy("_pid")
    offsets = ordered.groupBy("_pid", group).agg(F.sum("_c").alias("_r")).select(
        "_pid", group, F.sum("_r").over(Window.partitionBy(group)).alias("_n"),
        F.coalesce(F.sum("_r").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ends = ordered.withColumn("_in", F.sum("_c").over(within)).join(offsets, ["_pid", group]).withColumn(
        "_end", F.col("_before") + F.col("_in"))

    def holds(position: Column) -> Column:
        return (position <= F.col("_end")) & (position > F.col("_end") - F.col("_c"))

    half = (F.col("_n") + 1) / 2
    mid = ends.where(holds(F.floor(half)) | holds(F.ceil(half)))
    return mid.groupBy(group).agg(F.avg(value).alias(out))
