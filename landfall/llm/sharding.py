"""Shards of nearly equal size by longest-processing-time scheduling.

Documents with equal texts stay together. The groups are taken from the largest to the
smallest, and each goes to the shard that holds the fewest bytes so far. Groups below a
fine grain are first bundled by hash, so the schedule has a bounded number of entries
however many documents there are.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import durable

#: Bundles for each shard. A group larger than an average bundle is scheduled by itself, and
#: no more groups than bundles can be that large.
GRAIN = 1024


def schedule(sizes: pd.Series, shards: int) -> pd.Series:
    """The shard of each entry: largest first, to the least loaded shard; ties go to the
    smaller entry key and the smaller shard."""
    loads = [(0, s) for s in range(shards)]
    chosen = {}
    for key, size in sorted(sizes.items(), key=lambda e: (-e[1], e[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + int(size), shard))
        chosen[key] = shard
    return pd.Series(chosen, dtype="int64").reindex(sizes.index)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of ``text`` plus 8), ``text_crc32``, ``shard`` and
    ``slot``, the document's position in its shard, from 0 without a gap.

    A null text has no bytes and stays with the empty ones. Columns other than ``doc_id`` and
    ``text`` are ignored. Rows with equal ids are kept, in an arbitrary order.
    """
    text = F.coalesce("text", F.lit(""))
    rows = durable(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("entry")))
    bundles = shards * GRAIN
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    large = rows.groupBy("entry").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).where(
        F.col("bytes") * bundles > (total or 0)).select(
        # Many copies of one text are numbered in several slices.
        "entry", F.ceil(F.col("n") * bundles / max(1, count)).alias("slices"))
    rows = rows.join(F.broadcast(large), "entry", "left").withColumns({
        "entry": F.when(F.col("slices").isNull(), F.pmod("entry", F.lit(bundles))).otherwise(
            F.col("entry")),
        "slice": F.pmod(F.xxhash64("doc_id"), F.coalesce("slices", F.lit(1)))})

    plan = rows.groupBy("entry", "slice").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    plan["shard"] = plan["entry"].map(schedule(plan.groupby("entry")["size"].sum(), shards))
    plan = plan.sort_values(["shard", "entry", "slice"])
    plan["before"] = plan.groupby("shard")["n"].cumsum() - plan["n"]
    plan = docs.sparkSession.createDataFrame(
        list(plan[["entry", "slice", "shard", "before"]].astype("int64").itertuples(index=False, name=None)),
        "entry long, slice long, shard int, before long")
    position = F.row_number().over(Window.partitionBy("entry", "slice").orderBy("doc_id"))
    return rows.join(F.broadcast(plan), ["entry", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + position - 1).alias("slot"))
