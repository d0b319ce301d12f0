"""Documents that hold test items of a benchmark, found by MinHash containment search.

An item is short and a document may be long, so their overlap is measured against the item:
the share of its distinct five-word shingles that the document holds. A MinHash sketch of an
item is its shingles with the smallest hashes, those that few items share first. If the document
may lack at most ``m`` of an item's shingles, a sketch of ``m + 1`` of them cannot be missed.

Items are partitioned by size. A document is searched only for the partitions with items small
enough to fit into it, which bounds the hashes that matter for it. Candidates are verified against
all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import durable, row_key, with_key

#: Item shingles that are sent to every executor at most (16 MB); beyond, both sides shuffle.
BROADCAST_ROWS = 1_000_000


#: Scripts that put no space between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}]"


def _shingles(df: DataFrame, size: int) -> DataFrame:
    """Adds ``shingles``, the hashes of all runs of ``size`` words; a text of fewer words is one
    shingle. A word is a run of letters and digits, in lower case, or a single letter of a script
    without spaces."""
    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - size, F.lit(0))
        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *(F.get(words, i + k) for k in range(size)))))

    text = F.when(F.col("text").rlike(UNSPACED), F.regexp_replace("text", f"({UNSPACED})", " $1 ")).otherwise(F.col("text"))
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The outer transform names the words, so that a text is split once, not once a shingle.
    return df.withColumn("shingles", F.get(F.transform(F.array(words), hashes), F.lit(0)))


def _near(few: DataFrame) -> DataFrame:
    """A frame that is kept already, marked to be sent to every executor if it is small."""
    return F.broadcast(few) if few.count() <= BROADCAST_ROWS else few


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 5,
                 least: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared``, ``total`` and ``containment`` for every document
    that holds at least ``least`` of the distinct shingles of a benchmark item.

    Texts of fewer than ``size`` words match only texts of the same words. Null texts and those
    without a word match nothing. Rows without an id are left out; rows with the same ``doc_id``,
    or the same ``item_id`` and size, count as one. Columns other than the ids and ``text`` are
    ignored.
    """
    items = durable(_shingles(benchmark.select("item_id", "text").where("item_id is not null"), size)
                    .select("item_id", F.array_sort(F.array_distinct("shingles")).alias("all"))
                    .where(F.size("all") > 0)
                    .withColumn("total", F.size("all"))
                    .withColumn("needed", F.ceil(F.col("total") * least - 1e-9).cast("int")))
    rows = items.agg(F.sum("total")).first()[0] or 0
    near = F.broadcast if rows <= BROADCAST_ROWS else lambda df: df
    whole = items.select("item_id", "total", "needed", F.explode("all").alias("h"))
    # A phrase that many items share would make candidates of all of them.
    holders = whole.groupBy("h").agg(F.count(F.lit(1)).alias("holders"))
    order = F.array_sort(F.collect_list(F.struct("holders", "h")))
    sketch = durable(whole.join(holders, "h").groupBy("item_id", "total", "needed").agg(order.alias("all")).select(
        "item_id", "total", "needed", F.explode(F.slice(
            "all.h", F.lit(1), F.col("total") - F.col("needed") + 1)).alias("h")))
    # The highest hash that matters to a document, by the smallest item of each partition.
    sizes = sketch.groupBy(F.floor(F.log2("total")).alias("size")).agg(
        F.min("needed").alias("needed"), F.max("h").alias("highest")).orderBy("needed").collect()
    highest = F.lit(None).cast("long")
    for i in range(len(sizes)):
        highest = F.when(F.col("held") >= sizes[i]["needed"], max(s["highest"] for s in sizes[:i + 1])).otherwise(highest)

    texts = docs.select("doc_id", "text").where("doc_id is not null")
    # The size is taken before the explode, which would else copy the array to each of its rows.
    low = _shingles(texts, size).select("doc_id", F.size("shingles").alias("held"), "shingles").select(
        "doc_id", "held", F.filter("shingles", lambda h: h <= highest).alias("low"))
    low = low.select("doc_id", "held", F.explode_outer("low").alias("h"))
    pairs = low.join(near(sketch.select("item_id", "needed", "h")), "h").where("held >= needed").select(
        "doc_id", "item_id").distinct()
    pairs = durable(pairs)

    few = durable(pairs.select("doc_id").distinct())
    suspects = _shingles(texts.join(_near(few), "doc_id", "left_semi"), size)
    held = suspects.select("doc_id", F.explode_outer("shingles").alias("h"))
    shared = held.join(near(whole), "h").groupBy("doc_id", "item_id", "total", "needed").agg(
        F.count_distinct("h").alias("shared"))
    return shared.where("shared >= needed").join(pairs, ["doc_id", "item_id"], "left_semi").select(
        "doc_id", "item_id", "shared", "total", (F.col("shared") / F.col("total")).alias("containment"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item. Rows with a null or repeated
    id are judged one by one."""
    found = contaminated(docs.select(row_key().alias("doc_id"), "text"), benchmark)
    rows = durable(found.select(F.col("doc_id").alias("row")).distinct())
    return with_key(docs).join(_near(rows), "row", "left_anti").select("doc.*")
