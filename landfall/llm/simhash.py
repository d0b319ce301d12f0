"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is 64 bits. Documents link when their fingerprints differ in at most
``max_bits`` bits, and everything reachable over links is one group.

Fingerprints of unrelated texts differ in about 32 bits, give or take 4. Around any vantage
point most of them therefore lie within ``max_bits`` of the median distance, where both
branches have to be searched: one tree over everything would compare a share of all pairs
that hardly falls with its depth. So the first level of the tree uses vantage points of
distance zero on some of the bits: if 64 bits are cut into ``blocks`` and two fingerprints
differ in ``max_bits`` of them, they agree on ``blocks - max_bits`` whole blocks. Each choice
of that many blocks deals the fingerprints into shards that need no overlap. Inside the
shards, distances over all 64 bits and the triangle inequality do the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import durable, row_key, with_key
from landfall.llm.links import components

#: Fingerprints that a shard holds on average before more blocks are used.
SHARD_MEAN = 1024
#: A shard above this size is split once more by a vantage point before the search.
SHARD_LIMIT = 16_384
#: Below this size a branch is searched by comparing all its fingerprints.
LEAF = 512


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles, as a signed 64-bit integer. Repeated
    shingles count as often as they occur. Fewer words than a shingle make one shingle; no
    words give zero."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        spans = zip(starts[at:min(n, at + (1 << 15))].tolist(), last[at:at + (1 << 15)].tolist())
        h = np.array([xxh64_intdigest(joined[i:j], 42) for i, j in spans], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_of(shingle: int) -> Callable:
    """A function for text columns that gives their fingerprints as signed 64-bit integers."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of


def _masks(count: int, max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints that differ in ``max_bits`` bits agree on at
    least one of them, with as many bits each as ``count`` fingerprints need."""
    for blocks in range(max_bits + 1, 2 * max_bits + 2):
        bits = 64 * (blocks - max_bits) // blocks
        if count >> bits <= SHARD_MEAN:
            break
    edge = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << edge[i + 1]) - (1 << edge[i]) for i in range(blocks)]
    masks = [sum(c) for c in combinations(block, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _split_large(shards: DataFrame, max_bits: int) -> DataFrame:
    """Splits shards above the limit at the median distance from one of their fingerprints.
    Those just beyond the median go to both sides, so every close pair stays together."""
    while True:
        large = shards.groupBy("mask", "shard").agg(
            F.count("*").alias("n"), F.min("fp").alias("vantage")).where(F.col("n") > SHARD_LIMIT)
        if large.isEmpty():
            return shards
        far = shards.join(large, ["mask", "shard"], "left").withColumn(
            "d", F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage"))))
        cut = far.where("d is not null").groupBy("mask", "shard").agg(
            F.percentile_approx("d", 0.5).alias("median"), F.max("d").alias("most"))
        cut = cut.where(F.col("most") > F.col("median") + max_bits)
        if cut.isEmpty():  # a ball too tight to split; the search below handles it
            return shards
        sides = F.when(F.col("median").isNull(), F.array(F.lit(0))).otherwise(F.array_compact(F.array(
            F.when(F.col("d") <= F.col("median") + max_bits, 1),
            F.when(F.col("d") > F.col("median"), 2))))
        shards = durable(far.join(cut, ["mask", "shard"], "left")
                         .withColumn("side", F.explode(sides))
                         .withColumn("shard", F.when(F.col("side") == 0, F.col("shard"))
                                     .otherwise(F.xxhash64("shard", "side")))
                         .select("mask", "shard", "node", "fp"))


def near_links(fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of close fingerprints, as links that join all that are reachable from each
    other: a vantage-point search that visits both branches only near the boundary."""
    todo = [np.arange(len(fp))]
    while todo:
        at = todo.pop()
        if len(at) > LEAF:
            d = np.bitwise_count(fp[at] ^ fp[at[len(at) // 2]]).astype(int)
            median = int(np.median(d))
            inner, outer = d <= median + max_bits, d > median
            if not inner.all():
                todo += [at[inner], at[outer]]
                continue
        yield from _leaf_links(fp, at, max_bits)


def _leaf_links(fp, at, max_bits):
    """Links every fingerprint with the first close one before it, block by block. Those of a
    later close one follow from the labels, so a group of n gives about n links, not n²/2."""
    label = np.arange(len(at))
    for lo in range(0, len(at), LEAF):
        rows = at[lo:lo + LEAF]
        for left in range(0, lo + len(rows), SHARD_LIMIT):
            near = np.bitwise_count(fp[rows][:, None] ^ fp[at[left:min(left + SHARD_LIMIT, lo + len(rows))]])
            i, j = np.nonzero(near <= max_bits)
            _join_labels(label, i + lo, j + left)
    moved = np.nonzero(label != np.arange(len(at)))[0]
    if len(moved):
        yield at[moved], at[label[moved]]


def _join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Gives the positions ``i`` and ``j`` of each pair, and all with their labels, one label."""
    while True:
        a, b = label[i], label[j]
        open_ = a != b
        if not open_.any():
            return
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        high, low = np.maximum(a, b), np.minimum(a, b)
        high, first = np.unique(high, return_index=True)
        label[high] = low[first]
        while (label != label[label]).any():
            label[:] = label[label]


def close_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join the nodes (columns ``node`` and ``fp``, both unique) whose
    fingerprints differ in at most ``max_bits`` bits."""
    count = nodes.count()
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("shard"))
                     for i, m in enumerate(_masks(count, max_bits))))
    shards = nodes.select(F.explode(keys).alias("k"), "node", "fp").select("k.*", "node", "fp")
    shards = _split_large(shards, max_bits)

    def search(batch: pd.DataFrame) -> pd.DataFrame:
        # By node as well, so that a repeated task finds the same links.
        batch = batch.sort_values(["mask", "shard", "node"], ignore_index=True)
        node, fp = batch["node"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
        mask, shard = batch["mask"].to_numpy(), batch["shard"].to_numpy()
        new = (mask[1:] != mask[:-1]) | (shard[1:] != shard[:-1])
        edges = [0, *(np.flatnonzero(new) + 1), len(batch)]
        found = [(node[lo + i], node[lo + j]) for lo, hi in zip(edges, edges[1:]) if hi - lo > 1
                 for i, j in near_links(fp[lo:hi], max_bits)]
        a, b = (np.concatenate(x) for x in zip(*found)) if found else ([], [])
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    # Several shards share a call; a shard is never cut.
    calls = max(12, count // 4096)
    return shards.groupBy(F.pmod(F.xxhash64("mask", "shard"), F.lit(calls))).applyInPandas(search, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``row`` (the key) and ``fingerprint`` of every document, and for each fingerprint its
    ``root``, the smallest fingerprint reachable. Documents with equal fingerprints are one
    node, so exact copies cost one row each."""
    prints = durable(docs.select(row_key().alias("row"), fingerprint_of(shingle)("text").alias("fingerprint")))
    nodes = durable(prints.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("fp")).distinct())
    roots = components(close_links(nodes, max_bits))
    return prints, nodes.join(roots, "node", "left").select(
        F.col("node").alias("fingerprint"), F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over fingerprints that differ in at most ``max_bits`` bits.

    Null, empty and blank texts have fingerprint zero and link like any other. So do rows with
    a null or repeated id; a group in which no row has an id has a null ``component_id``.
    Other columns than ``doc_id`` and ``text`` are ignored.
    """
    prints, roots = _grouped(docs, shingle, max_bits)
    first = prints.groupBy("fingerprint").agg(F.min("row.doc_id").alias("first")).join(roots, "fingerprint")
    names = first.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(roots.join(names, "root"), "fingerprint").select(
        "row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The documents, all columns kept, with one row of each group alone: that of the smallest
    ``doc_id``, or any if no row of the group has an id."""
    prints, roots = _grouped(docs, shingle, max_bits)
    order = F.struct(F.col("row.doc_id").isNull(), "row")
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("first")).join(roots, "fingerprint")
    chosen = first.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    # Repeated rows have the same key.
    return with_key(docs).join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
