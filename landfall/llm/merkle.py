"""A Merkle tree over a dataset, with a proof for every row.

Rows become leaf hashes, sorted within parts (here: languages). Each part has a tree of its own,
and the roots of the parts form one more tree, whose root stands for the whole dataset. A row's
proof is the list of hashes beside its path to the root. Whoever holds the root can check one row
with it, without reading any other.

Leaves are cut into aligned blocks. A block keeps each level of its tree as one string of hex
digests: fixed-width substrings of it are the runs that a parent is the hash of, and what flanks
a node in its run is its share of the proof. The roots of the blocks are the leaves of the next
round, until one is left. No task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import durable
from landfall.operators.skew import positions_within

#: Nodes that share a parent, and levels within a block (1024 leaves).
FANOUT, LEVELS = 2, 10
#: Characters of one digest.
WIDTH = 64

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: Column) -> Column:
    """Hex SHA-256 of the values put together."""
    return F.sha2(F.concat(*values), 256)


def field(value: Column) -> Column:
    """One value such that no two lists of values look alike: its length in bytes, a colon and
    the value; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _cut(level: Column, node: Column, count: Column | int) -> Column:
    """``count`` digests of a level, from number ``node`` on. Levels are binary, where a
    substring is found without reading what comes before it."""
    count = count if isinstance(count, Column) else F.lit(count)
    return F.substring(level, (node * WIDTH + 1).cast("int"), (count * WIDTH).cast("int")).cast("string")


def _parents(level: Column) -> Column:
    runs = F.ceil(F.octet_length(level) / (WIDTH * FANOUT)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), lambda run: F.sha2(
        _cut(level, run * FANOUT, FANOUT), 256)), "").cast("binary")


def _levels(leaves: Column, height: Column) -> Column:
    """All levels of a block, from its leaves up to the single node at ``height``."""
    return F.aggregate(
        F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>")),
        F.array(leaves), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _beside(levels: Column, leaf: Column) -> Column:
    """What flanks the path of a leaf on each level below the top: ``left`` and ``right``."""
    def flanks(level: Column, height: Column) -> Column:
        node = F.floor(leaf / F.pow(F.lit(FANOUT), height))
        place = node % FANOUT
        return F.struct(_cut(level, node - place, place).alias("left"),
                        _cut(level, node + 1, FANOUT - 1 - place).alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _with_paths(nodes: DataFrame, most: int) -> DataFrame:
    """Adds ``path``, the flanks from each node up to the top of its part, and ``top``.

    ``nodes`` has ``part``, ``pos`` (from 0), ``n`` (nodes of the part), ``node`` (a digest) and
    ``item``, which is passed on. ``most`` is the largest ``n``.
    """
    size = FANOUT ** LEVELS
    height = sum(((F.col("n") > FANOUT ** i).cast("int") for i in range(LEVELS)), F.lit(0))
    rows = F.array_sort(F.collect_list(F.struct("pos", "node", "item")))
    blocks = nodes.groupBy("part", "n", F.floor(F.col("pos") / size).alias("block")).agg(rows.alias("rows"))
    blocks = durable(blocks.withColumn("levels", _levels(
        F.array_join("rows.node", "").cast("binary"), height)))
    top = F.element_at("levels", -1).cast("string")
    if most > size:
        above = _with_paths(blocks.select(
            "part", F.col("block").alias("pos"), F.ceil(F.col("n") / size).alias("n"), top.alias("node"),
            F.lit(0).alias("item")), -(-most // size))
        blocks = blocks.join(above.select("part", F.col("pos").alias("block"), F.col("path").alias("above"), "top"),
                             ["part", "block"])
    else:
        blocks = blocks.withColumns({"above": F.array().cast("array<struct<left:string,right:string>>"), "top": top})
    found = F.transform("rows", lambda row, i: F.struct(
        row["pos"].alias("pos"), row["node"].alias("node"), row["item"].alias("item"),
        _beside(F.col("levels"), i).alias("path")))
    return blocks.select("part", "n", "above", "top", F.explode(found).alias("row")).select(
        "part", "n", "row.pos", "row.node", "row.item", F.concat("row.path", "above").alias("path"), "top")


def _tree(nodes: DataFrame, order: str) -> DataFrame:
    """``part``, ``node``, ``item``, ``path`` and ``top`` of nodes sorted by ``order`` within parts."""
    placed = durable(positions_within(nodes, "part", order, F.col("node")).select(
        "part", (F.col("_pos") - 1).alias("pos"), F.col("_n").alias("n"), "node", "item"))
    return _with_paths(placed, placed.agg(F.max("n")).first()[0] or 0)


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, start, lambda node, beside: digest(beside["left"], node, beside["right"]))


def manifest(docs: DataFrame, changed: dict[str, Column] | None = None) -> DataFrame:
    """The tree's entry for every row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (of its
    language), ``root``, ``proof`` (an array of ``left`` and ``right``, from the leaf up) and
    ``changed_leaf``, the leaf if the columns named in ``changed`` had those values.

    Leaves ascend by ``doc_id`` within a language; null comes first, and rows with the same id
    follow each other by their hash. Languages ascend by their bytes, null first. A language with
    one row has that leaf as its subroot. An empty table has no entries. Other columns are ignored.
    """
    value = {name: F.col(name) for name in FIELDS}
    leaf, after = (digest(*(field(v[name]) for name in FIELDS)) for v in (value, value | (changed or {})))
    # A part's name sorts as its language does, but is never null.
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("part"), "doc_id",
                         leaf.alias("node"), F.struct("doc_id", after.alias("changed_leaf")).alias("item"))
    rows = _tree(leaves, "doc_id")
    parts = rows.groupBy("part").agg(F.first("top").alias("node"))
    whole = _tree(parts.select(F.lit("").alias("part"), F.col("part").alias("name"), "node",
                               F.col("part").alias("item")), "name")
    whole = whole.select(F.col("item").alias("part"), F.col("path").alias("above"), F.col("top").alias("root"))
    return rows.join(whole, "part").select(
        "item.doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "above").alias("proof"), "item.changed_leaf")


def audited(docs: DataFrame, changed: dict[str, Column]) -> DataFrame:
    """Checks every row's proof after the columns in ``changed`` took new values: ``doc_id``,
    ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` as first written, ``folded_root`` as it
    follows from the row's present values, and ``verified``, whether that is the root."""
    proof = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    return manifest(docs, changed).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        folded(F.col("changed_leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
