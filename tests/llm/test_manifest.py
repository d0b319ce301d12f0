"""Merkle manifest against a tree built by hand, one row at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from landfall.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, part string, path int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, more: int = 0) -> str:
    values = [*row[:3], None if row[3] is None else row[3] + more, row[4]]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(nodes[i - i % 2:i]), "".join(nodes[i + 1:i - i % 2 + 2])))
        at = [i // 2 for i in at]
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sizes = {None: 3, "": 1, "de": 37, "en": 18, "é": 2, "z": 4}
    made = [(None if (lang, i) == ("z", 0) else 100 * n + i, None if i % 5 == 0 else f"s{i}", lang,
             None if i % 4 == 0 else i, [None, "", "a:b", "ü" * i][i % 4], "x", 1)
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    return made + [made[5]]  # one row stands twice


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_matches_a_tree_built_by_hand(spark, rows, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = merkle.audited(table, {"n_chars": F.col("n_chars") + F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0)})
    names = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = [sorted((r for r in rows if r[2] == name), key=lambda r: (r[0] is not None, r[0] or 0)) for name in names]
    trees = [tree([leaf(r) for r in part]) for part in parts]
    root, above = tree([subroot for subroot, _ in trees])
    want = []
    for part, (subroot, paths), up in zip(parts, trees, above):
        for row, path in zip(part, paths):
            node = leaf(row, int(row[0] is not None and row[0] % 3 == 0))
            if row[0] is None:
                node = leaf((*row[:3], None, row[4]))
            for left, right in path + up:
                node = sha(left + node + right)
            want.append((row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in path + up)), node, node == root))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_one_row_is_its_own_root_and_no_row_gives_none(spark, rows):
    table = spark.createDataFrame(rows[:1], SCHEMA)
    only, = merkle.manifest(table).collect()
    assert (only.leaf, only.subroot, only.proof) == (only.root, only.root, [])
    assert merkle.manifest(table.where("false")).count() == 0
