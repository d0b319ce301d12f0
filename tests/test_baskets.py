"""Products bought together, against a plain count over every basket."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from landfall.plans import baskets

SALES = "custno int, txn_date date, product string"


def plain(rows):
    held = {}
    for custno, day, product in rows:
        if None not in (custno, day, product):
            held.setdefault((custno, day), set()).add(product)
    single = Counter(p for items in held.values() for p in items)
    pairs = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    return {(a, b): (n, single[a], single[b], pytest.approx(n * len(held) / (single[a] * single[b])))
            for (a, b), n in pairs.items()}


def found(spark, rows):
    return {(r[0], r[1]): tuple(r)[2:] for r in baskets.pairs_bought_together(
        spark.createDataFrame(rows, SALES)).collect()}


def test_baskets_counted_in_several_matrices(monkeypatch):
    monkeypatch.setattr(baskets, "CELLS", 500)
    monkeypatch.setattr(baskets, "SIDE", 16)
    pick = random.Random(5)
    held = [sorted(pick.sample([f"p{i}" for i in range(90)], pick.randrange(1, 60))) for _ in range(40)]
    counted = Counter()
    for part in baskets.count_pairs(iter([pd.DataFrame({"items": held[:25]}), pd.DataFrame({"items": held[25:]})])):
        for a, b, n in part.itertuples(index=False):
            counted[a, b] += n
    assert counted == Counter(pair for items in held for pair in combinations(items, 2))


def test_small_and_large_baskets(spark):
    pick, names = random.Random(3), [f"p{i}" for i in range(90)] + ["É", "z", "Z", "", "\U0001F3B2", "�"]
    rows = [(7, dt.date(2024, 3, 1 + pick.randrange(6)), pick.choice(names)) for _ in range(900)]
    rows += [(pick.randrange(8, 60), dt.date(2024, 3, 1), pick.choice(names)) for _ in range(300)]
    rows += [(None, dt.date(2024, 3, 1), "z"), (7, None, "z"), (7, dt.date(2024, 3, 1), None)]
    want = plain(rows)
    assert found(spark, rows) == want and len(want) > 3000


def test_no_pairs(spark):
    assert found(spark, [(1, dt.date(2024, 3, 1), "a")] * 3) == {}
    assert found(spark, []) == {}
