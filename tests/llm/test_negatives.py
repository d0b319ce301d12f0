"""Hard negatives against a search through all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from landfall.llm import negatives


def brute(x: np.ndarray, ids: np.ndarray, label: np.ndarray, every: int) -> set[tuple]:
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if label[j] == label[i] and j != i][:5]:
            fits = [j for j in order if label[j] != label[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found |= {(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_hard_negatives_match_a_full_search(spark, monkeypatch, spread):
    # Small blocks, and vectors whose lengths differ a lot, so that bounds leave much out.
    monkeypatch.setattr(negatives, "BLOCK", 300)
    monkeypatch.setattr(negatives, "GROUP", 4)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(12, 6))
    x = (centre[rng.integers(12, size=900)] + spread * rng.normal(size=(900, 6))) * rng.lognormal(0, 1, (900, 1))
    x[500:640], x[700] = x[0], 0
    label = np.where(np.arange(900) < 400, 0, rng.integers(9, size=900))
    rows = [(i, v.tolist(), int(c), 1, 2.0) for i, (v, c) in enumerate(zip(x, label))]
    odd = [(None, [1.0] * 6, 1), (900, None, 1), (920, [1.0] * 6, None), (940, [None] + [1.0] * 5, 1),
           (960, [float("nan")] * 6, 1), (980, [float("inf")] * 6, 1), (1000, [1.0], 1), (1020, [], 1), rows[3][:3]]
    table = spark.createDataFrame(rows + [(*r, 1, 2.0) for r in odd],
                                  "vec_id long, embedding array<double>, label int, block int, length double")
    found = negatives.hard_negatives(table, every=20)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    want = brute(np.floor(256 * x).astype(int), np.arange(900), label, 20)
    assert set(got) == want and len(got) == len(want)


def test_no_vectors_and_no_other_label(spark):
    schema = "vec_id long, embedding array<float>, label string"
    assert negatives.hard_negatives(spark.createDataFrame([], schema), 2).count() == 0
    alike = spark.createDataFrame([(i, [1.0, 0.5], "a") for i in range(4)], schema)
    assert negatives.hard_negatives(alike, 2).count() == 0


def test_bounds_leave_out_no_vector_that_reaches_the_cosine():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3)) * rng.uniform(5, 6, (400, 1))
    length = np.linalg.norm(x, axis=1)
    order = np.argsort(-length)
    x, length = x[order], length[order]
    unit = x[:50] / length[:50, None]
    cosine = rng.uniform(-1, 1, 50)
    focus = np.argsort(-np.abs(unit), axis=1)[:, :2]
    found = negatives.Bucket(x, length).feasible(unit, focus, cosine)
    assert any(some is not None for some in found)
    for row, least, some in zip(unit, cosine, found):
        reach = np.flatnonzero((x / length[:, None]) @ row >= least)
        assert some is None or set(reach) <= set(some)
