"""Text quality by attention over passages.

A document is cut into passages. Each passage is described by how it is written, not by its
words: shares of letters, capitals, digits and symbols, word lengths and repetition. A small
network encodes the passages. Gated attention, learned from document labels alone, decides
how much each passage counts, and the weighted sum of the passages gives the score. One junk
passage can thus decide about a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import is_held_out, map_rows
from landfall.llm.wordhash import window_hashes, word_hashes

#: Words in a passage.
PASSAGE = 40
#: Labelled documents that the classifier is trained on at most.
SAMPLE = 2500
HIDDEN, STEPS = 16, 250
#: Numbers that describe a passage.
FEATURES = 15

LOWER, UPPER, DIGIT, SPACE, LINE, STOP, SYMBOL, OTHER = range(8)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each byte of UTF-8 text."""
    kind = np.full(256, OTHER)
    for b in range(128):
        c = chr(b)
        kind[b] = (LOWER if c.islower() else UPPER if c.isupper() else DIGIT if c.isdigit() else LINE
                   if c == "\n" else SPACE if c.isspace() else STOP if c in ".,;:'\"()-?" else SYMBOL)
    return kind


def _share_new(hashes: np.ndarray, passage: np.ndarray, within: bool, n: int) -> np.ndarray:
    """How many values occur for the first time, in the passage or in the document."""
    key = hashes ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) if within else hashes
    first = np.unique(key, return_index=True)[1]
    return np.bincount(passage[first], minlength=n)


def passages(text: str | None) -> np.ndarray:
    """One row of features for each passage; a text without words has a single row of zeros."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros((1, FEATURES), np.float32)
    raw = np.frombuffer(text.encode(), np.uint8)
    kind = _kinds()[raw]
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    start = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    last = np.flatnonzero(~gap & np.concatenate((gap[1:], [True])))
    n = -(-len(words) // PASSAGE)
    passage = np.arange(len(words)) // PASSAGE
    edge = np.append(start[::PASSAGE], len(raw))
    of_byte = np.repeat(np.arange(n), np.diff(edge))
    count = np.bincount(of_byte * 8 + kind[edge[0]:], minlength=8 * n).reshape(n, 8)
    size = np.bincount(passage, minlength=n)
    letters = count[:, LOWER] + count[:, UPPER] + count[:, OTHER] + 1
    runs = window_hashes(words, 5)
    new_runs = _share_new(runs, passage[:len(runs)], False, n) / np.maximum(
        1, np.bincount(passage[:len(runs)], minlength=n)) if len(runs) else np.ones(n)
    length = last - start + 1
    ends = np.bincount(passage, kind[last] == SYMBOL, n)
    alone = np.bincount(passage, (length == 1) & (kind[start] == SYMBOL), n)
    again = np.bincount(passage[1:], words[1:] == words[:-1], n)
    columns = [count[:, UPPER] / letters, count[:, DIGIT] / letters, count[:, STOP] / size,
               count[:, SYMBOL] / size, count[:, LINE] / size, count[:, OTHER] / letters,
               np.bincount(passage, length, n) / size / 8, np.bincount(passage, length > 20, n) / size,
               ends / size, alone / size, again / size, _share_new(words, passage, True, n) / size,
               np.where(np.bincount(passage[:len(runs)], minlength=n) > 0, new_runs, 1.0),
               np.minimum(size, PASSAGE) / PASSAGE, np.ones(n)]
    return np.column_stack(columns).astype(np.float32)


def forward(x: np.ndarray, first: np.ndarray, m: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Scores of documents whose passages are the rows of ``x`` from ``first`` on."""
    size = np.diff(np.append(first, len(x)))
    doc = np.repeat(np.arange(len(first)), size)
    h = np.tanh((x - m["mean"]) / m["std"] @ m["W"])
    t, g = np.tanh(h @ m["V"]), 1 / (1 + np.exp(-(h @ m["U"])))
    e = (t * g) @ m["a"]
    w = np.exp(e - np.maximum.reduceat(e, first)[doc])
    w /= np.add.reduceat(w, first)[doc]
    z = np.add.reduceat(w[:, None] * h, first, axis=0)
    return {"doc": doc, "h": h, "t": t, "g": g, "w": w, "z": z,
            "score": 1 / (1 + np.exp(-np.clip(z @ m["c"] + m["b"], -60, 60)))}


def train(bags: list[np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
    """Fits the network to document labels by gradient descent on the log loss."""
    x = np.concatenate(bags).astype(float)
    first = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
    rng = np.random.default_rng(0)
    m = {"W": rng.normal(0, 0.3, (x.shape[1], HIDDEN)), "V": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
         "U": rng.normal(0, 0.3, (HIDDEN, HIDDEN)), "a": rng.normal(0, 0.3, HIDDEN),
         "c": rng.normal(0, 0.3, HIDDEN), "b": np.zeros(1)}
    fixed = {"mean": np.append(x.mean(axis=0)[:-1], 0), "std": np.append(x.std(axis=0)[:-1] + 1e-3, 1)}
    scaled = (x - fixed["mean"]) / fixed["std"]
    one, two = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        f = forward(x, first, m | fixed)
        doc, h, t, g, w = (f[k] for k in ("doc", "h", "t", "g", "w"))
        d = (f["score"] - label) / len(label)
        dz = d[:, None] * m["c"]
        dw = (h * dz[doc]).sum(axis=1)
        de = w * (dw - np.add.reduceat(w * dw, first)[doc])
        dt, dg = de[:, None] * m["a"] * g * (1 - t * t), de[:, None] * m["a"] * t * g * (1 - g)
        dh = w[:, None] * dz[doc] + dt @ m["V"].T + dg @ m["U"].T
        grad = {"W": scaled.T @ (dh * (1 - h * h)), "V": h.T @ dt, "U": h.T @ dg, "a": (t * g).T @ de,
                "c": f["z"].T @ d, "b": np.array([d.sum()])}
        for k in m:
            grad[k] = grad[k] + 1e-5 * m[k]
            one[k] = 0.9 * one[k] + 0.1 * grad[k]
            two[k] = 0.99 * two[k] + 0.01 * grad[k] ** 2
            m[k] = m[k] - 0.03 * one[k] / (1 - 0.9 ** step) / (np.sqrt(two[k] / (1 - 0.99 ** step)) + 1e-8)
    return m | fixed


def fit(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Learns from the ``text`` in ``docs`` and the ``quality`` (0 or 1) in ``labels`` of at most
    ``SAMPLE`` ids, picked by their hash. Rows without a label or an id are left out. Of several
    labels or texts with one id, the least counts. Without any labelled document every score is
    0.5."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([passages(t).tobytes() for t in texts])

    # Ids are picked first, so that only the picked documents' texts are moved.
    chosen = labels.where("quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi").groupBy(
        "doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(
        F.min("text").alias("text")).select("doc_id", "quality", encoded("text").alias("x")).toPandas().sort_values(
        "doc_id")
    if not len(rows):
        square = np.zeros((HIDDEN, HIDDEN))
        return {"W": np.zeros((FEATURES, HIDDEN)), "V": square, "U": square, "a": square[0], "c": square[0],
                "b": np.zeros(1), "mean": np.zeros(FEATURES), "std": np.ones(FEATURES)}
    return train([np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["x"]],
                 rows["quality"].to_numpy(float))


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text. Null and empty
    texts are scored as one empty passage. Every row gives one row, also those with a null or
    repeated id. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                bags = [passages(t) for t in part["text"]]
                first = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "score": forward(np.concatenate(bags), first, shared.value)["score"]})

    return map_rows(docs.select("doc_id", "text"), "doc_id", run, "score double")


def scored_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Learns from four fifths of the labelled documents and scores all."""
    held = is_held_out(5, 0)
    return score(docs, fit(docs.where(~held), labels)).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
