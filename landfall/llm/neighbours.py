"""Approximate nearest neighbours by inner product, with learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours. The graph is cut into
parts of equal size that keep neighbours together, and a small classifier learns to tell a
vector's part. Every vector is stored in its likeliest part. A query visits its likeliest
parts, as many as the sample needs for the wanted recall, and is compared with all vectors
there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import durable

#: Vectors in the sample that the partition is learned from.
SAMPLE = 4000
#: Vectors for each part, and the fewest and most parts.
PART, FEWEST, MOST = 4096, 16, 256
#: Vectors, and queries, that meet in one task.
BLOCK = 8192
#: Share of the true neighbours in the sample that its queries have to find.
RECALL = 0.97
GRAPH_DEGREE = 10


def _nearest(x: np.ndarray, of: np.ndarray, k: int) -> np.ndarray:
    """Positions in ``x`` of the ``k`` nearest vectors of each of ``of``, itself left out."""
    out = []
    for lo in range(0, len(of), 256):
        score = x[of[lo:lo + 256]] @ x.T
        score[np.arange(len(score)), of[lo:lo + 256]] = -np.inf
        out.append(np.argpartition(-score, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cuts the neighbour graph into parts of equal size. Starts from median splits along the
    directions of largest spread, then lets vectors move to where their neighbours are."""
    label = np.zeros(len(x), int)
    now = 1
    while now < parts:
        for p in range(now):
            own = np.flatnonzero(label == p)
            centred = x[own] - x[own].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            label[own[np.argsort(centred @ axis, kind="stable")[len(own) // 2:]]] = p + now
        now *= 2
    room = -(-len(x) // parts)
    rows = np.arange(len(x))
    for _ in range(8):
        near = np.zeros((len(x), parts))
        np.add.at(near, (np.repeat(rows, graph.shape[1]), label[graph].ravel()), 1)
        np.add.at(near, (graph.ravel(), np.repeat(label, graph.shape[1])), 1)
        near[rows, label] += 0.5
        left = np.full(parts, room)
        for i in np.argsort(near.max(axis=1) * -1.0, kind="stable"):
            label[i] = np.where(left > 0, near[i], -1).argmax()
            left[label[i]] -= 1
    return label


def train_router(x: np.ndarray, label: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier (last row: offsets), trained by gradient descent."""
    x1 = np.hstack([x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-12), np.ones((len(x), 1))])
    w, m, v = (np.zeros((x1.shape[1], parts)) for _ in range(3))
    want = np.eye(parts)[label]
    for t in range(1, steps + 1):
        z = x1 @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        g = x1.T @ (p / p.sum(axis=1, keepdims=True) - want) / len(x1) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return w


def route(x: np.ndarray, w: np.ndarray, visits: int) -> np.ndarray:
    """The likeliest parts of each vector, likeliest first."""
    x = x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-12)
    return np.argsort(-(x @ w[:-1] + w[-1]), axis=1, kind="stable")[:, :visits]


def learn(x: np.ndarray, parts: int, k: int) -> tuple[np.ndarray, int]:
    """The classifier's weights, and how many parts a query has to visit."""
    graph = _nearest(x, np.arange(len(x)), min(GRAPH_DEGREE, len(x) - 1))
    w = train_router(x, balanced_parts(x, graph, parts), parts)
    queries = np.arange(0, len(x), max(1, len(x) // 1000))
    true = _nearest(x, queries, min(k, len(x) - 1))
    home, order = route(x, w, 1)[:, 0], route(x[queries], w, parts)
    rank = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(rank, home[true], axis=1).ravel())
    return w, int(needed[int(RECALL * (len(needed) - 1))]) + 1


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared: no null or non-finite
    component, and not all zero."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(
        fine & F.exists("embedding", lambda x: x != 0)).where("vec_id is not null")


def nearest(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product in double precision) of
    the ``k`` nearest vectors found for each vector whose id is divisible by ``every``.

    A query's own row is no candidate. Ties go to the smaller ``vec_id``. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those without an id
    or of another length than most. Rows with the same id are candidates one by one, but never
    for their own id. Other columns are ignored.
    """
    good = durable(usable(vectors))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.where(F.size("embedding") == (length["n"] if length else 0))
    count = good.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if count < 2:
        return good.sparkSession.createDataFrame([], schema)
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    parts = min(MOST, max(FEWEST, 1 << (count // PART).bit_length()))
    x = np.stack(sample["embedding"])
    w, visits = learn(x, parts, k) if len(x) >= 8 * parts else (np.zeros((x.shape[1] + 1, 1)), 1)
    parts = w.shape[1]

    def likeliest(n: int):
        @F.pandas_udf("array<int>")
        def of(v: pd.Series) -> pd.Series:
            return pd.Series(list(route(np.stack(v), w, n).astype("int32")))
        return of

    # Of equal vectors only the first k + 1 can be among the k nearest of any query.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = good.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    queries = good.where(F.col("vec_id") % every == 0)
    # Each block of stored vectors meets each block of queries of the same part once.
    v_blocks = -(-count // (parts * BLOCK // 2))
    q_blocks = -(-count * visits // (every * parts * BLOCK // 2))
    blocks = F.array(*(F.lit(i) for i in range(q_blocks)))
    stored = stored.select("vec_id", "embedding", F.element_at(likeliest(1)("embedding"), 1).alias("part"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(v_blocks)).cast("int").alias("v"),
                           F.explode(blocks).alias("q"))
    asked = queries.select("vec_id", "embedding", F.explode(likeliest(visits)("embedding")).alias("part"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(q_blocks)).cast("int").alias("q"))
    asked = asked.withColumn("v", F.explode(F.array(*(F.lit(i) for i in range(v_blocks)))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, held = right["vec_id"].to_numpy(), np.stack(right["embedding"])
            for query, vector in zip(left["vec_id"], left["embedding"]):
                # Summed row by row, so that equal vectors have equal scores.
                score = np.einsum("ij,j->i", held, vector)
                score[ids == query] = -np.inf
                least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                top = np.flatnonzero((score >= least) & (score > -np.inf))
                top = top[np.lexsort((ids[top], -score[top]))][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []})

    key = ["part", "v", "q"]
    met = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
