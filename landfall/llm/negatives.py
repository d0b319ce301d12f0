"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

Nearness is the inner product of vectors, so the search is for large inner products above a
threshold. Vectors are sorted by length and cut into buckets. A bucket whose longest vector can't
reach the threshold is passed over. In others, the threshold limits the angle to the anchor, and
so the range in which each coordinate of a vector of that bucket can lie: every coordinate has a
sorted list, and only vectors within the range on each of the anchor's largest coordinates are
compared with it. The threshold rises with the best rows found so far. Results are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import durable
from landfall.operators.skew import positions_within

#: Vectors that meet a group of anchors in one task, and anchors of a group (on average).
BLOCK, GROUP = 8192, 2048
#: Vectors in a bucket, and coordinates of an anchor that are looked up.
BUCKET, FOCUS = 512, 4
#: Classes of length for each doubling.
STEPS = 8


class Bucket:
    """Vectors of similar length, longest first, with a sorted list for each coordinate."""

    def __init__(self, x: np.ndarray, length: np.ndarray):
        self.x, self.longest = x, float(length[0])
        unit = x / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0, kind="stable")
        self.sorted = np.take_along_axis(unit, self.order, axis=0)

    def feasible(self, unit: np.ndarray, focus: np.ndarray, cosine: np.ndarray) -> list[np.ndarray | None]:
        """For each anchor (a row of ``unit``) the vectors whose cosine with it may reach
        ``cosine``; None for most or all of them."""
        to_anchor = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        reach = np.arccos(np.clip(cosine, -1, 1))[:, None] + 1e-6
        low = np.cos(np.minimum(np.pi, to_anchor + reach)) - 1e-9
        high = np.cos(np.maximum(0, to_anchor - reach)) + 1e-9
        first, last = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
        for c in np.unique(focus):
            at = focus == c
            first[at] = np.searchsorted(self.sorted[:, c], low[at], "left")
            last[at] = np.searchsorted(self.sorted[:, c], high[at], "right")
        found: list[np.ndarray | None] = []
        for few, coordinates, a, b in zip((last - first).min(axis=1), focus, first, last):
            if 2 * few > len(self.x):
                found.append(None)
                continue
            hits = np.zeros(len(self.x), int)
            for c, lo, hi in zip(coordinates, a, b):
                hits[self.order[lo:hi, c]] += 1
            found.append(np.flatnonzero(hits == len(coordinates)))
        return found


def strongest(asked: pd.DataFrame, held: pd.DataFrame, k: int, other_label: bool) -> pd.DataFrame:
    """For each row of ``asked`` the ``k`` rows of ``held`` with the largest inner products from
    ``low`` to ``high``, ties to smaller ids: of another label, or else all but the row itself."""
    x, q = np.stack(held["vector"]), np.stack(asked["vector"])
    length, q_length = (np.sqrt((v.astype(float) ** 2).sum(axis=1)) for v in (x, q))
    if length.max() * q_length.max() < 2 ** 53:
        x, q = x.astype(float), q.astype(float)  # still exact, and faster
    by_length = np.argsort(-length, kind="stable")
    x, length, ids = x[by_length], length[by_length], held["vec_id"].to_numpy()[by_length]
    # What may not be found: the same label, or the same id.
    column = "label" if other_label else "vec_id"
    code = np.unique(np.concatenate((held[column], asked[column])), return_inverse=True)[1]
    barred, own = code[:len(x)][by_length], code[len(x):]
    low, high = asked["low"].to_numpy(), asked["high"].to_numpy()
    unit = q / np.maximum(q_length, 1e-300)[:, None]
    focus = np.argsort(-np.abs(unit), axis=1, kind="stable")[:, :FOCUS]
    least = low.copy()
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q)
    for at in range(0, len(x), BUCKET):
        part = slice(at, at + BUCKET)
        bucket = Bucket(x[part], length[part])
        cosine = np.where(least <= 0, -1, least / np.maximum(q_length * bucket.longest, 1e-300))
        alive = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(alive):
            continue
        feasible = bucket.feasible(unit[alive], focus[alive], cosine[alive])
        whole = [r for r, some in zip(alive, feasible) if some is None]
        pairs = [(np.array([r]), some) for r, some in zip(alive, feasible) if some is not None and len(some)]
        pairs += [(np.array(whole[i:i + GROUP]), np.arange(len(bucket.x))) for i in range(0, len(whole), GROUP)]
        for rows, some in pairs:
            score = (q[rows] @ bucket.x[some].T).astype(np.int64)
            fits = (score >= least[rows, None]) & (score <= high[rows, None]) & (
                barred[part][some] != own[rows, None])
            for i in np.flatnonzero(fits.any(axis=1)):
                r, new = rows[i], np.flatnonzero(fits[i])
                scores = np.concatenate((best[r][0], score[i, new]))
                names = np.concatenate((best[r][1], ids[part][some[new]]))
                top = np.lexsort((names, -scores))[:k]
                best[r] = scores[top], names[top]
                if len(top) == k:
                    least[r] = max(low[r], scores[top[-1]])
    count = [len(s) for s, _ in best]
    return pd.DataFrame({"anchor_id": np.repeat(asked["vec_id"].to_numpy(), count),
                         "positive_id": np.repeat(asked["positive_id"].to_numpy(), count),
                         "positive_score": np.repeat(asked["positive_score"].to_numpy(), count),
                         "vec_id": np.concatenate([n for _, n in best]),
                         "score": np.concatenate([s for s, _ in best])})


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, components times ``scale`` rounded down, of the rows
    that can be compared."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(fine & (F.size("embedding") > 0)).where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _placed(rows: DataFrame, group: str) -> DataFrame:
    """Rows with their place by length within ``group``, longest first."""
    return durable(positions_within(rows, group, F.col("length").desc(), F.col("vec_id")))


def _count(rows: Column, size: int) -> Column:
    return F.ceil(rows / size).cast("int")


def _up_to(count: Column) -> Column:
    """0 to ``count`` - 1, a row each."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _search(asked: DataFrame, held: DataFrame, group: str, k: int, share: int, other_label: bool) -> DataFrame:
    """The ``k`` strongest rows in ``held`` for each of ``asked``. Both have their places within
    ``group``; ``reach`` says how many rows of it, longest first, an asked row has to see."""
    slices = share * GROUP
    left = asked.select("*", F.floor((F.col("_pos") - 1) / slices).cast("int").alias("slice"),
                        _up_to(_count(F.col("reach"), BLOCK)).alias("block"))
    right = held.select(group, "vec_id", "label", "vector", F.floor((F.col("_pos") - 1) / BLOCK).cast("int").alias(
        "block"), _up_to(_count(F.col("_n"), slices)).alias("slice"))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})
        return strongest(a, b, k, other_label)

    key = [group, "block", "slice"]
    left = left.toDF(*left.columns)  # both sides come from one frame
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        compare, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, every: int, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows whose ``vec_id`` is divisible by ``every``, the anchors:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    An anchor's positives are the ``positives`` nearest other rows of its ``label``. For each, the
    ``negatives`` nearest rows of other labels are returned whose score is from ``least`` to
    ``most`` percent of the positive's; none if no row's is. Scores are inner products of integers:
    components times ``scale``, rounded down. They must fit 64 bits. Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part,
    nor do vectors of another length than most. Of rows with the same id, the least by label and
    vector counts. Other columns are ignored.
    """
    rows = durable(usable(vectors, scale))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x))
    rows = rows.where(F.size("vector") == (common["n"] if common else 0)).withColumns(
        {"length": length, "all": F.lit(0)})
    is_anchor = F.col("vec_id") % every == 0

    in_label = _placed(rows, "label")
    asked = in_label.where(is_anchor).withColumns({
        "reach": F.col("_n"), "low": F.lit(-2 ** 63), "high": F.lit(2 ** 63 - 1),
        "positive_id": F.lit(0).cast("long"), "positive_score": F.lit(0).cast("long")})
    near = durable(_search(asked, in_label, "label", positives, every, False).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    in_all = _placed(rows, "all")
    # How many vectors are at least so long, by classes of length: a few hundred rows at most.
    sizes = rows.groupBy(_class(F.col("length")).alias("class")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.collect_list(F.struct("class", "n")).alias("sizes"))
    low, high = -_percent(-F.col("positive_score"), least), _percent(F.col("positive_score"), most)
    asked = in_all.where(is_anchor).join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumns(
        {"low": low, "high": high}).crossJoin(F.broadcast(sizes))
    needed = _class(F.try_divide("low", "length")) - 1
    reach = F.aggregate(F.filter("sizes", lambda s: s["class"] >= needed), F.lit(0).cast("long"),
                        lambda sum_, s: sum_ + s["n"])
    asked = asked.where("low <= high").withColumn("reach", F.when(F.col("low") > 0, reach).otherwise(
        F.col("_n"))).drop("sizes")
    return _search(asked, in_all, "all", negatives, every, True).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _percent(value: Column, share: int) -> Column:
    """``share`` percent of an integer, rounded down."""
    hundred, times = F.lit(100), value * share
    return F.call_function("div", times - F.pmod(times, hundred), hundred)


def _class(length: Column) -> Column:
    """The class of a length; -1 for lengths below 1, those of zero vectors among them."""
    return F.when(length >= 1, F.floor(F.log2(length) * STEPS)).otherwise(F.lit(-1)).cast("int")
