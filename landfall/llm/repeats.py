"""Removal of passages that already occur in an earlier document.

Every run of ``window`` words that also starts in a document with a smaller id is removed.
Most windows occur once, so a count-min sketch picks those worth grouping:

1. Each window is represented by the smallest hash among its half-length word runs. Equal
   windows have equal representatives, and neighbouring windows mostly share theirs, so a
   document adds about one in fourteen of its positions to the sketch. The partitions'
   sketches are added up. Counts can only be too high.
2. Windows whose representative is estimated to occur in more than one document are grouped
   by their own 96-bit hash. Windows that occur once are left out and nothing else is.

Partitions first settle what they can among themselves and pass on one document for each
window, so a passage that a third of all documents share costs a row per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.wordhash import sliding_min, window_hashes, word_hashes

#: The sketch has two rows. Both together have about one cell for five bytes of text, but at
#: most 2**31, so that what is sent to the executors (one bit a cell) stays within 256 MB.
#: Beyond that corpus size more windows than needed are grouped; results stay the same.
MIN_BITS, MAX_BITS = 20, 31
#: Cells whose bits are packed together.
BLOCK_BITS = 16
#: Tells texts apart that have the same id.
VERSION = "hash(text)"


def _representatives(words: np.ndarray, window: int) -> np.ndarray:
    half = (window + 1) // 2
    return sliding_min(window_hashes(words, half), window - half + 1)


def _cells(rep: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of a representative in either row of a sketch of ``2**bits`` cells."""
    row = np.uint64(1 << (bits - 1))
    return rep % row, (rep >> np.uint64(32)) % row + row


def repeated_cells(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether it counts two documents or more."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_representatives(word_hashes(t), window)) for t in batch["text"]]
            cells = np.concatenate(_cells(np.concatenate(found), bits)) if found else []
            cell, n = np.unique(cells, return_counts=True)
            yield pd.DataFrame({"cell": cell.astype("int64"), "n": np.minimum(n, 2).astype("int8")})

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        on = np.zeros(1 << BLOCK_BITS, bool)
        on[block["cell"].to_numpy() % len(on)] = True
        return pd.DataFrame({"block": [block["cell"].iloc[0] >> BLOCK_BITS],
                             "packed": [np.packbits(on, bitorder="little").tobytes()]})

    merged = docs.select("text").mapInPandas(sketch, "cell long, n byte").groupBy("cell").agg(
        F.sum("n").alias("n")).where("n > 1")
    blocks = merged.groupBy(F.shiftright("cell", BLOCK_BITS)).applyInPandas(
        pack, "block long, packed binary")
    out = np.zeros((1 << bits - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for block, packed in blocks.toLocalIterator():
        out[block] = np.frombuffer(packed, np.uint8)
    return out.reshape(-1)


def _is_on(packed: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return packed[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 == 1


def _candidates(window: int, bits: int, sketch) -> Callable:
    """Finds windows that may repeat. A row with a hash is the first document of its batch
    with that window; positions known to repeat an earlier document of the batch come packed."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        on = sketch.value
        for batch in batches:
            batch = batch.sort_values("doc_id")
            ids, version = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            # Rows with the same id are no earlier documents of each other.
            order = np.searchsorted(ids, ids)
            first, second, doc, at = [], [], [], []
            for i, text in enumerate(batch["text"]):
                words = word_hashes(text)
                rep = _representatives(words, window)
                a, b = _cells(rep, bits)
                hits = np.flatnonzero(_is_on(on, a) & _is_on(on, b))
                if len(hits):
                    first.append(window_hashes(words, window, 1)[hits])
                    second.append(window_hashes(words, window, 2)[hits])
                    doc.append(np.full(len(hits), i))
                    at.append(hits)
            if not first:
                continue
            rows = pd.DataFrame({
                "h": np.concatenate(first).view("int64"),
                "h2": (np.concatenate(second) >> np.uint64(32)).astype("uint32").view("int32"),
                "i": np.concatenate(doc), "at": np.concatenate(at).astype("int32")})
            rows["order"] = order[rows["i"]]
            later = rows.groupby(["h", "h2"], sort=False)["order"].transform("min") < rows["order"]
            own = rows["i"][~later]
            yield rows[~later].assign(doc_id=ids[own], version=version[own], known=None)[
                ["doc_id", "version", "h", "h2", "at", "known"]]
            known = rows[later].groupby("i")["at"].agg(lambda x: x.to_numpy().tobytes())
            if len(known):
                own = ids[known.index]
                yield pd.DataFrame({"doc_id": own, "version": version[known.index], "h": own, "h2": -1,
                                    "at": -1, "known": known.to_numpy()})

    return run


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``version`` (see ``VERSION``), ``starts`` (array) and ``known`` (array of packed
    32-bit integers): where windows start that also start in a document with a smaller id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, (size // 5).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, bits))
    found = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.expr(VERSION).alias("version"), "text").mapInPandas(
        _candidates(window, bits, sketch), "doc_id long, version int, h long, h2 int, at int, known binary")
    earliest = F.min("doc_id").over(Window.partitionBy("h", "h2"))
    return found.withColumn("earliest", earliest).where(
        "known is not null or earliest < doc_id").groupBy("doc_id", "version").agg(
        F.collect_list(F.when(F.col("known").isNull(), F.col("at"))).alias("starts"),
        F.collect_list("known").alias("known"))


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """``doc``, all columns in one, and ``cut``: ``n_words``, ``n_removed`` and ``kept``."""
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own, packed in zip(texts, starts, known):
            words = (text or "").encode().split()
            kept = words
            if own is not None:
                at = np.concatenate([np.asarray(own, "int32"), *(np.frombuffer(k, "int32") for k in packed)])
                change = np.bincount(at, minlength=len(words) + 1) - np.bincount(
                    at + window, minlength=len(words) + 1)
                gone = np.cumsum(change)[:len(words)] > 0
                kept = [w for w, g in zip(words, gone.tolist()) if not g]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    whole = docs.select(F.col("doc_id").cast("long"), F.expr(VERSION).alias("version"), F.struct("*").alias("doc"))
    return whole.join(repeated_windows(docs, window), ["doc_id", "version"], "left").select(
        "doc", cut.asNondeterministic()("doc.text", "starts", "known").alias("cut"))


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that are left, joined by
    one space.

    Words stand between ASCII white space and are compared unchanged. A word goes if any
    window that covers it also starts in a document with a smaller ``doc_id``, an integer;
    windows are judged on the input, not on what is left. A null text has no words; a text
    shorter than a window stays whole. Rows with the same id are judged one by one and take
    nothing from each other. Rows without an id stay whole, and nothing is cut because of them.
    Other columns are ignored.
    """
    return _cut(docs.select("doc_id", "text"), window).select("doc.doc_id", "cut.*")


def cut_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents, all columns kept, without the words that ``without_repeats`` removes.
    Documents that lose none keep their text as it is; those with nothing left go."""
    cut = _cut(docs, window).where("cut.n_removed = 0 or cut.kept <> ''")
    changed = {"text": F.col("cut.kept"), "n_chars": F.length("cut.kept").cast("long")}
    return cut.select(*(
        F.when(F.col("cut.n_removed") > 0, changed[c]).otherwise(F.col("doc")[c]).alias(c)
        if c in changed else F.col("doc")[c].alias(c) for c in docs.columns))


def repeat_digests(docs: DataFrame, window: int = 50) -> DataFrame:
    """How many words each document has and loses, and a digest of those it keeps."""
    return without_repeats(docs, window).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
