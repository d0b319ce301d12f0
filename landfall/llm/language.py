"""Language identification of texts that may mix languages.

Each language has a model of letter trigrams, counted over all labelled documents. A
document's words are drawn from a mixture of languages. Expectation-maximisation finds the
proportions, and a penalty on the likelihood for each language decides how many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import is_held_out

#: Trigrams are counted by hash. With the number of languages, this bounds the model's size.
BUCKETS = 1 << 15
#: Log-likelihood that one more language has to gain, times the logarithm of the word count.
PENALTY = 3.0
ROUNDS = 6
#: Characters taken at a time from a long text, and words that are estimated together.
PART, BLOCK = 1 << 20, 1 << 18

UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _parts(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        to = text.find(" ", at + PART)
        to = len(text) if to < 0 else to
        yield text[at:to]
        at = to


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and where each word starts in these."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = np.zeros(len(codes) + 2, bool)
    letter[1:-1] = _letters()[codes]
    c = np.zeros(len(letter), np.uint32)
    c[1:-1] = np.where(letter[1:-1], codes, 0)
    mid = np.flatnonzero(letter)
    h = c[mid - 1] * np.uint32(0x9E3779B1) + c[mid] * np.uint32(0x85EBCA77) + c[mid + 1] * np.uint32(
        0xC2B2AE3D)
    return (h ^ h >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(17), np.flatnonzero(
        ~letter[mid - 1])


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``bucket`` and ``n``, over every document with a text and a language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                # Texts are joined: no trigram reaches over the space between them.
                for part in _parts(" ".join(texts)):
                    total += np.bincount(trigrams(part)[0], minlength=BUCKETS)
        for lang, total in seen.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype("int32"), "n": total[used]})

    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    return rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and the log-probability of each trigram bucket in each of them, learned
    from ``text`` and ``lang``."""
    counts = trigram_counts(labelled).toPandas()
    langs = sorted(counts["lang"].unique())
    n = np.full((BUCKETS, len(langs)), 0.5)
    n[counts["bucket"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(n / n.sum(axis=0)).astype(np.float32)


def _mixture(like: np.ndarray, first: np.ndarray, words: np.ndarray,
             share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each document and the log-likelihood of its words. ``like`` has
    a row for each language, relative to each word's likeliest; a share of zero stays zero."""
    for _ in range(ROUNDS):
        part = like * np.repeat(share, words, axis=1)
        part /= part.sum(axis=0) + np.float32(1e-30)
        share = np.add.reduceat(part, first, axis=1) / words.astype(np.float32)
    total = (like * np.repeat(share, words, axis=1)).sum(axis=0) + np.float32(1e-30)
    return share, np.add.reduceat(np.log(total), first)


def proportions(scores: list[np.ndarray]) -> np.ndarray:
    """For each document, given the log-likelihood of each of its words (rows) in each language,
    the proportions of the languages that the penalised likelihood selects."""
    words = np.array([len(s) for s in scores])
    every = np.ascontiguousarray(np.concatenate(scores).T)
    every -= every.max(axis=0)
    first = np.concatenate(([0], np.cumsum(words)[:-1]))
    alone = np.add.reduceat(every, first, axis=1)
    top = alone.argmax(axis=0)
    best = np.zeros_like(alone)
    best[top, np.arange(len(words))] = 1
    price = PENALTY * np.log(words + 1)
    value = alone.max(axis=0) - price

    # The log-likelihood is concave in the proportions, so its slope at one language alone
    # limits what others can add. Where that can't pay for a second one, the search is over.
    ratio = np.exp(np.minimum(every - every[np.repeat(top, words), np.arange(every.shape[1])], 80))
    gain = np.add.reduceat(ratio, first, axis=1).max(axis=0) - words
    open_ = np.flatnonzero((np.minimum(gain, -alone.max(axis=0)) > price) & (len(alone) > 1))
    if not len(open_):
        return best.T
    like = np.exp(every[:, np.repeat(np.isin(np.arange(len(words)), open_), words)])
    words, price = words[open_], price[open_]
    first = np.concatenate(([0], np.cumsum(words)[:-1]))
    order = np.argsort(np.argsort(-alone[:, open_], axis=0, kind="stable"), axis=0)
    size = len(alone)  # all languages at first; the least used ones go, a few at a time if there are many
    share = (order < size).astype(np.float32) / np.float32(size)
    while size > 1:
        share, now = _mixture(like, first, words, share)
        better = now - size * price > value[open_]
        best[:, open_[better]] = share[:, better]
        value[open_[better]] = (now - size * price)[better]
        size -= max(1, size // 8)
        order = np.argsort(np.argsort(-share, axis=0, kind="stable"), axis=0)
        share = np.where(order < size, np.maximum(share, np.float32(1e-6)), 0)
        share /= share.sum(axis=0)
    return best.T


def language_of(spark: SparkSession, model: tuple[list[str], np.ndarray]) -> Callable:
    """A function for text columns. It gives a struct of ``lang_pred``, ``score`` (that
    language's share of the words) and ``proportions`` (a map of the selected languages)."""
    shared = spark.sparkContext.broadcast(model)

    def flush(scores: list, langs: list[str]) -> list[tuple]:
        known = [s for s in scores if s is not None]
        shares = iter(proportions(known)) if known else iter(())
        rows = []
        for s in scores:
            if s is None:
                rows.append((UNKNOWN, 0.0, {}))
            else:
                share = next(shares)
                top = int(share.argmax())
                rows.append((langs[top], min(1.0, float(share[top])),
                             {langs[i]: float(share[i]) for i in np.flatnonzero(share)}))
        return rows

    @F.pandas_udf("lang_pred string, score double, proportions map<string,double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        langs, logp = shared.value
        rows, scores, words = [], [], 0
        for text in texts:
            found = []
            for part in _parts(text or "") if langs else ():
                bucket, first = trigrams(part)
                if len(first):
                    found.append(np.add.reduceat(logp[bucket], first, axis=0))
            scores.append(np.concatenate(found) if found else None)
            words += sum(map(len, found))
            if words > BLOCK:
                rows += flush(scores, langs)
                scores, words = [], 0
        rows += flush(scores, langs)
        return pd.DataFrame(rows, columns=["lang_pred", "score", "proportions"])

    # Else the optimiser would run it once for a filter and once more for the result.
    return of.asNondeterministic()


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``proportions`` of every whole ``text``.

    A text that is null or has no letter is ``und`` with score 0. Equal shares go to the
    language that comes first by name. Every row gives one row, also those with a null or
    repeated id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = language_of(docs.sparkSession, model)("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def in_known_language(docs: DataFrame, least: float) -> DataFrame:
    """The documents, all columns kept, in which one language has at least ``least`` of the
    words. Those without a letter go. Learns from the documents' own ``lang``; if none has one,
    nothing can be told and all stay."""
    model = fit(docs)
    if not model[0]:
        return docs
    found = language_of(docs.sparkSession, model)("text")
    return docs.select(F.struct("*").alias("doc"), found.alias("found")).where(
        (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least)).select("doc.*")


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learns from three quarters of the documents and predicts the language of all."""
    held = is_held_out(4, 2)
    model = fit(docs.where(~held))
    return identify(docs, model).withColumn("held_out", held).select(
        "doc_id", "held_out", "lang_pred", "score")
