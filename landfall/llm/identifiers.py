"""Personal identifiers in texts: those of a known form, and others that stand where such ones do.

Email addresses, IP addresses, payment cards and phone numbers are first found by their form.
These are the seeds. The words around a seed are patterns, such as "tel:" before a phone number.
Patterns and the identifiers that they hold make up a graph. A pattern is as good as the share of
its identifiers that are known or likely to be of one kind, and an unknown one is likely what its
patterns say. Both are worked out in turns. Good patterns then give away identifiers of another
form, such as local phone numbers or addresses written "name (at) example.com".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import durable, map_rows

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: Different seeds of one kind that a pattern needs, and the confidence from which it is used.
SUPPORT, LEAST = 10, 0.8
#: How far an unknown identifier is trusted, at most, and how often scores are passed on.
TRUST, ROUNDS = 0.5, 3
#: Rows of a frequent key are spread over so many groups in joins.
SALTS = 16

# Where each run of characters is tried once, even very long runs take linear time.
_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_email_here, _email = re.compile(_ADDRESS), re.compile(r"(?<![A-Za-z0-9._%+-])" + _ADDRESS)
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Forms that are identifiers only in the right place: numbers with separators, addresses of
# eight hexadecimal groups, and names beside an "at" sign of any kind.
_number = re.compile(r"\(?[0-9][0-9 ()./-]*[0-9]")
_groups = re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
_at = re.compile(r"(?<!\S)[^\s@(\[]{1,64} ?(?:@|\(at\)|\[at\]) ?[^\s@,;]{1,255}")
_digit, _end = re.compile("[0-9]"), ".,;:!?"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_digit.findall(text))


def known(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the identifiers found by their form."""
    found = []
    at = _email.search(text) if "@" in text else None
    while at:
        found.append((at.start(), EMAIL, at.end()))
        at = _email_here.match(text, at.end()) or _email.search(text, at.end())
    for m in _ip.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), IP, m.end()))
    for m in _card.finditer(text):
        if 12 <= len(m[0]) and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), CARD, m.end()))
    for m in _phone.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), PHONE, m.end()))
    return sorted(found)


def possible(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, list[int]]]:
    """Start, end and possible kinds of what may be an identifier, outside those ``taken``."""
    found = []
    for m in _number.finditer(text):
        if len(m[0]) >= 7 and 7 <= (n := len(_digits(m[0]))) <= 19:
            found.append((m.start(), m.end(), [CARD] * (n >= 12) + [PHONE] * (n <= 15)))
    found += [(m.start(), m.end(), [IP]) for m in _groups.finditer(text)] if ":" in text else []
    if "@" in text or "at)" in text or "at]" in text:
        found += [(m.start(), m.start() + len(m[0].rstrip(_end)), [EMAIL]) for m in _at.finditer(text)]
    free, busy = [], iter([(start, end) for start, _, end in taken] + [(len(text) + 1, len(text) + 1)])
    start, end, last = *next(busy), 0
    for a, b, kinds in sorted(found):
        while end <= a:
            last = max(last, end)
            start, end = next(busy)
        if a >= last and b <= start:
            free.append((a, b, kinds))
            last = b
    return free


def _name(*words: str) -> int:
    return int.from_bytes(blake2b("\0".join(words).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def patterns(text: str, start: int, end: int) -> list[int]:
    """The patterns around a place in the text: the word before it, the two words before it, and
    the words on both sides. Case doesn't matter, nor which digits they hold."""
    before = _digit.sub("0", text[max(0, start - 60):start].lower()).split()
    after = _digit.sub("0", text[end:end + 30].lower()).split()
    one, two, next_ = (before or [""])[-1], (["", ""] + before)[-2], (after or [""])[0]
    return [_name("1", one), _name("2", two, one), _name("3", one, next_)]


def _marked(docs: DataFrame) -> DataFrame:
    """``doc_id`` and a number for each row, ``known`` spans, and ``places``: every known or
    possible identifier with its patterns."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, places = [], []
            for text in batch["text"]:
                text = text or ""
                sure = known(text)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in sure])
                every = [(a, b, [k], True) for a, k, b in sure] + [(*p, False) for p in possible(text, sure)]
                places.append([{"start": a, "end": b, "kinds": kinds, "seed": seed, "value": _name(text[a:b]),
                                "patterns": patterns(text, a, b)} for a, b, kinds, seed in every])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "known": spans, "places": places})

    found = map_rows(docs.select("doc_id", "text"), "doc_id", run, (
        "known array<struct<start:int,kind:int,end:int>>, places array<struct<start:int,end:int,"
        "kinds:array<int>,seed:boolean,value:long,patterns:array<long>>>"))
    return durable(found.withColumn("row", F.monotonically_increasing_id()))


def _spread_join(many: DataFrame, few: DataFrame, key: str, by: str) -> DataFrame:
    """Joins on ``key`` and ``kind``, where one key may have very many rows that differ in ``by``."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return many.withColumn("salt", F.pmod(by, F.lit(SALTS)).cast("int")).join(
        few.withColumn("salt", salts), [key, "kind", "salt"]).drop("salt")


def confident_patterns(places: DataFrame) -> DataFrame:
    """``pattern``, ``kind`` and ``confidence`` of the patterns that tell a kind of identifier,
    from ``kinds``, ``seed``, ``value`` and ``patterns`` of all places."""
    edges = durable(places.select("value", "seed", "kinds", F.explode("patterns").alias("pattern")).distinct())
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), *(
        F.count_if(F.col("seed") & (F.col("kinds")[0] == k)).alias(name) for k, name in enumerate(KINDS)))
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(name).alias("seeds"))
                                for k, name in enumerate(KINDS))))
    # Left out is what can't reach the confidence, however its unknown identifiers are judged.
    likely = sizes.select("pattern", "n", kinds.alias("of")).select("pattern", "n", "of.*").where(
        (F.col("seeds") >= SUPPORT) & (F.col("seeds") + TRUST * (F.col("n") - F.col("seeds")) >= LEAST * (F.col("n") + 1)))
    likely = durable(likely.withColumn("confidence", F.col("seeds") / (F.col("n") + 1)))
    unknown = edges.where(~F.col("seed")).select("pattern", "value", F.explode("kinds").alias("kind"))
    unknown = durable(_spread_join(unknown, likely.select("pattern", "kind"), "pattern", "value"))
    now = likely
    for _ in range(ROUNDS):
        of_value = _spread_join(unknown, now.select("pattern", "kind", "confidence"), "pattern", "value").groupBy(
            "value", "kind").agg((TRUST * F.avg("confidence")).alias("score"))
        gained = _spread_join(unknown, of_value, "value", "pattern").groupBy("pattern", "kind").agg(
            F.sum("score").alias("gained"))
        now = durable(likely.join(gained, ["pattern", "kind"], "left").withColumn(
            "confidence", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)).drop("gained"))
    return now.where(F.col("confidence") >= LEAST).select("pattern", "kind", "confidence")


def _listed(spans: Column) -> Column:
    name = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``spans`` of every whole ``text``: arrays of ``start``, ``kind`` (a
    place in ``KINDS``) and ``end``, in code points. ``known`` has the identifiers found by their
    form, ``spans`` also those that patterns gave away.

    Null and empty texts have none. Every row gives one row, also those with a null or repeated
    id. Repeated texts count once for a pattern. Other columns are ignored.
    """
    marked = _marked(docs)
    places = marked.select("row", F.explode("places").alias("place")).select("row", "place.*")
    good = confident_patterns(places.drop("row"))
    unknown = places.where(~F.col("seed")).select(
        "row", "start", "end", F.explode("kinds").alias("kind"), "patterns").select(
        "row", "start", "end", "kind", F.explode("patterns").alias("pattern"))
    given = _spread_join(unknown, good, "pattern", "row").groupBy("row", "start").agg(
        F.max(F.struct("confidence", -F.col("kind"), "kind", "end")).alias("best"))
    more = given.groupBy("row").agg(F.collect_list(
        F.struct("start", "best.kind", "best.end")).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "more")))
    return marked.select("row", "doc_id", "known").join(more, "row", "left").select(
        "doc_id", "known", spans.alias("spans"))


def listed_data(docs: DataFrame) -> DataFrame:
    """The identifiers of every document as text: how many of each kind were found by their form,
    a digest of the list of these, and the list of all, as ``kind:start:end``."""
    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return personal_data(docs).select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                                      _listed(F.col("spans")).alias("spans"))
