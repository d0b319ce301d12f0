"""Document operators against brute force, over small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from landfall.llm import byte_bpe, contamination, language, repeats, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, fingerprint string, n int"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = words(99, 60)
    near = words(5, 400)
    return {
        1: None, 2: "", 3: " \n\t", 4: "One", 5: " ".join(words(1, 80)), 6: " ".join(words(1, 80)),
        7: " ".join(words(2, 30) + passage + words(3, 30)), 8: " ".join(words(4, 10) + passage),
        9: " ".join(near), 10: " ".join(near[:-1] + ["Other"]), 11: "äöü ß  ​ x" * 3,
        12: "same " * 200, 13: " ".join(words(7, 20_000)), 14: " ".join(passage[5:54]), 15: "!!! ??? 123",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, None, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = {r.doc_id: r for r in sharding.shard_documents(docs, 3).collect()}
    assert set(rows) == set(texts)
    for i, text in texts.items():
        raw = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32) == (len(raw) + 8, zlib.crc32(raw))
    assert rows[5].shard == rows[6].shard
    for shard in {r.shard for r in rows.values()}:
        slots = sorted(r.slot for r in rows.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_schedule_gives_the_largest_to_the_least_loaded():
    import pandas as pd
    assert sharding.schedule(pd.Series({1: 7, 2: 5, 3: 4, 4: 3}), 2).to_dict() == {1: 0, 2: 1, 3: 1, 4: 0}


def test_near_duplicates_match_all_pairs(docs, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    assert prints[1] == prints[2] == prints[3] == 0
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in rows.items()} == group


def test_large_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", 20)
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = random.Random(3)
    prints = {rng.getrandbits(12) << 13 for _ in range(300)}
    nodes = spark.createDataFrame([(i, p) for i, p in enumerate(sorted(prints))], "node long, fp long")
    found = simhash.components(simhash.close_links(nodes, 1)).collect()
    root = {i: i for i in range(len(prints))} | {r.node: r.root for r in found}
    want, order = {i: i for i in root}, sorted(prints)
    for _ in range(20):
        for a in root:
            for b in root:
                if (order[a] ^ order[b]).bit_count() <= 1:
                    want[a] = want[b] = min(want[a], want[b])
    assert root == want


def test_repeated_passages_match_brute_force(docs, texts):
    rows = {r.doc_id: r for r in repeats.without_repeats(docs, 50).collect()}
    seen: dict[tuple, int] = {}
    for i in sorted(texts):
        own = (texts[i] or "").encode().split()
        gone = [False] * len(own)
        for at in range(len(own) - 49):
            if seen.setdefault(tuple(own[at:at + 50]), i) < i:
                gone[at:at + 50] = [True] * 50
        kept = b" ".join(w for w, g in zip(own, gone) if not g).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept) == (len(own), sum(gone), kept)
    assert rows[8].n_removed == 60


def test_benchmark_items_match_brute_force(spark, docs, texts):
    items = {1: texts[14], 2: "too short", 3: None, 4: " ".join(words(1, 80)[:20]).upper() + "!",
             5: " ".join(words(7, 20_000)[900:930]), 6: " ".join(words(8, 30)), 7: texts[14]}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def shingles(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    held = {i: shingles(t) for i, t in texts.items()}
    want = {(i, k) for i in texts for k, t in items.items()
            if (s := shingles(t)) and len(s & held[i]) >= 0.8 * len(s)}
    found = contamination.contaminated(docs, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert {(13, 5), (7, 1), (8, 7)} <= want
    assert contamination.contaminated(docs, bench.where("false")).count() == 0


def test_tokens_round_trip_and_equal_the_reference_encoder(docs, texts):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN,
                                mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for r in byte_bpe.encode_decode(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded) == text.encode()
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == encoder.encode_ordinary(text)


def test_languages(spark):
    # Two made-up languages without a common letter.
    rng = random.Random(1)
    one, two = ("".join(rng.choices("abcd", k=5)) for _ in "12"), ("".join(rng.choices("wxyz", k=5)) for _ in "12")
    one, two = " ".join(one), " ".join(two)
    learn = spark.createDataFrame([(one, "a"), (two, "b"), (None, "a"), ("zz", None)], "text string, lang string")
    model = language.fit(learn)
    rows = [(1, one * 9), (2, two.upper()), (3, None), (4, "12 !"), (5, f"{one} " * 60 + f"{two} " * 20)]
    found = {r.doc_id: r for r in language.identify(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["a", "b", "und", "und", "a"]
    assert found[5].proportions == pytest.approx({"a": 0.75, "b": 0.25}, abs=0.02)


@pytest.mark.parametrize("run", [
    lambda d: sharding.shard_documents(d, 3), lambda d: simhash.near_duplicates(d, 4, 4),
    lambda d: repeats.without_repeats(d), lambda d: language.identify(d, language.fit(d))])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.where(F.lit(False))).count() == 0


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows without an id, with repeated ids, repeated whole, or with large ids."""
    one, two = " ".join(words(31, 70)), " ".join(words(32, 90))
    rows = [(None, one), (None, None), (1, one), (1, one), (2, None), (2, two), (3, two), (2**60 + 1, two), (None, two)]
    return spark.createDataFrame([(i, t, "a", "x", 1) for i, t in rows], SCHEMA).coalesce(1), one, two


def test_rows_with_odd_ids_are_judged_one_by_one(odd):
    docs, one, two = odd
    groups = simhash.near_duplicates(docs, 4, 4).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in groups) == sorted(
        [("None", 1), ("None", 2), ("1", 1), ("1", 1), ("2", 2), ("2", 2), ("3", 2), (str(2**60 + 1), 2), ("None", 2)])
    nameless = simhash.near_duplicates(docs.where("doc_id is null"), 4, 4).collect()
    assert [r.component_id for r in nameless] == [None] * 3

    cut = repeats.without_repeats(docs, 50).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in cut) == sorted([
        ("None", 70, 0), ("None", 0, 0), ("1", 70, 0), ("1", 70, 0), ("2", 0, 0), ("2", 90, 0), ("3", 90, 90),
        (str(2**60 + 1), 90, 90), ("None", 90, 0)])

    found = language.identify(docs, language.fit(docs)).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in found) == sorted(
        (str(r.doc_id), "a" if r.text else "und") for r in docs.collect())


def test_filters_keep_every_column_and_one_row_of_each_group(spark, odd):
    docs, one, two = odd
    docs = docs.withColumns({c: F.lit(7) for c in ("row", "doc", "cut", "kept", "found", "version")})

    def left(df):
        assert df.columns == docs.columns
        return sorted((str(r.doc_id), r.text or "") for r in df.collect())

    assert left(simhash.without_near_duplicates(docs, 4, 4)) == [("1", one), ("2", ""), ("2", two)]
    assert left(repeats.cut_repeats(docs, 50)) == sorted(
        [("1", one), ("1", one), ("2", ""), ("2", two), ("None", ""), ("None", one), ("None", two)])
    bench = spark.createDataFrame([(1, two), (None, one), (2, None)], "item_id long, text string")
    assert left(contamination.without_contaminated(docs, bench)) == sorted(
        [("1", one), ("1", one), ("2", ""), ("None", ""), ("None", one)])
    assert left(language.in_known_language(docs, 0.5)) == sorted(
        (str(r.doc_id), r.text) for r in docs.collect() if r.text)
    assert left(language.in_known_language(docs.withColumn("lang", F.lit(None).cast("string")), 0.5)) == left(docs)


def test_short_items_and_scripts_without_spaces_match_their_copies(spark):
    # Made-up test items. The last three share a phrase that fills most of them.
    phrase = " ".join(words(11, 12))
    chinese = "哪个城市是这个国家的首都请选择正确答案"
    items = {1: "Two words", 2: chinese, 3: "ประเทศนี้มีเมืองหลวงชื่ออะไร", 4: phrase + " a", 5: phrase + " b", 6: phrase + " c d",
             7: None, 8: "?!"}
    texts = {1: "two, WORDS!", 2: "Here are two words, and more.", 3: "前文" + chinese + "后文", 4: chinese[:9],
             5: items[3], 6: " ".join(words(12, 40) + [items[4]] + words(13, 40)), 7: None, 8: "", 9: "words two"}
    found = contamination.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (5, 3), (6, 4), (6, 5), (6, 6)}


def test_a_mixture_of_five_languages_is_found(spark):
    # Made-up languages, each with letters of its own.
    rng = random.Random(5)
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy", "αβγδε", "жзийк"]

    def text(language_: int, n: int) -> str:
        return " ".join("".join(rng.choices(letters[language_], k=5)) for _ in range(n))

    learn = spark.createDataFrame([(text(i, 400), f"l{i}") for i in range(7)], "text string, lang string")
    mixed = " ".join(text(i, 60 + 10 * i) for i in range(5))
    row, = language.identify(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), language.fit(learn)).collect()
    assert set(row.proportions) == {f"l{i}" for i in range(5)} and row.lang_pred == "l4"
    assert row.score == pytest.approx(100 / 400, abs=0.02)
