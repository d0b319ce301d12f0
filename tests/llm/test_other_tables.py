"""Operators on vectors, pages, conversations and labels, over made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest

from landfall.llm import neighbours, pages, preferences, quality


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 8)).round(3)
    x[700:760] = x[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] + [1.0] * 7)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 20, 10).collect()
    got = {(r.query_id, r.vec_id) for r in found}
    want = set()
    for q in range(0, 1500, 20):
        score = x @ x[q]
        want |= {(q, int(i)) for i in [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]}
    assert {q for q, _ in got} == set(range(0, 1500, 20))
    assert len(got & want) >= 0.9 * len(want)
    assert all(r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id])) for r in found)
    copies = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0 and 700 <= r.vec_id < 760]
    assert copies == list(range(700, 700 + len(copies)))


def test_main_text(spark):
    # Made-up pages: one marks its article, two share a template, one stands alone.
    rows = [
        (1, "http://a.example/1", "<head><title>T</title></head><nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n <b>t</b>wo"
            "<p>three<form>Send</form><div class='comments'>Me too</div></article><footer>F</footer>"),
        (2, "http://b.example/x/1", "<div>Our site</div><p>The first story is here.</p><div>Imprint</div>"),
        (3, "http://b.example/x/2", "<div>Our site</div><p>Something else was written.</p><div>Imprint</div>"),
        (4, "http://c.example/", "<p>Alone</p><script>if (a < b) {}</script"), (5, None, None), (6, "", "")]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "A & B One two three", 2: "The first story is here.", 3: "Something else was written.",
        4: "Alone", 5: "", 6: ""}


def test_template_boxes_leave_marked_articles(spark):
    # Made-up pages of one host. All have the same box within the article, under a name that says nothing.
    page = "<article><h2>Summary</h2><p>{0}</p><div class=x7><b>Join</b> our list<p>Every week</div><div>Egg<p>{1}</div></article>"
    told = ["The first story is about a lake.", "Here a bridge is built at last.", "Nobody expected such a harvest.",
            "A new school opens in the old town."]
    rows = [(i, f"http://a.example/{i}", page.format(text, text[::-1])) for i, text in enumerate(told)]
    found = pages.main_text(spark.createDataFrame([*rows, rows[1]], "page_id long, url string, html string")).collect()
    # The first and the last page have one neighbour only, which is no proof.
    box = "Join our list Every week "
    assert sorted((r.page_id, r.text) for r in found) == [
        (i, f"Summary {told[i]} {box if i in (0, 3) else ''}Egg {told[i][::-1]}") for i in (0, 1, 1, 2, 3)]


def test_page_elements_end_where_html_ends_them():
    # Made-up pages.
    pages_and_lines = {
        '<article><p class="notice">Note<p>Body one<p>Body two</article>': ["Body one", "Body two"],
        '<article><div class="content social-policy"><p>Text</div><p id=market-share>Share</article>': ["Text", "Share"],
        "<article><p title=it's>Hello</p></article>": ["Hello"],
        "<article>Main <b>text</b></article><div><article>Nice post!</article></div>": ["Main text"],
        "<article>Main<div><article>Nice post!</article></div>more</article>": ["Main", "more"],
        "<main><article>A</article><article>B</article></main>": ["A", "B"],
        "<head><title>x</title><body><article>T</article>": ["T"],
        "<article><ul><li class=ad>x<li>y</ul><table><tr class=ad><td>a<tr><td>b</table>z</article>": ["y", "b", "z"],
        '<article>one <i class="ad">no</i> two<p class="post-comments">c<div id=sidebar-left>q</div></article>': ["one two"],
        "<article>a &lt;b&gt; 1 < 2 <br>c</article>": ["a <b> 1 < 2", "c"],
    }
    assert {page: pages.lines(page) for page in pages_and_lines} == pages_and_lines


def test_unfinished_pages_take_linear_time():
    start = time.monotonic()
    for part in ("<div>", "<li>", '<a x="1" ', '<a x="', "<!--", "<script "):
        pages.lines(part * 10_000)
    assert time.monotonic() - start < 60


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "Hi?"), ("assistant", "Hello"), ("assistant", None)
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask]), (4, [(None, "x")], [])]
    turns = "array<struct<role:string,text:string>>"
    found = {r.id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    assert found[1].prompt == "<|im_start|>user\nHi?<|im_end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [
        ("<|im_start|>assistant\n", False), ("Hello", True), ("<|im_end|>", True), ("\n", False)]
    assert [s.text for s in found[1].rejected][1] == ""
    assert (found[2].shared_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert (found[3].shared_turns, found[3].prompt, found[4].shared_turns) == (0, "", 0)


def test_quality_separates_junk(spark):
    # Made-up text and labels: junk is in capitals, or has one passage in capitals.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        text = [" ".join("".join(rng.choice(list("abcdefg"), 5)) for _ in range(40)) for _ in range(4)]
        if i % 3 == 0:
            text[i % 4] = text[i % 4].upper()
        rows.append((i, " ".join(text), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table.select("doc_id", "text"), table.where("doc_id < 180"))
    scores = {r.doc_id: r.score for r in quality.score(table.where("doc_id >= 180"), model).collect()}
    assert np.mean([(s > 0.5) == (i % 3 > 0) for i, s in scores.items()]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())
    unlabelled = quality.fit(table.where("false"), table)
    assert {r.score for r in quality.score(odd, unlabelled).collect()} == {0.5}


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(None, [1.0, 2.0]), (0, [1.0, 2.0]), (0, [1.0, 2.0]), (20, [3.0, 1.0]), (3, [1.0]), (4, [])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 20, 5).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 20), (20, 0)}
