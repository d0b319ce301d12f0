"""Main text of web pages, by mark-up and by comparison with the nearest page of the host.

Elements that announce themselves as menus, footers, adverts, forms or comments are left out.
From what is left, the template goes, which is what a page shares with its neighbours: pages are
sorted by URL path within each host, and the text lines of neighbours are aligned by their longest
common subsequence. A shared line goes, unless the page marks its article. Articles of a host may
have sentences in common, so there a box goes if both neighbours have all of it, and nothing else.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import workspace
from landfall.llm.frames import map_rows
from landfall.operators.skew import positions_within

# A quote opens a value only after an equals sign. No part is tried twice, so long pages take linear time.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^=<>]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>|<[!?/][^>]*>|<[a-z][^<>]*\Z""",
    re.IGNORECASE | re.DOTALL)

#: Elements whose text runs on in the line around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text. A header inside the article belongs to it.
ASIDE = frozenset("head nav footer aside form button select menu dialog iframe object canvas".split())

#: Elements whose end tag may be left out, and what starts when they end.
_ENDED_BY = {
    "p": "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
         "header hr main menu nav ol p pre section table ul",
    "li": "li", "dt": "dt dd", "dd": "dt dd", "td": "td th", "th": "td th", "tr": "tr", "tbody": "tbody tfoot",
    "thead": "tbody tfoot", "tfoot": "tbody", "option": "option optgroup"}
ENDS = {start: {name for name, starts in _ENDED_BY.items() if start in starts.split()}
        for starts in _ENDED_BY.values() for start in starts.split()}
#: Where the search for an open element stops, by its name.
TABLE = {"table"}
WITHIN = {"li": {"ul", "ol", "menu", "td", "th"}, "dt": {"dl", "td", "th"}, "dd": {"dl", "td", "th"},
          **dict.fromkeys("td th tr tbody thead tfoot caption".split(), TABLE)}
CELL = {"td", "th", "caption", "button"}
#: Elements that set apart a box within an article.
BOXES = frozenset(("div", "section"))
IN_HEAD = frozenset("head base link meta".split())

_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: A whole class, id or role that announces no main text: one of these words, alone or with words
#: that say what kind of box it is or where.
_HINT = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|post|entry|article|user|reader|the|js)[-_]?)*"
    r"(?:ads?|advert[a-z]*|banner|promo[a-z]*|sponsor[a-z]*|cookies?|consent|notices?|newsletter|subscribe|sidebar"
    r"|menu|nav|navbar|navigation|breadcrumbs?|footer|site-header|comments?|respond|replies|share|sharing|social"
    r"|related|popup|modal|widget)"
    r"(?:[-_]?(?:ads?|area|banner|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list"
    r"|menu|notice|overlay|posts?|right|section|slot|thread|top|unit|widget|wrap|wrapper|[0-9]+))*", re.IGNORECASE)
#: The box of a line on a page that marks no article.
UNMARKED = -1


def announced(attributes: str) -> bool:
    """Whether an element's class, id or role says that it holds no main text."""
    return any(_HINT.fullmatch(name) for values in _NAMES.findall(attributes) for name in "".join(values).split())


class Elements:
    """The elements that are open at a place in a page, with the outermost one that is left out."""

    def __init__(self) -> None:
        self.names: list[str] = []
        #: For each open element, the number of the innermost box around its text; 0 is the article.
        self.boxes: list[int] = []
        self.opened = 0
        self.count: Counter[str] = Counter()
        self.skip: int | None = None
        self.article: int | None = None

    def open(self, name: str, skip: bool) -> None:
        if skip and self.skip is None:
            self.skip = len(self.names)
        self.opened += 1
        around = self.boxes[-1] if self.boxes else 0
        self.boxes.append(self.opened if name in BOXES else 0 if name in ("article", "main") else around)
        self.names.append(name)
        self.count[name] += 1

    def close(self, wanted: set[str], within: set[str]) -> None:
        """Ends the innermost element that is ``wanted`` and all in it, unless it lies around one
        of ``within``. Elements in a line end alone."""
        if not any(self.count[name] for name in wanted):
            return
        for at in range(len(self.names) - 1, -1, -1):
            if self.names[at] in wanted:
                to = at + 1 if self.names[at] in INLINE else len(self.names)
                self.count.subtract(self.names[at:to])
                del self.names[at:to], self.boxes[at:to]
                if self.skip is not None and self.skip >= at:
                    self.skip = None if self.skip < to else self.skip - 1
                elif self.skip is not None and to == at + 1 and at < self.skip:
                    self.skip -= 1
                return
            if self.names[at] in within:
                return

    def is_comment(self) -> bool:
        """Whether an article that starts here is no article of the page: one inside another, or
        deeper or less deep than the first, is what readers wrote."""
        depth = sum(name not in INLINE for name in self.names)
        if self.article is None:
            self.article = depth
        return self.count["article"] > 0 or depth != self.article


def lines(page: str | None) -> list[str]:
    """The text lines of the page that may be main text: those of its article, if it marks one."""
    return [line for _, line in boxed_lines(page)]


def boxed_lines(page: str | None) -> list[tuple[int, str]]:
    """The same lines, each with the number of its box within the article: 0 if it stands in none,
    ``UNMARKED`` if the page marks no article."""
    page = page or ""
    found: list[tuple[bool, int, str]] = []
    text: list[str] = []
    now, at = Elements(), 0

    def end_line() -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            found.append((inside, now.boxes[-1] if now.boxes else 0, line))
        text.clear()

    for m in _TOKEN.finditer(page):
        if now.skip is None:
            text.append(page[at:m.start()])
        at = m.end()
        close, name, attributes = m[2], (m[3] or "").lower(), m[4]
        if not name:
            continue
        inside = now.count["article"] + now.count["main"] > 0
        if name not in INLINE:
            end_line()
        if close:
            now.close({name}, WITHIN.get(name, CELL) - {name})
            continue
        if now.count["head"] and name not in IN_HEAD:
            now.close({"head"}, set())
        for ended in ENDS.get(name, ()):
            now.close({ended}, WITHIN.get(ended, CELL) - {ended})
        if name in VOID or name in ("html", "body"):
            continue
        now.open(name, name in ASIDE or name == "header" and not inside or bool(attributes) and announced(attributes)
                 or name == "article" and now.skip is None and now.is_comment())
    if now.skip is None:
        text.append(page[at:])
    inside = now.count["article"] + now.count["main"] > 0
    end_line()
    marked = any(own for own, _, _ in found)
    return [(box if marked else UNMARKED, line) for own, box, line in found if own or not marked]


def shared_lines(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    where: dict[int, list[int]] = {}
    for j, value in enumerate(b.tolist()):
        where.setdefault(value, []).append(j)
    ends: list[int] = []
    chain: list[tuple] = []
    for i, value in enumerate(a.tolist()):
        for j in reversed(where.get(value, ())):
            k = bisect_left(ends, j)
            link = (i, chain[k - 1] if k else None)
            ends[k:k + 1], chain[k:k + 1] = [j], [link]
    out, link = [], chain[-1] if chain else None
    while link:
        out.append(link[0])
        link = link[1]
    return out[::-1]


def template_lines(own: np.ndarray, size: np.ndarray, box: np.ndarray, near: Iterable[np.ndarray | None]) -> list[int]:
    """Positions of the lines that a page has from its host's template, given the hash, length and
    box of each line and the hashes of the two neighbours."""
    shared = []
    for other in near:
        same = [] if other is None else shared_lines(own, other)
        # Copies of one article share most of their text, not just a template.
        shared.append(set(same) if 2 * sum(size[i] for i in same) <= sum(size) else set())
    if UNMARKED in box:
        return sorted(set.union(*shared))
    both = set.intersection(*shared)
    kept = {0} | {number for i, number in enumerate(box) if i not in both}
    return [i for i in sorted(both) if box[i] not in kept]


def _parsed(pages: DataFrame) -> DataFrame:
    """The lines of every page and their boxes, with ``row``, which tells different pages apart."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [boxed_lines(page) for page in batch["html"]]
            yield batch[["page_id", "url", "row"]].assign(
                lines=[[line for _, line in page] for page in found], box=[[box for box, _ in page] for page in found])

    row = F.md5(F.to_json(F.struct("page_id", "url", "html")))
    return map_rows(pages.select("page_id", "url", "html", row.alias("row")), "page_id", run,
                    "url string, row string, lines array<string>, box array<int>")


def _template(parsed: DataFrame) -> DataFrame:
    """``row`` and ``gone``, the positions of the template's lines, for each page that has any. Only
    hashes of lines are moved, and a page that is there twice is no neighbour of itself."""
    parts = r"^(?:[a-zA-Z][^:/?#]*:)?(?://)?([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", parts, i), F.lit("")) for i in (1, 2))
    hashed = parsed.select(
        "row", "page_id", "box", F.lower(host).alias("host"), path.alias("path"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("own"), F.transform("lines", F.length).alias("size"))
    placed = positions_within(hashed.dropDuplicates(["row"]), "host", "path", F.col("page_id"), F.col("row"))
    for name, step in (("before", 1), ("after", -1)):
        near = placed.select("host", (F.col("_pos") + step).alias("_pos"), F.col("own").alias(name))
        placed = placed.join(near, ["host", "_pos"], "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = zip(batch["before"], batch["after"])
            yield batch[["row"]].assign(gone=[
                template_lines(*page) for page in zip(batch["own"], batch["size"], batch["box"], near)])

    found = map_rows(placed.select("row", "own", "size", "box", "before", "after"), "row", run, "gone array<int>")
    # Once written, its size is known: a small one is sent to the pages, rather than pages to it.
    target = workspace.run_folder(parsed.sparkSession, "page-template")
    found.where(F.size("gone") > 0).write.parquet(target)
    return parsed.sparkSession.read.parquet(target)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of the whole ``html`` of every page.

    Character references are decoded, white space within a line becomes one space, and lines
    are joined by one space in page order. A null or empty page has an empty text. Pages
    without a URL are compared with each other. A page alone on its host keeps its lines.
    Every row gives one row, also those with a null or repeated ``page_id``.
    Other columns are ignored.
    """
    parsed = _parsed(pages)
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    kept = F.filter("lines", lambda line, i: ~F.array_contains(gone, i))
    return parsed.join(_template(parsed), "row", "left").select(
        "page_id", "url", F.array_join(kept, " ").alias("text"))
