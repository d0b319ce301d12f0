"""Personal identifiers. All names, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from landfall.llm import identifiers

FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text: str) -> list[tuple[int, int, int]]:
    """The same search by simple expressions, which are slow on some texts."""
    found = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(digits[::-1])]
            check = sum(d - 9 if d > 9 else d for d in double) % 10 == 0
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256
                    or kind == 2 and 12 <= len(digits) <= 19 and check or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_known_forms_match_simple_expressions():
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choices("a1@.+- (9é", k=rng.randint(0, 30)))
        assert identifiers.known(text) == plain(text)
    for text in ("4111 1111 1111 1111", "4111-1111-1111-1112", "256.1.1.1 255.1.1.1", "é a.b+c@d-e.fr."):
        assert identifiers.known(text) == plain(text)


def test_long_runs_take_linear_time():
    start = time.monotonic()
    for run in ("a", "1", "1.", "+1 ", "@", "a@", "(at)", ":", "1(", " ", "a.b@c.d+"):
        text = run * (500_000 // len(run))
        identifiers.possible(text, identifiers.known(text))
    assert time.monotonic() - start < 60


def test_patterns_give_away_other_forms(spark):
    rows = [(i, f"Please ring tel: +49 30 {7000000 + 7919 * i} today") for i in range(14)]
    rows += [(i, f"Write to mail: user{i}@example.com now") for i in range(20, 34)]
    rows += [(40, "Or tel: (030) 555-1017, thanks. Order no. 123456789"), (41, "mail: josé (at) example.org now"),
             (42, None), (42, ""), (None, "é 10.0.0.1"), (43, rows[0][1])]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, kind string, row int")
    found = [(r.doc_id, r.spans) for r in identifiers.listed_data(table).collect()]
    more = [(i, s) for i, s in found if i is None or i >= 40]
    assert sorted(more, key=str) == sorted([
        (40, "phone:8:22"), (41, "email:6:27"), (42, ""), (42, ""), (None, "ip:2:10"), (43, "phone:17:31")], key=str)
    assert len(found) == len(rows) and all(s.count(":") == 2 for i, s in found if i is not None and i < 40)


def test_mixed_patterns_give_nothing_away(spark):
    rows = [(i, f"see +49 30 {7000000 + 7919 * i}") for i in range(12)]
    rows += [(i, f"see {5550000 + i}") for i in range(20, 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.spans == "" for r in identifiers.listed_data(table.where("doc_id >= 0")).collect() if r.doc_id >= 20)
    assert identifiers.listed_data(table.where("false")).count() == 0
