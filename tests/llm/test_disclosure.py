"""Personal data and telling terms, against plain patterns.  All names, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

from lakeshift.llm.disclosure import sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), nth, kind, m.end()) for nth, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if passes(kind, m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_values_are_found_where_plain_patterns_find_them(spark):
    pick = random.Random(8)
    bits = ["a@b.c", "_d@e.f", "@", ".", "+1 (499) 555-6503", "4111 1111 1111 1111", "1.2.3.4", ".5.6.7.8", "256.1.1.1", "007.1.0255.9",
            "é漢😀", " ", "-", "x", "12", "+", "(", "\n", "4111-1111-1111-1112", "9" * 20, "j.doe+1@mail-5.example.com", "+4", "0"]
    texts = [None, "", " ", "7" * 40_000, "w" * 40_000, "a@" + "b." * 20_000] + ["".join(pick.choices(bits, k=pick.randint(1, 14))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in sanitise(docs).collect():
        assert [tuple(s) for s in row.spans if s.kind != "term"] == expected(texts[row.doc_id]), texts[row.doc_id]


def test_terms_beside_one_value_only_go(spark):
    pick = random.Random(4)
    words = ["river", "stone", "cloud", "paper", "green", "seven", "music", "early", "north", "glass"]

    def prose():
        return " ".join(pick.choices(words, k=12))
    rows = [f"{prose()} Zorvex writes from zo@example.org {prose()}" for _ in range(6)] + [prose() for _ in range(300)]
    rows += ["Ask ZORVEX about rivers"] + ["unusual neighbour at other@example.org"] * 50
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in sanitise(docs).collect()}
    assert found[306].sanitised == "Ask  about rivers" and [tuple(s) for s in found[306].spans] == [("term", 4, 10)]
    assert "[email]" in found[0].sanitised and "orvex" not in found[0].sanitised
    # A word that many copies of one passage repeat was seen in one context only.
    assert found[320].sanitised == "unusual neighbour at [email]"
    assert all(found[i].sanitised == rows[i] for i in range(6, 306))
    assert sanitise(docs.limit(0)).count() == 0
