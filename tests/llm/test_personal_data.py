"""Personal data in plain and in disguise; all names and numbers are made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import pytest

from enrolcast.llm import personal_data
from enrolcast.llm.personal_data import text_spans

DISGUISED = [
    ("write to jane.doe (at) example [dot] com now", "email", "jane.doe (at) example [dot] com"),
    ("write to jane at mail dot example dot com.", "email", "jane at mail dot example dot com"),
    ("ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("é jаne@example.com", "email", "jаne@example.com"),
    ("ja​ne@exam­ple.org", "email", "ja​ne@exam­ple.org"),
    ("host 192 dot 0 dot 2 dot 17 is up", "ip", "192 dot 0 dot 2 dot 17"),
    ("call plus four nine three zero one two three four five six seven today", "phone", "plus four nine three zero one two three four five six seven"),
    ("karte vier eins eins eins " + "eins " * 11 + "eins bitte", "card", "vier eins eins eins " + "eins " * 11 + "eins"),
    ("card ４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),
]


@pytest.mark.parametrize("text, kind, part", DISGUISED)
def test_disguises_map_back_to_the_text(text, kind, part):
    assert (kind, text.index(part), text.index(part) + len(part), False) in text_spans(text)


@pytest.mark.parametrize(
    "text",
    ["look at the dot on the map", "un deux trois, nous irons au bois", "meet at noon. com is a word", "+1 two three", "six six six", "m² (at) 5 {.}", "", None],
)
def test_clean_texts_have_none(text):
    assert text_spans(text or "") == []


def _brute(text):
    """The plain spans by backtracking patterns, tried from every start."""
    digits = lambda m: [int(c) for c in re.findall("[0-9]", m)]
    luhn = lambda d: sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, test in kinds for m in re.finditer(pattern, text) if test(m[0])]


def test_plain_spans_match_the_patterns():
    import random

    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "1", "25", "255", "256", "007", "4111 1111", "11111111", "(", ")", "_", "%", "é", "x@y.zz", "1.2.3.4", "+49 30 "]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert [s[:3] for s in text_spans(text) if s[3]] == _brute(text), text


def test_very_long_texts_take_linear_time():
    text = "x" * 300_000 + " " * 300_000 + "1" * 300_000 + ". ( " * 50_000 + "a@b.cc"
    assert text_spans(text) == [("email", len(text) - 6, len(text), True)]


def test_query_columns(spark, make_docs, odd_rows, tmp_path):
    rows = [*odd_rows, (900, "a@b.cc x@y.zz 1.2.3.4 jane (at) example.com", "en", "a"), (901, "+1 (555) 010-9999", "en", "a")]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter(map(tuple, personal_data.document_spans(spark, str(tmp_path)).collect()))
    want = Counter()
    for doc_id, text, *_ in rows:
        spans = text_spans(text or "")
        listed = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b, _ in spans)
        plain = [s for s in spans if s[3]]
        want[(doc_id, *[sum(s[0] == k for s in plain) for k in personal_data.KINDS], sha256(listed(plain).encode()).hexdigest(), listed(spans))] += 1
    assert got == want
    assert any(r[0] == 900 and r[1:4] == (2, 1, 0) and r[-1].count(":") == 8 for r in got)
