"""Phrase collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from enrolcast.llm import phrases


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _brute(rows, least, longest=3, covered=50, top=2000):
    counts = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                own.update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        total = sum(n for p, n in own.items() if len(p) == 1)
        found = []
        for phrase, a in own.items():
            if len(phrase) < 2 or a < least:
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            around = [b for p, b in own.items() if b >= least and len(p) > len(phrase) and any(p[k : k + len(phrase)] == phrase for k in range(len(p)))]
            if all(100 * b < covered * a for b in around):
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def _texts(seed, n, size):
    rng = random.Random(seed)
    words = ["the", "of", "The", "big", "city", "new", "york", "île", "a-b", "x|y", "42"]
    weights = [9, 7, 5, 3, 3, 2, 2, 2, 1, 1, 1]
    return ["".join(w + rng.choice(["", "", "", ",", ".", "\n", "\t"]) + " " for w in rng.choices(words, weights, k=size)) for _ in range(n)]


def test_collocations_match_plain_counts(make_docs, odd_rows):
    rows = [*odd_rows, *[(100 + k, text, ["en", "fr", None, "und"][k % 4], "a") for k, text in enumerate(_texts(1, 60, 120))]]
    rows.append((500, "new york " * 3000, "en", "a"))
    docs = make_docs(rows).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == _brute(rows, 10)
    few = phrases.collocations(docs, longest=4, least=4, covered=80, top=7)
    assert sorted(map(tuple, few.collect())) == _brute(rows, 4, 4, 80, 7)


def test_frequent_pairs_are_spread_and_added_up(make_docs, monkeypatch):
    monkeypatch.setattr(phrases, "_BUCKET", 50)
    rows = [(k, text, "en", "a") for k, text in enumerate(_texts(2, 40, 80))]
    assert sorted(map(tuple, phrases.collocations(make_docs(rows)).collect())) == _brute(rows, 10)


def test_no_task_gets_all_suffixes_of_a_frequent_pair():
    rng = np.random.default_rng(0)
    suffixes = rng.integers(1, 1 << 63, (40 * phrases._BUCKET // 10, 3), dtype=np.uint64)
    suffixes[:, :2] = 7, 9
    cells = np.full(1 << 16, len(suffixes))
    sizes = np.bincount(phrases._bucket_of(suffixes, 1000, cells, phrases._BUCKET))
    assert sizes.max() <= 1.1 * phrases._BUCKET


def test_quicksort_equals_counting():
    rng = np.random.default_rng(1)
    suffixes = rng.integers(1, 12, (30_000, 3)).astype(np.uint64)
    suffixes[rng.random(len(suffixes)) < 0.2, 2] = 0
    counts = rng.integers(1, 4, len(suffixes))
    want = Counter()
    for row, n in zip(suffixes.tolist(), counts.tolist(), strict=True):
        want[tuple(row[:2])] += n
        want[tuple(row)] += n * (row[2] > 0)
    got = {tuple(w): n for words, sizes in phrases.frequent_prefixes(suffixes, counts, 40, 600) for w, n in zip(words.tolist(), sizes.tolist(), strict=True)}
    assert got == {p: n for p, n in want.items() if n >= (600 if len(p) == 2 else 40)}


def test_no_texts_give_no_phrases(make_docs):
    assert phrases.collocations(make_docs([])).count() == 0
    assert phrases.collocations(make_docs([(1, None, None, None), (2, "", "en", "a")])).count() == 0
