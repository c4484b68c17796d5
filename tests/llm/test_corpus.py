"""Near duplicates, repeated lines, mixing, shards, scans and the whole pipeline against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from enrolcast.llm import licenses, line_dedup, mixing, near_duplicates, secrets, sharding
from tests.llm.conftest import prose


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(rows):
    sets = {i: _shingles(t) for i, t, *_ in rows if i is not None}
    first = {i: i for i in sets}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                first[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(make_docs, odd_rows):
    rng = random.Random(5)
    base = prose(700, 120).split()
    # A large family around one text, from close copies to texts that merely share a part with it.
    family = [(100 + k, " ".join(w if rng.random() > k / 1500 else f"w{rng.random()}" for w in base), "en", "src0") for k in range(150)]
    rows = [*odd_rows, *family]
    out = near_duplicates.near_duplicates(make_docs(rows)).collect()
    assert len(out) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out if r["doc_id"] is not None} == _groups(rows)
    kept = near_duplicates.without_near_duplicates(make_docs(rows))
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([None, *{root for _, root in _groups(rows).values()}])


def test_near_duplicates_go_by_text_not_id(make_docs):
    one, two, three = (prose(k, 80) for k in (1, 2, 3))
    rows = [(7, one), (7, two), (None, three), (None, three), (None, three + " more"), (9, two), (None, one), (8, ""), (8, ""), (10, "")]
    docs = make_docs([(*row, "en", "a") for row in rows]).repartition(5)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = Counter((r["doc_id"], r["text"].removesuffix(" more")) for r in kept.collect())
    assert got == Counter([(7, one), (7, two), (None, three), (8, ""), (10, "")])


def test_near_duplicates_of_nothing(make_docs):
    assert near_duplicates.near_duplicates(make_docs([])).count() == 0


def test_repeated_lines_match_brute_force(make_docs, odd_rows):
    shared = ["This line is Long enough and stands in very many of the texts", "\tthis other line is long enough and stands in a few texts ", "a short line"]
    rows = [r for r in odd_rows if r[0] not in (None, 3)]
    rows += [(100 + k, "\n".join([prose(k, 5), shared[0], shared[2], *[shared[1]] * (k < 5), shared[0].upper()]), "en", "a") for k in range(300)]
    rows += [(900 + k, shared[1] + str(k // 4) * 9, "en", "a") for k in range(40)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(lines) - len(kept), None if text is None else "\n".join(kept))
    docs = make_docs(rows).repartition(7)
    out = line_dedup.with_kept_lines(docs, line_dedup.line_bitmaps(docs))
    assert {r["doc_id"]: (r["n_dropped"], r["kept_text"]) for r in out.collect()} == want
    assert line_dedup.line_bitmaps(make_docs([])).count() == 0


def test_repeated_lines_take_odd_ids(make_docs):
    line = "a line that is certainly longer than forty characters"
    docs = make_docs([(i, line, "en", "a") for i in (None, 1, 2, 3, 4, 4)])
    out = line_dedup.with_kept_lines(docs, line_dedup.line_bitmaps(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in out) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 0), (4, 0)]


def test_targets_stop_at_three_epochs(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 300), (None, 0), ("d", 90)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # a (weight 5) and d (5) are capped at 30 and 270, the NULL source is empty; b and c share the rest 2 to 1.
    assert got == {"a": 30, "d": 270, None: 0, "b": pytest.approx(1100 * 2 / 3), "c": pytest.approx(1100 / 3)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(k, f"s{min(k % 9, 5)}", rng.randint(0, 50), rng.choice([0.2, 1.0])) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    out = mixing.mixed(docs).collect()
    taken, target, copies = defaultdict(int), {}, defaultdict(list)
    for r in out:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        copies[r["source"], r["quality"]].append(r["copies"])
    assert len(out) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 25 for s in taken)
    assert all(max(c) - min(c) <= 1 and max(c) <= 3 for c in copies.values())
    partial = next(s for s in taken if target[s] < sum(r["size"] for r in out if r["source"] == s))
    assert sum(copies[partial, 1.0]) / len(copies[partial, 1.0]) > 1.5 * sum(copies[partial, 0.2]) / len(copies[partial, 0.2])
    again = mixing.mixed(docs.repartition(5))
    assert {r["doc_id"]: r["copies"] for r in again.collect()} == {r["doc_id"]: r["copies"] for r in out}


@pytest.mark.parametrize("quality", [0.1, 1.0])
def test_no_range_of_sampling_keys_is_crowded(spark, quality):
    u = (F.col("id") + 0.5) / 200_000
    ranges = spark.range(200_000).groupBy(mixing.key_range(-F.log(u) / quality)).count()
    assert ranges.agg(F.max("count")).first()[0] <= 60


def test_mixed_documents_take_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns and out.count() > 0
    assert mixing.mixed_documents(make_docs([])).count() == 0


def test_shards_are_even_and_gapless(make_docs, odd_rows):
    rows = [*odd_rows, *[(1000 + k, "the same text", "en", "a") for k in range(2000)], *[(5000 + k, prose(k, 30), "en", "a") for k in range(2000)]]
    out = sharding.shard_documents(make_docs(rows), 5)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "shard", "slot"]
    found = defaultdict(list)
    for r in out.collect():
        found[r["shard"]].append((r["slot"], len((r["text"] or "").encode()) + 8))
    assert sum(map(len, found.values())) == len(rows) and sorted(found) == list(range(5))
    assert all(sorted(slot for slot, _ in x) == list(range(len(x))) for x in found.values())
    sizes = [sum(size for _, size in x) for x in found.values()]
    longest = max(len(r[1] or "") for r in rows)
    assert max(sizes) - min(sizes) <= 2 * longest
    assert sharding.shard_documents(make_docs([])).count() == 0


def test_copies_do_not_crowd_one_range_of_keys(make_docs):
    rows = [(k, "the same text" if k % 3 == 0 else prose(k, 5), "en", "a") for k in range(9000)]
    docs = make_docs(rows)
    keys = docs.select(sharding.copies_together(docs["text"], docs["doc_id"]).alias("key"), F.lit(20).alias("size"))
    probes, _ = sharding._ranges(keys, 6, 0.01)
    crowd = keys.groupBy(sharding._range_of(probes)("key")).count().agg(F.max("count")).first()[0]
    assert crowd <= sharding.LARGEST_RANGE * 9000 / 6


def test_licences_own_and_inherited(spark):
    filler = prose(1, 300)
    files = {
        "a/LICENSE": ("Apache License\nLicensed under the Apache License, Version 2.0.", "Apache-2.0", "own"),
        "a/x/c/x.py": (filler, "Apache-2.0", "inherited"),
        "a/b/c/x.py": (filler, "MIT", "inherited"),
        "a/b/COPYING.txt": (filler + "\n# Released under the MIT License.\n" + filler, "MIT", "own"),
        "a/b/y.py": ("", "MIT", "inherited"),
        "a/b/z.py": ("// This work is licensed under the GNU General Public License, version 3.", "GPL-3.0", "own"),
        "ab/x.py": ("the general public may use this work under the bridge", None, None),
        "top.py": (None, None, None),
    }
    rows = [(path, text) for path, (text, *_) in files.items()] + [(f"fill/{k}", prose(k, 60)) for k in range(50)] + [(None, filler)]
    frame = spark.createDataFrame(rows, "path string, text string")
    got = {r["path"]: (r["licence"], r["origin"]) for r in licenses.licensed(frame).collect()}
    assert {p: got[p] for p in files} == {p: (name, origin) for p, (_, name, origin) in files.items()}
    assert got[None] == (None, None)
    assert licenses.licensed(frame.limit(0)).count() == 0


def test_similar_licences_are_told_apart(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "# licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Released under the ISC License.": "ISC",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause",
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not\n// distributed": "MPL-2.0",
        "Released under the Example Corporation Licence.": None,
        "Licensed under the EUPL, Version 1.2": None,
        "Please mind the version of the license when you use this work.": None,
    }
    files = spark.createDataFrame([(f"{k}/a.py", f"{prose(k, 40)}\n{text}\n{prose(k, 9)}") for k, text in enumerate(notices)], "path string, text string")
    got = {r["path"]: r["licence"] for r in licenses.licensed(files).collect()}
    assert [got[f"{k}/a.py"] for k in range(len(notices))] == list(notices.values())


def test_unknown_licence_files_end_the_search(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE", "All rights reserved."), ("a/b/x.py", "x"), ("c/x.py", "x"), ("a/e/COPYING", None)]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {r["path"]: (r["licence"], r["origin"]) for r in licenses.licensed(files).collect()}
    assert got["a/b/x.py"] == got["a/LICENSE"] == got["a/e/COPYING"] == (None, None)
    assert got["c/x.py"] == ("MIT", "inherited")
    own = spark.createDataFrame([("House-1", "All rights reserved.")], "licence string, notice string")
    assert {r["path"]: r["licence"] for r in licenses.licensed(files, own).collect()}["a/b/x.py"] == "House-1"


def test_secrets_on_held_out_findings(spark):
    # Invented credentials and order numbers, made up for the test.
    rng = random.Random(9)
    def text(k):
        key, number = "".join(rng.choices("abcdef0123456789", k=40)), "".join(rng.choices("0123456789", k=16))
        return f"{prose(k, 20)} token = {key} and order {number} {prose(k + 1, 5)}"

    rows = [(k, f"src/{k % 4}/{k}.txt", text(k)) for k in range(200)] + [(900, None, None), (901, "x", ""), (902, None, "a" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string")
    labels = secrets.candidates(docs.where("doc_id < 100")).select("doc_id", "place", (F.length("value") == 40).cast("int").alias("secret"))
    out = secrets.secrets(docs, labels).where("doc_id >= 100").collect()
    assert len(out) == 200 and all(r["secret"] == (len(r["value"]) == 40) for r in out)
    assert secrets.secrets(docs.limit(0), labels).count() == 0


def test_every_run_of_a_word_is_a_candidate(spark):
    # Invented credentials, made up for the test.
    minified = '{"user":"someverylongusername","token":"madeup_0123456789abcdef","next":"madeup_fedcba9876543210"}'
    link = "https://example.org/averyveryverylongpath/page?token=madeup0123456789"
    docs = spark.createDataFrame([(1, "a/b", f"see {minified} {link}")], "doc_id long, path string, text string")
    got = {(r["place"], r["run"]): r["value"] for r in secrets.candidates(docs).collect()}
    assert got == {
        (1, 1): "madeup_0123456789abcdef",
        (1, 2): "madeup_fedcba9876543210",
        (2, 1): "token=madeup0123456789",
    }


def test_pipeline_stages_in_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        docs = corpus_pipeline.pinned(out)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    final = corpus_pipeline.run(spark, folder)
    assert {"shard", "slot"} <= set(final.columns) and final.count() > 0


