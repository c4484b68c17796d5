"""Merkle proofs against a tree built level by level."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from enrolcast.llm import manifest


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][k : k + 8])) for k in range(0, len(levels[-1]), 8)])
    return levels


def _path(levels, k):
    out = []
    for nodes in levels[:-1]:
        run = k - k % 8
        out.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 8])))
        k //= 8
    return out


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 513, 4096])
def test_positions_address_the_log(leaves):
    nodes = [str(k) for k in range(leaves)]
    levels = _levels(nodes)
    log = manifest.grown(nodes, len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for level, row in enumerate(levels):
        assert [log[manifest.position(level, k, leaves, len(levels) - 1)] for k in range(len(row))] == row
    got = manifest.paths(log, leaves, len(levels) - 1, [("up", "")])
    assert got == [[*_path(levels, k), ("up", "")] for k in range(leaves)]


def test_proofs_match_whole_trees(make_docs, odd_rows):
    # One tree takes three blocks and a second round.
    rows = [*odd_rows, *[(1000 + k, f"text {k}", "en" if k % 10 else f"l{k % 700}", "a") for k in range(10_000)]]
    docs = make_docs(rows).withColumnsRenamed({"shard": "tree", "size": "path"}).repartition(6)
    narrow = docs.select("doc_id", "lang", "tree", "path", manifest.record_digest(F.col("doc_id"), F.col("text")).alias("digest"))
    out = manifest.with_proofs(narrow, F.col("lang"), F.col("doc_id"), F.col("digest"))
    folded = manifest.folded(F.col("leaf"), F.col("path"))
    got = out.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("path")), folded, "tree").collect()

    leaves = {}
    for doc_id, text, lang, *_ in rows:
        leaves.setdefault(lang, []).append((doc_id is not None, doc_id or 0, _hash(_field(doc_id) + _field(text)), doc_id))
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _levels([leaf for _, _, leaf, _ in sorted(leaves[lang])]) for lang in langs}
    top = _levels([trees[lang][-1][0] for lang in langs])
    want = Counter()
    for place, lang in enumerate(langs):
        for k, (_, _, leaf, doc_id) in enumerate(sorted(leaves[lang])):
            way = _path(trees[lang], k) + _path(top, place)
            want[doc_id, leaf, trees[lang][-1][0], top[-1][0], _hash("".join(a + b for a, b in way)), top[-1][0], "s"] += 1
    assert Counter(map(tuple, got)) == want


def test_a_changed_leaf_gives_another_root(make_docs, odd_rows):
    rows = manifest.with_proofs(make_docs(odd_rows).select("doc_id"), F.lit("all"), F.col("doc_id"), F.sha2(F.col("doc_id").cast("string"), 256))
    other = manifest.folded(F.sha2(F.lit("changed"), 256), F.col("path"))
    assert rows.where(other == F.col("root")).count() == 0


def test_no_rows_and_one_row(make_docs):
    make = lambda rows: manifest.with_proofs(make_docs(rows).select("doc_id"), F.lit(None), F.col("doc_id"), F.sha2(F.lit("x"), 256)).collect()
    assert make([]) == []
    (row,) = make([(1, "a", None, None)])
    assert row["leaf"] == row["subroot"] == row["root"] == _hash("x") and row["path"] == []
