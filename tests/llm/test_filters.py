"""Quality rules, decontamination, toxicity and the URL filter against plain counts and planted cases."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrolcast.llm import contamination, line_dedup, mixing, quality, toxicity, url_filter
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts_match_plain_python(make_docs, odd_rows):
    rows = [*odd_rows, (50, "a b c a b c d\nx y\nx y\n", "en", "src1"), (51, "### $$ | a&b\x0b<c>", "en", "src1")]
    got = Counter(
        tuple(r) for r in quality.judged(make_docs(rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    )
    want = Counter()
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        want[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)] += 1
    assert got == want


def test_quality_thresholds_follow_the_source(make_docs):
    noisy = lambda k: " ".join(w + "%" for w in prose(k, 80).split())
    rows = [(k, prose(k, 80), "en", "plain") for k in range(300)] + [(1000 + k, noisy(k), "en", "tables") for k in range(300)]
    rows += [(2000, noisy(5000), "en", "plain")]
    dropped = [r["doc_id"] for r in quality.judged(make_docs(rows)).where("not kept").collect()]
    assert dropped == [2000]


def test_quality_limits_differ_between_sources(make_docs):
    # One percent sign behind every eighth word, or none at all.
    marked = lambda k: " ".join(w + "%" * (i % 8 == 0) for i, w in enumerate(prose(k, 80).split()))
    rows = [(k, prose(k, 80), "en", "plain") for k in range(150)] + [(1000 + k, marked(k), "en", "prices") for k in range(150)]
    limits = {r["of_source"]: r["max_symbol_rate"] for r in quality.thresholds(quality.text_measures(make_docs(rows))).collect()}
    assert limits["plain"] < limits["prices"]


@pytest.mark.parametrize("percent", [30, 60, 90])
def test_quality_rules_hold_in_sources_full_of_junk(make_docs, percent):
    # Junk made up for the test: prose with a run of symbols behind every word.
    junk = lambda k: " ".join(w + "#|$" for w in prose(k, 80).split())
    rows = [(k, junk(k) if k % 100 < percent else prose(k, 80), "en", "worst") for k in range(300)]
    kept = {r["doc_id"] for r in quality.judged(make_docs(rows)).where("kept").collect()}
    assert kept == {k for k in range(300) if k % 100 >= percent}


def test_good_documents_keep_columns_and_clean_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= set(range(30)) | {44, 46, None}
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_rejected_rows_take_no_others_along(make_docs):
    good = [(None, prose(1, 80), "en", "a"), (None, prose(2, 80), "en", "a"), (7, prose(3, 80), "en", "a")]
    bad = [(None, "too short", "en", "a"), (None, None, "en", "a"), (7, "short as well", "en", "a"), (7, None, None, None)]
    kept = quality.good_documents(make_docs(good + bad)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(row[:2] for row in good)


def _brute(docs, items):
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda text: token.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = {}
    for doc_id, text, *_ in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            full = words(item)
            n = min(13, len(full))
            runs = {tuple(full[k : k + n]) for k in range(len(full) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in runs:
                    hit |= set(range(k, k + n))
                    names.add(str(item_id))
        found[doc_id] = (len(own), len(hit), sorted(names))
    return found


def test_contamination_matches_brute_force(spark, make_docs, odd_rows):
    passage = prose(500, 60)
    short = "Only four words, here"
    rows = [r for r in odd_rows if r[0] != 3] + [
        (60, prose(60, 50) + passage + prose(61, 50), "en", "src0"),
        (61, prose(62, 900) + " ".join(passage.upper().split()[:13]), "en", "src0"),
        (62, prose(63, 30) + " ".join(passage.split()[:12]), "en", "src0"),
        (63, "only FOUR words here; only four words here", "en", "src0"),
    ]
    items = [(1, passage), (2, passage), (10, short), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination.contamination(make_docs(rows), benchmark).collect()}
    assert got == _brute(rows, items)
    clean = contamination.clean_documents(make_docs(rows), benchmark)
    assert {r[0] for r in rows} - {r["doc_id"] for r in clean.collect()} == {60, 63}
    assert contamination.clean_documents(make_docs(rows), benchmark.limit(0)).count() == len(rows)
    assert contamination.clean_documents(make_docs([]), benchmark).count() == 0


def test_large_benchmarks_are_matched_in_parts(monkeypatch, spark, make_docs, odd_rows):
    benchmark = spark.createDataFrame([(1, odd_rows[0][1]), (2, odd_rows[7][1])], "item_id long, text string")
    whole = contamination.contamination(make_docs(odd_rows), benchmark)
    want = Counter(str(r) for r in whole.collect())
    monkeypatch.setattr(contamination, "MAX_BROADCAST", 50)
    assert Counter(str(r) for r in contamination.contamination(make_docs(odd_rows), benchmark).collect()) == want


def test_toxicity_on_held_out_texts(make_docs, odd_rows):
    # Made up for the test: two invented insults mark toxic texts, percent signs and "zzz" mark junk.
    def text(k):
        return prose(k, 60) + (" grumblefink snorkwit" if k % 4 == 0 else "") + (" zzz" if k % 5 == 0 else "")

    docs = make_docs([(k, text(k), "en", "a") for k in range(400)])
    labels = docs.where("doc_id < 300").withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int")).withColumn("junk", (F.col("doc_id") % 5 == 0).cast("int"))
    chain = toxicity.fit_chain(docs, labels)
    found = {r["doc_id"] for r in toxicity.scored(docs.where("doc_id >= 300"), chain).where("p_toxic >= 0.5").collect()}
    assert found == {k for k in range(300, 400) if k % 4 == 0}
    odd = toxicity.scored(make_docs(odd_rows), chain).collect()
    assert len(odd) == len(odd_rows) and not any(r["p_toxic"] >= 0.5 for r in odd)


def test_earlier_category_moves_the_later_verdict(make_docs):
    # Made up for the test: toxic texts are junk with an insult; the probability of junk is set by hand below.
    text = lambda k: prose(k, 60) + (" snorkwit" if k % 2 else "") + (" zzz" if k % 3 == 0 else "")
    docs = make_docs([(k, text(k), "en", "a") for k in range(400)])
    junk = (F.col("doc_id") % 3 == 0).cast("int")
    chain = toxicity.fit_chain(docs, docs.select("doc_id", junk.alias("junk"), (junk * (F.col("doc_id") % 2)).alias("toxic")))
    assert chain[1].model.coefficients[-1] > 0
    rows = toxicity._with_words(make_docs([(1, text(1), "en", "a")]).select("doc_id", "text"))
    low, high = (toxicity._scored(rows.withColumn("p_junk", F.lit(p)), chain[1], ["p_junk"]).first()["p_toxic"] for p in (0.0, 1.0))
    assert high > low


def test_columns_may_have_any_name(make_docs, odd_rows, spark):
    names = ["bad_id", "bad_text", "hit_id", "hit_text", "of_id", "of_source", "copy", "copies", "mark_id", "text_id", "keep", "row"]
    docs = make_docs(odd_rows).withColumns({name: F.lit(name) for name in names})
    items = spark.createDataFrame([("a", odd_rows[0][1])], "item_id string, text string")
    for kept in (quality.good_documents(docs), contamination.clean_documents(docs, items), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns and kept.where("copy = 'copy' and bad_id = 'bad_id'").count() == kept.count() > 0
    cut = line_dedup.with_kept_lines(docs, line_dedup.line_bitmaps(docs))
    assert cut.columns == [*docs.columns, "n_dropped", "kept_text"] and cut.count() == len(odd_rows)


def test_url_rules_and_mined_rules(spark):
    urls = {
        "https://A.Example.ORG/es/5": ("example.org/es/", "block"),
        "http://example.org/en/17?x=/es/": ("example.org/en/1", "block"),
        "http://example.org/en/27": ("org/", "allow"),
        "http://notexample.org/es/1": ("org/", "allow"),
        "http://shop.com/fr/": ("com/fr/", "allow"),
        "http://org": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    # Pages under /de/ are blocked by hand on .com, so the same token speaks against /de/ on .net.
    rows = [*urls, *(f"http://s{k}.com/de/{k}" for k in range(40)), *(f"http://s{k}.com/fr/{k}" for k in range(40)), "http://x.net/de/9", "http://x.net/fr/9"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {rows[r["page_id"]]: (r["rule"], r["verdict"]) for r in url_filter.judged_urls(pages).collect()}
    assert len(got) == len(rows)
    assert {u: got[u] for u in urls} == urls
    assert got["http://x.net/de/9"] == (None, "block") and got["http://x.net/fr/9"] == (None, "allow")
    assert url_filter.judged_urls(pages.limit(0)).count() == 0
