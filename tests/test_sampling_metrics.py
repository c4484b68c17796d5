"""Splits and folds are reproducible and balanced; metrics equal brute force (made-up rows)."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolcast.operators import metrics as M
from enrolcast.operators import sampling as S


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = [(f"r{i}", int(rng.random() < 0.35), round(rng.random(), 3)) for i in range(3000)]
    data += data[:20]
    return spark.createDataFrame(data, "id string, yield int, p double").cache()


def test_holdout_share_and_stability(rows):
    a = {r["id"]: r["split"] for r in S.holdout_split(rows, 0.25, 0).collect()}
    b = {r["id"]: r["split"] for r in S.holdout_split(rows.repartition(7), 0.25, 0).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.25) < 0.02


def test_stratified_folds_balanced(rows):
    out = S.stratified_folds(rows, 5, 1).collect()
    assert len(out) == rows.count()
    for label in (0, 1):
        sizes = Counter(r["fold"] for r in out if r["yield"] == label)
        assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 5
    again = Counter((r["id"], r["fold"]) for r in S.stratified_folds(rows.repartition(3), 5, 1).collect())
    assert again == Counter((r["id"], r["fold"]) for r in out)


def test_repeated_folds(rows):
    out = S.repeated_folds(rows, 10, 3, 0).collect()
    assert len(out) == 3 * rows.count()
    for rep in range(3):
        sizes = Counter(r["fold"] for r in out if r["repeat"] == rep)
        assert max(sizes.values()) - min(sizes.values()) <= 1
    first = {r["id"]: r["fold"] for r in out if r["repeat"] == 0}
    second = {r["id"]: r["fold"] for r in out if r["repeat"] == 1}
    assert first != second


def brute_auc(ps, ys):
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_auc_exact_and_binned(rows):
    data = rows.collect()
    want = brute_auc([r["p"] for r in data], [r["yield"] for r in data])
    exact = M.roc_auc(rows, "p").first()
    assert abs(exact["auc"] - want) < 1e-12
    binned = M.approx_roc_auc_binned(rows, "p").first()
    assert abs(binned["auc"] - want) <= 0.005
    assert exact["positives"] + exact["negatives"] == len(data)
    counts = rows.groupBy("p").agg(F.sum("yield").alias("pos"), F.sum(1 - F.col("yield")).alias("neg"))
    split = M._auc_from_counts(counts, "p", buckets=4).first()
    assert abs(split["auc"] - want) < 1e-12


def test_confusion_report_and_losses(spark, rows):
    t = M.threshold_rows(rows, "p")
    cells = {(r["label"], r["prediction"]): r["rows"] for r in M.confusion_counts(t).collect()}
    assert len(cells) == 4 and sum(cells.values()) == rows.count()
    rep = {r["class"]: r for r in M.class_report(M.confusion_counts(t)).collect()}
    tp, fp = cells[(1, 1)], cells[(0, 1)]
    assert abs(rep["1"]["precision"] - tp / (tp + fp)) < 1e-12
    assert rep["macro avg"]["support"] == rows.count()
    data = rows.collect()
    ll = np.mean([-(r["yield"] * math.log(min(max(r["p"], 1e-9), 1 - 1e-9)) + (1 - r["yield"]) * math.log(1 - min(max(r["p"], 1e-9), 1 - 1e-9))) for r in data])
    got = M.loss_metrics(rows, "p").first()
    assert abs(got["log_loss"] - ll) < 1e-9


def test_density_integrates_to_one(rows):
    d = M.score_density(rows, "p").orderBy("grid_index").collect()
    assert len(d) == 200
    step = d[1]["x"] - d[0]["x"]
    assert abs(sum(r["density"] for r in d) * step - 1) < 0.02


def test_quantiles_rank_error(rows):
    data = sorted(r["p"] for r in rows.collect())
    n = len(data)
    for r in M.approx_quantiles(rows, "p").collect():
        share = sum(v <= r["value"] for v in data) / n
        assert abs(share - r["q"]) <= 0.01 + 1 / n


def test_folds_keep_rows_without_a_label(spark):
    rows = spark.range(100).select("id", F.when(F.col("id") % 2 == 0, 1).alias("yield"))
    out = S.stratified_folds(rows, 5, 0).collect()
    assert sorted(r["id"] for r in out) == list(range(100))
    assert set(Counter((r["yield"], r["fold"]) for r in out).values()) == {10}
