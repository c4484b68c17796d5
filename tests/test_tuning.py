"""Fold models that grow side by side: one by one they are the same, and more leaves learn interactions."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolcast import jobs
from enrolcast.operators import boosting, tuning
from enrolcast.operators.stumps import BoostingParams
from enrolcast.operators.trees import fit_trees, tree_probability

PARAMS = BoostingParams(num_rounds=5, num_leaves=4, min_data_in_leaf=5, lambda_l1=0.5, lambda_l2=1.0)


@pytest.fixture(scope="module")
def folds(spark):
    """The label is whether exactly one of two tests holds; one row in eleven is wrong."""
    cells = [(i, float(i % 10) if i % 17 else None, "abc"[i * 7 % 3] if i % 19 else None) for i in range(900)]
    rows = [(i, x, k, int((((x or 0) > 4) != (k == "a")) != (i % 11 == 0)), r, (i // 7 + r) % 3) for i, x, k in cells for r in range(2)]
    return spark.createDataFrame(rows, "__rid long, x double, k string, yield int, repeat int, fold int").cache()


def _alone(folds, params):
    """Mean error of models fitted to one fold after the other."""
    errors = []
    for repeat in range(2):
        for fold in range(3):
            own = folds.where(F.col("repeat") == repeat)
            model = fit_trees(own.where(F.col("fold") != fold).select("x", "k", "yield"), params, ["x", "k"], ["k"])
            wrong = (tree_probability(model) > 0.5).cast("int") != F.col("yield")
            errors.append(own.where(F.col("fold") == fold).agg(F.avg(wrong.cast("int"))).first()[0])
    return np.mean(errors)


def test_errors_equal_those_of_models_fitted_alone(folds):
    tried = [replace(PARAMS, num_leaves=n) for n in (2, 4)]
    got = tuning.cross_validated_errors(folds.repartition(5), tried, 3, 2, ["x", "k"], ["k"])
    assert got == pytest.approx([_alone(folds, p) for p in tried])
    assert got[1] < 0.15 < got[0]


def test_stumps_keep_no_numbers_per_model_in_the_rows(folds, monkeypatch):
    kept, pin = set(), tuning.pin
    monkeypatch.setattr(tuning, "pin", lambda rows, reliable: kept.update(rows.columns) or pin(rows, reliable))
    tuning.cross_validated_errors(folds, [replace(PARAMS, num_leaves=2, num_rounds=1)], 3, 2, ["x", "k"], ["k"])
    assert kept == {"__rid", "x", "k", "yield", "n", "id", "codes", "y", "folds"}


def test_splits_equal_the_single_search():
    rng = np.random.default_rng(4)
    offsets, categorical = np.array([0, 6, 13]), [True, False]
    counts = rng.integers(0, 9, (300, 1, 13)).astype(float)
    hist = np.concatenate([rng.normal(size=counts.shape) * counts, rng.random(counts.shape) * counts, counts], 1)
    # Both predictors hold the same rows.
    hist[:, :, 12] += hist[:, :, :6].sum(2) - hist[:, :, 6:].sum(2)
    hist[:, 1:, 12] = np.abs(hist[:, 1:, 12])
    p = replace(PARAMS, min_data_in_leaf=3)
    got = tuning.best_splits(hist, offsets, categorical, np.ones((300, 2), bool), tuning.Limits([p] * 300))
    for k, (g, h, n) in enumerate(hist):
        alone = boosting.best_split(g, h, n, offsets, categorical, [0, 1], p)
        if alone is None:
            assert got.predictor[k] == -1 and got.gain[k] == 0
        else:
            assert (got.predictor[k], sorted(np.flatnonzero(got.left[k]))) == (alone[0], sorted(alone[1]))
            assert got.gain[k] == pytest.approx(alone[2])


def test_reports_the_best_candidate(spark, data_dir):
    out = jobs.tune_boosting_cv(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert [r["candidate"] for r in out] == list(range(len(out)))
    assert len({r["params"].split("num_leaves=")[1].split(",")[0] for r in out}) > 1
    best = min(out, key=lambda r: (r["cv_error"], r["candidate"]))
    assert [r for r in out if r["is_best"]] == [best] and all(0 <= r["cv_error"] <= 1 for r in out)
