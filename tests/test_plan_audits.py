"""Audits on made-up rows and on the small extract."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolcast import jobs
from enrolcast.operators.metrics import score_density
from enrolcast.plans.audits import TRAITS, bias_audit


def test_gap_counts_standard_deviations(spark):
    rows = [("a", 1, 0.5, 1)] * 4 + [("b", None, 0.2, 0)]
    scored = spark.createDataFrame(rows, "school string, boro_int int, probability double, yield int")
    got = {(r["trait"], r["value"]): r for r in bias_audit(scored, ["school", "boro_int"]).collect()}
    assert set(got) == {("school", "a"), ("school", "b"), ("boro_int", "1"), ("boro_int", None)}
    a = got["school", "a"]
    assert (a["offers"], a["enrolments"], a["expected_enrolments"], a["deviation"], a["gap"]) == (4, 4, 2.0, 1.0, 2.0)


def test_every_trait_covers_all_held_out_offers(spark, data_dir):
    out = jobs.forecast_bias_audit(spark, os.path.join(data_dir, "sf0.01"))
    sums = out.groupBy("trait").agg(F.sum("offers"), F.sum("enrolments"), F.round(F.sum("expected_enrolments"), 6)).collect()
    assert {r[0] for r in sums} == set(TRAITS) and len({r[1:] for r in sums}) == 1


def test_later_offers_are_scored_by_the_earlier_model(spark, data_dir):
    out = sorted(jobs.out_of_time_test(spark, os.path.join(data_dir, "sf0.01")).collect())
    assert [r["scored_at"] for r in out[:-1]] == [r["trained_at"] for r in out[1:]]
    for r in out:
        assert 0 <= r["expected_enrolments"] <= r["offers"] and r["enrolments"] <= r["offers"] and r["train_rows"] > 0
        assert (r["log_loss"] is None) == (r["offers"] == 0)


def test_density_equals_the_sum_of_kernels(spark):
    x = np.concatenate([np.random.default_rng(2).beta(2, 5, 3000), np.full(50, 0.25)])
    got = sorted(score_density(spark.createDataFrame([(float(v),) for v in x] + [(None,)], "adjusted double")).collect())
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    want = np.exp(-((grid[:, None] - x) ** 2) / (2 * h * h)).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert [r["grid_index"] for r in got] == list(range(200))
    assert [r["x"] for r in got] == pytest.approx(grid)
    assert np.abs(np.array([r["density"] for r in got]) - want).max() < 1e-7 / (h * math.sqrt(2 * math.pi))
