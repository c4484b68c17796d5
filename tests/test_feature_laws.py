"""Laws of the category encodings and the drift report on the sf0.01 tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from enrolcast import jobs
from enrolcast.operators import features as X


def test_drift_shares_sum_to_one(spark, data_dir):
    rows = jobs.train_score_drift(spark, os.path.join(data_dir, "sf0.01")).collect()
    for feature in ("school", "scholar_grade"):
        levels = [r for r in rows if r["feature"] == feature]
        assert abs(sum(r["train_value"] for r in levels) - 1) < 1e-9
        assert abs(sum(r["score_value"] for r in levels) - 1) < 1e-9
    numeric = [r for r in rows if r["level"] is None]
    assert {r["feature"] for r in numeric} == {"days_since_offer", "accepted_first_rank", "had_enrolled_sib", "commute_time", "summer_intensive"}


def test_index_unknown_level_is_vocabulary_size(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = jobs.index_categories(spark, root).collect()
    train = jobs.select_features(spark, root)
    schools = sorted(r[0] for r in train.select("school").where(F.col("school").isNotNull()).distinct().collect())
    for r in out:
        if r["school"] in schools:
            assert r["school_index"] == schools.index(r["school"])
        else:
            assert r["school_index"] == len(schools)


def test_one_hot_arrays_have_one_hot_entry(spark, data_dir):
    rows = jobs.one_hot_encode(spark, os.path.join(data_dir, "sf0.01")).collect()
    widths = {len(r["school_onehot"]) for r in rows}
    assert len(widths) == 1
    assert all(sum(r["school_onehot"]) == 1 and sum(r["channel_onehot"]) == 1 for r in rows)


def test_vocabulary_has_no_size_limit(spark):
    rows = spark.range(12_000).select(F.format_string("v%05d", "id").alias("v"))
    levels = X.fit_vocabulary(rows.union(rows), "v")
    asked = spark.createDataFrame([("v00000",), ("v11999",), ("other",), (None,)], "v string")
    got = {r["v"]: r["n"] for r in X.with_level(asked, "v", levels, "n").collect()}
    assert got == {"v00000": 0, "v11999": 11_999, "other": 12_000, None: 12_000}
    hot = {r["v"]: r["n"] for r in X.with_one_hot(asked, "v", levels, "n").collect()}
    assert {v: len(a) for v, a in hot.items()} == dict.fromkeys(got, 12_000)
    assert hot["v11999"][-1] == 1 and [sum(hot[v]) for v in got] == [1, 1, 0, 0]


def test_empty_vocabulary(spark):
    none = spark.createDataFrame([(None,)], "v string")
    levels = X.fit_vocabulary(none, "v")
    assert X.with_level(none, "v", levels, "n").first()["n"] == 0
    assert X.with_one_hot(none, "v", levels, "n").first()["n"] == []
