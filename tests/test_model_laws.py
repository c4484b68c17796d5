"""Laws of the alternative models on the sf0.01 experiment table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from enrolcast import jobs


def test_logistic_calibrated_in_the_mean(spark, data_dir):
    out = jobs.fit_logistic(spark, os.path.join(data_dir, "sf0.01"))
    r = out.agg(F.avg("probability").alias("p"), F.avg("yield").alias("y"), F.min("probability").alias("lo"), F.max("probability").alias("hi")).first()
    assert abs(r["p"] - r["y"]) < 0.01
    assert 0 < r["lo"] and r["hi"] < 1


def test_cv_summary_and_best_checkpoint(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = jobs.cv_summary(spark, root).collect()
    folds = [r for r in rows if r["fold"] is not None]
    summary = [r for r in rows if r["fold"] is None][0]
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in folds) == jobs.experiment_table(spark, root).count()
    assert all(0 <= r["accuracy"] <= 1 for r in folds)
    mean = sum(r["accuracy"] for r in folds) / 5
    assert abs(summary["accuracy"] - mean) < 1e-12
    epochs = jobs.best_checkpoint(spark, root, epochs=40).orderBy("epoch").collect()
    best = [r for r in epochs if r["is_best"]]
    assert len(best) == 1
    top = max(r["validation_accuracy"] for r in epochs)
    assert best[0]["epoch"] == min(r["epoch"] for r in epochs if r["validation_accuracy"] == top)
