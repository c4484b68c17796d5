"""Tree attributions against all subsets of predictors, and models compared on the same rows."""

from __future__ import annotations

import math
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast import jobs
from enrolcast.operators import metrics as M
from enrolcast.operators.explain import explain_trees
from enrolcast.operators.stumps import BoostingParams
from enrolcast.operators.trees import fit_trees, tree_probability

PREDICTORS = ["x", "k", "z", "unused"]


@pytest.fixture(scope="module")
def rows(spark):
    cells = [(i, float(i % 10) if i % 17 else None, "abc"[i % 3] if i % 19 else None, i % 7, 1) for i in range(900)]
    label = lambda x, k, z: int(((x or 0) > 4) != (k == "a") or z > 5)
    return spark.createDataFrame([(*r, label(*r[1:4])) for r in cells], "id int, x double, k string, z int, unused int, yield int")


def _worth(nodes, row, known, tree, node=0):
    r = nodes[tree, node]
    if r.feature is None:
        return r.value
    left, right = (_worth(nodes, row, known, tree, child) for child in (r.left_node, r.right_node))
    if r.feature not in known:
        return (left * nodes[tree, r.left_node].rows + right * nodes[tree, r.right_node].rows) / r.rows
    value = row[r.feature]
    goes_left = value in r.left_categories if r.threshold is None else r.default_left if value is None else value <= r.threshold
    return left if goes_left else right


def test_attributions_are_shapley_values(rows):
    model = fit_trees(rows, BoostingParams(num_rounds=4, num_leaves=6, min_data_in_leaf=5), PREDICTORS, ["k"])
    nodes = {(r.tree, r.node): r for r in model.collect()}
    trees = {tree for tree, _ in nodes}
    got = {r.id: r for r in explain_trees(rows, model, PREDICTORS).collect()}
    assert len(got) == 900
    assert max(abs(r.base + sum(r[p] for p in PREDICTORS) - r.margin) for r in got.values()) < 1e-9
    for row in rows.where("id % 60 = 0 or id in (17, 19)").collect():
        worth = lambda known: nodes[0, 0].init_score + sum(_worth(nodes, row, known, tree) for tree in trees)
        assert got[row.id].base == pytest.approx(worth(()))
        assert got[row.id].margin == pytest.approx(worth(PREDICTORS))
        for p in PREDICTORS:
            others = [q for q in PREDICTORS if q != p]
            sets = [s for n in range(len(others) + 1) for s in combinations(others, n)]
            weight = lambda s: math.factorial(len(s)) * math.factorial(len(others) - len(s)) / math.factorial(len(PREDICTORS))
            assert got[row.id][p] == pytest.approx(sum(weight(s) * (worth((*s, p)) - worth(s)) for s in sets), abs=1e-9)
    assert all(r.unused == 0 for r in got.values())
    scored = rows.select("id", tree_probability(model).alias("p")).collect()
    assert all(r.p == pytest.approx(1 / (1 + math.exp(-got[r.id].margin))) for r in scored)


def test_models_are_ranked_as_one_by_one(spark):
    made = [(m, ((i * 37 + k * 11) % 50) / 50 if k else 0.3, int((i * i + k) % 3 == 0)) for k, m in enumerate("abc") for i in range(400)]
    scored = spark.createDataFrame(made, "model string, probability double, yield int")
    got = {r["model"]: r for r in M.compare_models(scored).collect()}
    assert got["a"]["auc"] == 0.5
    for name, row in got.items():
        own = scored.where(F.col("model") == name)
        assert row["auc"] == pytest.approx(M.roc_auc(own).first()["auc"])
        assert row["log_loss"] == pytest.approx(M.loss_metrics(own).first()["log_loss"])
        right = own.where((F.col("probability") > 0.5).cast("int") == F.col("yield")).count()
        assert (row["test_rows"], row["accuracy"]) == (400, right / 400)


def test_all_models_see_the_same_held_out_offers(spark, data_dir):
    out = {r["model"]: r for r in jobs.model_comparison(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert set(out) == {"mean", "stumps", "leafwise", "logistic", "wide", "flags", "linear", "bayesian"}
    assert len({r["test_rows"] for r in out.values()}) == 1
    assert out["mean"]["auc"] == 0.5
    assert [name for name, r in out.items() if r["is_best"]] == [min(out, key=lambda name: out[name]["log_loss"])]
    assert min(out[name]["auc"] for name in ("stumps", "leafwise", "logistic")) >= 0.60


def test_explains_every_held_out_offer(spark, data_dir):
    out = jobs.explain_leafwise_trees(spark, os.path.join(data_dir, "sf0.001"))
    assert out.columns == ["id", "base", "margin", *C.LEAFWISE_PREDICTORS]
    gap = F.abs(F.col("base") + sum(F.col(p) for p in C.LEAFWISE_PREDICTORS) - F.col("margin"))
    summary = out.agg(F.count("*").alias("n"), F.max(gap).alias("gap"), F.count_distinct("base").alias("bases")).first()
    assert summary["n"] > 0 and summary["gap"] < 1e-9 and summary["bases"] == 1
