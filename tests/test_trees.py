"""Boosted trees with several leaves: interactions, sums, partitioning and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast import jobs
from enrolcast.operators import sampling
from enrolcast.operators import trees as T
from enrolcast.operators.blocks import pack, unpack
from enrolcast.operators.metrics import roc_auc
from enrolcast.operators.stumps import BoostingParams
from enrolcast.operators.trees import fit_trees, tree_probability

PARAMS = BoostingParams(num_rounds=12, num_leaves=4, min_data_in_leaf=5, bagging_fraction=0.9, bagging_freq=1)


@pytest.fixture(scope="module")
def rows(spark):
    """The label is whether exactly one of two tests holds, which no sum of stumps can tell."""
    cells = [
        (i, float(i % 10) if i % 17 else None, "abc"[i % 3] if i % 19 else None) for i in range(1200)
    ]
    return spark.createDataFrame(
        [(i, x, k, int(((x or 0) > 4) != (k == "a"))) for i, x, k in cells], "id int, x double, k string, yield int"
    )


def _nodes(model):
    return {(r["tree"], r["node"]): r for r in model.collect()}


def test_learns_an_interaction_and_rows_add_up(rows):
    model = fit_trees(rows, PARAMS, ["x", "k"], ["k"])
    nodes = _nodes(model)
    leaves = {}
    for (tree, _), r in nodes.items():
        if r["feature"] is None:
            leaves[tree] = leaves.get(tree, 0) + 1
            assert r["value"] is not None and r["rows"] >= PARAMS.min_data_in_leaf
        else:
            assert r["value"] is None
            assert r["rows"] == sum(nodes[tree, r[side]]["rows"] for side in ("left_node", "right_node"))
    assert set(leaves) == set(range(12)) and max(leaves.values()) == 4
    wrong = rows.where((tree_probability(model) > 0.5).cast("int") != F.col("yield")).count()
    assert wrong == 0


def test_partitioning_does_not_change_the_model(rows):
    first = _nodes(fit_trees(rows.repartition(7), PARAMS, ["x", "k"], ["k"]))
    assert first == _nodes(fit_trees(rows.coalesce(1), PARAMS, ["x", "k"], ["k"]))


def test_margins_advance_in_their_blocks(spark):
    """A tree that tells code 0 of the second predictor from the others."""
    made = spark.range(9000).select(F.array((F.col("id") % 5).cast("int"), (F.col("id") % 3).cast("int")).alias("codes"), F.lit(1.0).alias("y"), "id", (F.col("id") / 8).alias("margin"))
    tree = T.Tree([(0, 1, np.array([True, False, False]), 1, 2)], {1: 10.0, 2: -10.0})
    blocks = pack(made, T._BLOCK).checkpoint()
    moved = blocks.mapInArrow(T._advance([tree]), blocks.schema).toArrow()
    assert len(moved) == blocks.count() < 100
    found = list(unpack(moved.to_batches(), T._BLOCK))
    ids, margin = (np.concatenate([block[c][:, 0] for block in found]) for c in ("id", "margin"))
    assert sorted(ids) == list(range(9000))
    assert (margin == ids / 8 + np.where(ids % 3 == 0, 10, -10)).all()


def test_no_rows_is_an_error(rows):
    with pytest.raises(ValueError, match="no training rows"):
        fit_trees(rows.limit(0), PARAMS, ["x", "k"], ["k"])


def test_tells_enrolments_of_the_held_out_cohort(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    model = jobs.fit_leafwise_trees(spark, root)
    held_out = sampling.holdout_split(jobs.enrich_training_cohort(spark, root).checkpoint()).where("split = 'test'")
    scored = held_out.select(F.col(C.TARGET), tree_probability(model).alias("probability"))
    assert roc_auc(scored).first()["auc"] >= 0.60
