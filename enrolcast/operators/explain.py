"""Attributions of boosted trees: how far each predictor moved a row's margin, in log-odds.

They are Shapley values of the game in which a tree follows the row at splits
on known predictors and averages both children, weighted by their training
rows, at all others.  In that game a leaf is worth its value times one factor
for each predictor on its path: 0 or 1 if the predictor is known, the share of
rows that took the path's side if not.  All cases of a leaf therefore fit in a
table with a row for each set of predictors whose tests the row passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


@dataclass
class LeafTable:
    """A leaf's path as predictors with their (split, side) tests, and attributions by the set of passed ones."""

    value: float
    features: list[int]
    tests: list[list[tuple[int, bool]]]
    #: Attributions [passed predictors as bits, predictor on the path].
    table: np.ndarray
    #: What the leaf adds when no predictor is known.
    mean: float


def leaf_attributions(value: float, shares: np.ndarray) -> np.ndarray:
    """Shapley values of a leaf for every set of passed predictors; ``shares`` are the weights of unknown ones."""
    m = len(shares)
    passed = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    out = np.zeros((1 << m, m))
    weights = np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)])
    for f in range(m):
        # Coefficient k sums the products over all sets of k known predictors among the others.
        sums = np.zeros((1 << m, m))
        sums[:, 0] = 1
        for other in range(m):
            if other != f:
                known = sums * passed[:, other : other + 1]
                sums = sums * shares[other]
                sums[:, 1:] += known[:, :-1]
        out[:, f] = value * (passed[:, f] - shares[f]) * (sums @ weights)
    return out


def _leaves(nodes: dict, predictors: Sequence[str]) -> tuple[list[tuple], list[LeafTable]]:
    """Distinct splits of the model and the tables of all leaves."""
    splits: dict[tuple, int] = {}
    leaves = []

    def walk(tree: int, node: int, path: dict[int, tuple[float, list[tuple[int, bool]]]]) -> None:
        row = nodes[tree, node]
        if row.feature is None:
            features = list(path)
            shares = np.array([path[f][0] for f in features])
            leaves.append(LeafTable(row.value, features, [path[f][1] for f in features], leaf_attributions(row.value, shares), row.value * shares.prod()))
            return
        feature = predictors.index(row.feature)
        key = (feature, row.threshold, tuple(row.left_categories or ()), bool(row.default_left))
        split = splits.setdefault(key, len(splits))
        share, tests = path.get(feature, (1.0, []))
        for child, side in ((row.left_node, True), (row.right_node, False)):
            part = nodes[tree, child].rows / row.rows
            walk(tree, child, {**path, feature: (share * part, [*tests, (split, side)])})

    for tree in sorted({tree for tree, _ in nodes}):
        walk(tree, 0, {})
    return list(splits), leaves


def _goes_left(values: pd.Series, threshold: float | None, categories: tuple[str, ...], default_left: bool) -> np.ndarray:
    if threshold is None:
        return values.isin(categories).to_numpy()
    numbers = values.to_numpy(dtype=float, na_value=np.nan)
    return np.where(np.isnan(numbers), default_left, numbers <= threshold)


def explain_trees(rows: DataFrame, model: DataFrame, predictors: Sequence[str], key: str = "id") -> DataFrame:
    """Attributions of a model of ``trees.fit_trees``: key, base, margin and one column for each predictor.

    ``base`` is the margin when nothing is known of a row; with the
    attributions it adds up to the row's ``margin``.  Only the model, one row
    for each node, is read on the Spark driver.
    """
    nodes = {(r.tree, r.node): r for r in model.collect()}
    predictors = list(predictors)
    splits, leaves = _leaves(nodes, predictors)
    init = next(iter(nodes.values())).init_score
    base = init + sum(leaf.mean for leaf in leaves)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            left = [_goes_left(frame[predictors[feature]], *test) for feature, *test in splits]
            moved, margin = np.zeros((len(frame), len(predictors))), np.full(len(frame), init)
            for leaf in leaves:
                passed = np.zeros(len(frame), np.int64)
                for bit, tests in enumerate(leaf.tests):
                    passed |= np.logical_and.reduce([left[split] == side for split, side in tests]).astype(np.int64) << bit
                moved[:, leaf.features] += leaf.table[passed]
                margin += leaf.value * (passed == (1 << len(leaf.tests)) - 1)
            yield pd.DataFrame({key: frame[key], "base": base, "margin": margin, **dict(zip(predictors, moved.T, strict=True))})

    numbers = [StructField(c, DoubleType()) for c in ("base", "margin", *predictors)]
    return rows.select(key, *predictors).mapInPandas(run, StructType([rows.schema[key], *numbers]))
