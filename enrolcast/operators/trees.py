"""Boosted trees with several leaves, grown best leaf first.

The binned rows stay where they are, as blocks of NumPy arrays.  A pass sends the trees grown since the
last pin to the tasks, which place their rows and count gradients per node
and bin; Spark adds the counts up, and one histogram per open node comes
back.  Gradients are counted as whole numbers, so the model does not depend
on how the rows are partitioned.  Each pass also tries the best split of
every other open leaf, which leaves four or five passes for a tree of eight
leaves.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.operators.blocks import pack, unpack
from enrolcast.operators.boosting import _codes, _leaf, best_split
from enrolcast.operators.sampling import row_hash
from enrolcast.operators.stumps import BoostingParams, fit_bins, pin

NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, left_categories array<string>, default_left boolean, "
    "left_node int, right_node int, value double, rows bigint, init_score double"
)
#: Gradients are rounded to this part of one.
_UNIT = float(1 << 24)
#: Trees after which the margins are written out again.
_PIN_EVERY = 10
_BLOCK = {"codes": np.int32, "y": np.float64, "id": np.int64, "margin": np.float64}


@dataclass
class Tree:
    """Splits in the order they were made, (node, predictor, codes that go left, left, right), and leaf values."""

    splits: list[tuple[int, int, np.ndarray, int, int]] = field(default_factory=list)
    values: dict[int, float] = field(default_factory=dict)

    def place(self, codes: np.ndarray) -> np.ndarray:
        """Node of each row; ``codes`` has one line per predictor."""
        node = np.zeros(codes.shape[1], np.int32)
        for at, predictor, goes_left, left, right in self.splits:
            here = np.flatnonzero(node == at)
            node[here] = np.where(goes_left[codes[predictor][here]], left, right)
        return node

    def margin(self, codes: np.ndarray) -> np.ndarray:
        values = np.zeros(max(self.values) + 1)
        values[list(self.values)] = list(self.values.values())
        return values[self.place(codes)]


def _in_bag(ids: np.ndarray, draw: int, share: float) -> np.ndarray:
    mixed = (ids.view(np.uint64) ^ np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)) / float(1 << 53) < share


def _columns(block: dict[str, np.ndarray], trees: list[Tree]) -> tuple[np.ndarray, np.ndarray]:
    """Codes [predictor, row] and margins of a block."""
    codes = np.ascontiguousarray(block["codes"].T)
    return codes, block["margin"][:, 0] + sum(tree.margin(codes) for tree in trees)


def _advance(trees: list[Tree]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [_columns(block, trees)[1].tobytes() for block in unpack([batch], _BLOCK)]
            yield batch.set_column(batch.schema.get_field_index("margin"), "margin", pa.array(margins, pa.binary()))

    return run


def _count(trees: list[Tree], growing: Tree, wanted: list[int], offsets: np.ndarray, draw: int, share: float):
    """Sums of gradient, Hessian and rows per wanted node and bin, as whole numbers."""
    width = int(offsets[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(wanted) * width))
        place = np.full(max(wanted) + 1, -1)
        place[wanted] = np.arange(len(wanted))
        for block in unpack(batches, _BLOCK):
            codes, margin = _columns(block, trees)
            node = growing.place(codes)
            slot = np.where(node < len(place), place[np.minimum(node, len(place) - 1)], -1)
            use = (slot >= 0) & _in_bag(block["id"][:, 0], draw, share)
            p = 1 / (1 + np.exp(-margin[use]))
            cells = (slot[use] * width + offsets[:-1, None] + codes[:, use]).ravel()
            parts = (np.rint((p - block["y"][use, 0]) * _UNIT), np.rint(p * (1 - p) * _UNIT), np.ones(len(p)))
            for k, part in enumerate(parts):
                sums[k] += np.bincount(cells, np.tile(part, len(codes)), sums.shape[1])
        cell = np.flatnonzero(sums[2])
        yield pa.record_batch({"cell": pa.array(cell), **{c: pa.array(sums[k, cell].astype(np.int64)) for k, c in enumerate("ghn")}})

    return run


def _grow(histograms: Callable, split_of: Callable, leaves: int):
    """Split the leaf with the highest gain until there are enough leaves or none gains.

    Returns the tried tree, the accepted splits by node and (gradient, Hessian, rows) by node.
    """
    tried, children, best, sums, accepted = Tree(), {}, {}, {}, {}

    def look(nodes: list[int]) -> None:
        for node, (g, h, n) in histograms(tried, nodes).items():
            best[node] = split_of(g, h, n)
            sums.setdefault(node, split_of.totals(g, h, n))

    look([0])
    open_nodes = [0]
    while len(accepted) + 1 < leaves and (able := [x for x in open_nodes if best[x]]):
        for node in able:
            if node not in children:
                predictor, left, _, gl, hl, gr, hr, nl, nr = best[node]
                a = 2 * len(children) + 1
                children[node] = (a, a + 1)
                sums[a], sums[a + 1] = (gl, hl, nl), (gr, hr, nr)
                tried.splits.append((node, predictor, split_of.table(predictor, left), a, a + 1))
        node = max(able, key=lambda x: (best[x][2], -x))
        accepted[node] = best[node]
        open_nodes.remove(node)
        open_nodes += children[node]
        if len(accepted) + 1 < leaves and children[node][0] not in best:
            look([c for x in able for c in children[x] if c not in best])
    return tried, children, accepted, sums


class _Splitter:
    """Best split of a node's histogram over the predictors drawn for the tree."""

    def __init__(self, offsets: np.ndarray, categorical: list[bool], drawn: list[int], params: BoostingParams):
        self.offsets, self.categorical, self.drawn, self.params = offsets, categorical, drawn, params

    def __call__(self, g, h, n):
        return best_split(g, h, n, self.offsets, self.categorical, self.drawn, self.params)

    def totals(self, g, h, n) -> tuple[float, float, float]:
        return tuple(float(x[: self.offsets[1]].sum()) for x in (g, h, n))

    def table(self, predictor: int, left: list[int]) -> np.ndarray:
        goes_left = np.zeros(self.offsets[predictor + 1] - self.offsets[predictor], bool)
        goes_left[left] = True
        return goes_left


def fit_trees(
    train: DataFrame,
    params: BoostingParams,
    predictors: Sequence[str],
    categorical: Sequence[str],
    label: str = C.TARGET,
) -> DataFrame:
    """Fit boosted trees with log loss; returns one row per node of each tree, node 0 being its root.

    Rows are drawn into a tree's bag by a hash of all their columns.
    """
    spark = train.sparkSession
    spec = fit_bins(train, predictors, categorical, params.max_bins)
    sizes = [len(spec.categorical[f]) + 1 if f in spec.categorical else len(spec.numeric[f]) + 2 for f in predictors]
    offsets = np.cumsum([0, *sizes])
    mean = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if mean is None:
        raise ValueError("no training rows")
    mean = min(max(mean, 1e-15), 1 - 1e-15)
    init = math.log(mean / (1 - mean))
    columns = {"codes": _codes(spec, predictors), "y": F.col(label).cast("double"), "id": row_hash(train, params.seed), "margin": F.lit(0.0)}
    state = pin(pack(train.select(*[c.alias(name) for name, c in columns.items()]), _BLOCK), reliable=True)
    recent = [Tree(values={0: init})]
    rng = random.Random(params.seed)
    n_drawn = max(1, int(len(predictors) * params.feature_fraction + 0.5))
    bagged = params.bagging_fraction < 1 and params.bagging_freq > 0
    out = []
    for t in range(params.num_rounds):
        drawn = sorted(rng.sample(range(len(predictors)), n_drawn))
        split_of = _Splitter(offsets, [f in spec.categorical for f in predictors], drawn, params)
        draw, share = (t // params.bagging_freq + 1, params.bagging_fraction) if bagged else (0, 2.0)

        def histograms(tree: Tree, nodes: list[int], draw=draw, share=share) -> dict[int, np.ndarray]:
            counts = state.mapInArrow(_count(recent, tree, nodes, offsets, draw, share), "cell long, g long, h long, n long")
            found = counts.groupBy("cell").agg(*[F.sum(c).alias(c) for c in "ghn"]).toArrow()
            sums = np.zeros((3, len(nodes) * int(offsets[-1])))
            for k, c in enumerate("ghn"):
                sums[k, found["cell"].to_numpy()] = found[c].to_numpy() / (1 if c == "n" else _UNIT)
            return {node: part for node, part in zip(nodes, np.split(sums, len(nodes), axis=1), strict=True)}

        tried, children, accepted, sums = _grow(histograms, split_of, params.num_leaves)
        numbers = {0: 0}
        for node in accepted:
            for child in children[node]:
                numbers[child] = len(numbers)
        tree = Tree([s for s in tried.splits if s[0] in accepted])
        for node, number in numbers.items():
            g, h, n = sums[node]
            if node not in accepted:
                tree.values[node] = _leaf(g, h, params)
                out.append((t, number, None, None, None, None, None, None, tree.values[node], int(n), init))
                continue
            index, left = accepted[node][:2]
            f, (a, b) = predictors[index], (numbers[c] for c in children[node])
            if f in spec.categorical:
                test = (None, [spec.categorical[f][k] for k in left], False)
            else:
                missing = sizes[index] - 1
                test = (float(spec.numeric[f][max(k for k in left if k != missing)]), None, missing in left)
            out.append((t, number, f, *test, a, b, None, int(n), init))
        recent.append(tree)
        if len(recent) >= _PIN_EVERY:
            state, recent = pin(state.mapInArrow(_advance(recent), state.schema), reliable=True), []
    return spark.createDataFrame(out, NODE_SCHEMA)


def tree_probability(model: DataFrame) -> Column:
    """Probability of the positive class by a model of ``fit_trees``, as one expression."""
    nodes = {(r.tree, r.node): r for r in model.collect()}

    def value(tree: int, node: int) -> Column:
        r = nodes[tree, node]
        if r.feature is None:
            return F.lit(r.value)
        x = F.col(r.feature)
        left = x.isin(r.left_categories) if r.threshold is None else x <= r.threshold
        return F.when(F.coalesce(left, F.lit(r.default_left)), value(tree, r.left_node)).otherwise(value(tree, r.right_node))

    trees = sorted({tree for tree, _ in nodes})
    margin = F.aggregate(F.array(*[value(t, 0) for t in trees]), F.lit(nodes[trees[0], 0].init_score), lambda a, b: a + b)
    return 1 / (1 + F.exp(-margin))
