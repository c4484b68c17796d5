"""Cross-validated tuning of boosted trees: all fold models grow side by side.

A candidate has one model for each repeat and fold, which makes hundreds of
models over the same binned rows.  Each pass over the rows counts one node of
every model, with the models side by side in NumPy arrays and only for the
predictors drawn; tasks add the counts up among themselves, so one histogram
for each model reaches the Spark driver however many tasks there are.  Models
of two-leaf trees are tables of factors per bin and need no state in the rows.
In larger trees only the left one of two new children is counted, the other is
what is left of the parent.  Gradients are counted as whole numbers: the errors do not depend on
how the rows are partitioned.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.operators.blocks import BLOCK_ROWS, pack, unpack
from enrolcast.operators.boosting import _codes
from enrolcast.operators.sampling import row_hash
from enrolcast.operators.stumps import BoostingParams, fit_bins, pin
from enrolcast.operators.trees import _in_bag

#: Gradients are rounded to this part of one.
_UNIT = float(1 << 24)
#: Trees after which the margins are written out again.
_PIN_EVERY = 10
#: Weight of one row in a sum that also holds Hessians, each at most a quarter of _UNIT.
_ROW = _UNIT / 4 * 2 * BLOCK_ROWS
#: Numbers (rows x models) that are worked on at once, few enough for the processor's cache.
_TOGETHER = 1 << 19
#: Parts in which the tasks add up histograms.
_PARTS = 16
_BLOCK = {"id": np.int64, "codes": np.int32, "y": np.float64, "folds": np.int16}


class Limits:
    """Parameters of many models as columns."""

    def __init__(self, params: Sequence[BoostingParams]):
        def column(name: str) -> np.ndarray:
            return np.array([getattr(p, name) for p in params])[:, None]

        self.params = params
        self.l1, self.l2, self.smooth = column("lambda_l1"), column("lambda_l2"), column("cat_smooth")
        self.rows, self.hessian, self.rate = column("min_data_in_leaf"), column("min_sum_hessian"), column("learning_rate")

    def of(self, models: Sequence[int]) -> Limits:
        """The columns of some of the models."""
        return Limits([self.params[k] for k in models])

    def shrunk(self, g: np.ndarray) -> np.ndarray:
        return np.sign(g) * np.maximum(np.abs(g) - self.l1, 0)

    def gain(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return self.shrunk(g) ** 2 / np.maximum(h + self.l2, 1e-300)

    def value(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return -self.rate * self.shrunk(g) / np.maximum(h + self.l2, 1e-300)


class Splits:
    """Best split of one node of each model: gain (0 without one), predictor, codes that go left, sums on the left."""

    def __init__(self, models: int, codes: int):
        self.gain, self.predictor = np.zeros(models), np.full(models, -1)
        self.left, self.sums = np.zeros((models, codes), bool), np.zeros((models, 3))


def _orders(part: np.ndarray, categorical: bool, limits: Limits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Orders of a predictor's codes whose beginnings may go left, and where such a beginning may end.

    The last code stands for NULL and, in categories, for unseen values.
    """
    present = part[:, 2, :-1] > 0
    n = present.sum(1, keepdims=True)
    place = np.arange(present.shape[1])[None, :]
    if categorical:
        ratio = np.where(present, part[:, 0, :-1] / (part[:, 1, :-1] + limits.smooth), np.inf)
        order = np.argsort(ratio, axis=1, kind="stable")
        yield order, place < n
        yield np.take_along_axis(order, np.where(place < n, n - 1 - place, place), 1), place < n
    else:
        order, ends = np.broadcast_to(place, present.shape), present & (present.cumsum(1) < n)
        yield order, ends
        null = np.full((len(part), 1), part.shape[2] - 1)
        yield np.hstack([null, order]), np.hstack([null < 0, ends])


def best_splits(hist: np.ndarray, offsets: np.ndarray, categorical: Sequence[bool], drawn: np.ndarray, limits: Limits) -> Splits:
    """Best split of each model's histogram [model, (gradient, Hessian, rows), bin] over its drawn predictors."""
    best = Splits(len(hist), int(np.diff(offsets).max()))
    best.gain[:] = 1e-12
    totals = _totals(hist, offsets, drawn)[:, :, None]
    for predictor, (a, b) in enumerate(pairwise(offsets)):
        models = np.flatnonzero(drawn[:, predictor])
        if not len(models):
            continue
        part, total, own, every = hist[models, :, a:b], totals[models], limits.of(models), np.arange(len(models))
        parent = own.gain(total[:, 0], total[:, 1])
        for order, ends in _orders(part, categorical[predictor], own):
            left = np.take_along_axis(part, order[:, None, :], 2).cumsum(2)
            right = total - left
            for side in (left, right):
                ends = ends & (side[:, 2] >= own.rows) & (side[:, 1] >= own.hessian)
            gain = np.where(ends, own.gain(left[:, 0], left[:, 1]) + own.gain(right[:, 0], right[:, 1]) - parent, 0)
            at = gain.argmax(1)
            better = np.flatnonzero(gain[every, at] > best.gain[models] + 1e-15)
            to = models[better]
            best.gain[to], best.predictor[to] = gain[better, at[better]], predictor
            best.sums[to] = left[better, :, at[better]]
            codes = np.zeros((len(better), best.left.shape[1]), bool)
            np.put_along_axis(codes, order[better], np.arange(order.shape[1]) <= at[better, None], 1)
            best.left[to] = codes
    best.gain[best.predictor < 0] = 0
    return best


class Trees:
    """One tree for each model.  Split k turns the node ``at[k]`` into 2k + 1 (left) and 2k + 2; -1 is no split."""

    def __init__(self, models: int, leaves: int, codes: int):
        self.at, self.predictor = np.full((2, leaves - 1, models), -1)
        self.left = np.zeros((leaves - 1, models, codes), bool)
        self.factors = np.ones((models, 2 * leaves - 1))

    def place(self, codes: np.ndarray) -> np.ndarray:
        """Leaf of each row in each model's tree."""
        node = np.zeros((len(codes), self.at.shape[1]), np.int16)
        for k, (at, predictor) in enumerate(zip(self.at, self.predictor, strict=True)):
            goes_left = np.zeros(node.shape, bool)
            for f in np.unique(predictor[at >= 0]):
                goes_left |= (self.left[k] & (predictor == f)[:, None]).T.take(codes[:, f], axis=0)
            node = np.where(node == at, np.int16(2 * k + 2) - goes_left, node)
        return node

    def odds(self, codes: np.ndarray) -> np.ndarray:
        """What the odds against the positive class are multiplied by."""
        models, nodes = self.factors.shape
        return self.factors.ravel().take(self.place(codes) + np.arange(models) * nodes)


class Models:
    """The fold models of some candidates, and the blocks of binned rows they grow on."""

    def __init__(self, rows: DataFrame, offsets: np.ndarray, categorical: Sequence[bool], params: Sequence[BoostingParams], repeats: int, folds: int):
        models = [(p, r, k) for p in params for r in range(repeats) for k in range(folds)]
        self.params, self.repeat, self.fold = [m[0] for m in models], *(np.array([m[i] for m in models]) for i in (1, 2))
        self.rows, self.offsets, self.categorical = rows, offsets, categorical
        self.limits, self.leaves, self.types = Limits(self.params), np.array([p.num_leaves for p in self.params]), _BLOCK
        self.start()

    def _odds(self) -> Callable[[dict[str, np.ndarray]], np.ndarray]:
        """Function from a block to the odds against the positive class, exp(-margin), by row and model."""
        raise NotImplementedError

    def _summed(self, measure: Callable, shape: tuple[int, ...]) -> np.ndarray:
        """Whole numbers that ``measure`` adds to an array of that shape for each block, added up by the tasks."""
        types, odds, step = self.types, self._odds(), -(-int(np.prod(shape)) // _PARTS)
        together = max(1, _TOGETHER // len(self.params))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for block in unpack(batches, types):
                for k in range(0, len(block["y"]), together):
                    rows = {c: values[k : k + together] for c, values in block.items()}
                    measure(rows, odds(rows), total)
            total = total.ravel().astype(np.int64)
            parts = range(0, len(total), step)
            yield pa.record_batch({"part": pa.array(parts, pa.int32()), "sums": pa.array([total[k : k + step].tobytes() for k in parts], pa.binary())})

        def add(rows: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), np.int64) for x in rows["sums"])
            return pa.table({"part": rows["part"][:1].combine_chunks(), "sums": pa.array([total.tobytes()], pa.binary())})

        schema = "part int, sums binary"
        found = self.rows.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
        return np.concatenate([np.frombuffer(r["sums"], np.int64) for r in sorted(found)]).reshape(shape)

    def histograms(self, drawn: np.ndarray, draws: list[tuple[int, float]], growing: Trees | None = None, wanted: np.ndarray | None = None) -> np.ndarray:
        """Sums of gradient, Hessian and rows per bin of the drawn predictors over each model's training rows.

        With a tree that is ``growing`` only the rows in each model's ``wanted`` node count (-1: none).
        """
        offsets, repeat, fold, kinds = self.offsets, self.repeat, self.fold, sorted(set(draws))
        kind = np.array([kinds.index(d) for d in draws])
        used = [(f, np.flatnonzero(models)) for f, models in enumerate(drawn.T) if models.any()]

        def measure(block, odds, total):
            codes = block["codes"]
            bags = np.stack([_in_bag(block["id"][:, 0], *k) for k in kinds], 1)
            use = (block["folds"].take(repeat, axis=1) != fold) & bags.take(kind, axis=1)
            if growing is not None:
                use &= growing.place(codes) == wanted
            odds += 1
            p = np.reciprocal(odds, out=odds)
            g, h = p - block["y"], 1 - p
            h *= p
            for part in (g, h):
                part *= _UNIT
                np.rint(part, out=part)
            # A block's Hessians stay below _ROW, so one sum holds them and the number of rows.
            h += _ROW
            g *= use
            h *= use
            parts = g, h
            for f, models in used:
                order = codes[:, f].argsort(kind="stable")
                found, starts = np.unique(codes[order, f], return_index=True)
                ends = [*starts[1:], len(order)]
                own = [part if len(models) == part.shape[1] else part.take(models, axis=1) for part in parts]
                for code, a, b in zip(found + offsets[f], starts, ends, strict=True):
                    gradient, both = (part.take(order[a:b], axis=0).sum(0) for part in own)
                    rows = np.floor(both / _ROW)
                    for sums, value in zip(total, (gradient, both - rows * _ROW, rows), strict=True):
                        sums[code, models] += value

        sums = self._summed(measure, (3, int(offsets[-1]), len(repeat)))
        return sums.transpose(2, 0, 1) / np.array([_UNIT, _UNIT, 1])[:, None]

    def errors(self) -> np.ndarray:
        """Share of held-out rows that each model puts into the wrong class; NaN without rows."""
        repeat, fold = self.repeat, self.fold

        def measure(block, odds, total):
            held = block["folds"].take(repeat, axis=1) == fold
            total += (held & ((odds < 1) != block["y"])).sum(0), held.sum(0)

        wrong, rows = self._summed(measure, (2, len(repeat)))
        return np.divide(wrong, rows, out=np.full(len(rows), np.nan), where=rows > 0)

    def start(self) -> None:
        """Give every model the odds of its training rows."""
        self.first = np.ones(len(self.params))
        self.begin()
        one = np.zeros((len(self.params), len(self.categorical)), bool)
        one[:, 0] = True
        sums = self.histograms(one, [(0, 2.0)] * len(self.params)).sum(2)
        mean = np.clip(0.5 - sums[:, 0] / np.maximum(sums[:, 2], 1), 1e-15, 1 - 1e-15)
        self.first = (1 - mean) / mean

    def begin(self) -> None:
        """Set up models without trees."""
        raise NotImplementedError

    def grow(self, drawn: np.ndarray, draws: list[tuple[int, float]]) -> None:
        """Add one tree to every model."""
        raise NotImplementedError


class StumpModels(Models):
    """Models of two-leaf trees: each is one factor per bin of every predictor, so the rows carry no state."""

    def begin(self) -> None:
        self.tables = np.ones((int(self.offsets[-1]), len(self.params)))

    def _odds(self):
        first, tables = self.first, np.split(self.tables, self.offsets[1:-1])
        changed = [(f, table) for f, table in enumerate(tables) if (table != 1).any()]

        def odds(block: dict[str, np.ndarray]) -> np.ndarray:
            out = np.tile(first, (len(block["codes"]), 1))
            factors = np.empty_like(out)
            for f, table in changed:
                out *= table.take(block["codes"][:, f], axis=0, out=factors, mode="clip")
            return out

        return odds

    def grow(self, drawn: np.ndarray, draws: list[tuple[int, float]]) -> None:
        hist = self.histograms(drawn, draws)
        found, total = best_splits(hist, self.offsets, self.categorical, drawn, self.limits), _totals(hist, self.offsets, drawn)
        left, right, whole = (np.exp(-self.limits.value(s[:, :1], s[:, 1:2])[:, 0]) for s in (found.sums, total - found.sums, total))
        self.first = self.first * np.where(found.predictor < 0, whole, 1)
        for f, (a, b) in enumerate(pairwise(self.offsets)):
            models = np.flatnonzero(found.predictor == f)
            self.tables[a:b, models] *= np.where(found.left[models, : b - a].T, left[models], right[models])


class TreeModels(Models):
    """Models of trees with any number of leaves.  The rows carry their odds, without those of the latest trees."""

    def begin(self) -> None:
        self.recent: list[Trees] = []

    def _odds(self):
        first, recent, models = self.first, self.recent, len(self.params)

        def odds(block: dict[str, np.ndarray]) -> np.ndarray:
            out = block["odds"].reshape(-1, models).copy() if "odds" in block else np.tile(first, (len(block["codes"]), 1))
            for tree in recent:
                out *= tree.odds(block["codes"])
            return out

        return odds

    def grow(self, drawn: np.ndarray, draws: list[tuple[int, float]]) -> None:
        """Add one tree to every model, splitting its best leaf first."""
        models, most, codes = len(self.params), int(self.leaves.max()), int(np.diff(self.offsets).max())
        tree, every = Trees(models, most, codes), np.arange(models)
        gain, sums = np.zeros((models, 2 * most - 1)), np.zeros((models, 2 * most - 1, 3))
        best: dict[int, Splits] = {}
        hists = {0: self.histograms(drawn, draws)}
        sums[:, 0] = _totals(hists[0], self.offsets, drawn)

        def look(node: int) -> None:
            best[node] = best_splits(hists[node], self.offsets, self.categorical, drawn, self.limits)
            gain[:, node] = best[node].gain

        look(0)
        for k in range(most - 1):
            at = gain.argmax(1)
            splits = (gain[every, at] > 0) & (k + 1 < self.leaves)
            left, right = 2 * k + 1, 2 * k + 2
            parents = np.zeros_like(hists[0])
            for node in np.unique(at[splits]):
                here, found = splits & (at == node), best[node]
                tree.at[k, here], tree.predictor[k, here], tree.left[k, here] = node, found.predictor[here], found.left[here]
                sums[here, left], sums[here, right] = found.sums[here], sums[here, node] - found.sums[here]
                parents[here] = hists[node][here]
                gain[here, node] = 0
            goes_on = splits & (k + 2 < self.leaves)
            if not goes_on.any():
                break
            hists[left] = self.histograms(drawn, draws, tree, np.where(goes_on, left, -1))
            hists[right] = np.where(goes_on[:, None, None], parents - hists[left], 0)
            look(left)
            look(right)
        tree.factors = np.exp(-self.limits.value(sums[:, :, 0], sums[:, :, 1]))
        self.recent.append(tree)
        if len(self.recent) >= _PIN_EVERY:
            self.settle()

    def settle(self) -> None:
        """Write the odds out, so that later passes need not place rows in the trees so far."""
        types, odds = self.types, self._odds()
        names = ["n", *_BLOCK]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [odds(block).tobytes() for block in unpack([batch], types)]
                yield pa.record_batch([*[batch[c] for c in names], pa.array(values, pa.binary())], [*names, "odds"])

        schema = ", ".join(["n int", *[f"{c} binary" for c in _BLOCK], "odds binary"])
        self.rows, self.recent = pin(self.rows.mapInArrow(run, schema), reliable=True), []
        self.types = _BLOCK | {"odds": np.float64}


def _totals(hist: np.ndarray, offsets: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Sums [model, (gradient, Hessian, rows)] over all bins of each model's first drawn predictor."""
    first = drawn.argmax(1)
    total = np.zeros(hist.shape[:2])
    for f in np.unique(first):
        total[first == f] = hist[first == f, :, offsets[f] : offsets[f + 1]].sum(2)
    return total


def _fold_errors(models: Models, candidates: Sequence[BoostingParams], predictors: int) -> np.ndarray:
    """Held-out errors [candidate, model] after all rounds."""
    random_of = [random.Random(c.seed) for c in candidates]
    together = len(models.params) // len(candidates)
    for t in range(candidates[0].num_rounds):
        drawn = np.zeros((len(candidates), predictors), bool)
        for own, draw, c in zip(drawn, random_of, candidates, strict=True):
            own[draw.sample(range(predictors), max(1, int(predictors * c.feature_fraction + 0.5)))] = True
        bags = [(t // c.bagging_freq + 1, c.bagging_fraction) if c.bagging_freq and c.bagging_fraction < 1 else (0, 2.0) for c in candidates]
        models.grow(np.repeat(drawn, together, 0), [bag for bag in bags for _ in range(together)])
    return models.errors().reshape(len(candidates), together)


def cross_validated_errors(
    rows: DataFrame,
    candidates: Sequence[BoostingParams],
    n_folds: int = 10,
    n_repeats: int = 10,
    predictors: Sequence[str] = C.PREDICTORS,
    categorical: Sequence[str] = C.CATEGORICAL_PREDICTORS,
    label: str = C.TARGET,
    id_col: str = "__rid",
) -> list[float]:
    """Mean held-out binary error (threshold 0.5) of each candidate over its repeat x fold models.

    ``rows`` has one row per (input row, repeat) with the row's ``fold`` in that
    ``repeat``; ``id_col`` identifies the input row.  Candidates share the
    number of rounds.
    """
    folds = F.transform(F.array_sort(F.collect_list(F.struct("repeat", "fold"))), lambda s: s["fold"].cast("int"))
    wide = pin(rows.groupBy(id_col, *predictors, label).agg(folds.alias("folds")), reliable=True)
    spec = fit_bins(wide, predictors, categorical, max(c.max_bins for c in candidates))
    sizes = [len(spec.categorical[f]) + 1 if f in spec.categorical else len(spec.numeric[f]) + 2 for f in predictors]
    state = wide.select(
        row_hash(wide, candidates[0].seed, columns=[*predictors, label]).alias("id"),
        _codes(spec, predictors).alias("codes"),
        F.col(label).cast("double").alias("y"),
        "folds",
    )
    blocks = pin(pack(state, _BLOCK), reliable=True)
    about = np.cumsum([0, *sizes]), [f in spec.categorical for f in predictors]

    def errors_of(kind: type[Models], chosen: list[int]) -> dict[int, float]:
        own = [candidates[k] for k in chosen]
        errors = _fold_errors(kind(blocks, *about, own, n_repeats, n_folds), own, len(predictors))
        return dict(zip(chosen, np.nanmean(errors, axis=1).tolist(), strict=True))

    stumps = [k for k, c in enumerate(candidates) if c.num_leaves == 2]
    groups = [(StumpModels, stumps), (TreeModels, [k for k in range(len(candidates)) if k not in stumps])]
    # One kind's tasks run while the Spark driver looks for the other's splits.
    with ThreadPoolExecutor(len(groups)) as pool:
        jobs = [pool.submit(inheritable_thread_target(rows.sparkSession)(errors_of), *group) for group in groups if group[1]]
        errors = {k: e for job in jobs for k, e in job.result().items()}
    return [errors[k] for k in range(len(candidates))]


def candidates(base: BoostingParams) -> list[BoostingParams]:
    """The production set first, then one parameter group changed at a time."""
    return [
        base,
        replace(base, feature_fraction=0.8),
        replace(base, num_leaves=4),
        replace(base, bagging_fraction=1.0, bagging_freq=0),
        replace(base, lambda_l1=0.0, lambda_l2=0.0),
        replace(base, min_data_in_leaf=50),
    ]


def tune(folds: DataFrame, base: BoostingParams, n_folds: int = 10, n_repeats: int = 10) -> DataFrame:
    """One row per candidate with its settings, cross-validated error and the best flag."""
    tried = candidates(base)
    errors = cross_validated_errors(folds, tried, n_folds, n_repeats)
    best = min(range(len(tried)), key=lambda k: (errors[k], k))
    settings = [", ".join(f"{k}={v}" for k, v in asdict(p).items() if k in C.BOOSTING_PARAMS) for p in tried]
    rows = [(k, text, errors[k], k == best) for k, text in enumerate(settings)]
    return folds.sparkSession.createDataFrame(rows, "candidate int, params string, cv_error double, is_best boolean")
