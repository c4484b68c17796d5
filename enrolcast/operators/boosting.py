"""Stump boosting with one narrow pass per round.

Stump models are additive, so a model is fully described by one small table
per predictor (the margin contribution of every bin code) and the margin of a
row is a sum of table lookups.  Each boosting round is a single narrow pass
over blocks of binned rows (``mapInArrow``): the tasks receive the current table,
rebuild the margins with NumPy, and return partial (gradient, Hessian, count)
histograms, which the Spark driver adds up before choosing the split.  No row
moves between tasks; a histogram has a few hundred numbers.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.operators.blocks import pack, unpack
from enrolcast.operators.sampling import row_hash, unit_hash
from enrolcast.operators.stumps import BinSpec, BoostingParams, fit_bins, pin


def _codes(spec: BinSpec, predictors: Sequence[str]) -> Column:
    """Bin code per predictor: numeric = edges below the value (NULL = len+1); categorical = level (NULL or unseen = len)."""
    out = []
    for f in predictors:
        c = F.col(f)
        if f in spec.categorical:
            vocab = spec.categorical[f]
            pos = F.array_position(F.array(*[F.lit(v) for v in vocab]), c) if vocab else F.lit(0)
            out.append(F.when(F.coalesce(pos, F.lit(0)) > 0, pos - 1).otherwise(F.lit(len(vocab))).cast("int"))
        else:
            edges = spec.numeric[f]
            arr = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
            x = c.cast("double")
            out.append(F.when(x.isNull(), F.lit(len(edges) + 1)).otherwise(F.size(F.filter(arr, lambda e: e < x))).cast("int"))
    return F.array(*out)


def _gain(g, h, p):
    t = np.sign(g) * np.maximum(np.abs(g) - p.lambda_l1, 0.0)
    # An empty side has neither gradient nor Hessian and gains nothing.
    return t * t / np.maximum(h + p.lambda_l2, 1e-300)


def _leaf(g, h, p) -> float:
    t = math.copysign(max(abs(float(g)) - p.lambda_l1, 0.0), float(g))
    return float(-p.learning_rate * t / (float(h) + p.lambda_l2))


def best_split(g, h, n, offsets, categorical, feats, p: BoostingParams):
    """Best stump over the chosen predictors from per-code histograms (same rule as the trainer).

    Returns (predictor index, left code set, gain) or None.
    """
    G, H, N = g[offsets[0] : offsets[1]].sum(), h[offsets[0] : offsets[1]].sum(), n[offsets[0] : offsets[1]].sum()
    parent = float(_gain(np.float64(G), H, p))
    best = None
    for fi in feats:
        lo, hi = offsets[fi], offsets[fi + 1]
        gf, hf, nf = g[lo:hi], h[lo:hi], n[lo:hi]
        if categorical[fi]:
            present = [k for k in range(hi - lo - 1) if nf[k] > 0]
            present.sort(key=lambda k: (gf[k] / (hf[k] + p.cat_smooth), k))
            options = [present, present[::-1]]
            for order in options:
                if not order:
                    continue
                idx = np.array(order)
                gl, hl, nl = np.cumsum(gf[idx]), np.cumsum(hf[idx]), np.cumsum(nf[idx])
                holder = [best]
                _consider(holder, fi, gl, hl, nl, G, H, N, parent, p, lambda j, o=order: list(o[: j + 1]))
                best = holder[0]
        else:
            E = hi - lo - 2
            present = [k for k in range(E + 1) if nf[k] > 0]
            if len(present) < 2:
                continue
            cand = present[:-1]
            cg, ch, cn = np.cumsum(gf[: E + 1]), np.cumsum(hf[: E + 1]), np.cumsum(nf[: E + 1])
            for null_left in (False, True):
                extra = (gf[E + 1], hf[E + 1], nf[E + 1]) if null_left else (0.0, 0.0, 0.0)
                gl = cg[cand] + extra[0]
                hl = ch[cand] + extra[1]
                nl = cn[cand] + extra[2]
                null = [E + 1] if null_left else []
                holder = [best]
                _consider(holder, fi, gl, hl, nl, G, H, N, parent, p, lambda j, c=cand, nu=null: list(range(c[j] + 1)) + nu)
                best = holder[0]
    return best


def _consider(holder, fi, gl, hl, nl, G, H, N, parent, p, left_of):
    gr, hr, nr = G - gl, H - hl, N - nl
    ok = (nl >= p.min_data_in_leaf) & (hl >= p.min_sum_hessian) & (nr >= p.min_data_in_leaf) & (hr >= p.min_sum_hessian)
    gain = np.where(ok, _gain(gl, hl, p) + _gain(gr, hr, p) - parent, -np.inf)
    if not len(gain):
        return
    j = int(np.argmax(gain))
    if gain[j] > 1e-12 and (holder[0] is None or gain[j] > holder[0][2] + 1e-15):
        holder[0] = (fi, left_of(j), float(gain[j]), float(gl[j]), float(hl[j]), float(gr[j]), float(hr[j]), float(nl[j]), float(nr[j]))


def _partials(types: dict[str, type], offsets: np.ndarray, table: np.ndarray, init: float, draw: int | None):
    """Task function: margins from the table, then sums of gradient, Hessian and in-bag rows per bin."""

    def run(batches):
        sums = np.zeros((3, offsets[-1]))
        for block in unpack(batches, types):
            flat, y = block["codes"].astype(np.int64) + offsets[:-1], block["y"][:, 0]
            margin = init + sum(table[column] for column in flat.T)
            weight = np.ones(len(y)) if draw is None else block["bag"][:, draw].astype(float)
            p = 1.0 / (1.0 + np.exp(-margin))
            for total, part in zip(sums, ((p - y) * weight, p * (1.0 - p) * weight, weight), strict=True):
                total += np.bincount(flat.ravel(), weights=np.repeat(part, flat.shape[1]), minlength=len(total))
        yield pa.record_batch({"blob": pa.array([sums.tobytes()], pa.binary())})

    return run


def fit_stumps(
    train: DataFrame,
    predictors: Sequence[str] = C.PREDICTORS,
    categorical: Sequence[str] = C.CATEGORICAL_PREDICTORS,
    label: str = C.TARGET,
    params: BoostingParams | None = None,
) -> DataFrame:
    """Fit one boosted stump model with one narrow pass per round; returns the model table.

    Same split rule, penalties, subsampling and model-table layout as the
    aggregation-per-round trainer ``stumps.fit_stumps``; each round is a single stage with no shuffle (the
    tasks return partial histograms), so it scales with the row count rather
    than with per-job overhead.
    """
    from enrolcast.operators.stumps import MODEL_SCHEMA

    p = params or BoostingParams.production()
    spark = train.sparkSession
    data = train.select(*predictors, label)
    spec = fit_bins(data, predictors, categorical, p.max_bins)
    n_bag = -(-p.num_rounds // p.bagging_freq) if p.bagging_fraction < 1.0 and p.bagging_freq > 0 else 0
    rh = row_hash(data, p.seed, columns=[*predictors, label])
    types = {"codes": np.int32, "y": np.float64}
    columns = [_codes(spec, predictors).alias("codes"), F.col(label).cast("double").alias("y")]
    if n_bag:
        types["bag"] = np.bool_
        columns.append(F.array(*[unit_hash(F.xxhash64(rh, F.lit(it))) < p.bagging_fraction for it in range(n_bag)]).alias("bag"))
    prepared = pin(pack(data.select(*columns), types), reliable=True)
    sizes = [len(spec.categorical[f]) + 1 if f in spec.categorical else len(spec.numeric[f]) + 2 for f in predictors]
    offsets = np.cumsum([0, *sizes])
    cat = [f in spec.categorical for f in predictors]

    def run_pass(table: np.ndarray, init: float, draw: int | None) -> np.ndarray:
        blobs = prepared.mapInArrow(_partials(types, offsets, table, init, draw), "blob binary").collect()
        return np.sum([np.frombuffer(b["blob"], dtype=np.float64).reshape(3, -1) for b in blobs], axis=0)

    table = np.zeros(offsets[-1])
    try:
        first = run_pass(table, 0.0, None)
        cnt = first[2, : offsets[1]].sum()
        if cnt == 0:
            raise ValueError("no training rows")
        # With zero margins the gradient is 0.5 - y, so the positives follow from the gradient sum.
        mean = min(max(0.5 - first[0, : offsets[1]].sum() / cnt, 1e-15), 1 - 1e-15)
        init = math.log(mean / (1 - mean))
        rng = random.Random(p.seed)
        F_ = len(predictors)
        n_feat = max(1, int(F_ * p.feature_fraction + 0.5))
        rows = []
        for t in range(p.num_rounds):
            g, h, n = run_pass(table, init, t // p.bagging_freq if n_bag else None)
            feats = sorted(rng.sample(range(F_), n_feat)) if n_feat < F_ else list(range(F_))
            split = best_split(g, h, n, offsets, cat, feats, p)
            lo0, hi0 = offsets[0], offsets[1]
            if split is None:
                v = _leaf(g[lo0:hi0].sum(), h[lo0:hi0].sum(), p)
                table[lo0:hi0] += v
                rows.append((t, None, None, None, None, v, v, int(n[lo0:hi0].sum()), 0, init))
                continue
            fi, left, _, gl, hl, gr, hr, nl, nr = split
            lv, rv = _leaf(gl, hl, p), _leaf(gr, hr, p)
            lo, hi = offsets[fi], offsets[fi + 1]
            step = np.full(hi - lo, rv)
            step[np.array(left, dtype=int)] = lv
            table[lo:hi] += step
            f = predictors[fi]
            if cat[fi]:
                vocab = spec.categorical[f]
                rows.append((t, f, None, [vocab[k] for k in left], False, lv, rv, int(nl), int(nr), init))
            else:
                null_code = hi - lo - 1
                value_codes = [k for k in left if k != null_code]
                threshold = spec.numeric[f][max(value_codes)]
                rows.append((t, f, float(threshold), None, null_code in left, lv, rv, int(nl), int(nr), init))
    finally:
        prepared.unpersist()
    return spark.createDataFrame(rows, MODEL_SCHEMA)
