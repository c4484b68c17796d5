"""Gradient-boosted decision stumps with L1/L2 penalties, on Spark.

Training is histogram-based: the training frame is persisted once with a bin
key per predictor and a running margin, and every boosting round is one
Spark aggregation of the gradient, Hessian and row count per (predictor,
bin) over the in-bag rows.  Only that histogram (predictors x bins, a few
hundred rows) reaches the Spark driver, which picks the split; the margin is
then updated by one small expression, and the frame is checkpointed every
few rounds so the lineage stays flat.  ``enrolcast.operators.boosting`` runs
the same algorithm with one narrow pass per round; this module also holds
the split rule, the model-table layout and the Column compilation of models
that both share.

Two-leaf trees make the model additive: the margin is the sum of one
piecewise-constant function per predictor.  Scoring and per-predictor
attribution (exact SHAP values for stumps) are therefore plain Column
expressions with no Python in the per-row path.

Split rule (Friedman 2001; Chen and Guestrin 2016; Ke et al. 2017): with
T(G) = sign(G) * max(|G| - l1, 0), a leaf is worth -rate * T(G) / (H + l2) and
a split maximises T(G_L)^2/(H_L + l2) + T(G_R)^2/(H_R + l2) - T(G)^2/(H + l2).
Categories are ordered by G / (H + smoothing) and split on a prefix.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from enrolcast import config as C
from enrolcast.operators.sampling import row_hash, unit_hash

MODEL_SCHEMA = StructType(
    [
        StructField("tree", IntegerType(), False),
        StructField("feature", StringType(), True),
        StructField("threshold", DoubleType(), True),
        StructField("left_categories", ArrayType(StringType(), True), True),
        StructField("default_left", BooleanType(), True),
        StructField("left_value", DoubleType(), True),
        StructField("right_value", DoubleType(), True),
        StructField("left_rows", LongType(), True),
        StructField("right_rows", LongType(), True),
        StructField("init_score", DoubleType(), True),
    ]
)


@dataclass(frozen=True)
class BoostingParams:
    num_rounds: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 2
    min_data_in_leaf: int = 100
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0
    feature_fraction: float = 1.0
    bagging_fraction: float = 1.0
    bagging_freq: int = 0
    seed: int = 0
    max_bins: int = 255
    min_sum_hessian: float = 1e-3
    cat_smooth: float = 10.0

    @classmethod
    def production(cls) -> "BoostingParams":
        return cls(**C.BOOSTING_PARAMS)

    def deterministic(self) -> "BoostingParams":
        """The same penalties with no row or feature subsampling."""
        return replace(self, feature_fraction=1.0, bagging_fraction=1.0, bagging_freq=0)


@dataclass
class BinSpec:
    numeric: dict[str, list[float]] = field(default_factory=dict)
    categorical: dict[str, list[str]] = field(default_factory=dict)


def _bin_key(c: Column, edges: Sequence[float]) -> Column:
    """Smallest edge at or above the value (+inf above the last edge; NULL stays NULL)."""
    expr = None
    for e in edges:
        expr = F.when(c <= F.lit(e), F.lit(e)) if expr is None else expr.when(c <= F.lit(e), F.lit(e))
    inf = F.lit(float("inf"))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(expr.otherwise(inf) if expr is not None else inf)


def fit_bins(df: DataFrame, predictors: Sequence[str], categorical: Sequence[str], max_bins: int = 255) -> BinSpec:
    """Bin edges per numeric predictor (its distinct values when few, else quantiles) and
    the sorted vocabulary of each categorical predictor, in two aggregation passes.
    """
    spec = BinSpec()
    numeric = [p for p in predictors if p not in categorical]
    probs = [i / max_bins for i in range(1, max_bins)]
    first = df.agg(
        *[F.approx_count_distinct(p).alias(f"d{i}") for i, p in enumerate(predictors)],
        *[F.percentile_approx(F.col(p).cast("double"), probs, 10_000).alias(f"q{i}") for i, p in enumerate(predictors) if p in numeric],
    ).first()
    small: list[str] = []
    for i, p in enumerate(predictors):
        distinct = first[f"d{i}"] or 0
        if p in categorical:
            if distinct > 100_000:
                raise ValueError(f"too many levels in {p!r}")
            small.append(p)
        elif distinct <= max_bins:
            small.append(p)
        else:
            spec.numeric[p] = sorted({float(v) for v in (first[f"q{i}"] or [])})
    if small:
        sets = df.agg(
            *[F.collect_set(F.col(p) if p in categorical else F.col(p).cast("double")).alias(p) for p in small]
        ).first()
        for p in small:
            values = sorted(v for v in sets[p] if v is not None)
            if p in categorical:
                spec.categorical[p] = values
            elif len(values) > 2 * max_bins:
                q = df.agg(F.percentile_approx(F.col(p).cast("double"), probs, 10_000).alias("q")).first()["q"]
                spec.numeric[p] = sorted({float(v) for v in (q or [])})
            else:
                spec.numeric[p] = [float(v) for v in values]
    return spec


def _threshold(g: float, l1: float) -> float:
    if g > l1:
        return g - l1
    if g < -l1:
        return g + l1
    return 0.0


def _score(g: float, h: float, p: BoostingParams) -> float:
    t = _threshold(g, p.lambda_l1)
    return t * t / (h + p.lambda_l2)


def _leaf(g: float, h: float, p: BoostingParams) -> float:
    return -p.learning_rate * _threshold(g, p.lambda_l1) / (h + p.lambda_l2)


def _best_split(hist: dict, spec: BinSpec, features: Sequence[str], totals, p: BoostingParams):
    """Best split over the chosen predictors from the (predictor, bin) histogram."""
    G, H, N = totals
    parent = _score(G, H, p)
    best = None

    def consider(gain, rec):
        nonlocal best
        if gain > 1e-12 and (best is None or gain > best[0] + 1e-15):
            best = (gain, rec)

    def ok(h, n):
        return n >= p.min_data_in_leaf and h >= p.min_sum_hessian

    for f in features:
        bins = hist.get(f, {})
        if f in spec.categorical:
            cats = [(k, v) for k, v in bins.items() if k is not None]
            cats.sort(key=lambda kv: (kv[1][0] / (kv[1][1] + p.cat_smooth), kv[0]))
            for order in (cats, cats[::-1]):
                gl = hl = 0.0
                nl = 0
                left: list[str] = []
                for key, (g, h, n) in order:
                    gl, hl, nl = gl + g, hl + h, nl + n
                    left.append(key)
                    gr, hr, nr = G - gl, H - hl, N - nl
                    if ok(hl, nl) and ok(hr, nr):
                        gain = _score(gl, hl, p) + _score(gr, hr, p) - parent
                        consider(gain, (f, None, list(left), False, gl, hl, nl, gr, hr, nr))
        else:
            keys = sorted(k for k in bins if k is not None)
            gn, hn, nn = bins.get(None, (0.0, 0.0, 0))
            gl = hl = 0.0
            nl = 0
            for key in keys[:-1]:
                g, h, n = bins[key]
                gl, hl, nl = gl + g, hl + h, nl + n
                for null_left in (False, True):
                    a = (gl + gn, hl + hn, nl + nn) if null_left else (gl, hl, nl)
                    b = (G - a[0], H - a[1], N - a[2])
                    if ok(a[1], a[2]) and ok(b[1], b[2]):
                        gain = _score(a[0], a[1], p) + _score(b[0], b[1], p) - parent
                        consider(gain, (f, key, None, null_left, *a, *b))
    return best


def _model_row(tree, split, totals, init, p):
    if split is None:
        G, H, N = totals
        v = _leaf(G, H, p)
        return (tree, None, None, None, None, v, v, int(N), 0, init)
    f, thr, cats, dleft, gl, hl, nl, gr, hr, nr = split[1]
    return (tree, f, thr, cats, dleft, _leaf(gl, hl, p), _leaf(gr, hr, p), int(nl), int(nr), init)


@dataclass
class StumpModel:
    """Driver-side view of a model table, compiled into per-predictor Column functions."""

    rows: list
    predictors: Sequence[str]
    categorical: Sequence[str]

    @classmethod
    def from_table(cls, model: DataFrame, predictors=C.PREDICTORS, categorical=C.CATEGORICAL_PREDICTORS):
        return cls(sorted(model.collect(), key=lambda r: r["tree"]), predictors, categorical)

    @property
    def init_score(self) -> float:
        return float(self.rows[0]["init_score"]) if self.rows else 0.0

    def base_value(self) -> float:
        """init + weighted leaf mean of split trees + value of unsplit trees."""
        base = self.init_score
        for r in self.rows:
            if r["feature"] is None:
                base += r["left_value"]
            else:
                base += _tree_mean(r)
        return base

    def contribution(self, f: str) -> Column:
        """Sum over the trees on ``f`` of the leaf value a row reaches."""
        trees = [r for r in self.rows if r["feature"] == f]
        c = F.col(f)
        if not trees:
            return F.lit(0.0)
        null_value = sum(r["left_value"] if r["default_left"] else r["right_value"] for r in trees)
        if f in self.categorical:
            cats = sorted({k for r in trees for k in (r["left_categories"] or [])})
            expr = F.when(c.isNull(), F.lit(null_value))
            for k in cats:
                v = sum(r["left_value"] if k in (r["left_categories"] or []) else r["right_value"] for r in trees)
                expr = expr.when(c == F.lit(k), F.lit(v))
            return expr.otherwise(F.lit(null_value))
        thresholds = sorted({float(r["threshold"]) for r in trees})
        expr = F.when(c.isNull(), F.lit(null_value))
        for t in thresholds:
            v = sum(r["left_value"] if float(r["threshold"]) >= t else r["right_value"] for r in trees)
            expr = expr.when(c <= F.lit(t), F.lit(v))
        return expr.otherwise(F.lit(sum(r["right_value"] for r in trees)))

    def attribution(self, f: str) -> Column:
        """Exact SHAP value of ``f`` for an additive stump model: contribution minus its mean."""
        mean = sum(_tree_mean(r) for r in self.rows if r["feature"] == f)
        return self.contribution(f) - F.lit(mean)

    def margin(self) -> Column:
        const = self.init_score + sum(r["left_value"] for r in self.rows if r["feature"] is None)
        expr = F.lit(const)
        for f in self.predictors:
            if any(r["feature"] == f for r in self.rows):
                expr = expr + self.contribution(f)
        return expr


def _tree_mean(r) -> float:
    n = (r["left_rows"] or 0) + (r["right_rows"] or 0)
    if n == 0:
        return 0.5 * (r["left_value"] + r["right_value"])
    return ((r["left_rows"] or 0) * r["left_value"] + (r["right_rows"] or 0) * r["right_value"]) / n


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def pin(df: DataFrame, reliable: bool) -> DataFrame:
    """Persist a frame; with ``reliable`` also write it to the session's checkpoint folder."""
    if reliable and df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _tree_condition(tree: tuple, index: int, categorical: bool) -> Column:
    """True where a row of the binned frame goes to the left leaf of a stump."""
    key = F.col("__bins")[index]
    if categorical:
        return F.coalesce(key["cat"].isin(list(tree[3] or [])), F.lit(False))
    num = key["num"]
    return F.when(num.isNull(), F.lit(bool(tree[4]))).otherwise(num <= F.lit(tree[2]))


def fit_stumps(
    train: DataFrame,
    predictors: Sequence[str] = C.PREDICTORS,
    categorical: Sequence[str] = C.CATEGORICAL_PREDICTORS,
    label: str = C.TARGET,
    params: BoostingParams | None = None,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Fit boosted stumps; returns the model table (one row per tree).

    Each round is one aggregation job over the persisted binned frame, which
    carries every row's current margin; the chosen stump updates the margin
    with one small expression.  The frame is re-pinned every round and
    written to the checkpoint folder every ``checkpoint_every`` rounds, so
    neither lineage nor plans grow with the number of rounds.
    """
    p = params or BoostingParams.production()
    spark: SparkSession = train.sparkSession
    data = train.select(*predictors, F.col(label).alias("__label"), F.col(label).cast("double").alias("__y"))
    spec = fit_bins(data, predictors, categorical, p.max_bins)
    keys = []
    for i, f in enumerate(predictors):
        if f in spec.categorical:
            keys.append(F.struct(F.lit(i).alias("f"), F.lit(None).cast("double").alias("num"), F.col(f).alias("cat")))
        else:
            keys.append(
                F.struct(
                    F.lit(i).alias("f"),
                    _bin_key(F.col(f).cast("double"), spec.numeric[f]).alias("num"),
                    F.lit(None).cast("string").alias("cat"),
                )
            )
    rowhash = row_hash(data, p.seed, columns=[*predictors, "__label"])
    n_bag = -(-p.num_rounds // p.bagging_freq) if p.bagging_fraction < 1.0 and p.bagging_freq > 0 else 0
    bag = F.array(*[unit_hash(F.xxhash64(rowhash, F.lit(it))) for it in range(n_bag)]) if n_bag else F.array().cast("array<double>")
    state = pin(data.select(F.array(*keys).alias("__bins"), "__y", bag.alias("__bag")), reliable=True)
    stats = state.agg(F.count(F.lit(1)).alias("n"), F.sum("__y").alias("pos")).first()
    n, pos = int(stats["n"]), float(stats["pos"] or 0.0)
    if n == 0:
        state.unpersist()
        raise ValueError("no training rows")
    mean = min(max(pos / n, 1e-15), 1 - 1e-15)
    init = math.log(mean / (1 - mean))
    current = pin(state.withColumn("__m", F.lit(init)), reliable=False)
    rng = random.Random(p.seed)
    n_feat = max(1, int(len(predictors) * p.feature_fraction + 0.5))
    rows: list = []
    previous: list = []
    try:
        for t in range(p.num_rounds):
            prob = probability(F.col("__m"))
            frame = current
            if n_bag:
                frame = frame.filter(F.col("__bag")[t // p.bagging_freq] < F.lit(p.bagging_fraction))
            hist_rows = (
                frame.select(
                    (prob - F.col("__y")).alias("g"),
                    (prob * (F.lit(1.0) - prob)).alias("h"),
                    F.explode("__bins").alias("b"),
                )
                .groupBy(F.col("b.f").alias("f"), F.col("b.num").alias("num"), F.col("b.cat").alias("cat"))
                .agg(F.sum("g").alias("g"), F.sum("h").alias("h"), F.count(F.lit(1)).alias("n"))
                .collect()
            )
            for old in previous:
                old.unpersist()
            previous = []
            hist: dict = {}
            totals = [0.0, 0.0, 0]
            for r in hist_rows:
                f = predictors[r["f"]]
                key = r["cat"] if f in spec.categorical else r["num"]
                hist.setdefault(f, {})[key] = (r["g"], r["h"], r["n"])
                if r["f"] == 0:
                    totals[0] += r["g"]
                    totals[1] += r["h"]
                    totals[2] += r["n"]
            chosen = sorted(rng.sample(range(len(predictors)), n_feat)) if n_feat < len(predictors) else range(len(predictors))
            feats = [predictors[i] for i in chosen]
            split = _best_split(hist, spec, feats, tuple(totals), p) if totals[2] else None
            tree = _model_row(t, split, tuple(totals), init, p)
            rows.append(tree)
            if t == p.num_rounds - 1:
                break
            if tree[1] is None:
                step = F.lit(tree[5])
            else:
                i = list(predictors).index(tree[1])
                cond = _tree_condition(tree, i, tree[1] in spec.categorical)
                step = F.when(cond, F.lit(tree[5])).otherwise(F.lit(tree[6]))
            nxt = pin(current.withColumn("__m", F.col("__m") + step), reliable=(t + 1) % checkpoint_every == 0)
            previous = [current]
            current = nxt
    finally:
        for old in [*previous, current, state]:
            old.unpersist()
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def score(rows: DataFrame, model: DataFrame | StumpModel, key: str = "round_app_id") -> DataFrame:
    m = model if isinstance(model, StumpModel) else StumpModel.from_table(model)
    margin = m.margin()
    return rows.select(key, margin.alias("margin")).withColumn("probability", probability(F.col("margin")))


def with_scores(rows: DataFrame, m: StumpModel) -> DataFrame:
    """Add margin, probability and the array of per-predictor attributions."""
    attrs = F.array(
        *[F.struct(F.lit(f).alias("feature"), m.attribution(f).alias("attribution")) for f in m.predictors]
    )
    out = rows.withColumn("__attr", attrs)
    out = out.withColumn(
        "margin", F.lit(m.base_value()) + F.aggregate("__attr", F.lit(0.0), lambda acc, x: acc + x["attribution"])
    )
    return out.withColumn("probability", probability(F.col("margin")))


def feature_attribution(rows: DataFrame, model: DataFrame | StumpModel, key: str = "round_app_id") -> DataFrame:
    m = model if isinstance(model, StumpModel) else StumpModel.from_table(model)
    out = with_scores(rows, m)
    return out.select(key, F.explode("__attr").alias("a")).select(
        key, F.col("a.feature").alias("feature"), F.col("a.attribution").alias("attribution")
    )


def top_drivers_column(attr_col: str = "__attr", k: int = 3) -> Column:
    """Names of the k largest absolute attributions; ties keep predictor order."""
    ranked = F.transform(
        F.col(attr_col),
        lambda x, i: F.struct(
            (-F.abs(x["attribution"])).alias("neg_abs"), i.alias("pos"), x["feature"].alias("feature")
        ),
    )
    return F.transform(F.slice(F.array_sort(ranked), 1, k), lambda x: x["feature"])


def top_drivers(rows: DataFrame, model: DataFrame | StumpModel, key: str = "round_app_id") -> DataFrame:
    m = model if isinstance(model, StumpModel) else StumpModel.from_table(model)
    out = with_scores(rows, m).withColumn("__top", top_drivers_column())
    return out.select(
        key,
        F.col("__top")[0].alias("first_driver"),
        F.col("__top")[1].alias("second_driver"),
        F.col("__top")[2].alias("third_driver"),
    )


def split_importance(model: DataFrame, predictors: Sequence[str] = C.PREDICTORS) -> DataFrame:
    """Number of trees splitting on each predictor (zeros included), in one aggregate."""
    counts = model.agg(*[F.sum((F.col("feature") == f).cast("long")).alias(f"c{i}") for i, f in enumerate(predictors)])
    entries = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("splits")) for i, f in enumerate(predictors)]
    )
    return counts.select(F.explode(entries).alias("e")).select("e.feature", "e.splits")
