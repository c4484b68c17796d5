"""Evaluation and reporting aggregates over scored rows.

All metrics are single aggregation passes (or one pass plus a small
follow-up over bounded summaries); nothing collects row data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolcast.functions import rules as R
from enrolcast.operators.stumps import pin


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(df: DataFrame, label: str = "yield", prediction: str = "prediction") -> DataFrame:
    """All four (label, prediction) cells, zeros included, from one aggregate."""
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    counts = df.agg(
        *[
            F.sum(((F.col(label) == a) & (F.col(prediction) == b)).cast("long")).alias(f"c{a}{b}")
            for a, b in cells
        ]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.coalesce(F.col(f"c{a}{b}"), F.lit(0)).cast("long").alias("rows")
            )
            for a, b in cells
        ]
    )
    return counts.select(F.explode(entries).alias("e")).select("e.label", "e.prediction", "e.rows")


def class_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    wide = confusion.agg(
        *[
            F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), F.col("rows")).otherwise(0)).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    cols = {}
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        p = _ratio(tp, tp + fp)
        r = _ratio(tp, tp + fn)
        cols[f"p{k}"] = p
        cols[f"r{k}"] = r
        cols[f"s{k}"] = (tp + fn).cast("long")
    wide = wide.withColumns(cols)
    wide = wide.withColumns({f"f{k}": _ratio(2 * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}")) for k in (0, 1)})
    total = F.col("s0") + F.col("s1")

    def weighted(m: str) -> Column:
        return _ratio(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), total)

    entries = F.array(
        *[F.struct(F.lit(str(k)).alias("class"), F.col(f"p{k}").alias("precision"), F.col(f"r{k}").alias("recall"), F.col(f"f{k}").alias("f1"), F.col(f"s{k}").alias("support")) for k in (0, 1)],
        F.struct(
            F.lit("macro avg").alias("class"),
            ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
            ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
            ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
            total.cast("long").alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("class"),
            weighted("p").alias("precision"),
            weighted("r").alias("recall"),
            weighted("f").alias("f1"),
            total.cast("long").alias("support"),
        ),
    )
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def accuracy_error(df: DataFrame, label: str = "yield", prediction: str = "prediction") -> DataFrame:
    acc = F.avg((F.col(label) == F.col(prediction)).cast("double"))
    return df.agg(F.count(F.lit(1)).alias("rows"), acc.alias("accuracy")).withColumn(
        "binary_error", F.lit(1.0) - F.col("accuracy")
    )


def _auc_from_counts(counts: DataFrame, key: str, buckets: int = 1) -> DataFrame:
    """AUC from (key, pos, neg) counts, one row per distinct key; ties count one half.

    The count of negatives below each key is a running sum in key order.  To
    keep that ordered pass parallel, keys are split into ``buckets`` ranges
    by approximate quantiles; each range runs its own window and adds the
    negatives of all lower ranges from a table of one row per range.
    """
    if buckets > 1:
        edges = counts.agg(F.percentile_approx(key, [i / buckets for i in range(1, buckets)], 10_000).alias("e")).first()["e"] or []
        edges = sorted(set(edges))
        arr = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<double>")
        counts = counts.withColumn("__b", F.size(F.filter(arr, lambda e: e < F.col(key))))
    else:
        counts = counts.withColumn("__b", F.lit(0))
    w = Window.partitionBy("__b").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("__within", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    per_bucket = counts.groupBy("__b").agg(F.sum("neg").alias("__bn"))
    wb = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(per_bucket.withColumn("__off", F.coalesce(F.sum("__bn").over(wb), F.lit(0))).drop("__bn"))
    ranked = ranked.join(offsets, "__b").withColumn("neg_below", F.col("__off") + F.col("__within"))
    return ranked.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("__wins"),
    ).select(
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("__wins") / F.col("positives") / F.col("negatives")).alias("auc"),
    )


# Ranges of scores that the exact AUC orders side by side.
SCORE_RANGES = 64
# Ranges of probabilities in which each of several models is ranked.
MODEL_RANGES = 4096


def roc_auc(df: DataFrame, score: str = "probability", label: str = "yield") -> DataFrame:
    """Exact rank-sum AUC over all rows (ties worth half).

    Rows are first reduced to one count pair per distinct score (map-side
    combined), so the ordered pass runs over distinct scores only.
    """
    counts = df.groupBy(F.col(score).alias("s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"), F.sum((F.col(label) == 0).cast("long")).alias("neg")
    )
    return _auc_from_counts(pin(counts, reliable=True), "s", SCORE_RANGES)


def approx_roc_auc_binned(df: DataFrame, score: str = "probability", label: str = "yield", bins: int = 100_000) -> DataFrame:
    """AUC from equal-width probability bins: the ordered pass is bounded by ``bins`` rows."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins))
    counts = df.groupBy(b.alias("s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"), F.sum((F.col(label) == 0).cast("long")).alias("neg")
    )
    return _auc_from_counts(counts, "s")


def loss_metrics(df: DataFrame, score: str = "probability", label: str = "yield", eps: float = 1e-9) -> DataFrame:
    p, y = F.col(score), F.col(label).cast("double")
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    ll = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(ll).alias("log_loss"),
        F.sum(F.pow(p - y, 2)).alias("sum_squared_error"),
    ).withColumn("mean_squared_error", F.col("sum_squared_error") / F.col("rows"))


def compare_models(scored: DataFrame, label: str = "yield", eps: float = 1e-9) -> DataFrame:
    """Rows, accuracy, exact AUC and log loss for each ``model`` of (model, probability, label) rows, in one ranking.

    Rows shrink to one count pair for each model and distinct probability;
    everything else follows from these.  Probabilities are ranked within
    ranges of equal width, and the ranges of a model add up beforehand.
    """
    p, positives, negatives = F.col("probability"), F.col("pos"), F.col("neg")
    counts = scored.groupBy("model", "probability").agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    counts = pin(counts.withColumn("range", F.floor(p * MODEL_RANGES)), reliable=True)
    below = Window.partitionBy("model", "range").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("model", "range").agg(F.sum("neg").alias("n"))
    ranges = ranges.select("model", "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before"))
    ranked = counts.withColumn("within", F.coalesce(F.sum("neg").over(below), F.lit(0))).join(ranges, ["model", "range"])

    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    loss = -(positives * F.log(clipped) + negatives * F.log(1 - clipped))
    wins = positives * (F.col("before") + F.col("within") + negatives / 2)
    totals = ranked.groupBy("model").agg(
        F.sum(positives + negatives).alias("test_rows"),
        F.sum(F.when(p > 0.5, positives).otherwise(negatives)).alias("right"),
        F.try_divide(F.sum(wins), F.sum(positives).cast("double") * F.sum(negatives)).alias("auc"),
        F.sum(loss).alias("loss"),
    )
    rows = F.col("test_rows")
    return totals.select("model", "test_rows", (F.col("right") / rows).alias("accuracy"), "auc", (F.col("loss") / rows).alias("log_loss"))


def score_summary(df: DataFrame, score: str = "adjusted") -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_probability"),
        F.min(score).alias("min_probability"),
        F.max(score).alias("max_probability"),
    )


# Cells in a bandwidth, in which scores are summed before they are smoothed.
DENSITY_CELLS = 100


def score_density(df: DataFrame, score: str = "adjusted", points: int = 200) -> DataFrame:
    """Gaussian kernel density on a fixed grid with Scott's bandwidth.

    Scores are reduced to the count and the first two moments of narrow cells;
    a kernel is expanded around each cell's middle.  What each row costs does
    not depend on ``points``, and the density is off by less than a
    ten-millionth of a kernel's peak.
    """
    x = F.col(score)
    vals = df.filter(x.isNotNull() & ~F.isnan(x))
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n = int(st["n"] or 0)
    if n < 2 or not st["s"]:
        return df.sparkSession.createDataFrame([], "grid_index int, x double, density double")
    h = st["s"] * n ** (-0.2)
    lo, hi = st["lo"] - 3 * h, st["hi"] + 3 * h
    cell = F.floor((x - lo) / h * DENSITY_CELLS)
    # Distance to the middle of the cell, in bandwidths.
    off = (x - lo) / h - (cell + 0.5) / DENSITY_CELLS
    cells = vals.groupBy(((cell + 0.5) / DENSITY_CELLS).alias("middle")).agg(F.count("*").alias("m0"), F.sum(off).alias("m1"), F.sum(off * off).alias("m2"))
    step = (hi - lo) / (points - 1)
    at = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    u = F.col("grid_index") * (step / h) - F.col("middle")
    kernel = F.exp(-u * u / 2) * (F.col("m0") + u * F.col("m1") + (u * u - 1) / 2 * F.col("m2"))
    sums = cells.select("*", at).groupBy("grid_index").agg(F.sum(kernel).alias("kernels"))
    return sums.select("grid_index", (lo + F.col("grid_index") * step).alias("x"), (F.col("kernels") / (n * h * math.sqrt(2 * math.pi))).alias("density"))


def approx_quantiles(df: DataFrame, score: str = "adjusted", probs: Sequence[float] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna style sketch): rank error at most n / accuracy."""
    probs = list(probs or [round(0.1 * i, 1) for i in range(1, 10)])
    x = F.col(score)
    q = df.filter(x.isNotNull() & ~F.isnan(x)).agg(F.percentile_approx(score, probs, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("q").alias("value"))).alias("e")).select(
        F.col("e.q").alias("q"), F.col("e.value").alias("value")
    )


def rate_by(df: DataFrame, keys: Sequence[str], target: str = "yield", count_name: str = "offers", sum_name: str = "enrolments", rate_name: str = "rate") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(target).cast("long").alias(sum_name),
    ).withColumn(rate_name, F.col(sum_name) / F.col(count_name))


def expected_rate(df: DataFrame, school: str = "school", score: str = "adjusted") -> DataFrame:
    return df.groupBy(school).agg(
        F.count(F.lit(1)).alias("offers"), F.sum(score).alias("expected_enrolments")
    ).withColumn("expected_rate", F.col("expected_enrolments") / F.col("offers"))


def predictor_drift(
    train: DataFrame,
    score: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    missing: str = "(missing)",
) -> DataFrame:
    """Mean of each numeric predictor and level shares of each categorical one, train vs score.

    Both inputs are stacked with a side tag, so each comparison is one
    grouped aggregation; the level tables are bounded by the number of levels.
    """
    cols = [*numeric, *categorical]
    both = train.select(*cols, F.lit(True).alias("__train")).unionByName(score.select(*cols, F.lit(False).alias("__train")))
    is_train = F.col("__train")
    means = both.agg(
        *[F.avg(F.when(is_train, F.col(f).cast("double"))).alias(f"t{i}") for i, f in enumerate(numeric)],
        *[F.avg(F.when(~is_train, F.col(f).cast("double"))).alias(f"s{i}") for i, f in enumerate(numeric)],
    )
    entries = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.lit(None).cast("string").alias("level"), F.col(f"t{i}").alias("train_value"), F.col(f"s{i}").alias("score_value")) for i, f in enumerate(numeric)]
    )
    out = means.select(F.explode(entries).alias("e")).select("e.*")
    for f in categorical:
        lvl = F.coalesce(F.col(f).cast("string"), F.lit(missing)).alias("level")
        counts = both.groupBy(lvl).agg(
            F.sum(is_train.cast("long")).alias("__t"), F.sum((~is_train).cast("long")).alias("__s")
        )
        whole = Window.partitionBy()
        shares = counts.select(
            F.lit(f).alias("feature"),
            "level",
            F.coalesce(F.col("__t") / F.sum("__t").over(whole), F.lit(0.0)).alias("train_value"),
            F.coalesce(F.col("__s") / F.sum("__s").over(whole), F.lit(0.0)).alias("score_value"),
        )
        out = out.unionByName(shares)
    return out


def threshold_rows(df: DataFrame, score: str = "probability") -> DataFrame:
    return df.withColumn("prediction", R.threshold_class(score))
