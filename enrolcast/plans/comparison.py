"""All enrolment models on the same held-out offers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.operators import boosting, trees
from enrolcast.operators import features as X
from enrolcast.operators import metrics as M
from enrolcast.operators import models as MD
from enrolcast.operators.sampling import holdout_split
from enrolcast.operators.stumps import BoostingParams, StumpModel, pin, probability
from enrolcast.plans.training import enrich_training_cohort
from enrolcast.sources.tables import Tables

#: Models in the order that decides ties.
MODELS = ("mean", "stumps", "leafwise", "logistic", "wide", "flags", "linear", "bayesian")


def _vector(numbers: tuple[str, ...], arrays: tuple[str, ...]) -> Column:
    return array_to_vector(F.concat(F.array(*[F.col(c).cast("double") for c in numbers]), *[F.col(c).cast("array<double>") for c in arrays]))


def _linear(terms: dict[str, float], bias: float) -> Column:
    """Prediction of a linear model, cut to a probability."""
    value = sum((F.col(f) * w for f, w in terms.items()), F.lit(bias))
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def model_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """The test rows with an array ``scores`` of (model, probability); everything is fitted on ``train`` alone."""
    flags = C.BEHAVIOUR_FLAGS
    stumps = StumpModel.from_table(boosting.fit_stumps(X.select_features(train)))
    leafwise = trees.fit_trees(train, BoostingParams(**C.LEAFWISE_PARAMS), C.LEAFWISE_PREDICTORS, C.LEAFWISE_CATEGORICAL)
    linear = {r["term"]: r["coefficient"] for r in MD.fit_linear(train).collect()}
    bayesian = {r["term"]: r["posterior_mean"] for r in MD.fit_bayesian_linear(train).collect()}
    network, _, _ = MD.train_flag_network(MD.flag_patterns(train), seed=42)
    scores = {
        "mean": F.lit(train.agg(F.avg(C.TARGET)).first()[0]),
        "stumps": probability(stumps.margin()),
        "leafwise": trees.tree_probability(leafwise),
        "flags": network.column(flags),
        "linear": _linear({f: linear[f] for f in flags}, linear["intercept"]),
        "bayesian": _linear({f: bayesian[f] for f in flags}, bayesian["bias"]),
    }
    test = test.withColumns({f"by_{name}": p for name, p in scores.items()})

    for column, name in (("school", "school_onehot"), ("utm_source_bucketing", "channel_onehot")):
        levels = X.fit_vocabulary(train, column)
        train, test = (X.with_one_hot(rows, column, levels, name) for rows in (train, test))
    inputs = {
        "for_logistic": _vector((*flags, "grade_number", "commute_time"), ("channel_onehot", "school_onehot")),
        "for_wide": _vector(("accepted_first_rank", "had_enrolled_sib", "grade_number", "commute_time"), ("school_onehot",)),
    }
    train, test = (pin(rows.withColumns(inputs), reliable=True) for rows in (train, test))
    test = MD.fit_logistic(train, "for_logistic").transform(test).withColumn("by_logistic", MD.positive()).drop("rawPrediction", "probability", "prediction")
    test = MD.mlp_probabilities(train, test, "for_wide", [64, 128, 128, 128]).withColumnRenamed("probability", "by_wide")
    listed = [F.struct(F.lit(name).alias("model"), F.col(f"by_{name}").cast("double").alias("probability")) for name in MODELS]
    return test.withColumn("scores", F.array(*listed))


def model_comparison(t: Tables, as_of: dt.date) -> DataFrame:
    """Accuracy, AUC and log loss of every model on the held-out quarter of the cohort.

    Offers that lack a predictor of any model are left out, so that all models
    see the same rows.  The best model has the lowest log loss.
    """
    rows = X.valid_grade_filter(enrich_training_cohort(t, as_of)).withColumn("grade_number", R.grade_ordinal("grade"))
    used = dict.fromkeys([*C.LEAFWISE_PREDICTORS, *C.BEHAVIOUR_FLAGS, "grade_number", C.TARGET])
    split = holdout_split(pin(X.complete_cases(rows, list(used)), reliable=True))
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    scored = model_scores(train, test).select(F.explode("scores").alias("s"), C.TARGET).select("s.model", "s.probability", C.TARGET)
    compared = M.compare_models(scored)
    order = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    best = compared.agg(F.min_by("model", F.struct("log_loss", order))).first()[0]
    return compared.withColumn("is_best", F.col("model") == F.lit(best))
