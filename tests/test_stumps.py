"""Boosted stumps: scoring, attribution laws, drivers and a planted signal (made-up rows)."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.operators import metrics as M
from enrolcast.operators import stumps as B

SCHEMA = (
    "id string, scholar_grade string, school string, days_since_offer int, accepted_first_rank int, "
    "had_enrolled_sib int, commute_time double, summer_intensive int, yield int"
)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(7)
    rows = []
    for i in range(2400):
        grade = rng.choice(["K", "1", "2", "5", None])
        school = rng.choice(["HA A", "HA B", "HA C", "HA D", None])
        first = rng.randint(0, 1)
        commute = rng.choice([None, rng.uniform(5, 90)])
        logit = -0.3 + 1.5 * first + (0.8 if school == "HA A" else 0.0) - (0.02 * (commute or 30))
        p = 1 / (1 + 2.718281828 ** (-logit))
        rows.append((f"s{i}", grade, school, rng.randint(-5, 60), first, rng.randint(0, 1), commute, int(grade in ("5",)), int(rng.random() < p)))
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def model(planted):
    params = replace(B.BoostingParams.production(), num_rounds=12)
    return B.fit_stumps(planted, params=params).cache()


def test_model_table_layout(model):
    rows = model.collect()
    assert [r["tree"] for r in rows] == list(range(12))
    assert len({r["init_score"] for r in rows}) == 1
    for r in rows:
        if r["feature"] is not None:
            assert r["left_rows"] >= 100 and r["right_rows"] >= 100
            assert (r["threshold"] is None) == (r["feature"] in C.CATEGORICAL_PREDICTORS)


def test_attributions_add_up_to_margin(spark, planted, model):
    m = B.StumpModel.from_table(model)
    scored = B.with_scores(planted, m).withColumn("direct", m.margin())
    worst = scored.select(F.max(F.abs(F.col("margin") - F.col("direct")))).first()[0]
    assert worst < 1e-9
    attr = B.feature_attribution(planted, m, key="id")
    assert attr.count() == planted.count() * len(C.PREDICTORS)


def test_scores_follow_the_tree_rules(spark, planted, model):
    rows = model.collect()
    sample = planted.limit(50).collect()
    m = B.StumpModel.from_table(model)
    got = {r["id"]: r["margin"] for r in B.score(planted, m, key="id").collect()}
    for row in sample:
        margin = rows[0]["init_score"]
        for t in rows:
            f = t["feature"]
            if f is None:
                margin += t["left_value"]
                continue
            v = row[f]
            if v is None:
                left = t["default_left"]
            elif f in C.CATEGORICAL_PREDICTORS:
                left = v in (t["left_categories"] or [])
            else:
                left = v <= t["threshold"]
            margin += t["left_value"] if left else t["right_value"]
        assert abs(margin - got[row["id"]]) < 1e-9


def test_planted_signal_is_recovered(spark, planted):
    model = B.fit_stumps(planted, params=B.BoostingParams.production().deterministic()).cache()
    scored = B.score(planted, B.StumpModel.from_table(model), key="id").join(planted.select("id", "yield"), "id")
    auc = M.roc_auc(scored).first()["auc"]
    assert auc > 0.65
    splits = {r["feature"]: r["splits"] for r in B.split_importance(model).collect()}
    assert set(splits) == set(C.PREDICTORS)
    assert sum(splits.values()) == model.filter(F.col("feature").isNotNull()).count()
    assert splits["accepted_first_rank"] > 0


def test_top_drivers_tie_order(spark):
    df = spark.createDataFrame(
        [([("a", 0.0), ("b", -2.0), ("c", 2.0), ("d", 0.0)],)],
        "__attr array<struct<feature:string,attribution:double>>",
    )
    assert df.select(B.top_drivers_column()).first()[0] == ["b", "c", "a"]


def test_deterministic_fit_is_reproducible(spark, planted):
    p = replace(B.BoostingParams.production().deterministic(), num_rounds=4)
    a = B.fit_stumps(planted, params=p).collect()
    b = B.fit_stumps(planted.repartition(5), params=p).collect()
    for x, y in zip(a, b):
        assert x["feature"] == y["feature"] and x["left_rows"] == y["left_rows"]
        assert abs(x["left_value"] - y["left_value"]) < 1e-9


@pytest.mark.parametrize("deterministic", [True, False])
def test_narrow_pass_trainer_equals_aggregation_trainer(planted, deterministic):
    from enrolcast.operators import boosting

    p = replace(B.BoostingParams.production(), num_rounds=10)
    if deterministic:
        p = p.deterministic()
    a = B.StumpModel.from_table(B.fit_stumps(planted, params=p))
    b = B.StumpModel.from_table(boosting.fit_stumps(planted, params=p))
    diff = planted.select(F.max(F.abs(a.margin() - b.margin()))).first()[0]
    assert diff < 1e-9
