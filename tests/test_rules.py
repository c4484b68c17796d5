"""Edge cases of the row-level rules, on small frames built here (values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from enrolcast.functions import rules as R
from enrolcast.operators import cohort as K


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_id_prefix(spark):
    got = one(spark, R.strip_id_prefix("s"), "s string", [("x:y:z",), ("ab",), ("legacy:crm:ID",), (None,)])
    assert got == ["y:z", "ab", "crm:ID", None]


def test_strip_id_prefix_keeps_at_most_fifty_characters(spark):
    long_id = "crm:" + "a" * 80
    assert one(spark, R.strip_id_prefix("s"), "s string", [(long_id,)]) == ["a" * 50]


def test_classify_event_first_match(spark):
    rows = [
        ("Uniform and Orientation night", None),
        ("Fall ORIENTATION", "x"),
        ("Info", "Spring Webinars"),
        ("Welcome to Harbor Academy Family Night", "y"),
        ("Summer Intensive", None),
        ("Summer Intensive Kickoff", None),
        (None, None),
    ]
    got = one(spark, R.classify_event("n", "t"), "n string, t string", rows)
    assert got == [
        "Uniform Fitting",
        "Orientation",
        "Virtual Event",
        "Virtual Event",
        "Summer Intensive",
        "In-Person Event",
        "In-Person Event",
    ]


def channel(spark, rows):
    schema = "v string, f string, l string, s string, m string, c string"
    df = spark.createDataFrame(rows, schema).withColumn("full", R.full_name("f", "l"))
    return [r[0] for r in df.select(R.attribute_channel("v", "f", "full", "s", "m", "c")).collect()]


def test_channel_precedence(spark):
    rows = [
        ("Verified", "QuickTeam", "X", None, None, None),
        (None, "quickapp", "X", "google", "cpc", "Brand"),
        (None, "Mara", "Velden", "google", "cpc", None),
        (None, None, None, None, None, None),
        (None, None, None, "google", "cpc", "a|Brand|b"),
        (None, None, None, "google", "cpc", "x|PerformanceMax|y"),
        (None, None, None, "google", "cpc", "other"),
        (None, None, None, "Google", "cpc", "Brand"),
        (None, None, None, "x", "y", "summer sms push"),
        (None, None, None, "Bitly", "Referral", None),
    ]
    assert channel(spark, rows) == [
        "Parent Referral",
        "Field Team Quick App",
        "Field Team Full App",
        "Organic / No Tracking",
        "Google Branded Search",
        "Google Performance Max",
        "Google Non Brand Search",
        "Organic / No Tracking",
        "Email/SMS",
        "Parent Referral",
    ]


def test_coerce_and_commute_outliers(spark):
    rows = [("n/a", "25"), ("120", "130"), ("121", "130"), (None, ""), ("41 min", "37.5")]
    df = spark.createDataFrame(rows, "w string, t string")
    fastest = F.least(R.coerce_number("w"), R.coerce_number("t"))
    got = [r[0] for r in df.select(R.replace_outliers(fastest)).collect()]
    assert got == [25.0, 120.0, 30.0, 30.0, 37.5]
    kept = [r[0] for r in df.select(R.replace_outliers(fastest, fill_missing_values=False)).collect()]
    assert kept == [25.0, 120.0, 30.0, None, 37.5]


def test_impute_each_coordinate_independently(spark):
    rows = [(None, -74.0), (float("nan"), None), (40.5, -73.5)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = df.select(R.impute_latitude("lat"), R.impute_longitude("lon")).collect()
    assert [tuple(r) for r in got] == [(40.776676, -74.0), (40.776676, -73.971321), (40.5, -73.5)]


def test_probability_bands_are_right_closed(spark):
    vals = [(0.1,), (0.8,), (0.81,), (None,), (float("nan"),), (0.2000001,), (0.0,)]
    got = one(spark, R.probability_band("p"), "p double", vals)
    assert got == ["0-10%", "60-80%", ">80%", "0-10%", "0-10%", "20-40%", "0-10%"]


def test_segment_adjust_then_band(spark):
    df = spark.createDataFrame([(0.8, "4"), (0.8, "5")], "p double, g string")
    got = df.select(R.segment_adjust("p", "g").alias("a")).select("a", R.probability_band("a")).collect()
    assert [tuple(r) for r in got] == [(0.4, "20-40%"), (0.8, "60-80%")]


def test_threshold_class_strict(spark):
    assert one(spark, R.threshold_class("p"), "p double", [(0.5,), (0.5000001,), (None,)]) == [0, 1, 0]


def test_grade_ordinal_and_bands(spark):
    from enrolcast.operators.features import grade_features

    df = spark.createDataFrame([("K",), ("4",), ("5",), ("6",), ("k",), ("PK",), (None,)], "grade string")
    got = [tuple(r) for r in grade_features(df).select("scholar_grade", "es_school", "ms_school").collect()]
    assert got == [(0, 1, 0), (4, 1, 0), (5, 0, 1), (6, 0, 0), (None, 0, 0), (None, 0, 0), (None, 0, 0)]


def test_collapse_is_case_sensitive(spark):
    rows = [("HA Cedar Hill Middle School",), ("ha cedar hill middle school",), ("HA Mossy Ford MS",), (None,), ("HA Cedar Hill",)]
    assert one(spark, R.collapse_school("s"), "s string", rows) == [
        "Non-Ozone MS",
        "ha cedar hill middle school",
        "Non-Ozone MS",
        None,
        "HA Cedar Hill",
    ]


def test_exclude_segment_three_valued(spark):
    rows = [
        (dt.date(2023, 4, 1), "HA Heron Bay"),
        (dt.date(2023, 4, 1), None),
        (dt.date(2023, 5, 1), "HA Heron Bay"),
        (dt.date(2023, 4, 1), "HA Cedar Hill"),
    ]
    df = spark.createDataFrame(rows, "first_offer_date date, accepted_school string")
    kept = [tuple(r) for r in K.exclude_segment(df).collect()]
    assert kept == [(dt.date(2023, 5, 1), "HA Heron Bay"), (dt.date(2023, 4, 1), "HA Cedar Hill")]


def test_asof_filter_keeps_the_day_and_drops_nulls(spark):
    rows = [(dt.date(2023, 4, 11), "Email/SMS"), (None, "Email/SMS"), (dt.date(2023, 4, 1), "Field Team Quick App"), (dt.date(2023, 4, 12), "x")]
    df = spark.createDataFrame(rows, "first_offer_date date, utm_source_bucketing string")
    kept = K.asof_filter(df, dt.date(2023, 4, 11)).collect()
    assert [tuple(r) for r in kept] == [(dt.date(2023, 4, 11), "Email/SMS")]


def test_lookback_is_365_days():
    from enrolcast.plans.forecast import lookback

    assert lookback(dt.date(2024, 4, 10)) == dt.date(2023, 4, 11)


def test_safe_log_terms(spark):
    from enrolcast.operators.features import log_commute_terms

    df = spark.createDataFrame([(math.e,), (0.0,), (None,)], "commute_time double")
    got = log_commute_terms(df).select("intercept", "log_commute", "log_commute_third").collect()
    assert got[0][0] == 1 and abs(got[0][1] - 1.0) < 1e-12 and abs(got[0][2] - 1.0) < 1e-12
    assert got[1][1] is None and got[2][1] is None
