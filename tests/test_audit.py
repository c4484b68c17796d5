"""The audit of raw tables on values that hashes could confuse."""

from __future__ import annotations

from enrolcast.sources.tables import audit

SCHEMA = "a string, b string, x double, list array<struct<k: string, v: string>>"


def test_counts_every_kind_of_value(spark):
    nan = float("nan")
    rows = [
        ("1", None, 0.0, [("k", None)]),
        (None, "1", -0.0, [(None, "k")]),
        ("", "", nan, []),
        ("", "", nan, []),
        (None, None, None, None),
        (None, None, None, [None]),
    ]
    full, empty = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "only int")
    got = sorted(map(tuple, audit({"full": full, "empty": empty}).collect()))
    assert got == [
        ("empty", "only", 0, 0, 0, 0),
        ("full", "a", 6, 3, 2, 1),
        ("full", "b", 6, 3, 2, 1),
        ("full", "list", 6, 1, 4, 1),
        ("full", "x", 6, 2, 2, 1),
    ]
