"""Linear models, flag networks, dated writes, CSV round trips and streams (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.sources import sinks
from enrolcast.sources.schemas import RAW_SCHEMAS
from enrolcast import jobs

FLAGS = list(C.BEHAVIOUR_FLAGS)


@pytest.fixture(scope="module")
def flags_frame(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(1500):
        x = [rng.randint(0, 1) for _ in FLAGS]
        p = 0.2 + 0.4 * x[1] + 0.2 * x[2]
        rows.append((*x, int(rng.random() < p)))
    return spark.createDataFrame(rows, ", ".join(f"{f} int" for f in FLAGS) + ", yield int").cache()


def test_partition_overwrite_replaces_only_its_date(spark):
    path = sinks.fresh_folder(spark, "test_history")
    base = spark.createDataFrame([("a", 0.1, dt.date(2024, 4, 9)), ("a", 0.2, dt.date(2024, 4, 10))], "k string, p double, ds date")
    both = [dt.date(2024, 4, 9), dt.date(2024, 4, 10)]
    assert sinks.merge_into_history(base.limit(0), path, both).collect() == []
    sinks.write_dates(base, path, both)
    rerun = spark.createDataFrame([("a", 0.9, dt.date(2024, 4, 10)), ("b", 0.8, dt.date(2024, 4, 10))], "k string, p double, ds date")
    sinks.merge_into_history(rerun, path, both[1:])
    merged = sinks.merge_into_history(rerun, path, both[1:])
    got = sorted((r["k"], r["p"], r["ds"]) for r in merged.collect())
    assert got == [("a", 0.1, dt.date(2024, 4, 9)), ("a", 0.9, dt.date(2024, 4, 10)), ("b", 0.8, dt.date(2024, 4, 10))]
    # A run that stops before its commit changes nothing; an empty rerun clears its date.
    sinks.write_dates(base, path, [])
    assert sorted((r["k"], r["p"], r["ds"]) for r in sinks.read_dates(spark, path).collect()) == got
    left = sinks.merge_into_history(base.limit(0), path, both[1:]).collect()
    assert [(r["k"], r["ds"]) for r in left] == [("a", both[0])]


def test_csv_round_trip_and_rejects(spark, tmp_path):
    path = sinks.fresh_folder(spark, "test_csv")
    schema = "g string, n int, d date, x double, t string"
    # Text with a comma, a quote, a line break and an empty string, made up for the test.
    rows = [("K", 1, dt.date(2023, 4, 11), 0.1 + 0.2, 'a, "quoted"\nline'), (None, None, None, None, ""), ("5", 3, dt.date(2024, 1, 1), -1e-300, None), (" lead", 4, None, 1.0, "\ttrail ")]
    df = spark.createDataFrame(rows, schema)
    sinks.write_csv_snapshot(df, path)
    back, rejected = sinks.read_csv_table(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert rejected.count() == 0
    bad = str(tmp_path / "bad_csv")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.csv"), "w") as fh:
        fh.write("g,n,d,x,t\nK,notanint,2023-01-01,1.0,z\n1,2,2023-01-02,2.0,y\n")
    back, rejected = sinks.read_csv_table(spark, bad, df.schema)
    assert back.count() == 1 and rejected.count() == 1


def test_stream_job_resumes_in_its_folder(spark, tmp_path):
    src = tmp_path / "src" / "attendance.parquet"
    src.mkdir(parents=True)
    folder = sinks.fresh_folder(spark, "test_stream_job")
    assert jobs.days_active_stream(spark, str(tmp_path / "src"), folder).count() == 0
    day = dt.date(2023, 9, 4)
    for part, want in (("b1", [("s1", 2)]), ("b2", [("s1", 4)])):
        spark.createDataFrame([("s1", day, "P", False, True)] * 2, RAW_SCHEMAS["attendance"]).write.parquet(str(src / part))
        assert list(map(tuple, jobs.days_active_stream(spark, str(tmp_path / "src"), folder).collect())) == want


def test_asof_query_binds_the_date(spark, data_dir):
    import datetime as dt
    from enrolcast.sources.tables import asof_query

    root = os.path.join(data_dir, "sf0.01")
    sql = "SELECT count(*) AS n FROM offers WHERE offer_date__c <= :as_of"
    n = asof_query(spark, root, sql, dt.date(2023, 4, 11), tables=["offers"]).first()["n"]
    want = spark.read.parquet(f"{root}/offers.parquet").filter(F.col("offer_date__c") <= F.lit(dt.date(2023, 4, 11))).count()
    assert n == want
