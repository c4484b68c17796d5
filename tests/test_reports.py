"""Reports for planners: hand-worked rows and the sums that must agree."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from enrolcast import jobs
from enrolcast.operators.attendance import attendance_by_week
from enrolcast.plans import reports
from enrolcast.sources import sinks


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_weeks_begin_on_monday_and_count_rows(spark):
    day = dt.date
    rows = [
        ("a", day(2023, 8, 13), True, "P", None),
        ("a", day(2023, 8, 14), True, "P", None),
        ("a", day(2023, 8, 20), True, "T", False),
        ("a", day(2023, 8, 20), True, "T", False),
        ("a", day(2023, 8, 21), True, None, True),
        ("a", day(2023, 8, 22), None, "P", None),
        ("b", day(2023, 9, 4), True, "A", None),
    ]
    frame = spark.createDataFrame(
        rows, "sa_scholar_id string, date_key date, in_session boolean, attendance_status string, excused boolean"
    )
    assert sorted(map(tuple, attendance_by_week(frame).collect())) == [("a", 1, 3), ("a", 2, 1)]


def test_signal_grows_to_the_final_label(spark, root):
    rows = sorted(jobs.early_yield_signal(spark, root).collect(), key=lambda r: r.school_week)
    assert [r.school_week for r in rows] == list(range(1, len(rows) + 1))
    assert len({r.offers for r in rows}) == 1
    for before, after in zip(rows, rows[1:]):
        assert before.signalled <= after.signalled and before.confirmed <= after.confirmed
    labels = jobs.cohort_join(spark, root).where(F.col("first_offer_date") <= F.lit(jobs.AS_OF))
    assert rows[0].offers == labels.count()
    assert rows[-1].recall == 1


def test_registration_dates(spark):
    rows = [
        (dt.datetime(2023, 3, 1, 23, 59), "2023-01-01", dt.date(2023, 3, 1)),
        (None, "2023-01-05 10:00", dt.date(2023, 1, 5)),
        (None, "02/28/2023 9:00 AM", dt.date(2023, 2, 28)),
        (None, "02/30/2023", None),
        (None, "2023-13-01", None),
        (None, "unknown", None),
        (None, None, None),
    ]
    frame = spark.createDataFrame(rows, "checked_in timestamp_ntz, date_rsvped string, expected date")
    found = frame.select(reports.registration_date().alias("found"), "expected").collect()
    assert all(r.found == r.expected for r in found)


def test_flags_known_in_time_are_a_part_of_all(spark, root):
    rows = jobs.engagement_leakage(spark, root).collect()
    cohort = jobs.training_basetable(spark, root)
    flagged = cohort.agg(*[F.sum(f).alias(f) for f in reports.EVENT_FLAGS]).first()
    assert {r.flag: r.flagged for r in rows} == flagged.asDict()
    assert all(r.known <= r.flagged for r in rows) and any(r.known < r.flagged for r in rows)


def test_every_open_offer_has_one_commute_outcome(spark, root):
    rows = jobs.commute_match_audit(spark, root).collect()
    assert sum(r.offers for r in rows) == jobs.scoring_basetable(spark, root).count()
    names = {r.name for r in jobs.collapse_categories(spark, root).collect()}
    for r in rows:
        assert (r.outcome == "no school") == (r.accepted_school is None)
        assert (r.outcome == "unknown name") == (r.accepted_school is not None and r.accepted_school not in names)
        assert r.suggested_school is None or r.suggested_school.lower().strip() == r.accepted_school.lower().strip()


def test_calibration_lists_every_band(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.9, 1), (0.5, 0), (0.5, 1), (0.15, 1)], "probability double, yield int")
    rows = {r.yield_bucket: tuple(r)[1:] for r in reports.calibration(scored).collect()}
    assert rows == {
        ">80%": (2, 2, 1.0, 0.9, True),
        "60-80%": (0, 0, None, None, None),
        "40-60%": (2, 1, 0.5, 0.5, True),
        "20-40%": (0, 0, None, None, None),
        "10-20%": (1, 1, 1.0, 0.15, False),
        "0-10%": (0, 0, None, None, None),
    }


def test_csv_lines_are_loaded_or_reported(spark, tmp_path):
    schema = StructType(
        [StructField("id", StringType()), StructField("n", IntegerType()), StructField("x", DoubleType()), StructField("d", DateType())]
    )
    # Lines made up for the test, with the mistakes that hand edits leave.
    lines = ["id,n,x,d", 'a,1,2.5,2023-02-28', 'b,,,', 'c,1 day,2.5,2023-02-30', 'd,1,12d,2023', '" e ",7,1e3,2024-02-29', "f,1"]
    (tmp_path / "table.csv").write_text("\n".join(lines) + "\n")
    report = reports.load_csv_with_rejects(spark, str(tmp_path / "table.csv"), schema, str(tmp_path / "out"))
    found = {tuple(r) for r in report.collect()}
    assert found == {
        ("c", "n", "1 day"), ("c", "d", "2023-02-30"), ("d", "x", "12d"), ("d", "d", "2023"), ("f", None, "f,1"),
    }
    rows = {r.id: tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "out/rows")).collect()}
    assert rows == {"a": (1, 2.5, dt.date(2023, 2, 28)), "b": (None, None, None), " e ": (7, 1000.0, dt.date(2024, 2, 29))}


def test_a_series_resumes_and_replaces_single_dates(spark, tmp_path, monkeypatch):
    """The model is left out: each run stores one row that names how often it ran."""
    runs = []

    def forecast(tables, day, output_dir):
        runs.append(day)
        row = [("HA Test", len(runs) / 10, day)]
        frame = spark.createDataFrame(row, "future_accepted_school__school_name string, probability_attending_5_days double, ds date")
        sinks.write_dates(frame, output_dir, [day])

    monkeypatch.setattr(reports.P, "run_forecast", forecast)
    days = [dt.date(2024, 4, 3), dt.date(2024, 4, 10)]
    tables = jobs.T.Tables(spark, "")
    reports.forecast_series(tables, days[:1], str(tmp_path))
    rows = reports.forecast_series(tables, days, str(tmp_path), resume=True).orderBy("ds").collect()
    assert runs == days and [r.offers for r in rows] == [1, 1]
    assert rows[0].change is None and rows[1].change == pytest.approx(0.1)
    rows = reports.forecast_series(tables, days[1:], str(tmp_path)).collect()
    assert [(r.ds, r.expected_enrolments) for r in rows] == [(days[1], 0.3)]
    assert sinks.stored_dates(spark, str(tmp_path)) == {"2024-04-03", "2024-04-10"}
