"""Attendance counting, retention and engagement rules on small made-up rows."""

from __future__ import annotations

import datetime as dt

from enrolcast.operators import attendance as A
from enrolcast.operators import events as E

ATT = "sa_scholar_id string, date_key date, attendance_status string, excused boolean, in_session boolean"
ENR = "sa_scholar_id string, ispreregistered string, exit_reason_id int"
D = dt.date(2023, 9, 1)


def test_days_and_retention(spark):
    rows = []
    rows += [("a", D, "P", False, True)] * 4
    rows += [("b", D, "P", False, True)] * 4 + [("b", D, None, True, True)]
    rows += [("c", D, "T", None, True)] * 5
    rows += [("d", D, "p", False, True), ("d", D, "P", False, None), ("d", dt.date(2023, 8, 1), "P", False, True)]
    att = spark.createDataFrame(rows, ATT)
    enr = spark.createDataFrame([("a", "No", None), ("b", "No", None), ("c", "No", 78), ("c", "NO", None)], ENR)
    counts = {r[0]: r[1] for r in A.days_active(att).collect()}
    assert counts == {"a": 4, "b": 5, "c": 5}
    assert sorted(r[0] for r in A.retention_label(att, enr).collect()) == ["b"]


def test_second_enrolment_row_can_qualify(spark):
    att = spark.createDataFrame([("c", D, "P", False, True)] * 5, ATT)
    enr = spark.createDataFrame([("c", "No", 78), ("c", "No", 12)], ENR)
    assert [r[0] for r in A.retention_label(att, enr).collect()] == ["c"]


REG = "salesforce_id string, event_name string, event_type string, status string, checked_in timestamp_ntz, date_rsvped string"


def test_checkin_no_counts_as_rsvp_and_attended(spark):
    reg = spark.createDataFrame([("crm:P1", "Open house", "tour", "checkin_no", None, None)] * 2, REG)
    row = E.event_flags(reg).collect()[0].asDict()
    assert row["rsvp"] == 1 and row["attended"] == 1 and row["orientation_checkin"] == 0


def test_rollup_zero_for_parent_without_events(spark):
    apps = spark.createDataFrame([("APP-1", "P9"), ("APP-2", None)], "name string, parent_contact__c string")
    reg = spark.createDataFrame([("crm:P1", "Open house", "tour", "rsvp_yes", None, None)], REG)
    got = {r["application_name"]: r.asDict() for r in E.engagement_rollup(apps, reg).collect()}
    for name in ("APP-1", "APP-2"):
        assert got[name]["parent_key"] is None
        assert got[name]["orientation_rsvp"] == 0 and got[name]["in_person_event_attended"] == 0
        assert got[name]["orientation_check_in_time"] is None


def test_override_duplicates_rows_per_listing(spark):
    rows = spark.createDataFrame([("s1", "P1", 0, 0)], "student_id string, parent_id string, orientation_rsvp int, orientation_checkin int")
    checkins = spark.createDataFrame([("P1",), ("P1",)], "checkin_parent string")
    out = E.apply_checkin_override(rows, checkins, "parent_id").collect()
    assert len(out) == 2
    assert all(r["orientation_checkin"] == 1 and r["total_orientation_rsvps"] == 0 for r in out)


def test_active_scholars_within_two_percent(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from enrolcast.sources.tables import read_table

    att = read_table(spark, os.path.join(data_dir, "sf0.01"), "attendance")
    got = {r["month"]: r["scholars"] for r in A.active_scholars_by_month(att).collect()}
    exact = (
        att.filter(A.counting_row())
        .groupBy(F.trunc("date_key", "month").alias("month"))
        .agg(F.count_distinct("sa_scholar_id").alias("n"))
        .collect()
    )
    assert set(got) == {r["month"] for r in exact}
    for r in exact:
        assert abs(got[r["month"]] - r["n"]) <= 0.02 * r["n"]
