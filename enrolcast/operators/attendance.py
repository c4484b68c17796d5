"""Attendance facts: present-day counts, the retained-scholar set and the cohort label.

Attendance is the largest table and one placeholder scholar holds about a
tenth of it.  Every aggregation here is a plain ``groupBy`` so Spark combines
map-side before the shuffle: the hot scholar arrives at its reducer as one
partial count per input partition, never as its raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.operators.joins import left_join_nullable


def counting_row(
    start: dt.date = C.SCHOOL_YEAR_START, statuses: Sequence[str] = C.PRESENT_STATUSES
) -> Column:
    """A row counts: in session, on or after the start date, present or excused."""
    return (
        (F.col("date_key") >= F.lit(start))
        & (F.col("in_session") == F.lit(True))
        & (F.col("attendance_status").isin(list(statuses)) | (F.col("excused") == F.lit(True)))
    )


def days_active(attendance: DataFrame, start: dt.date = C.SCHOOL_YEAR_START) -> DataFrame:
    """Counting rows per scholar (rows, not distinct days)."""
    return (
        attendance.filter(counting_row(start))
        .groupBy("sa_scholar_id")
        .agg(F.count(F.lit(1)).alias("days_active"))
    )


def attendance_by_week(attendance: DataFrame, start: dt.date = C.SCHOOL_YEAR_START) -> DataFrame:
    """Counting rows per scholar and school week; week 1 begins on the start date, a Monday."""
    week = F.floor(F.datediff("date_key", F.lit(start)) / 7).cast("int") + 1
    return (
        attendance.filter(counting_row(start))
        .groupBy("sa_scholar_id", week.alias("school_week"))
        .agg(F.count(F.lit(1)).alias("present_days"))
    )


def qualifying_enrolment(
    enrolment: DataFrame,
    not_preregistered: str = C.NOT_PREREGISTERED,
    no_show_reason: int = C.NO_SHOW_EXIT_REASON,
) -> DataFrame:
    exit_reason = F.col("exit_reason_id")
    return enrolment.filter(
        (F.col("ispreregistered") == not_preregistered)
        & (exit_reason.isNull() | (exit_reason != no_show_reason))
    ).select("sa_scholar_id")


def retained_from_counts(counts: DataFrame, enrolment: DataFrame, min_days: int = C.MIN_PRESENT_DAYS) -> DataFrame:
    """Scholars with enough present days and at least one qualifying enrolment row."""
    return (
        counts.filter(F.col("days_active") >= min_days)
        .select("sa_scholar_id")
        .join(qualifying_enrolment(enrolment), "sa_scholar_id", "left_semi")
    )


def retention_label(attendance: DataFrame, enrolment: DataFrame, min_days: int = C.MIN_PRESENT_DAYS) -> DataFrame:
    return retained_from_counts(days_active(attendance), enrolment, min_days)


def join_yield(rows: DataFrame, retained: DataFrame, key: str = "esd_id") -> DataFrame:
    """yield = 1 when the row's scholar id is in the retained set (distinct, so rows never multiply)."""
    r = retained.select(F.col("sa_scholar_id").alias("__retained"))
    return left_join_nullable(rows, r, [(key, "__retained")]).withColumn(
        "yield", F.col("__retained").isNotNull().cast("int")
    ).drop("__retained")


def active_scholars_by_month(
    attendance: DataFrame, relative_error: float = 0.005, start: dt.date = C.SCHOOL_YEAR_START
) -> DataFrame:
    """Approximate distinct present scholars per calendar month (HyperLogLog++).

    Each month keeps a fixed-size sketch, so memory does not grow with the
    number of scholars; the default relative standard deviation of 0.5% keeps
    the estimate well inside a 2% error.
    """
    return (
        attendance.filter(counting_row(start))
        .groupBy(F.trunc("date_key", "month").alias("month"))
        .agg(F.approx_count_distinct("sa_scholar_id", rsd=relative_error).cast("long").alias("scholars"))
    )
