"""Reports for planners: early attendance signal, event leakage, commute gaps, season outlook and calibration."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.operators import attendance as A
from enrolcast.operators import cohort as K
from enrolcast.operators import geo as G
from enrolcast.operators.joins import left_join_nullable
from enrolcast.plans import forecast as P
from enrolcast.plans.scoring import scoring_basetable
from enrolcast.plans.training import enrich_training_cohort, training_basetable
from enrolcast.sources import sinks
from enrolcast.sources.tables import Tables

EVENT_FLAGS = (
    "orientation_rsvp",
    "total_orientation_rsvps",
    "orientation_checkin",
    "virtual_event_attended",
    "in_person_event_attended",
    "new_family_day",
    "community_support_day",
)


def early_yield_signal(t: Tables, as_of: dt.date, min_days: int = C.MIN_PRESENT_DAYS) -> DataFrame:
    """Per school week: how many cohort rows already had enough present days, and how many of them enrolled.

    Each scholar is reduced to the week in which the running count reaches
    ``min_days``, so the cohort is joined once and not once a week.
    """
    weekly = A.attendance_by_week(t.attendance)
    so_far = F.sum("present_days").over(Window.partitionBy("sa_scholar_id").orderBy("school_week"))
    reached = (
        weekly.withColumn("so_far", so_far)
        .where(F.col("so_far") >= min_days)
        .groupBy("sa_scholar_id")
        .agg(F.min("school_week").alias("reached"))
    )
    cohort = K.cohort_join(t.students, t.contacts, t.applications, t.offers)
    cohort = cohort.where(F.col("first_offer_date") <= F.lit(as_of)).select("esd_id")
    cohort = A.join_yield(cohort, A.retention_label(t.attendance, t.enrolment))
    # Rows that never get there count in the totals only: they stand behind the last week.
    never = F.lit(2**31 - 1)
    counts = (
        left_join_nullable(cohort, reached, [("esd_id", "sa_scholar_id")])
        .groupBy(F.coalesce("reached", never).alias("school_week"))
        .agg(F.count("*").alias("n"), F.sum("yield").alias("enrolled"))
    )
    weeks = weekly.agg(F.max("school_week").alias("last")).select(
        F.explode(F.sequence(F.lit(1), F.col("last"))).alias("school_week"), F.lit(True).alias("listed")
    )
    # One row a week from here on.
    until, whole = Window.orderBy("school_week"), Window.partitionBy()
    total = {name: F.coalesce(F.sum(name).over(whole), F.lit(0)) for name in ("n", "enrolled")}
    running = {name: F.coalesce(F.sum(name).over(until), F.lit(0)) for name in ("n", "enrolled")}
    return (
        counts.join(weeks, "school_week", "full")
        .select(
            "school_week",
            "listed",
            total["n"].alias("offers"),
            running["n"].alias("signalled"),
            running["enrolled"].alias("confirmed"),
            total["enrolled"].alias("enrolled"),
        )
        .where("listed")
        .select(
            "school_week",
            "offers",
            "signalled",
            "confirmed",
            F.try_divide("confirmed", "signalled").alias("precision"),
            F.try_divide("confirmed", "enrolled").alias("recall"),
        )
    )


def registration_date(checked_in: str = "checked_in", rsvped: str = "date_rsvped") -> Column:
    """Day of a registration: its check-in, else the valid date its RSVP text starts with, else NULL."""
    text = F.col(rsvped)
    iso = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})", 1)
    american = F.regexp_replace(F.regexp_extract(text, r"^(\d{2}/\d{2}/\d{4})", 1), r"^(..)/(..)/(....)$", "$3-$1-$2")
    return F.coalesce(F.col(checked_in).cast("date"), iso.try_cast("date"), american.try_cast("date"))


def engagement_leakage(t: Tables, as_of: dt.date) -> DataFrame:
    """Per engagement flag: cohort rows that have it, and those that had it from events up to the as-of date."""
    dated = t.registrations.where(registration_date() <= F.lit(as_of))
    versions = {"flagged": t, "known": t.replaced(registrations=dated)}
    rows = [
        training_basetable(tables, as_of).select(F.lit(name).alias("version"), "yield", *EVENT_FLAGS)
        for name, tables in versions.items()
    ]
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in EVENT_FLAGS]))
    stacked = rows[0].unionByName(rows[1]).select("version", "yield", pairs.alias("p"))

    def of(version: str) -> Column:
        return (F.col("version") == version) & (F.col("p.value") == 1)

    found = stacked.groupBy(F.col("p.flag").alias("flag")).agg(
        *[F.count_if(of(v)).alias(v) for v in versions],
        *[F.avg(F.when(of(v), F.col("yield"))).alias(f"rate_{v}") for v in versions],
    )
    flags = t.spark.range(1).select(F.explode(F.array(*map(F.lit, EVENT_FLAGS))).alias("flag"))
    return flags.join(found, "flag", "left").fillna(0, list(versions))


def commute_match_audit(t: Tables, run_date: dt.date) -> DataFrame:
    """Open offers by school name and by why their commute time was found or not.

    Offers are counted per school and tract before any lookup.  An unknown
    name comes with the school whose name differs only in case or outer spaces.
    """
    offers = scoring_basetable(t.current_offers, run_date).select(
        "accepted_school",
        R.impute_latitude("students_home__latitude__s").alias("latitude"),
        R.impute_longitude("students_home__longitude__s").alias("longitude"),
    )
    keys = ["boro_int", "census_tract_int"]
    counts = G.nearest_tract(offers, t.tracts).groupBy("accepted_school", *keys).agg(F.count("*").alias("n"))
    names = t.schools.groupBy(F.col("name").alias("accepted_school")).agg(
        F.max(F.col("commute_code").isNotNull()).alias("has_code")
    )
    times = (
        G.commute_matrix(t.tracts, t.schools)
        .groupBy(*keys, F.col("school").alias("accepted_school"))
        .agg(F.lit(True).alias("in_tract"), F.min("commute_time").alias("shortest"))
    )

    def plain(name: str) -> Column:
        return F.trim(F.lower(name))

    similar = t.schools.groupBy(plain("name").alias("plain")).agg(F.min("name").alias("similar"))
    outcome = (
        F.when(F.col("accepted_school").isNull(), "no school")
        .when(F.col("has_code").isNull(), "unknown name")
        .when(~F.col("has_code"), "no code")
        .when(F.col("in_tract").isNull(), "not in tract")
        .when(F.col("shortest").isNull(), "no time")
        .when(F.col("shortest") > C.COMMUTE_MAX_MINUTES, "too long")
        .otherwise("used")
    )
    found = (
        counts.join(names, "accepted_school", "left")
        .join(times, ["accepted_school", *keys], "left")
        .groupBy("accepted_school", outcome.alias("outcome"))
        .agg(F.sum("n").alias("offers"))
    )
    return found.join(similar, plain("accepted_school") == F.col("plain"), "left").select(
        "accepted_school",
        "outcome",
        "offers",
        F.when(F.col("outcome") == "unknown name", F.col("similar")).alias("suggested_school"),
    )


def season_outlook(t: Tables, run_date: dt.date) -> DataFrame:
    """Last year's offers and enrolments beside this year's open and expected ones, by school and grade."""
    last = enrich_training_cohort(t, P.lookback(run_date)).select(
        "school", F.col("scholar_grade").alias("grade"), F.col("yield").alias("enrolled"), F.lit(None).cast("double").alias("p"), F.lit(True).alias("past")
    )
    this = P.run_forecast(t, run_date, dry_run=True).select(
        F.col("future_accepted_school__school_name").alias("school"),
        F.col("future_grade").alias("grade"),
        F.lit(0).alias("enrolled"),
        F.col("probability_attending_5_days").alias("p"),
        F.lit(False).alias("past"),
    )
    p = F.col("p")
    return last.unionByName(this).groupBy("school", "grade").agg(
        F.count_if("past").alias("last_offers"),
        F.sum("enrolled").alias("last_enrolments"),
        F.count_if(~F.col("past")).alias("open_offers"),
        F.coalesce(F.sum(p), F.lit(0.0)).alias("expected_enrolments"),
        F.sqrt(F.coalesce(F.sum(p * (1 - p)), F.lit(0.0))).alias("deviation"),
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Observed against expected enrolment rate in every probability band, empty bands included."""
    labels = [label for _, label in C.PROBABILITY_BANDS] + [C.LOWEST_BAND]
    bands = scored.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, labels))).alias("yield_bucket"))
    found = scored.groupBy(R.probability_band("probability").alias("yield_bucket")).agg(
        F.count("*").alias("n"), F.sum("yield").alias("enrolled"), F.avg("probability").alias("expected_rate")
    )
    rate = F.col("enrolled") / F.col("n")
    return bands.join(found, "yield_bucket", "left").select(
        "yield_bucket",
        F.coalesce("n", F.lit(0)).alias("offers"),
        F.coalesce("enrolled", F.lit(0)).alias("enrolments"),
        rate.alias("observed_rate"),
        "expected_rate",
        F.when(F.col("n").isNotNull(), R.probability_band(rate) == F.col("yield_bucket")).alias("holds"),
    )


def forecast_series(t: Tables, run_dates: Sequence[dt.date], store: str, resume: bool = False) -> DataFrame:
    """Forecast every run date into the dated table at ``store`` and follow each school from date to date.

    Each date is committed by itself.  With ``resume`` the dates that the
    store already holds are left as they are, so a stopped series goes on
    where it ended; without it every listed date is replaced.
    """
    done = sinks.stored_dates(t.spark, store) if resume else set()
    for day in run_dates:
        if str(day) not in done:
            P.run_forecast(t, day, output_dir=store)
    by_school = (
        sinks.read_dates(t.spark, store)
        .where(F.col("ds").isin(list(run_dates)))
        .groupBy("ds", F.col("future_accepted_school__school_name").alias("school"))
        .agg(F.count("*").alias("offers"), F.sum("probability_attending_5_days").alias("expected_enrolments"))
    )
    before = F.lag("expected_enrolments").over(Window.partitionBy("school").orderBy("ds"))
    return by_school.withColumn("change", F.col("expected_enrolments") - before)


def load_csv_with_rejects(spark: SparkSession, path: str, schema, output: str) -> DataFrame:
    """Load a CSV folder under ``schema`` and report each field that does not fit it.

    Sound lines are written typed to ``output``/rows, the others whole and as
    text to ``output``/rejected.  Returns one row per bad field: the line's
    id, column_name and bad_value.  A line with too many or too few fields is
    rejected as a whole, with column_name NULL and the line as bad_value.
    """
    return sinks.split_csv(spark, path, schema, f"{output}/rows", f"{output}/rejected").select(
        "id", F.explode("bad_fields").alias("bad")
    ).select("id", "bad.column_name", "bad.bad_value")
