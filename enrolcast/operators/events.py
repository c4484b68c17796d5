"""Event registrations: parent keys, event buckets and engagement flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.operators.joins import left_join_nullable

FLAG_COLUMNS = (
    "rsvp",
    "orientation_checkin",
    "orientation_rsvp",
    "community_support_day",
    "new_family_day",
    "attended",
)


def with_parent_and_bucket(registrations: DataFrame) -> DataFrame:
    return registrations.withColumns(
        {
            "parent_key": R.strip_id_prefix("salesforce_id"),
            "event_type_bucket": R.classify_event("event_name", "event_type"),
        }
    )


def registration_parent_ids(registrations: DataFrame) -> DataFrame:
    return registrations.select("salesforce_id", R.strip_id_prefix("salesforce_id").alias("parent_key"))


def classify_events(registrations: DataFrame) -> DataFrame:
    return registrations.select(
        "salesforce_id",
        "event_name",
        "event_type",
        R.classify_event("event_name", "event_type").alias("event_type_bucket"),
    )


def _orientation() -> Column:
    return (F.col("event_name") == C.ORIENTATION_EVENT_NAME) & (F.col("event_type") == C.ORIENTATION_EVENT_TYPE)


def flag_tests() -> dict[str, Column]:
    """Per-row tests of the six engagement flags (exact, case-sensitive)."""
    status, name = F.col("status"), F.col("event_name")
    checkin = status == "checkin_yes"
    return {
        "rsvp": status.isin("rsvp_yes", "checkin_yes", "checkin_no"),
        "orientation_checkin": checkin & _orientation(),
        "orientation_rsvp": (status == "rsvp_yes") & _orientation(),
        "community_support_day": checkin & name.startswith(C.COMMUNITY_DAY_PREFIX),
        "new_family_day": checkin
        & ~name.contains("Orientation")
        & (name.contains(C.NEW_FAMILY_MARKER) | name.startswith(C.ORGANISATION)),
        "attended": status.isin("checkin_yes", "checkin_no"),
    }


def engagement_by_parent(registrations: DataFrame, with_times: bool = True) -> DataFrame:
    """One row per (parent key, event bucket): six flags and the first orientation times.

    A single aggregation pass; flags are maxima of 0/1 tests, so repeated
    rows change nothing and map-side partial aggregation applies.
    """
    rows = with_parent_and_bucket(registrations)
    aggs = [F.max(R.flag(test)).alias(name) for name, test in flag_tests().items()]
    if with_times:
        orient = _orientation()
        aggs += [
            F.min(F.when((F.col("status") == "checkin_yes") & orient, F.col("checked_in"))).alias(
                "orientation_check_in_time"
            ),
            F.min(
                F.when((F.col("status") == "rsvp_yes") & orient, F.substring("date_rsvped", 1, 10))
            ).alias("orientation_rsvp_date"),
        ]
    return rows.groupBy("parent_key", "event_type_bucket").agg(*aggs)


def event_flags(registrations: DataFrame) -> DataFrame:
    return engagement_by_parent(registrations, with_times=False).select(
        "parent_key", "event_type_bucket", *FLAG_COLUMNS
    )


def first_event_time(registrations: DataFrame) -> DataFrame:
    return engagement_by_parent(registrations).select(
        "parent_key", "event_type_bucket", "orientation_check_in_time", "orientation_rsvp_date"
    )


def engagement_rollup(eligible_apps: DataFrame, registrations: DataFrame) -> DataFrame:
    """One engagement row per (application name, parent key); zeros when there are no events."""
    ev = engagement_by_parent(registrations)
    bucket = F.col("event_type_bucket")

    def zero_null(c: Column) -> Column:
        return F.max(F.coalesce(c, F.lit(0)))

    joined = left_join_nullable(eligible_apps.select("name", "parent_contact__c"), ev, [("parent_contact__c", "parent_key")])
    return joined.groupBy(F.col("name").alias("application_name"), "parent_key").agg(
        zero_null(F.col("orientation_rsvp")).alias("orientation_rsvp"),
        zero_null(F.col("orientation_checkin")).alias("orientation_checkin"),
        zero_null(F.col("community_support_day")).alias("community_support_day"),
        zero_null(F.col("new_family_day")).alias("new_family_day"),
        zero_null(F.when(bucket == "Virtual Event", F.col("attended"))).alias("virtual_event_attended"),
        zero_null(F.when(bucket == "In-Person Event", F.col("rsvp"))).alias("in_person_event_rsvp"),
        zero_null(F.when(bucket == "In-Person Event", F.col("attended"))).alias("in_person_event_attended"),
        F.min("orientation_rsvp_date").alias("orientation_rsvp_date"),
        F.min("orientation_check_in_time").alias("orientation_check_in_time"),
    )


ROLLUP_FLAGS = (
    "orientation_rsvp",
    "orientation_checkin",
    "community_support_day",
    "new_family_day",
    "virtual_event_attended",
    "in_person_event_rsvp",
    "in_person_event_attended",
)


def join_rollup(rows: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join of cohort rows to their application's engagement row (no match gives zeros)."""
    r = rollup.drop("parent_key", "orientation_rsvp_date", "orientation_check_in_time").withColumnRenamed(
        "application_name", "__rollup_app"
    )
    out = rows.join(r, F.col("application_name") == F.col("__rollup_app"), "left").drop("__rollup_app")
    return out.fillna(0, subset=list(ROLLUP_FLAGS))


def apply_checkin_override(rows: DataFrame, checkins: DataFrame, parent_col: str) -> DataFrame:
    """Force the orientation check-in to 1 for listed parents; keep the pre-override RSVP total.

    Each matching list row gives one output row (bag semantics).
    """
    rows = rows.withColumn(
        "total_orientation_rsvps",
        R.flag((F.col("orientation_rsvp") == 1) | (F.col("orientation_checkin") == 1)),
    )
    out = left_join_nullable(rows, checkins, [(parent_col, "checkin_parent")])
    return out.withColumn(
        "orientation_checkin",
        F.when(F.col("checkin_parent").isNotNull(), F.lit(1)).otherwise(F.col("orientation_checkin")),
    ).drop("checkin_parent")
