"""Declared schemas of the raw admissions extracts.

Schemas are declared, never inferred: a table whose columns or types drift
from its declaration is rejected before any job runs on it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, B, DT, TS = StringType(), DoubleType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()

COMMUTE_ENTRY = _struct(
    ("school", S), ("time_walking_min", S), ("time_transit_min", S), ("time_driving_min", S)
)

RAW_SCHEMAS: dict[str, StructType] = {
    "students": _struct(
        ("id", S),
        ("students_home__latitude__s", D),
        ("students_home__longitude__s", D),
        ("best_ever_cy_assignment__c", S),
        ("best_ever_cy_assignment_rank__c", I),
        ("best_ever_cy_assignment_status__c", S),
        ("free_uniform_order_date__c", DT),
        ("is_english_language_learner__c", S),
        ("is_homeless__c", B),
        ("survey_representative_first_name__c", S),
        ("survey_representative_last_name__c", S),
        ("archived__c", B),
    ),
    "contacts": _struct(
        ("id", S),
        ("org_specific_id__c", S),
        ("student__c", S),
        ("lastname", S),
        ("utm_source__c", S),
        ("utm_medium__c", S),
        ("utm_campaign__c", S),
        ("utm_content__c", S),
        ("uuid__c", S),
    ),
    "applications": _struct(
        ("id", S),
        ("name", S),
        ("student__c", S),
        ("parent_contact__c", S),
        ("current_grade__c", S),
        ("status__c", S),
        ("ineligibility_reason__c", S),
        ("recordtypeid", S),
        ("archived__c", B),
    ),
    "offers": _struct(
        ("id", S), ("round_application__c", S), ("account_school__c", S), ("offer_date__c", DT)
    ),
    "priorities": _struct(
        ("app_round_application__c", S), ("program_rank__c", I), ("priority_group_verbiage__c", S)
    ),
    "schools": _struct(("id", S), ("name", S), ("commute_code", S)),
    "attendance": _struct(
        ("sa_scholar_id", S),
        ("date_key", DT),
        ("attendance_status", S),
        ("excused", B),
        ("in_session", B),
    ),
    "enrolment": _struct(("sa_scholar_id", S), ("ispreregistered", S), ("exit_reason_id", I)),
    "registrations": _struct(
        ("salesforce_id", S),
        ("event_name", S),
        ("event_type", S),
        ("status", S),
        ("checked_in", TS),
        ("date_rsvped", S),
    ),
    "manual_lists": _struct(
        ("list_name", S), ("ref_id", S), ("verified_parent", S), ("uploaded_at", TS)
    ),
    "current_offers": _struct(
        ("id", S),
        ("round_app_name", S),
        ("app_date", DT),
        ("school_name_as_per_app_target_file_best_offer", S),
        ("grade_applying_for", S),
        ("students_home__latitude__s", D),
        ("students_home__longitude__s", D),
        ("parent_contact__c", S),
        ("priority_group_verbiage__c", S),
        ("best_offer_rank", I),
        ("has_current_offer", B),
    ),
    "tracts": _struct(
        ("boro_int", I),
        ("census_tract_int", I),
        ("lat_orig", D),
        ("long_orig", D),
        ("commutes", ArrayType(COMMUTE_ENTRY, True)),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Enriched training cohort as written to, and read back from, a CSV snapshot.
ENRICHED_TRAINING_SCHEMA = _struct(
    ("first_offer_date", DT),
    ("uniform_ordered_date", DT),
    ("id", S),
    ("students_home__latitude__s", D),
    ("students_home__longitude__s", D),
    ("grade", S),
    ("accepted_school", S),
    ("summer_intensive", I),
    ("yield", I),
    ("days_since_offer", I),
    ("uniform_ordered", I),
    ("accepted_first_rank", I),
    ("had_enrolled_sib", I),
    ("ell_status", I),
    ("homeless_status", I),
    ("orientation_rsvp", I),
    ("total_orientation_rsvps", I),
    ("orientation_checkin", I),
    ("virtual_event_attended", I),
    ("in_person_event_attended", I),
    ("new_family_day", I),
    ("community_support_day", I),
    ("recruiter_full_name", S),
    ("utm_source_bucketing", S),
    ("school", S),
    ("scholar_grade", S),
    ("latitude", D),
    ("longitude", D),
    ("boro_int", I),
    ("census_tract_int", I),
    ("commute_time", D),
)
