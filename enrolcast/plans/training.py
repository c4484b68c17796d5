"""Training side: the labelled point-in-time cohort and its enrichments.

The cohort is one lazy plan: attendance and registrations are reduced to
one row per scholar, respectively per (parent, event bucket), before they
meet the cohort, and the small fixed dimensions are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolcast.functions import rules as R
from enrolcast.operators import attendance as A
from enrolcast.operators import cohort as K
from enrolcast.operators import events as E
from enrolcast.operators import features as X
from enrolcast.operators import geo as G
from enrolcast.sources.tables import Tables

TRAINING_COLUMNS = (
    "first_offer_date",
    "uniform_ordered_date",
    "id",
    "students_home__latitude__s",
    "students_home__longitude__s",
    "grade",
    "accepted_school",
    "summer_intensive",
    "yield",
    "days_since_offer",
    "uniform_ordered",
    "accepted_first_rank",
    "had_enrolled_sib",
    "ell_status",
    "homeless_status",
    "orientation_rsvp",
    "total_orientation_rsvps",
    "orientation_checkin",
    "virtual_event_attended",
    "in_person_event_attended",
    "new_family_day",
    "community_support_day",
    "recruiter_full_name",
    "utm_source_bucketing",
)

ENRICHMENT_COLUMNS = (
    "school",
    "scholar_grade",
    "latitude",
    "longitude",
    "boro_int",
    "census_tract_int",
    "commute_time",
)


def training_rows(t: Tables, as_of: dt.date) -> DataFrame:
    """Wide cohort rows (every intermediate column) before the final projection."""
    rows = K.cohort_rows(t.students, t.contacts, t.applications, t.offers)
    # The as-of test reads only the offer side; applying it first shrinks every later join.
    rows = rows.filter(F.col("first_offer_date") <= F.lit(as_of))
    rows = K.join_dimensions(rows, t.schools, t.manual_lists, t.contacts)
    rows = K.join_rank_priority(rows, t.priorities)
    rows = A.join_yield(rows, A.retention_label(t.attendance, t.enrolment))
    rollup = E.engagement_rollup(K.eligible_applications(t.applications), t.registrations)
    rows = E.join_rollup(rows, rollup)
    rows = E.apply_checkin_override(rows, K.checkin_list(t.manual_lists), parent_col="pc_parent_id")
    rows = K.indicator_flags(rows, as_of)
    rows = K.with_channel(rows)
    rows = K.asof_filter(rows, as_of)
    return K.exclude_segment(rows)


def training_basetable(t: Tables, as_of: dt.date) -> DataFrame:
    """Labelled cohort of accepted offers at the as-of date, 24 columns."""
    rows = training_rows(t, as_of)
    return rows.select(
        "first_offer_date",
        "uniform_ordered_date",
        F.col("student_id").alias("id"),
        "students_home__latitude__s",
        "students_home__longitude__s",
        "grade",
        "accepted_school",
        "summer_intensive",
        "yield",
        "days_since_offer",
        "uniform_ordered",
        F.col("accepted_first_rank_flag").alias("accepted_first_rank"),
        "had_enrolled_sib",
        F.col("ell_status_flag").alias("ell_status"),
        F.col("homeless_status_flag").alias("homeless_status"),
        "orientation_rsvp",
        "total_orientation_rsvps",
        "orientation_checkin",
        "virtual_event_attended",
        "in_person_event_attended",
        "new_family_day",
        "community_support_day",
        "recruiter_full_name",
        "utm_source_bucketing",
    )


def enrich_location(
    rows: DataFrame,
    tracts: DataFrame,
    schools: DataFrame,
    fill_missing_commute: bool = True,
    collapse: bool = True,
) -> DataFrame:
    """Imputed point, nearest tract, commute time to the accepted school, model school level.

    Output columns ``students_home__*`` keep the values as given; the imputed
    point goes to ``latitude`` and ``longitude``.
    """
    rows = rows.withColumns(
        {
            "latitude": R.impute_latitude("students_home__latitude__s"),
            "longitude": R.impute_longitude("students_home__longitude__s"),
        }
    )
    rows = G.nearest_tract(rows, tracts, "latitude", "longitude")
    rows = G.commute_lookup(
        rows, G.commute_matrix(tracts, schools), "accepted_school", fill_missing=fill_missing_commute
    )
    school = R.collapse_school("accepted_school") if collapse else F.col("accepted_school")
    return rows.withColumns({"school": school, "scholar_grade": F.col("grade")})


def enrich_training_cohort(t: Tables, as_of: dt.date) -> DataFrame:
    rows = enrich_location(training_basetable(t, as_of), t.tracts, t.schools)
    return rows.select(*TRAINING_COLUMNS, *ENRICHMENT_COLUMNS)


EXPERIMENT_COLUMNS = (
    "intercept",
    "yield",
    "uniform_ordered",
    "accepted_first_rank",
    "had_enrolled_sib",
    "ell_status",
    "homeless_status",
    "es_school",
    "ms_school",
    "orientation_rsvp",
    "virtual_event_attended",
    "in_person_event_attended",
    "scholar_grade",
    "commute_time",
    "log_commute",
    "log_commute_square",
    "log_commute_third",
    "school",
    "utm_source_bucketing",
)


def experiment_table(t: Tables, as_of: dt.date) -> DataFrame:
    """Complete-case numeric table of the alternative models (schools not collapsed, gaps kept)."""
    rows = X.valid_grade_filter(training_basetable(t, as_of))
    rows = enrich_location(rows, t.tracts, t.schools, fill_missing_commute=False, collapse=False)
    rows = X.grade_features(rows.drop("scholar_grade"), "grade")
    rows = X.log_commute_terms(rows)
    rows = rows.select("id", *EXPERIMENT_COLUMNS)
    return X.complete_cases(rows, EXPERIMENT_COLUMNS)
