"""Point-in-time admissions cohort: students, applications, offers and their joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.operators.joins import left_join_nullable


def accepted_cohort(
    students: DataFrame,
    status: str = C.ACCEPTED_STATUS,
    default_latitude: float = C.DEFAULT_LATITUDE,
    default_longitude: float = C.DEFAULT_LONGITUDE,
) -> DataFrame:
    """Accepted, unarchived students with the home point imputed.

    The status test is exact; a NULL status or NULL ``archived__c`` drops the row.
    """
    return students.filter(
        (F.col("best_ever_cy_assignment_status__c") == status) & (F.col("archived__c") == F.lit(False))
    ).select(
        "id",
        R.impute_latitude("students_home__latitude__s", default_latitude).alias(
            "students_home__latitude__s"
        ),
        R.impute_longitude("students_home__longitude__s", default_longitude).alias(
            "students_home__longitude__s"
        ),
        "best_ever_cy_assignment__c",
        F.col("best_ever_cy_assignment_rank__c").alias("accepted_first_rank"),
        F.col("free_uniform_order_date__c").alias("uniform_ordered_date"),
        F.col("is_english_language_learner__c").alias("ell_status"),
        F.col("is_homeless__c").alias("homeless_status"),
        F.col("survey_representative_first_name__c").alias("recruiter_first_name"),
        F.col("survey_representative_last_name__c").alias("recruiter_last_name"),
    )


def eligible_applications(
    applications: DataFrame,
    status: str = C.SUBMITTED_STATUS,
    excluded_record_type: str = C.EXCLUDED_RECORD_TYPE,
    ineligible_reasons: Sequence[str] = C.INELIGIBLE_REASONS,
) -> DataFrame:
    """Submitted, unarchived applications of counted record types with no disqualifying reason."""
    reason = F.col("ineligibility_reason__c")
    return applications.filter(
        (F.col("status__c") == status)
        & (F.col("archived__c") == F.lit(False))
        & (F.col("recordtypeid") != excluded_record_type)
        & (reason.isNull() | ~reason.isin(list(ineligible_reasons)))
    ).select(
        "id",
        "name",
        "student__c",
        "parent_contact__c",
        F.col("current_grade__c").alias("grade"),
    )


def first_offer_date(offers: DataFrame) -> DataFrame:
    """Every offer with the earliest offer date of its application (NULL dates ignored).

    A window partitioned by application: the shuffle is keyed on the
    application id, which has at most a handful of offers each.
    """
    w = Window.partitionBy("round_application__c")
    return offers.select(
        "id",
        "round_application__c",
        "account_school__c",
        "offer_date__c",
        F.min("offer_date__c").over(w).alias("first_offer_date"),
    )


def student_contacts(contacts: DataFrame) -> DataFrame:
    """Distinct (scholar id, student) pairs of the contact extract.

    Parent contacts carry no student and can never match, so they are dropped
    before the shuffle.  Repartitioning on the student id first lets the
    de-duplication and the later join on the student id share one exchange.
    """
    return (
        contacts.filter(F.col("student__c").isNotNull())
        .select(F.col("org_specific_id__c").alias("esd_id"), F.col("student__c").alias("student"))
        .repartition("student")
        .distinct()
    )


def distinct_parent_contacts(contacts: DataFrame) -> DataFrame:
    """De-duplicated campaign projection of the contacts, keyed (not uniquely) by parent id."""
    return contacts.select(
        F.col("id").alias("parent_id"),
        "lastname",
        F.col("utm_source__c").alias("utm_source"),
        F.col("utm_medium__c").alias("utm_medium"),
        F.col("utm_campaign__c").alias("utm_campaign"),
        F.col("utm_content__c").alias("utm_content"),
        F.col("uuid__c").alias("parent_uuid"),
    ).distinct()


def cohort_rows(students: DataFrame, contacts: DataFrame, applications: DataFrame, offers: DataFrame) -> DataFrame:
    """Accepted students joined to contact, eligible application and accepted offer.

    Carries every student attribute the later features need.  The accepted
    offer is matched on the application id, the key the first-offer window is
    already partitioned by, and then on the offer id.
    """
    s = accepted_cohort(students)
    sc = student_contacts(contacts)
    a = eligible_applications(applications).select(
        F.col("id").alias("application_id"),
        F.col("name").alias("application_name"),
        F.col("student__c").alias("a_student"),
        F.col("parent_contact__c").alias("parent_id"),
        "grade",
    )
    o = first_offer_date(offers).select(
        F.col("id").alias("offer_id"),
        F.col("round_application__c").alias("o_application"),
        "account_school__c",
        "offer_date__c",
        "first_offer_date",
    )
    joined = (
        s.join(sc, s["id"] == sc["student"], "inner")
        .join(a, s["id"] == a["a_student"], "inner")
        .join(o, (F.col("application_id") == F.col("o_application")) & (F.col("best_ever_cy_assignment__c") == F.col("offer_id")), "inner")
    )
    return joined.drop("student", "a_student", "o_application").withColumnRenamed("id", "student_id")


COHORT_JOIN_COLUMNS = (
    "student_id",
    "esd_id",
    "application_id",
    "application_name",
    "parent_id",
    "grade",
    "offer_id",
    "account_school__c",
    "offer_date__c",
    "first_offer_date",
)


def cohort_join(students, contacts, applications, offers) -> DataFrame:
    """The cohort-join rows in their public column layout."""
    return cohort_rows(students, contacts, applications, offers).select(*COHORT_JOIN_COLUMNS)


def priority_triples(priorities: DataFrame) -> DataFrame:
    """Distinct (application, rank, group) triples of the priority extract."""
    return priorities.select(
        F.col("app_round_application__c").alias("p_application"),
        F.col("program_rank__c").alias("p_rank"),
        F.col("priority_group_verbiage__c").alias("priority_group"),
    ).distinct()


def join_rank_priority(rows: DataFrame, priorities: DataFrame, rank_col: str = "accepted_first_rank") -> DataFrame:
    """Left join of rows to the priority group recorded at their accepted rank."""
    p = priority_triples(priorities)
    return left_join_nullable(rows, p, [("application_id", "p_application"), (rank_col, "p_rank")]).drop(
        "p_application", "p_rank"
    )


def sibling_flag(group_col: str = "priority_group", groups: Sequence[str] = C.SIBLING_PRIORITY_GROUPS):
    return R.flag(R.exact_in(group_col, groups))


def rank_matched_priority(students, contacts, applications, offers, priorities) -> DataFrame:
    rows = join_rank_priority(cohort_rows(students, contacts, applications, offers), priorities)
    return rows.select(
        "student_id", "esd_id", "application_id", "priority_group", sibling_flag().alias("had_enrolled_sib")
    )


def school_names(schools: DataFrame) -> DataFrame:
    """School account names; the table is a small fixed dimension, so it is broadcast."""
    return F.broadcast(schools.select(F.col("id").alias("school_id"), F.col("name").alias("accepted_school")))


def referral_list(manual_lists: DataFrame, list_name: str = "parent_referrals") -> DataFrame:
    return manual_lists.filter(F.col("list_name") == list_name).select(
        F.col("ref_id").alias("referral_name"), "verified_parent"
    )


def checkin_list(manual_lists: DataFrame, list_name: str = "unmatched_parent_checkins") -> DataFrame:
    return manual_lists.filter(F.col("list_name") == list_name).select(F.col("ref_id").alias("checkin_parent"))


def join_dimensions(rows: DataFrame, schools: DataFrame, manual_lists: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left joins adding school name, referral verification and parent campaign fields.

    Bag semantics: every matching row of a joined side gives one output row.
    The parent-contact side keeps its ``pc_parent_id`` so that later joins
    keyed on the matched parent can use it.
    """
    pc = distinct_parent_contacts(contacts).withColumnRenamed("parent_id", "pc_parent_id")
    return (
        rows.join(school_names(schools), F.col("account_school__c") == F.col("school_id"), "left")
        .drop("school_id")
        .join(referral_list(manual_lists), F.col("application_name") == F.col("referral_name"), "left")
        .drop("referral_name")
    ).transform(lambda df: left_join_nullable(df, pc, [("parent_id", "pc_parent_id")]))


def enrich_dimensions(students, contacts, applications, offers, schools, manual_lists) -> DataFrame:
    rows = join_dimensions(cohort_rows(students, contacts, applications, offers), schools, manual_lists, contacts)
    return rows.select(
        "student_id",
        "esd_id",
        "application_id",
        "accepted_school",
        "verified_parent",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "utm_content",
        "parent_uuid",
    )


def with_channel(rows: DataFrame, roster: Sequence[str] = C.RECRUITER_ROSTER) -> DataFrame:
    """Add the recruiter's full name and the marketing channel."""
    rows = rows.withColumn("recruiter_full_name", R.full_name("recruiter_first_name", "recruiter_last_name"))
    return rows.withColumn(
        "utm_source_bucketing",
        R.attribute_channel(
            "verified_parent",
            "recruiter_first_name",
            "recruiter_full_name",
            "utm_source",
            "utm_medium",
            "utm_campaign",
            roster,
        ),
    )


def asof_filter(rows: DataFrame, as_of: dt.date, drop_channel: str = C.QUICK_APP_CHANNEL) -> DataFrame:
    """Offers made by the as-of date, without the dropped channel (NULLs dropped)."""
    return rows.filter(
        (F.col("utm_source_bucketing") != drop_channel) & (F.col("first_offer_date") <= F.lit(as_of))
    )


def exclude_segment(
    rows: DataFrame,
    cutoff: dt.date = C.SEGMENT_CUTOFF,
    schools: Sequence[str] = C.SEGMENT_SCHOOLS,
) -> DataFrame:
    """Keep a row only when (offer before cutoff AND school listed) is false, not unknown."""
    cond = (F.col("first_offer_date") < F.lit(cutoff)) & F.col("accepted_school").isin(list(schools))
    return rows.filter(F.coalesce(~cond, F.lit(False)))


def indicator_flags(
    rows: DataFrame, as_of: dt.date, summer_grades: Sequence[str] = C.TRAIN_SUMMER_GRADES
) -> DataFrame:
    """Rule features at the as-of date; each 0/1 is 0 when its test is false or NULL."""
    t = F.lit(as_of)
    return rows.withColumns(
        {
            "summer_intensive": R.flag(R.exact_in("grade", summer_grades)),
            "days_since_offer": F.datediff(t, F.col("first_offer_date")),
            "uniform_ordered": R.flag(F.col("uniform_ordered_date") <= t),
            "accepted_first_rank_flag": R.flag(F.col("accepted_first_rank") == 1),
            "had_enrolled_sib": sibling_flag(),
            "ell_status_flag": R.flag(F.col("ell_status") == "Yes"),
            "homeless_status_flag": R.flag(F.col("homeless_status") == F.lit(True)),
            "recruiter_full_name": R.full_name("recruiter_first_name", "recruiter_last_name"),
        }
    )


def cohort_indicator_flags(students, contacts, applications, offers, priorities, as_of: dt.date) -> DataFrame:
    rows = join_rank_priority(cohort_rows(students, contacts, applications, offers), priorities)
    return indicator_flags(rows, as_of).select(
        "student_id",
        "esd_id",
        "application_id",
        "summer_intensive",
        "days_since_offer",
        "uniform_ordered",
        F.col("accepted_first_rank_flag").alias("accepted_first_rank"),
        "had_enrolled_sib",
        F.col("ell_status_flag").alias("ell_status"),
        F.col("homeless_status_flag").alias("homeless_status"),
        "recruiter_full_name",
    )
