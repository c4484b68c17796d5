"""Scoring side: this year's open offers and their enrichment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.plans.training import ENRICHMENT_COLUMNS, enrich_location
from enrolcast.sources.tables import Tables

SCORING_COLUMNS = (
    "individual__c",
    "round_app_id",
    "round_app_name",
    "application_date",
    "accepted_school",
    "grade",
    "students_home__latitude__s",
    "students_home__longitude__s",
    "address",
    "city__c",
    "zip_code__c",
    "gender__c",
    "how_did_you_hear_about_us__c",
    "parent_id",
    "parent_uuid",
    "preference_structure_verbiage",
    "program_rank",
    "summer_intensive",
    "days_since_offer",
    "accepted_first_rank",
    "had_enrolled_sib",
)


def _null_string():
    return F.lit(None).cast("string")


def scoring_basetable(
    current_offers: DataFrame,
    run_date: dt.date,
    offer_date: dt.date = C.SCORING_OFFER_DATE,
    summer_grades: Sequence[str] = C.SCORE_SUMMER_GRADES,
    school_prefix: str = C.SCHOOL_PREFIX,
) -> DataFrame:
    """Open offers (has_current_offer true) as the 21-column scoring table."""
    grade = F.col("grade_applying_for")
    verbiage = F.col("priority_group_verbiage__c")
    return current_offers.filter(F.col("has_current_offer") == F.lit(True)).select(
        _null_string().alias("individual__c"),
        F.col("id").alias("round_app_id"),
        "round_app_name",
        F.col("app_date").alias("application_date"),
        F.concat(F.lit(school_prefix), F.col("school_name_as_per_app_target_file_best_offer")).alias(
            "accepted_school"
        ),
        grade.alias("grade"),
        "students_home__latitude__s",
        "students_home__longitude__s",
        _null_string().alias("address"),
        _null_string().alias("city__c"),
        _null_string().alias("zip_code__c"),
        _null_string().alias("gender__c"),
        _null_string().alias("how_did_you_hear_about_us__c"),
        F.col("parent_contact__c").alias("parent_id"),
        _null_string().alias("parent_uuid"),
        verbiage.alias("preference_structure_verbiage"),
        F.col("best_offer_rank").alias("program_rank"),
        R.flag(R.exact_in(grade, summer_grades)).alias("summer_intensive"),
        F.datediff(F.lit(run_date), F.lit(offer_date)).alias("days_since_offer"),
        R.flag(F.col("best_offer_rank") == 1).alias("accepted_first_rank"),
        R.flag(R.exact_in(verbiage, C.SIBLING_PRIORITY_GROUPS)).alias("had_enrolled_sib"),
    )


def enrich_open_offers(t: Tables, run_date: dt.date) -> DataFrame:
    rows = enrich_location(scoring_basetable(t.current_offers, run_date), t.tracts, t.schools)
    return rows.select(*SCORING_COLUMNS, *ENRICHMENT_COLUMNS)
