"""Audits of the cohort and its forecasts: lost offers, doubtful labels, groups rated wrongly, and later offers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.operators import attendance as A
from enrolcast.operators import boosting
from enrolcast.operators import cohort as K
from enrolcast.operators import features as X
from enrolcast.operators import metrics as M
from enrolcast.operators.stumps import StumpModel, pin, probability
from enrolcast.plans.training import enrich_training_cohort
from enrolcast.sources.tables import Tables

#: Columns whose values form the groups of the bias audit.
TRAITS = ("ell_status", "homeless_status", "had_enrolled_sib", "boro_int", "scholar_grade", "school")


def _labelled_cohort(t: Tables) -> DataFrame:
    rows = K.cohort_join(t.students, t.contacts, t.applications, t.offers)
    return A.join_yield(rows, A.retention_label(t.attendance, t.enrolment))


def offer_funnel(t: Tables) -> DataFrame:
    """What became of the offers to eligible applications, by school and grade.

    An offer is accepted when a cohort row rests on it, given up for another
    one when its student accepted elsewhere, and unclaimed otherwise.
    """
    cohort = pin(_labelled_cohort(t).select("student_id", "offer_id", "yield"), reliable=True)
    taken = cohort.select(F.col("offer_id").alias("id")).distinct().withColumn("accepted", F.lit(True))
    students = cohort.groupBy(F.col("student_id").alias("student__c")).agg(F.max("yield").alias("enrolled"))
    applications = K.eligible_applications(t.applications).select(F.col("id").alias("round_application__c"), "student__c", "grade")
    schools = t.schools.select(F.col("id").alias("account_school__c"), F.col("name").alias("school"))
    offers = t.offers.select("id", "round_application__c", "account_school__c").join(applications, "round_application__c")
    offers = offers.join(taken, "id", "left").join(students, "student__c", "left").join(schools, "account_school__c", "left")
    accepted, claimed = F.col("accepted").isNotNull(), F.col("enrolled").isNotNull()
    return (
        offers.groupBy("school", "grade")
        .agg(
            F.count("*").alias("offers"),
            F.count_if(accepted).alias("accepted"),
            F.count_if(~accepted & claimed).alias("elsewhere"),
            F.count_if(~accepted & ~claimed).alias("unclaimed"),
            F.count_if(accepted & (F.col("enrolled") == 1)).alias("enrolled"),
        )
        .withColumn("fill_rate", F.col("enrolled") / F.col("offers"))
    )


def label_audit(t: Tables, min_days: int = C.MIN_PRESENT_DAYS) -> DataFrame:
    """Cohort rows whose enrolment label is doubtful, with the first reason that holds.

    Every source is first reduced to a row for each scholar, so repeated rows
    change nothing.  Where the right label is clear it is suggested.
    """
    plain_id = F.trim("esd_id")
    rows = _labelled_cohort(t).select("student_id", "esd_id", "application_id", "yield").withColumn("x", plain_id)
    holders = t.contacts.groupBy(F.trim("org_specific_id__c").alias("x")).agg(F.count_distinct("student__c").alias("students"))
    shared = holders.where("students > 1").select("x", F.lit(True).alias("shared"))
    retained = A.retention_label(t.attendance, t.enrolment).select(F.col("sa_scholar_id").alias("x"), F.lit(True).alias("retained"))
    days = t.attendance.where(A.counting_row()).groupBy(F.col("sa_scholar_id").alias("esd_id")).agg(F.count_distinct("date_key").alias("days"))
    sound = (F.col("ispreregistered") == C.NOT_PREREGISTERED) & ~F.col("exit_reason_id").eqNullSafe(C.NO_SHOW_EXIT_REASON)
    conflicts = t.enrolment.groupBy(F.col("sa_scholar_id").alias("esd_id")).agg(F.max(~F.coalesce(sound, F.lit(False))).alias("conflicting"))
    found = reduce(lambda a, b: a.join(b[0], b[1], "left"), [(shared, "x"), (retained, "x"), (days, "esd_id"), (conflicts, "esd_id")], rows)
    enrolled = F.col("yield") == 1
    doubt = (
        F.when(F.coalesce("x", F.lit("")) == "", "no id")
        .when(F.col("shared"), "shared id")
        .when(~enrolled & F.col("retained"), "written differently")
        .when(enrolled & (F.col("days") < min_days), "repeated days")
        .when(enrolled & F.col("conflicting"), "conflicting enrolment")
    )
    suggested = F.when(F.col("doubt") == "written differently", 1).when(F.col("doubt") == "repeated days", 0)
    doubtful = found.withColumn("doubt", doubt).where("doubt is not null")
    return doubtful.select("student_id", "esd_id", "application_id", "yield", "doubt", suggested.alias("suggested_yield"))


def bias_audit(scored: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Actual against expected enrolments of each group of scored rows (columns probability and yield).

    ``gap`` counts standard deviations, offers being taken as independent; a
    positive one means that the model underrates the group.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("trait"), F.col(c).cast("string").alias("value")) for c in traits]))
    p = F.col("probability")
    groups = scored.select(values.alias("v"), "probability", C.TARGET).groupBy("v.trait", "v.value").agg(
        F.count("*").alias("offers"),
        F.sum(C.TARGET).alias("enrolments"),
        F.sum(p).alias("expected_enrolments"),
        F.sqrt(F.sum(p * (1 - p))).alias("deviation"),
    )
    return groups.withColumn("gap", F.try_divide(F.col("enrolments") - F.col("expected_enrolments"), F.col("deviation")))


def out_of_time_test(t: Tables, dates: Sequence[dt.date]) -> DataFrame:
    """The production model of each date on the offers made between it and the next one.

    Every model is fitted to the whole cohort of its date, as in a nightly run.
    """
    cohorts = {day: pin(enrich_training_cohort(t, day), reliable=True) for day in dates}
    fitted, scored = [], []
    for day, later in pairwise(dates):
        model = StumpModel.from_table(boosting.fit_stumps(X.select_features(cohorts[day])))
        fitted.append(cohorts[day].agg(F.lit(day).alias("trained_at"), F.lit(later).alias("scored_at"), F.count("*").alias("train_rows")))
        new = cohorts[later].where(F.col("first_offer_date") > F.lit(day))
        scored.append(new.select(F.lit(day).alias("model"), probability(model.margin()).alias("probability"), C.TARGET))
    scores = pin(reduce(DataFrame.union, scored), reliable=True)
    sums = scores.groupBy("model").agg(F.count("*").alias("offers"), F.sum(C.TARGET).alias("enrolments"), F.sum("probability").alias("expected_enrolments"))
    found = sums.join(M.compare_models(scores), "model").withColumnRenamed("model", "trained_at")
    counts = ["offers", "enrolments", "expected_enrolments"]
    return (
        reduce(DataFrame.union, fitted)
        .join(found, "trained_at", "left")
        .fillna(0, counts)
        .select("trained_at", "scored_at", "train_rows", *counts, "auc", "log_loss")
    )
