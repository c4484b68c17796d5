"""Runnable jobs: each takes a Spark session and the folder of raw tables.

These are the entry points a scheduler calls (``job(spark, root)``).  Dated
jobs use the season's default run date (``config.DEFAULT_RUN_DATE``) and its
training as-of date unless called with other dates; jobs that write output
write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.operators import attendance as A
from enrolcast.operators import cohort as K
from enrolcast.operators import events as E
from enrolcast.operators import features as X
from enrolcast.operators import geo as G
from enrolcast.operators import metrics as M
from enrolcast.operators import models as MD
from enrolcast.operators import sampling as S
from enrolcast.operators import stumps as B
from enrolcast.operators import boosting as BT
from enrolcast.operators import trees as TT
from enrolcast.operators import tuning as TU
from enrolcast.operators.explain import explain_trees
from enrolcast.plans import audits as AU
from enrolcast.plans import comparison as CM
from enrolcast.plans import forecast as P
from enrolcast.plans import reports as RP
from enrolcast.plans import scoring as SC
from enrolcast.plans import training as TR
from enrolcast.sources import sinks
from enrolcast.sources import tables as T
from enrolcast.sources.schemas import ENRICHED_TRAINING_SCHEMA
from enrolcast.streaming import jobs as ST

AS_OF = C.DEFAULT_AS_OF
RUN_DATE = C.DEFAULT_RUN_DATE


def _t(spark: SparkSession, root: str) -> T.Tables:
    return T.Tables(spark, root)


# ------------------------------------------------------------------ sources


def raw_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return T.raw_load_audit(spark, root)


# ------------------------------------------------------------------ cohort


def accepted_cohort(spark: SparkSession, root: str) -> DataFrame:
    return K.accepted_cohort(_t(spark, root).students)


def eligible_applications(spark: SparkSession, root: str) -> DataFrame:
    return K.eligible_applications(_t(spark, root).applications)


def first_offer_date(spark: SparkSession, root: str) -> DataFrame:
    return K.first_offer_date(_t(spark, root).offers)


def cohort_join(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return K.cohort_join(t.students, t.contacts, t.applications, t.offers)


def distinct_parent_contacts(spark: SparkSession, root: str) -> DataFrame:
    return K.distinct_parent_contacts(_t(spark, root).contacts)


def rank_matched_priority(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return K.rank_matched_priority(t.students, t.contacts, t.applications, t.offers, t.priorities)


def enrich_dimensions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return K.enrich_dimensions(t.students, t.contacts, t.applications, t.offers, t.schools, t.manual_lists)


def channel_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows with their dimensions and marketing channel, before any date filter."""
    t = _t(spark, root)
    rows = K.cohort_rows(t.students, t.contacts, t.applications, t.offers)
    return K.with_channel(K.join_dimensions(rows, t.schools, t.manual_lists, t.contacts))


def attribute_channel(spark: SparkSession, root: str) -> DataFrame:
    return channel_rows(spark, root).select(
        "student_id", "esd_id", "application_id", "recruiter_full_name", "utm_source_bucketing"
    )


def asof_cohort_filter(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.asof_filter(channel_rows(spark, root), as_of).select(
        "student_id", "esd_id", "application_id", "first_offer_date", "utm_source_bucketing"
    )


def exclude_segment(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    rows = K.asof_filter(channel_rows(spark, root), as_of)
    return K.exclude_segment(rows).select(
        "student_id", "esd_id", "application_id", "first_offer_date", "accepted_school"
    )


def cohort_indicator_flags(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return K.cohort_indicator_flags(t.students, t.contacts, t.applications, t.offers, t.priorities, as_of)


# ------------------------------------------------------------------ attendance


def days_active(spark: SparkSession, root: str) -> DataFrame:
    return A.days_active(_t(spark, root).attendance)


def attendance_by_week(spark: SparkSession, root: str) -> DataFrame:
    return A.attendance_by_week(_t(spark, root).attendance)


def early_yield_signal(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return RP.early_yield_signal(_t(spark, root), as_of)


def retention_label(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return A.retention_label(t.attendance, t.enrolment)


def cohort_yield_label(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = K.cohort_join(t.students, t.contacts, t.applications, t.offers)
    return A.join_yield(rows, A.retention_label(t.attendance, t.enrolment)).select(
        "student_id", "esd_id", "application_id", "yield"
    )


def approx_active_scholars(spark: SparkSession, root: str) -> DataFrame:
    return A.active_scholars_by_month(_t(spark, root).attendance)


def observed_yield_asof(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of accepted offers (made by the as-of date) that became five-day enrolments, by school."""
    t = _t(spark, root)
    rows = K.cohort_rows(t.students, t.contacts, t.applications, t.offers)
    rows = rows.filter(F.col("first_offer_date") <= F.lit(as_of))
    rows = rows.join(K.school_names(t.schools), F.col("account_school__c") == F.col("school_id"), "left")
    rows = A.join_yield(rows, A.retention_label(t.attendance, t.enrolment))
    return M.rate_by(rows, ["accepted_school"])


# ------------------------------------------------------------------ events


def registration_parent_ids(spark: SparkSession, root: str) -> DataFrame:
    return E.registration_parent_ids(_t(spark, root).registrations)


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    return E.classify_events(_t(spark, root).registrations)


def event_flags(spark: SparkSession, root: str) -> DataFrame:
    return E.event_flags(_t(spark, root).registrations)


def first_event_time(spark: SparkSession, root: str) -> DataFrame:
    return E.first_event_time(_t(spark, root).registrations)


def engagement_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return E.engagement_rollup(K.eligible_applications(t.applications), t.registrations).select(
        "application_name",
        "parent_key",
        "orientation_rsvp",
        "orientation_checkin",
        "community_support_day",
        "new_family_day",
        "virtual_event_attended",
        "in_person_event_rsvp",
        "in_person_event_attended",
        "orientation_rsvp_date",
        "orientation_check_in_time",
    )


def manual_checkin_override(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = K.cohort_rows(t.students, t.contacts, t.applications, t.offers)
    rows = E.join_rollup(rows, E.engagement_rollup(K.eligible_applications(t.applications), t.registrations))
    known = t.contacts.select(F.col("id").alias("checkin_parent")).distinct()
    checkins = K.checkin_list(t.manual_lists).join(known, "checkin_parent", "left_semi")
    return E.apply_checkin_override(rows, checkins, "parent_id").select(
        "student_id", "esd_id", "application_id", "orientation_rsvp", "orientation_checkin", "total_orientation_rsvps"
    )


def _stream_folder(spark: SparkSession, folder: str | None) -> str:
    """Where a stream keeps its table and progress; a run with the same folder goes on where the last one stopped."""
    return folder or sinks.fresh_folder(spark, "streams")


def event_flags_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return ST.event_flags_stream(spark, root, _stream_folder(spark, folder))


def days_active_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return ST.days_active_stream(spark, root, _stream_folder(spark, folder))


def retention_label_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return ST.retention_label_stream(spark, root, _stream_folder(spark, folder), _t(spark, root).enrolment)


# ------------------------------------------------------------------ plans


def training_basetable(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return TR.training_basetable(_t(spark, root), as_of)


def scoring_basetable(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return SC.scoring_basetable(_t(spark, root).current_offers, run_date)


def enrich_open_offers(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return SC.enrich_open_offers(_t(spark, root), run_date)


def enrich_training_cohort(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return TR.enrich_training_cohort(_t(spark, root), as_of)


def experiment_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return TR.experiment_table(_t(spark, root), as_of)


def yield_by_channel(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return M.rate_by(TR.training_basetable(_t(spark, root), as_of), ["utm_source_bucketing"])


ENGAGEMENT_FLAGS = (
    "uniform_ordered",
    "accepted_first_rank",
    "had_enrolled_sib",
    "orientation_rsvp",
    "total_orientation_rsvps",
    "orientation_checkin",
    "virtual_event_attended",
    "in_person_event_attended",
    "new_family_day",
    "community_support_day",
)


def engagement_yield(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Observed enrolment rate of the training cohort for each value of each 0/1 engagement flag.

    The flags are stacked into (flag, value) pairs and counted in one grouped
    aggregation, so the cohort is scanned once for all flags.
    """
    rows = TR.training_basetable(_t(spark, root), as_of)
    pairs = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in ENGAGEMENT_FLAGS])
    stacked = rows.select("yield", F.explode(pairs).alias("p")).select("p.flag", "p.value", "yield")
    return M.rate_by(stacked, ["flag", "value"])


def engagement_leakage(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return RP.engagement_leakage(_t(spark, root), as_of)


def observed_rate(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return M.rate_by(TR.enrich_training_cohort(_t(spark, root), as_of), ["school", "scholar_grade"])


# ------------------------------------------------------------------ location


def impute_coordinates(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root).students
    return s.select(
        "id",
        R.impute_latitude("students_home__latitude__s").alias("latitude"),
        R.impute_longitude("students_home__longitude__s").alias("longitude"),
    )


def nearest_tract(spark: SparkSession, root: str) -> DataFrame:
    return G.nearest_tract(impute_coordinates(spark, root), _t(spark, root).tracts)


def expand_aliases(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return G.expand_aliases(t.tracts, t.schools)


def commute_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return G.commute_matrix(t.tracts, t.schools)


def _student_commutes(t: T.Tables, fill_missing: bool = True) -> DataFrame:
    s = t.students.select(
        "id",
        "best_ever_cy_assignment__c",
        R.impute_latitude("students_home__latitude__s").alias("latitude"),
        R.impute_longitude("students_home__longitude__s").alias("longitude"),
    )
    s = G.nearest_tract(s, t.tracts)
    offers = t.offers.select(F.col("id").alias("__offer"), F.col("account_school__c").alias("__school_id"))
    s = s.join(offers, F.col("best_ever_cy_assignment__c") == F.col("__offer"), "left")
    s = s.join(K.school_names(t.schools), F.col("__school_id") == F.col("school_id"), "left")
    s = s.withColumnRenamed("accepted_school", "school")
    return G.commute_lookup(s, G.commute_matrix(t.tracts, t.schools), "school", fill_missing=fill_missing)


def commute_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _student_commutes(_t(spark, root)).select("id", "boro_int", "census_tract_int", "school", "commute_time")


def commute_match_audit(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return RP.commute_match_audit(_t(spark, root), run_date)


def log_commute_terms(spark: SparkSession, root: str) -> DataFrame:
    rows = X.log_commute_terms(_student_commutes(_t(spark, root)))
    return rows.select("id", "commute_time", "intercept", "log_commute", "log_commute_square", "log_commute_third")


def collapse_categories(spark: SparkSession, root: str) -> DataFrame:
    s = _t(spark, root).schools
    return s.select("id", "name", R.collapse_school("name").alias("school_group"))


def grade_features(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).applications.select("id", F.col("current_grade__c").alias("grade"))
    return X.grade_features(a).select("id", "grade", "scholar_grade", "es_school", "ms_school")


def valid_grade_filter(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root).applications.select("id", F.col("current_grade__c").alias("grade"))
    return X.valid_grade_filter(a)


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    co = _t(spark, root).current_offers
    return X.complete_cases(co).select("id", "round_app_name", "grade_applying_for", "best_offer_rank")


# ------------------------------------------------------------------ features and sampling


def select_features(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return X.select_features(TR.enrich_training_cohort(_t(spark, root), as_of))


def index_categories(spark: SparkSession, root: str, as_of: dt.date = AS_OF, run_date: dt.date = RUN_DATE) -> DataFrame:
    t = _t(spark, root)
    train = B.pin(X.select_features(TR.enrich_training_cohort(t, as_of)), reliable=True)
    score = SC.enrich_open_offers(t, run_date).select("round_app_id", "school", "scholar_grade")
    score = X.with_level(score, "school", X.fit_vocabulary(train, "school"), "school_index")
    score = X.with_level(score, "scholar_grade", X.fit_vocabulary(train, "scholar_grade"), "grade_index")
    return score.select("round_app_id", "school", "school_index", "scholar_grade", "grade_index")


def _experiment_one_hot(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """The experiment table with one-hot schools and channels."""
    exp = B.pin(TR.experiment_table(_t(spark, root), as_of), reliable=True)
    out = X.with_one_hot(exp, "school", X.fit_vocabulary(exp, "school"), "school_onehot")
    return X.with_one_hot(out, "utm_source_bucketing", X.fit_vocabulary(exp, "utm_source_bucketing"), "channel_onehot")


def one_hot_encode(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _experiment_one_hot(spark, root, as_of).select("id", "school_onehot", "channel_onehot")


def assemble_features(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return X.assemble_flags(TR.experiment_table(_t(spark, root), as_of))


def holdout_split(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    cohort = B.pin(TR.enrich_training_cohort(_t(spark, root), as_of), reliable=True)
    return S.holdout_split(cohort).select("id", "yield", "split")


def stratified_folds(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    exp = B.pin(TR.experiment_table(_t(spark, root), as_of), reliable=True)
    return S.stratified_folds(exp, 5, 0).select("id", "yield", "fold")


def repeated_folds(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    cohort = B.pin(TR.enrich_training_cohort(_t(spark, root), as_of), reliable=True)
    train = S.holdout_split(cohort).filter(F.col("split") == "train").drop("split")
    return S.repeated_folds(train, 10, 10, 0).select("id", "repeat", "fold")


# ------------------------------------------------------------------ boosting


def fit_boosted_trees(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.fit_production_model(_t(spark, root), as_of).cache()


def fit_penalised_stumps(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return P.fit_production_model(_t(spark, root), as_of, B.BoostingParams.production().deterministic()).cache()


def _leafwise(spark: SparkSession, root: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The eight-leaf model and the held-out rows of its cohort."""
    split = S.holdout_split(B.pin(TR.enrich_training_cohort(_t(spark, root), as_of), reliable=True))
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    return TT.fit_trees(train, B.BoostingParams(**C.LEAFWISE_PARAMS), C.LEAFWISE_PREDICTORS, C.LEAFWISE_CATEGORICAL), test


def fit_leafwise_trees(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _leafwise(spark, root, as_of)[0]


def explain_leafwise_trees(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How far every predictor moved each held-out offer's forecast under the eight-leaf model."""
    model, test = _leafwise(spark, root, as_of)
    return explain_trees(test, model, C.LEAFWISE_PREDICTORS)


def model_comparison(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every enrolment model on the same held-out offers, the best one marked."""
    return CM.model_comparison(_t(spark, root), as_of)


def tune_boosting_cv(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Repeated 10 x 10 cross-validation of the production set and variations of one parameter group each."""
    train = P.training_split(_t(spark, root), as_of).filter(F.col("split") == "train")
    feats = X.select_features(train)
    feats = feats.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else feats.persist()
    # The row id only tells equal rows apart; folds depend on the values.
    feats = feats.withColumn("__rid", F.monotonically_increasing_id())
    folds = S.repeated_folds(feats, 10, 10, 0, hash_columns=[c for c in feats.columns if c != "__rid"])
    return TU.tune(folds, B.BoostingParams.production())


def _scoring_model(spark: SparkSession, root: str):
    t = _t(spark, root)
    model = P.fit_production_model(t, AS_OF)
    return t, B.StumpModel.from_table(model), model


def score_probability(spark: SparkSession, root: str) -> DataFrame:
    t, m, _ = _scoring_model(spark, root)
    return B.score(SC.enrich_open_offers(t, RUN_DATE), m)


def feature_attribution(spark: SparkSession, root: str) -> DataFrame:
    t, m, _ = _scoring_model(spark, root)
    return B.feature_attribution(SC.enrich_open_offers(t, RUN_DATE), m)


def top_drivers(spark: SparkSession, root: str) -> DataFrame:
    t, m, _ = _scoring_model(spark, root)
    return B.top_drivers(SC.enrich_open_offers(t, RUN_DATE), m)


def split_importance(spark: SparkSession, root: str) -> DataFrame:
    _, _, model = _scoring_model(spark, root)
    return B.split_importance(model)


def _scored_holdout(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """The held-out quarter of the cohort, scored by the production model fitted on the rest."""
    split = S.holdout_split(B.pin(TR.enrich_training_cohort(_t(spark, root), as_of), reliable=True))
    model = BT.fit_stumps(X.select_features(split.filter(F.col("split") == "train")))
    return B.with_scores(split.filter(F.col("split") == "test"), B.StumpModel.from_table(model))


def holdout_calibration(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rows, mean predicted probability and observed rate of the held-out quarter per occurring band."""
    banded = _scored_holdout(spark, root, as_of).withColumn("yield_bucket", R.probability_band("probability"))
    return banded.groupBy("yield_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("predicted_rate"),
        F.avg(F.col("yield").cast("double")).alias("observed_rate"),
    )


def forecast_calibration(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return RP.calibration(_scored_holdout(spark, root, as_of))


def forecast_bias_audit(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Groups of families that the production model over- or underrates, on held-out offers."""
    return AU.bias_audit(_scored_holdout(spark, root, as_of))


def out_of_time_test(
    spark: SparkSession, root: str, dates: Sequence[dt.date] = (dt.date(2023, 3, 11), dt.date(2023, 4, 11), dt.date(2023, 5, 11))
) -> DataFrame:
    """The production model on offers made after its training date."""
    return AU.out_of_time_test(_t(spark, root), dates)


def offer_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Offers accepted, given up, unclaimed and filled, by school and grade."""
    return AU.offer_funnel(_t(spark, root))


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows with a doubtful enrolment label, and why."""
    return AU.label_audit(_t(spark, root))


def season_outlook(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return RP.season_outlook(_t(spark, root), run_date)


def forecast_series(
    spark: SparkSession,
    root: str,
    run_dates: Sequence[dt.date] = (RUN_DATE - dt.timedelta(14), RUN_DATE - dt.timedelta(7), RUN_DATE),
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Weekly forecasts in one dated table; name ``output_dir`` to keep it for later sessions."""
    return RP.forecast_series(_t(spark, root), run_dates, output_dir or sinks.fresh_folder(spark, "series"), resume)


def yield_forecast(
    spark: SparkSession,
    root: str,
    run_date: dt.date = RUN_DATE,
    output_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Nightly forecast for ``run_date``.

    Writes one ``ds`` partition under ``output_dir`` (default: the shared
    folder's ``predictions``) and returns it; with ``dry_run`` returns the
    rows without writing.
    """
    out = None if dry_run else (output_dir or sinks.shared_folder(spark, "predictions"))
    return P.run_forecast(_t(spark, root), run_date, output_dir=out, dry_run=dry_run)


def train_score_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    train = X.select_features(TR.enrich_training_cohort(t, AS_OF))
    score = X.select_features(SC.enrich_open_offers(t, RUN_DATE), key="round_app_id", target=None)
    numeric = [p for p in C.PREDICTORS if p not in C.CATEGORICAL_PREDICTORS]
    return M.predictor_drift(train, score, numeric, ["school", "scholar_grade"])


# ------------------------------------------------------------------ snapshots


def _written_snapshot(spark: SparkSession, root: str, as_of: dt.date) -> str:
    """A new CSV folder with the enriched training cohort; runs never share one."""
    path = sinks.fresh_folder(spark, "snapshots", f"training_{as_of.isoformat()}")
    sinks.write_csv_snapshot(TR.enrich_training_cohort(_t(spark, root), as_of), path)
    return path


def training_snapshot_csv(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Save the enriched training cohort as CSV; returns the rows as the folder holds them."""
    return sinks.read_csv_table(spark, _written_snapshot(spark, root, as_of), ENRICHED_TRAINING_SCHEMA)[0]


def read_basetable_csv(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Load a CSV base table under its schema; lines that do not fit are kept beside it as JSON."""
    path = _written_snapshot(spark, root, as_of)
    rows, rejected = sinks.read_csv_table(spark, path, ENRICHED_TRAINING_SCHEMA)
    rejected.write.json(f"{path}_rejected")
    return rows


# ------------------------------------------------------------------ alternative models


def fit_linear(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return MD.fit_linear(TR.experiment_table(_t(spark, root), as_of))


def fit_bayesian_linear(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return MD.fit_bayesian_linear(TR.experiment_table(_t(spark, root), as_of))


def fit_logistic(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    exp = _experiment_one_hot(spark, root, as_of)
    base = [*C.BEHAVIOUR_FLAGS, "scholar_grade", "commute_time"]
    rows = exp.withColumn(
        "__x",
        array_to_vector(
            F.concat(F.array(*[F.col(c).cast("double") for c in base]), *[F.col(c).cast("array<double>") for c in ("channel_onehot", "school_onehot")])
        ),
    )
    return MD.logistic_probabilities(rows, "__x")


def fit_mlp(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Both network layouts, trained on 80% of the experiment table and scored on the rest."""
    exp = S.holdout_split(B.pin(TR.experiment_table(_t(spark, root), as_of), reliable=True), 0.20, 42)
    train, test = exp.filter(F.col("split") == "train"), exp.filter(F.col("split") == "test")
    schools = X.fit_vocabulary(train, "school")
    wide_cols = ["accepted_first_rank", "had_enrolled_sib", "scholar_grade", "commute_time"]
    x = array_to_vector(
        F.concat(F.array(*[F.col(c).cast("double") for c in wide_cols]), F.col("school_onehot").cast("array<double>"))
    )
    inputs = [X.with_one_hot(part, "school", schools, "school_onehot").withColumn("__x", x) for part in (train, test)]
    wide = MD.mlp_probabilities(*inputs, "__x", [64, 128, 128, 128])
    wide = wide.select(F.lit("wide").alias("layout"), "id", "yield", "probability")
    net, _, _ = MD.train_flag_network(MD.flag_patterns(train), seed=42)
    flags = test.select(F.lit("flags").alias("layout"), "id", "yield", net.column(C.BEHAVIOUR_FLAGS).alias("probability"))
    return wide.unionByName(flags)


def best_checkpoint(spark: SparkSession, root: str, as_of: dt.date = AS_OF, epochs: int = 250) -> DataFrame:
    folds = S.stratified_folds(TR.experiment_table(_t(spark, root), as_of), 5, 0)
    patterns = MD.flag_patterns(folds, group="fold")
    train = [r for r in patterns if r["fold"] != 0]
    valid = [r for r in patterns if r["fold"] == 0]
    _, history, best = MD.train_flag_network(train, epochs=epochs, validation=valid)
    best_epoch = best[1] if best else None
    rows = [(i + 1, float(a), (i + 1) == best_epoch) for i, a in enumerate(history)]
    return spark.createDataFrame(rows, "epoch int, validation_accuracy double, is_best boolean")


def cv_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    folds = S.stratified_folds(TR.experiment_table(_t(spark, root), as_of), k, 0)
    patterns = MD.flag_patterns(folds, group="fold")
    rows = []
    accs = []
    for fold in range(k):
        net, _, _ = MD.train_flag_network([r for r in patterns if r["fold"] != fold], seed=fold)
        held = [r for r in patterns if r["fold"] == fold]
        x, pos, neg = MD._arrays(held, C.BEHAVIOUR_FLAGS)
        acc = MD.pattern_accuracy(net, x, pos, neg)
        accs.append(acc)
        rows.append((fold, int((pos + neg).sum()), acc, None))
    mean = sum(accs) / k
    dev = (sum((a - mean) ** 2 for a in accs) / k) ** 0.5
    rows.append((None, int(sum(r[1] for r in rows)), mean, dev))
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double, deviation double")
