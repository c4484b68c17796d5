"""The nightly forecast: fit on last year's cohort, score this year's open offers.

Two lazy plans meet at a small model table: the training cohort (persisted
while the booster runs its rounds) and the scoring rows, which are scored,
adjusted, explained and banded by Column expressions compiled from the
model, and written to one ``ds`` partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.operators import boosting as BT
from enrolcast.operators import features as X
from enrolcast.operators import sampling as S
from enrolcast.operators import stumps as B
from enrolcast.plans.scoring import enrich_open_offers
from enrolcast.plans.training import enrich_training_cohort
from enrolcast.sources import sinks
from enrolcast.sources.tables import Tables

OUTPUT_COLUMNS = (
    "individual__c",
    "round_app_id",
    "round_app_name",
    "application_date",
    "future_accepted_school__school_name",
    "future_grade",
    "students_home__latitude__s",
    "students_home__longitude__s",
    "address__c",
    "city__c",
    "zip_code__c",
    "gender__c",
    "how_did_you_hear_about_us__c",
    "parent_id",
    "parent_uuid",
    "preference_structure_verbiage",
    "boro_int",
    "census_tract_int",
    "commute_time",
    "program_rank",
    "verified_parent",
    "probability_attending_5_days",
    "days_since_offer",
    "had_enrolled_sib",
    "summer_intensive",
    "first_driver",
    "second_driver",
    "third_driver",
    "yield_bucket",
    "ds",
)


def lookback(run_date: dt.date, days: int = C.LOOKBACK_DAYS) -> dt.date:
    """Training as-of date: the run date minus a fixed number of days (not a calendar year)."""
    return run_date - dt.timedelta(days=days)


def conform_output(
    rows: DataFrame,
    run_date: dt.date,
    probability_col: str = "adjusted",
    band_col: str = "yield_bucket",
    drivers: tuple[str, str, str] | None = ("first_driver", "second_driver", "third_driver"),
) -> DataFrame:
    """Lay scored open-offer rows out in the fixed 30-column format.

    Scores stay on their own row, so no join is needed; placeholders are
    typed NULL strings.
    """
    null = F.lit(None).cast("string")
    d = [F.col(c) if drivers else null for c in (drivers or ("", "", ""))]
    return rows.select(
        null.alias("individual__c"),
        "round_app_id",
        "round_app_name",
        "application_date",
        F.col("school").alias("future_accepted_school__school_name"),
        F.col("grade").alias("future_grade"),
        "students_home__latitude__s",
        "students_home__longitude__s",
        null.alias("address__c"),
        null.alias("city__c"),
        null.alias("zip_code__c"),
        null.alias("gender__c"),
        null.alias("how_did_you_hear_about_us__c"),
        "parent_id",
        null.alias("parent_uuid"),
        "preference_structure_verbiage",
        "boro_int",
        "census_tract_int",
        "commute_time",
        "program_rank",
        null.alias("verified_parent"),
        F.col(probability_col).cast("double").alias("probability_attending_5_days"),
        "days_since_offer",
        "had_enrolled_sib",
        "summer_intensive",
        d[0].alias("first_driver"),
        d[1].alias("second_driver"),
        d[2].alias("third_driver"),
        F.col(band_col).alias("yield_bucket"),
        F.lit(run_date).alias("ds"),
    )


def training_split(t: Tables, as_of: dt.date, test_fraction: float = 0.25, seed: int = 0) -> DataFrame:
    """Enriched training cohort with its seeded train/test split."""
    return S.holdout_split(enrich_training_cohort(t, as_of), test_fraction, seed)


def fit_production_model(t: Tables, as_of: dt.date, params: B.BoostingParams | None = None) -> DataFrame:
    """Production stump model fitted on the 'train' part of the cohort.

    The enriched cohort is pinned once (checkpointed to the shared folder when
    the session names one), so the split quantile, binning and boosting never
    recompute the cohort joins.
    """
    cohort = B.pin(enrich_training_cohort(t, as_of), reliable=True)
    try:
        split = S.holdout_split(cohort, 0.25, 0)
        train = X.select_features(split.filter(F.col("split") == "train"))
        return BT.fit_stumps(train, params=params).cache()
    finally:
        cohort.unpersist()


def score_open_offers(t: Tables, run_date: dt.date, model: DataFrame) -> DataFrame:
    """Open offers with probability, adjusted probability, band and the three drivers."""
    m = B.StumpModel.from_table(model)
    rows = B.with_scores(enrich_open_offers(t, run_date), m)
    rows = rows.withColumn("__top", B.top_drivers_column())
    rows = rows.withColumns(
        {
            "adjusted": R.segment_adjust("probability", "scholar_grade"),
            "first_driver": F.col("__top")[0],
            "second_driver": F.col("__top")[1],
            "third_driver": F.col("__top")[2],
        }
    )
    return rows.withColumn("yield_bucket", R.probability_band("adjusted")).drop("__top", "__attr")


def run_forecast(
    t: Tables,
    run_date: dt.date,
    output_dir: str | None = None,
    dry_run: bool = False,
    params: B.BoostingParams | None = None,
) -> DataFrame:
    """Refit, score and write one dated prediction partition.

    With ``dry_run`` the rows are returned unwritten.  Otherwise they are
    written to ``output_dir`` partitioned by ``ds``; a rerun for the same
    date replaces only that date, and the written partition is returned.
    """
    model = fit_production_model(t, lookback(run_date), params)
    out = conform_output(score_open_offers(t, run_date, model), run_date)
    if dry_run:
        return out
    if output_dir is None:
        raise ValueError("output_dir is required unless dry_run is set")
    history = sinks.merge_into_history(out, output_dir, [run_date])
    return history.where(F.col("ds") == F.lit(run_date)).select(*OUTPUT_COLUMNS)
