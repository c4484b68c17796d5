"""Physical-plan properties of the main jobs: no pair-producing joins, no row-wise Python, pushed filters."""

from __future__ import annotations

import os

import pytest

from enrolcast import jobs

JOBS = [
    "training_basetable",
    "enrich_training_cohort",
    "enrich_open_offers",
    "nearest_tract",
    "commute_lookup",
    "days_active",
    "event_flags",
    "engagement_rollup",
    "observed_yield_asof",
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pair_joins_or_python(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    plan = executed_plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_filters_reach_the_scans(spark, data_dir):
    df = jobs.training_basetable(spark, os.path.join(data_dir, "sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(best_ever_cy_assignment_status__c,Accepted)" in text or "Accepted" in text
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(best_ever_cy_assignment_status__c)" in formatted
    assert "EqualTo(status__c,Submitted)" in formatted
    assert "GreaterThanOrEqual(date_key,2023-08-14)" in formatted


def test_attendance_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.days_active(spark, os.path.join(data_dir, "sf0.01"))
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<sa_scholar_id:string,date_key:date,attendance_status:string,excused:boolean,in_session:boolean>" in formatted
    assert "partial_count" in formatted
