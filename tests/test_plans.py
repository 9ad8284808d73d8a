"""Physical plans: scans read only the needed columns, no Python runs per row, few shuffles."""

from __future__ import annotations

import pytest

from riskfold.plans import bureau_jobs, loan_jobs, trip_reports

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        trip_reports.valid_trips,
        trip_reports.longest_avg_weekday,
        trip_reports.busiest_month,
        trip_reports.extreme_trips,
        trip_reports.approx_trip_duration_quantiles,
        bureau_jobs.bureau_features,
        bureau_jobs.latest_bureau_features,
        bureau_jobs.telephone_history_rows,
        bureau_jobs.bureau_pull_summary,
        loan_jobs.imputation_plan,
        loan_jobs.class_modes,
        loan_jobs.encode_categories,
        loan_jobs.unseen_levels_in_requests,
        loan_jobs.smart_impute,
    ],
)
def test_no_python_in_plans(spark, medium, job):
    plan = plan_of(job(spark, medium))
    assert not any(node in plan for node in PYTHON_NODES)


def test_trip_report_scans_only_needed_columns(spark, medium):
    plan = plan_of(trip_reports.longest_avg_weekday(spark, medium))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan
    for unused in ["bike_id", "rider_type", "end_time", "start_station_name", "ingested_at"]:
        assert all(unused not in line for line in scan), unused


def test_bureau_features_do_not_read_pull_time(spark, medium):
    plan = plan_of(bureau_jobs.bureau_features(spark, medium))
    scan = [line for line in plan.splitlines() if "Scan parquet" in line]
    assert scan and all("pulled_at" not in line for line in scan)


def test_filters_reach_the_trip_scan(spark, medium):
    plan = plan_of(trip_reports.valid_trips(spark, medium))
    assert "PushedFilters: [IsNotNull(end_station_id), IsNotNull(end_station_name)" in plan


def test_history_rows_shuffle_once(spark, medium):
    plan = plan_of(bureau_jobs.enquiry_history_rows(spark, medium))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Exchange") == 1
