"""Streaming jobs: a feed split into files, stopped half-way and resumed, equals the batch result."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskfold.operators import trips as trip_ops
from riskfold.plans import bureau_jobs, model_jobs, trip_reports
from riskfold.plans.loan_jobs import requests
from riskfold.schemas import BIKE_TRIPS
from riskfold.streaming import jobs as st


def split_feed(source_folder: str, table: str, order: str, parts: int, landing: str) -> list[str]:
    """Write ``table`` sorted by ``order`` as ``parts`` files ``<table>-NNN.parquet``; return paths."""
    data = pq.read_table(os.path.join(source_folder, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{table}-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(data.slice(i * step, step), path + ".tmp")
    return paths


def arrive(paths):
    for p in paths:
        os.rename(p + ".tmp", p)


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def trip_feed(odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return landing, split_feed(odd, "bike_trips", "ingested_at", 4, landing)


def test_valid_trips_resume_without_loss_or_repeat(spark, odd, trip_feed, scratch):
    landing, files = trip_feed
    root = os.path.join(scratch, "job")
    arrive(files[:2])
    st.run_available(st.start_valid_trips(spark, landing, root, files_per_batch=1))
    arrive(files[2:])
    st.run_available(st.start_valid_trips(spark, landing, root, files_per_batch=1))
    st.run_available(st.start_valid_trips(spark, landing, root, files_per_batch=1))
    got = st.read_sink(spark, root, BIKE_TRIPS)
    assert multiset(got) == multiset(trip_reports.valid_trips(spark, odd))


def test_running_counts_count_late_records(spark, odd, trip_feed, scratch):
    landing, files = trip_feed
    months, days = os.path.join(scratch, "months"), os.path.join(scratch, "days")
    arrive(files[:1])
    st.run_available(st.start_monthly_trip_counts(spark, landing, months, files_per_batch=1))
    st.run_available(st.start_weekday_durations(spark, landing, days, files_per_batch=1))
    arrive(files[1:])
    st.run_available(st.start_monthly_trip_counts(spark, landing, months, files_per_batch=1))
    st.run_available(st.start_weekday_durations(spark, landing, days, files_per_batch=1))
    st.run_available(st.start_monthly_trip_counts(spark, landing, months, files_per_batch=1))
    assert multiset(st.read_result_table(spark, months)) == multiset(trip_reports.monthly_trip_counts(spark, odd))
    got = {r["day_of_week"]: (r["avg_trip_duration_minutes"], r["trip_count"]) for r in st.read_result_table(spark, days).collect()}
    exp = {r["day_of_week"]: (r["avg_trip_duration_minutes"], r["trip_count"]) for r in trip_reports.weekday_duration_table(spark, odd).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][1] == exp[k][1] and got[k][0] == pytest.approx(exp[k][0])


def test_bureau_stream_drops_repeats_and_resumes(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = split_feed(odd, "bureau_reports", "pulled_at", 3, landing)
    root = os.path.join(scratch, "job")
    arrive(files[:1])
    st.run_available(st.start_bureau_features(spark, landing, root, files_per_batch=1))
    arrive(files[1:])
    st.run_available(st.start_bureau_features(spark, landing, root, files_per_batch=1))
    got = st.read_bureau_features(spark, root)
    assert got.count() == got.select("pull_id").distinct().count()
    assert multiset(got) == multiset(bureau_jobs.bureau_features(spark, odd))
    rejected = st.read_bureau_quarantine(spark, root)
    assert rejected.select("pull_id").distinct().count() == bureau_jobs.bureau_payload_quarantine(spark, odd, os.path.join(scratch, "q")).count()


def test_request_scoring_stream_matches_batch(spark, medium, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = split_feed(medium, "loan_requests", "received_at", 3, landing)
    model = model_jobs.full_model(spark, medium)
    root = os.path.join(scratch, "job")
    arrive(files[:2])
    st.run_available(st.start_request_scoring(spark, landing, model, root, files_per_batch=1))
    arrive(files[2:])
    st.run_available(st.start_request_scoring(spark, landing, model, root, files_per_batch=1))
    from riskfold.plans.stream_jobs import SCORED_REQUESTS
    from riskfold.operators.model import score_loans

    got = st.read_sink(spark, root, SCORED_REQUESTS)
    assert multiset(got) == multiset(score_loans(model, requests(spark, medium)))


def test_trip_operators_accept_streams(spark, odd):
    stream = st.table_stream(spark, odd, "bike_trips", BIKE_TRIPS)
    assert stream.isStreaming
    assert trip_ops.valid_trips(stream).isStreaming
    assert trip_ops.monthly_trip_counts(stream).filter(F.col("trip_count") > 0).isStreaming
