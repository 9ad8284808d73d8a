"""Streaming jobs of ``(spark, folder)``: drain the feed in ``folder`` and return the result table.

Each job runs with an ``availableNow`` trigger, so it processes everything that has
arrived and stops; run again on the same table, it finds nothing new, and on a
replaced table it starts anew.  The returned DataFrame reads the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.plans.model_jobs import full_model
from riskfold.streaming import jobs as st

SCORED_REQUESTS = T.StructType(
    schemas.LOAN_REQUESTS.fields
    + [T.StructField("Prediction", T.IntegerType()), T.StructField("Probability_Default", T.DoubleType())]
)


def stream_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Forward valid trips from the trip feed to a clean trip table."""
    root = st.stream_root(spark, "valid_trips", folder, "bike_trips")
    st.run_available(st.start_valid_trips(spark, folder, root))
    return st.read_sink(spark, root, schemas.BIKE_TRIPS)


def stream_monthly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-month valid trip counts kept current from the trip feed."""
    root = st.stream_root(spark, "monthly_trip_counts", folder, "bike_trips")
    st.run_available(st.start_monthly_trip_counts(spark, folder, root))
    return st.read_result_table(spark, root)


def stream_weekday_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per-weekday mean duration and count kept current from the trip feed."""
    root = st.stream_root(spark, "weekday_durations", folder, "bike_trips")
    st.run_available(st.start_weekday_durations(spark, folder, root))
    return st.read_result_table(spark, root)


def stream_bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau features computed as pulls arrive, one row per distinct report pull."""
    root = st.stream_root(spark, "bureau_features", folder, "bureau_reports")
    st.run_available(st.start_bureau_features(spark, folder, root))
    return st.read_bureau_features(spark, root)


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Loan requests scored as they arrive with the stored default model."""
    model = full_model(spark, folder)
    root = st.stream_root(spark, "score_requests", folder, "loan_requests")
    st.run_available(st.start_request_scoring(spark, folder, model, root))
    return st.read_sink(spark, root, SCORED_REQUESTS)
