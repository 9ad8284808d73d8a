"""Trip report jobs over the ``bike_trips`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import trips as ops
from riskfold.session import output_path
from riskfold.sources import read_table, read_trips, table_path, write_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, table_path(folder, "bike_trips"))


def valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips the reports count: completed, both stations known, not a round trip."""
    return ops.valid_trips(_trips(spark, folder))


def longest_avg_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday on which valid trips last longest on average."""
    return ops.longest_avg_weekday(_trips(spark, folder))


def busiest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar month with the most valid trips."""
    return ops.busiest_month(_trips(spark, folder))


def extreme_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and shortest valid trip with both ranks."""
    return ops.extreme_trips(_trips(spark, folder))


def weekday_duration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean duration and count of valid trips for every weekday."""
    return ops.weekday_duration_table(_trips(spark, folder))


def monthly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trip count for every month."""
    return ops.monthly_trip_counts(_trips(spark, folder))


def approx_trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of valid trip duration per weekday."""
    return ops.trip_duration_quantiles(_trips(spark, folder))


def dedupe_trips(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the trip table with one row per trip id and return the written table."""
    out = out_path or output_path(spark, "tables", "trips_deduplicated", folder)
    write_table(ops.dedupe_trips(_trips(spark, folder)), out)
    return read_table(spark, out)


def station_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes leaving and reaching each station per day, to plan where bikes must be moved."""
    return ops.station_daily_balance(_trips(spark, folder))


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes moved between stations without a trip, per pair of stations and day."""
    return ops.bike_relocations(_trips(spark, folder))
