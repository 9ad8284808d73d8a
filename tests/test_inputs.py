"""Inputs as they arrive: folders of part files, replaced tables, late pulls, broken JSON, CSV exports."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskfold import schemas
from riskfold.operators.bureau import is_json
from riskfold.operators.loans import category_levels
from riskfold.plans import loan_jobs, stream_jobs, trip_reports
from riskfold.sources import read_loans_csv, write_csv
from riskfold.streaming import jobs as st


def multiset(df):
    return Counter(map(repr, df.collect()))


def test_streams_read_a_folder_of_part_files_and_notice_a_replaced_table(spark, small, odd, scratch):
    for source in (small, odd):
        trips = spark.read.parquet(os.path.join(source, "bike_trips.parquet"))
        trips.repartition(3).write.mode("overwrite").parquet(os.path.join(scratch, "bike_trips.parquet"))
        assert multiset(stream_jobs.stream_valid_trips(spark, scratch)) == multiset(trip_reports.valid_trips(spark, scratch))
        counts = trip_reports.monthly_trip_counts(spark, scratch)
        assert multiset(stream_jobs.stream_monthly_trip_counts(spark, scratch)) == multiset(counts)


def test_a_pull_that_is_months_late_is_kept_and_its_copy_dropped(spark, scratch):
    root, feed = os.path.join(scratch, "job"), os.path.join(scratch, "feed")
    report = '{"data": {"consumerfullcredit": {}}}'
    for i, (pull, age) in enumerate([(1, 0), (2, 90), (2, 90), (3, 60)]):
        row = [(pull, 10, datetime(2024, 6, 1) - timedelta(days=age), report)]
        spark.createDataFrame(row, schemas.BUREAU_PULLS).write.parquet(os.path.join(feed, f"bureau_reports-{i}.parquet"))
        st.run_available(st.start_bureau_features(spark, feed, root))
    assert sorted(r["pull_id"] for r in st.read_bureau_features(spark, root).collect()) == [1, 2, 3]


def test_only_a_whole_json_value_is_json(spark):
    good = ['{"a": 1}', ' {"a": 1}\n', '[{"a": 1}]', "12", "null", '"text"', "{}"]
    bad = ['{"a": 1} x', '{"a": 1}{"b": 2}', "{'a': 1}", "12 abc", '{"a":', '{"a": 1},{"b": 1}', "", '1, "w": 2', "1],[2"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert {r["t"] for r in rows.where(is_json(F.col("t"))).collect()} == set(good)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_category_codes_of_many_levels(spark, reuse):
    levels = spark.range(50_000).select(F.format_string("%05d", "id").alias("a"), F.format_string("x%05d", 49_999 - F.col("id")).alias("b"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        codes = category_levels(levels, ["a", "b"])
        wrong = codes.where(F.regexp_replace("level", "x", "").cast("int") != F.col("code"))
        assert (codes.count(), wrong.count()) == (100_000, 0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_csv_export_keeps_line_breaks_and_loses_its_index(spark, scratch):
    path = os.path.join(scratch, "loans")
    rows = [(0, 'two\nlines, "quoted"', None, 1), (1, "none", "", 0)]
    write_csv(spark.createDataFrame(rows, "`Unnamed: 0` int, purpose string, job string, default int"), path)
    loans = read_loans_csv(spark, path)
    assert loans.columns == ["purpose", "job", "default"]
    assert {tuple(r) for r in loans.collect()} == {r[1:] for r in rows}
    with pytest.raises(ValueError, match="gender"):
        read_loans_csv(spark, path, required=("gender",))


def test_split_delivers_both_sides(spark, odd):
    labels = loan_jobs.split_features_label(spark, odd)
    stored = loan_jobs.history(spark, odd)
    assert multiset(labels) == multiset(stored.select("loan_id", "default"))
    assert multiset(spark.read.parquet(loan_jobs.feature_rows_path(spark, odd))) == multiset(stored.drop("default"))


def test_loan_features_cover_unlabelled_loans(spark, odd):
    assert loan_jobs.build_loan_features(spark, odd).count() == loan_jobs.history(spark, odd).count()


def test_station_balance(spark, odd):
    trips = {r["trip_id"]: r for r in trip_reports.valid_trips(spark, odd).collect()}.values()
    out = Counter((r["start_station_id"], r["start_time"].date()) for r in trips)
    back = Counter((int(r["end_station_id"].split(".")[0]), r["end_time"].date()) for r in trips if r["end_time"])
    got = {(r["station_id"], r["day"]): tuple(r)[2:] for r in trip_reports.station_daily_balance(spark, odd).collect()}
    assert got == {k: (out[k], back[k], back[k] - out[k]) for k in out | back}
