"""Loans joined to the bureau report known at their decision, ROC areas and running totals; all rows are invented."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import bureau
from riskfold.operators import model as mdl
from riskfold.schemas import BUREAU_PULLS, LOAN_APPLICATIONS

NOON = lambda month, day: datetime(2024, month, day, 12)


def payload(arrears: str, asked: str) -> str:
    return '{"data": {"consumerfullcredit": {"deliquencyinformation": {"monthsinarrears": "%s", "periodnum": "20240110"}, "enquiryhistorytop": [{"daterequested": "%s"}]}}}' % (arrears, asked)


def test_features_as_of_a_column_equal_those_of_one_moment(spark, odd):
    pulls = spark.read.parquet(f"{odd}/bureau_reports.parquet")
    fixed = bureau.bureau_features(bureau.parse_reports(pulls), NOON(8, 31))
    rows = bureau.with_derived(bureau.parse_reports(pulls.withColumn("moment", F.lit(NOON(8, 31)).cast("timestamp_ntz")), "moment"))
    by_row = rows.select("pull_id", *bureau.all_feature_columns("moment"))
    assert sorted(map(repr, fixed.collect())) == sorted(map(repr, by_row.collect()))


def test_missing_numbers_can_go_to_either_side(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (None, 7.0), (float("nan"), 6.0), (3.0, 5.0)], "x double, y double")
    model = mdl.NumericSentinel(inputCols=["x", "y"], bothSides=True).fit(rows)
    assert model.outputs == ["x", "y", "x__high"]
    assert [tuple(r) for r in model.transform(rows).select("x", "x__high").collect()] == [(1, 1), (0, 4), (0, 4), (3, 3)]
