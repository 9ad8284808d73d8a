"""Approvals and errors of the default model by group."""

from __future__ import annotations

from riskfold.operators.model import outcomes_by_group
from riskfold.plans import loan_jobs, model_jobs


def test_rates_of_each_group(spark):
    rows = [("a", 0, 0.5), ("a", 0, 0.7), ("a", 1, 0.2), ("a", 1, 0.9), ("A", 0, 0.25), (None, 1, 0.75)]
    scored = spark.createDataFrame(rows, "gender string, default int, probability_default double")
    got = {r[0]: tuple(r)[1:7] for r in outcomes_by_group(scored, "gender").collect()}
    assert got == {"a": (4, 2, 2, 0.5, 0.5, 0.5), "A": (1, 0, 1, 1.0, 1.0, None), None: (1, 1, 0, 0.0, None, 0.0)}
    assert outcomes_by_group(scored.limit(0), "gender").collect() == []


def test_audit_covers_every_held_out_loan(spark, small):
    result = model_jobs.audit_gender_outcomes(spark, small, {"maxIter": 2, "maxDepth": 2})
    held_out = loan_jobs.history(spark, small).where("loan_id % 5 = 0 and default is not null")
    expected = {r[0]: r[1] for r in held_out.groupBy("gender").count().collect()}
    assert {r["gender"]: r["loans"] for r in result.collect()} == expected
