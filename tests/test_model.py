"""Default model: held-out quality, scoring laws and persistence.

Models are fitted with the standard settings through the model store, so a
session fits each one once.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskfold.operators import model as mdl
from riskfold.plans import loan_jobs, model_jobs


@pytest.fixture(scope="module")
def fitted(spark, medium):
    return model_jobs.full_model(spark, medium)


def test_held_out_quality(spark, medium):
    (row,) = model_jobs.evaluate_default_model(spark, medium).collect()
    pdf = pd.read_parquet(os.path.join(medium, "loan_history.parquet"))
    labelled = pdf[pdf["default"].notna()]
    held = labelled[labelled["loan_id"] % 5 == 0]
    train = pdf[(pdf["loan_id"] % 5 != 0) & pdf["default"].notna()]
    assert row["held_out_rows"] == len(held)
    assert row["auc"] >= 0.60
    rate = train["default"].mean()
    base = -(held["default"] * math.log(rate) + (1 - held["default"]) * math.log(1 - rate)).mean()
    assert row["base_rate_log_loss"] == pytest.approx(base, rel=1e-9)


def test_in_sample_ranking(spark, medium):
    scores = model_jobs.train_loan_model(spark, medium)
    assert mdl.roc_auc(scores) >= 0.70
    assert scores.filter((F.col("probability_default") < 0) | (F.col("probability_default") > 1)).count() == 0


def test_scores_keep_raw_rows_and_are_batch_independent(spark, medium, fitted):
    requests = loan_jobs.requests(spark, medium)
    scored = mdl.score_loans(fitted, requests)
    assert scored.columns == requests.columns + ["Prediction", "Probability_Default"]
    assert scored.count() == requests.count()
    bad = scored.filter(
        (F.col("Probability_Default") < 0)
        | (F.col("Probability_Default") > 1)
        | (F.col("Prediction") != F.when(F.col("Probability_Default") > 0.5, 1).otherwise(0))
    )
    assert bad.count() == 0
    rows = scored.orderBy("request_id").limit(5).collect()
    for r in rows:
        alone = mdl.score_loans(fitted, requests.filter(F.col("request_id") == r["request_id"]).limit(1)).first()
        assert alone["Probability_Default"] == r["Probability_Default"]
    per_id = scored.groupBy("request_id").agg(F.countDistinct("Probability_Default").alias("n"))
    assert per_id.filter("n > 1").count() == 0


def test_saved_model_scores_identically(spark, medium, fitted, scratch):
    mdl.save_model(fitted, f"{scratch}/model")
    reloaded = PipelineModel.read().session(spark.newSession()).load(f"{scratch}/model")
    requests = loan_jobs.requests(spark, medium)
    a = mdl.probability_of_default(fitted, requests).withColumnRenamed("probability_default", "a")
    both = mdl.probability_of_default(reloaded, a)
    assert both.filter(F.col("a") != F.col("probability_default")).count() == 0


def test_predictions_csv_round_trip(spark, medium, scratch):
    scored = model_jobs.score_loans(spark, medium)
    back = model_jobs.write_predictions_csv(spark, medium, f"{scratch}/csv")
    assert back.dtypes == scored.dtypes
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, scored.collect()), key=repr)


def test_scoring_plan_has_no_python(spark, medium, fitted):
    plan = mdl.score_loans(fitted, loan_jobs.requests(spark, medium))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_nan_inputs_score_like_missing(spark, medium, fitted):
    requests = loan_jobs.requests(spark, medium).limit(20)
    with_nan = requests.withColumn("amount", F.lit(float("nan"))).withColumn("checking_balance", F.lit(float("nan")))
    with_null = requests.withColumn("amount", F.lit(None).cast("double")).withColumn("checking_balance", F.lit(None).cast("double"))
    a = {r["request_id"]: r["Probability_Default"] for r in mdl.score_loans(fitted, with_nan).collect()}
    b = {r["request_id"]: r["Probability_Default"] for r in mdl.score_loans(fitted, with_null).collect()}
    assert a == b
