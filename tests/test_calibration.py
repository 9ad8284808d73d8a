"""Calibrated probabilities and approval cutoffs with small models; the scores of the cutoff test are invented."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskfold.operators import model as mdl
from riskfold.plans import model_jobs
from riskfold.schemas import LABEL


def test_cutoffs(spark):
    rows = [(0.1, 0, 10.0), (0.1, 1, None), (0.4, 1, 5.0), (0.2, 0, float("nan")), (0.9, 0, 7.5)]
    got = mdl.approval_cutoffs(spark.createDataFrame(rows, f"probability_default double, {LABEL} int, amount double")).collect()
    want = {0.1: (2, 0.4, 1, 0.5, 10.0, 0.0), 0.2: (3, 0.6, 1, 1 / 3, 10.0, 0.0), 0.4: (4, 0.8, 2, 0.5, 15.0, 5.0), 0.9: (5, 1.0, 2, 0.4, 22.5, 5.0)}
    assert {r["cutoff"]: tuple(r)[1:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}


def test_calibration_beats_the_base_rate(spark, medium):
    settings = {"maxIter": 12, "maxDepth": 8}  # small, and as overconfident as the full model
    rows = model_jobs.calibrate_default_model(spark, medium, settings).collect()
    pairs = sorted((r["raw_probability"], r["calibrated_probability"]) for r in rows)
    assert all(a[1] <= b[1] and (a[0] != b[0] or a[1] == b[1]) for a, b in zip(pairs, pairs[1:]))
    train = spark.read.parquet(f"{medium}/loan_history.parquet").where("loan_id % 5 <> 0")
    rate = train.agg(F.avg(LABEL)).first()[0]
    loss = lambda p: -sum(math.log(p(r) if r[LABEL] else 1 - p(r)) for r in rows) / len(rows)
    assert loss(lambda r: r["calibrated_probability"]) < loss(lambda r: rate)
    assert abs(sum(r["calibrated_probability"] - r[LABEL] for r in rows)) / len(rows) < 0.1


def test_a_saved_calibration_scores_the_same(spark, scratch):
    scores = spark.createDataFrame([(p / 50, int(p % 10 < p / 7)) for p in range(1, 50)], f"probability_default double, {LABEL} int")
    model = mdl.Calibration().fit(scores)
    PipelineModel(stages=[model]).save(f"{scratch}/model")
    again = PipelineModel.load(f"{scratch}/model").stages[0]
    assert again.getOrDefault("slope") == model.getOrDefault("slope") > 0 and again.getOrDefault("intercept") == model.getOrDefault("intercept")
