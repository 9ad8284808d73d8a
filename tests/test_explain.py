"""Contributions of loan columns to scores, with a small model."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.common import _py2java
from pyspark.sql import functions as F

from riskfold.operators import model as mdl
from riskfold.operators.explain import explain_scores, source_columns
from riskfold.plans import loan_jobs, model_jobs
from riskfold.schemas import LOAN_COLUMNS


def test_sources():
    assert source_columns("job_a_AND_foreign") == ("job", "foreign_worker")
    assert source_columns("credit_history_purpose_interaction__code") == ("credit_history", "purpose")
    assert source_columns("savings_balance_missing") == source_columns("savings_balance__high") == ("savings_balance",)
    assert source_columns("employment_ordinal__code") == source_columns("employment_ordinal_code") == ("employment_length",)


def walk(node, features) -> list[tuple[int, float]]:
    """(feature, change) at every split on the way to a leaf, read from the model itself."""
    steps = []
    while node.subtreeDepth():
        after = node.leftChild() if node.split().shouldGoLeft(features) else node.rightChild()
        steps.append((node.split().featureIndex(), after.prediction() - node.prediction()))
        node = after
    return steps


def test_contributions_add_up(spark, medium):
    settings = {"maxIter": 6, "maxDepth": 5}
    rows = model_jobs.explain_loan_scores(spark, medium, settings).collect()
    requests = loan_jobs.requests(spark, medium)
    model = model_jobs.full_model(spark, medium, settings)
    chances = {r["request_id"]: r["Probability_Default"] for r in mdl.score_loans(model, requests).collect()}
    by_request: dict[int, list] = {}
    for row in rows:
        by_request.setdefault(row["request_id"], []).append(row)
    assert by_request.keys() == chances.keys() and len(rows) == 21 * len(chances)
    for request, own in by_request.items():
        assert {r["column_name"] for r in own} == set(LOAN_COLUMNS)
        assert own[0]["score"] == pytest.approx(math.log(chances[request] / (1 - chances[request])), abs=1e-6)
        assert own[0]["base_score"] + sum(r["contribution"] for r in own) == pytest.approx(own[0]["score"], abs=1e-6)
        ranked = sorted(own, key=lambda r: (-abs(r["contribution"]), r["column_name"]))
        assert [r["position"] for r in ranked] == list(range(1, 22))
    train = loan_jobs.history(spark, medium).where("default is not null")
    odds = F.log(F.col("probability_default") / (1 - F.col("probability_default")))
    assert mdl.probability_of_default(model, train).agg(F.avg(odds)).first()[0] == pytest.approx(rows[0]["base_score"], abs=1e-6)

    *_, assembler, trees = model.stages
    names = assembler.getInputCols()
    for row in model.transform(requests.dropDuplicates(["request_id"]).orderBy("request_id").limit(5)).select("request_id", "features").collect():
        want = dict.fromkeys(LOAN_COLUMNS, 0.0)
        features = _py2java(spark.sparkContext, row["features"])
        for tree, weight in zip(trees.trees, trees.treeWeights):
            for feature, change in walk(tree._java_obj.rootNode(), features):
                for source in source_columns(names[feature]):
                    want[source] += 2 * weight * change / len(source_columns(names[feature]))
        assert {r["column_name"]: r["contribution"] for r in by_request[row["request_id"]]} == pytest.approx(want, abs=1e-9)


def test_no_requests(spark, medium):
    settings = {"maxIter": 6, "maxDepth": 5}
    none = loan_jobs.requests(spark, medium).limit(0)
    assert explain_scores(model_jobs.full_model(spark, medium, settings), none, LOAN_COLUMNS).collect() == []
