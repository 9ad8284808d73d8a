"""A key holding a third of all rows: results stay exact and aggregate map-side first."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from riskfold.operators import bureau as ops
from riskfold.operators import imputation as imp

HERE = os.path.dirname(__file__)


def sample_payload() -> str:
    with open(os.path.join(HERE, "data", "sample_report.json")) as f:
        return json.dumps(json.load(f))


def test_latest_pull_with_a_hot_application(spark):
    payload = sample_payload()
    rows = []
    for i in range(300):
        app = 1 if i % 3 == 0 else 100 + i  # application 1 holds a third of the pulls
        rows.append((i, app, datetime(2024, 1, 1) + timedelta(hours=i % 50), payload if i % 7 else "{}"))
    pulls = spark.createDataFrame(rows, "pull_id long, application_id long, pulled_at timestamp_ntz, payload string")
    reports = ops.with_derived(ops.parse_reports(pulls))
    latest = ops.latest_by_application(reports.select("pull_id", "pulled_at", *ops.all_feature_columns()))
    got = {r["application_id"]: r["pull_id"] for r in latest.select("application_id", "pull_id").collect()}
    usable = [r for r in rows if r[3] != "{}"]
    expected = {}
    for pid, app, at, _ in usable:
        if app not in expected or (at, pid) > expected[app][0]:
            expected[app] = ((at, pid), pid)
    assert got == {app: v[1] for app, v in expected.items()}
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_mode_with_a_hot_value(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"v{i % 40}", i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "loan_id long, x string, default int")
    (row,) = imp.global_modes(df, ["x"]).collect()
    assert row["mode"] == "hot"
    counts = imp.global_modes(df, ["x"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in counts
