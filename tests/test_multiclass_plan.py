"""Imputation decisions for a target of several classes, compared with plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from riskfold.operators import imputation as imp
from riskfold.plans import loan_jobs

# 0.95 quantiles of the chi-square distribution for one to nine degrees of freedom.
CRITICAL = [3.841459, 5.991465, 7.814728, 9.487729, 11.070498, 12.591587, 14.067140, 15.507313, 16.918978]


def plain_plan(rows: list, names: list[str], target: str) -> dict:
    out = {}
    for name in names:
        gone = sum(r[name] is None for r in rows)
        if not gone or name in (target, "loan_id"):
            continue
        cells = Counter((r[name] is None, r[target]) for r in rows if r[target] is not None)
        classes = {k for _, k in cells}
        chi2 = None
        if len(classes) >= 2 and all(cells[m, k] for m in (True, False) for k in classes):
            total = sum(cells.values())
            chi2 = 0.0
            for m in (True, False):
                for k in classes:
                    expected = sum(cells[m, x] for x in classes) * (cells[True, k] + cells[False, k]) / total
                    off = abs(cells[m, k] - expected)
                    chi2 += (max(off - 0.5, 0) if len(classes) == 2 else off) ** 2 / expected
        must = gone / len(rows) > 0.05 if chi2 is None else chi2 > CRITICAL[len(classes) - 2]
        out[name] = gone, gone / len(rows), chi2, "must-impute" if must else "not-necessary"
    return out


@pytest.mark.parametrize("target", ["credit_history", "gender", "default"])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_plan_equals_plain_version(spark, request, which, target):
    df = loan_jobs.history(spark, request.getfixturevalue(which))
    got = {r[0]: tuple(r)[1:] for r in imp.multiclass_imputation_plan(df, target).collect()}
    expected = plain_plan(df.collect(), df.columns, target)
    assert set(got) == set(expected)
    for name, row in expected.items():
        assert got[name][:2] == pytest.approx(row[:2]), name
        assert got[name][2] == (None if row[2] is None else pytest.approx(row[2], rel=1e-6, abs=1e-9)), name
        assert got[name][3] == row[3], name


def test_single_class_is_decided_by_share(spark):
    df = spark.createDataFrame([("x", None), ("x", 1), ("x", 2)], "kind string, value int")
    assert [tuple(r) for r in imp.multiclass_imputation_plan(df, "kind").collect()] == [("value", 1, 1 / 3, None, "must-impute")]
    assert imp.multiclass_imputation_plan(df.limit(0), "kind").collect() == []
