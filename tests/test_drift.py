"""Drift index, compared with a plain Python version."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from riskfold.operators import drift
from riskfold.plans import loan_jobs
from riskfold.schemas import LOAN_COLUMNS, LOAN_NUMERIC_COLUMNS


def plain_cuts(values: list) -> list:
    ordered = sorted(values)
    return [next(v for k, v in enumerate(ordered) if 10 * sum(x <= v for x in ordered[k:]) + 10 * k >= i * len(ordered)) for i in range(1, 10)] if ordered else []


def plain_index(name: str, old: list, new: list) -> float:
    if name in LOAN_NUMERIC_COLUMNS:
        cuts = plain_cuts([x for x in old if x is not None])
        old, new = ([None if x is None else sum(c < x for c in cuts) for x in part] for part in (old, new))
    elif name == "telephone":
        old, new = ([None if x is None else 1 for x in part] for part in (old, new))
    before, after = Counter(old), Counter(new)
    shares = [(max(before[g] / len(old), 1e-4), max(after[g] / len(new), 1e-4)) for g in before.keys() | after.keys()]
    return sum((q - p) * math.log(q / p) for p, q in shares)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_drift_equals_plain_version(spark, request, which):
    folder = request.getfixturevalue(which)
    old, new = loan_jobs.history(spark, folder).collect(), loan_jobs.requests(spark, folder).collect()
    got = {r["column_name"]: r for r in loan_jobs.request_drift(spark, folder).collect()}
    assert set(got) == set(LOAN_COLUMNS)
    for name, row in got.items():
        before, after = [r[name] for r in old], [r[name] for r in new]
        assert row["drift"] == pytest.approx(plain_index(name, before, after), abs=1e-9), name
        assert row["history_null_share"] == pytest.approx(before.count(None) / len(before))
        assert row["requests_null_share"] == pytest.approx(after.count(None) / len(after))


def test_equal_tables_do_not_drift_and_empty_ones_do_not_fail(spark, small):
    rows = loan_jobs.history(spark, small)
    assert all(r["drift"] == 0 for r in drift.request_drift(rows.drop("loan_id"), rows.drop("loan_id")).collect())
    none = rows.drop("loan_id").limit(0)
    result = drift.request_drift(none, none).collect()
    assert len(result) == len(none.columns)
    assert all(r["drift"] == 0 and r["history_null_share"] is None for r in result)
