"""Every query with reference SQL returns what the SQL says, on normal and odd tables."""

from __future__ import annotations

import pytest

from riskfold.operators.sql import available, reference_sql
from riskfold.plans import bureau_jobs, loan_jobs, trip_reports
from tests.compare import assert_same

JOBS = {}
for module in (trip_reports, loan_jobs, bureau_jobs):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_reference_has_a_job():
    assert set(JOBS) == set(available())


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, folder), folder, reference_sql(name))
