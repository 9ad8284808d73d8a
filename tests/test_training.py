"""How the rows and the fits of model training are dealt over the cores."""

from __future__ import annotations

import threading

import pytest

from riskfold.operators import model as mdl
from riskfold.plans import model_jobs

SETTINGS = {"maxIter": 2, "maxDepth": 2}


@pytest.fixture()
def together(monkeypatch):
    """Lets no fit begin before the given number of fits wait."""

    def hold(number: int) -> None:
        gate, fit = threading.Barrier(number), mdl.fit_default_model

        def fit_together(*args, **kwargs):
            gate.wait(timeout=60)
            return fit(*args, **kwargs)

        monkeypatch.setattr(mdl, "fit_default_model", fit_together)
        monkeypatch.setattr(mdl, "path_exists", lambda *_: False)

    return hold


def test_a_large_table_in_one_part_is_fitted_by_all_cores(spark, medium, monkeypatch):
    monkeypatch.setattr(mdl, "ROWS_PER_TASK", 10)
    parts = []
    monkeypatch.setattr(mdl, "_fit_on", lambda labelled, *_: parts.append(labelled.rdd.glom().map(len).collect()))
    mdl.fit_default_model(spark.read.parquet(f"{medium}/loan_history.parquet").coalesce(1))
    assert len(parts[0]) == spark.sparkContext.defaultParallelism
    assert max(parts[0]) - min(parts[0]) <= len(parts[0])


def test_models_behind_a_calibration_are_fitted_together(spark, medium, together):
    together(4)
    assert model_jobs.calibrate_default_model(spark, medium, SETTINGS).count() > 400


def test_candidate_settings_are_fitted_together(spark, small, together, monkeypatch):
    monkeypatch.setattr(mdl, "GBT_SETTINGS", {**mdl.GBT_SETTINGS, **SETTINGS})
    monkeypatch.setattr(model_jobs, "TUNING_GRID", [{"maxDepth": 1}, {"maxDepth": 3}])
    together(3)
    rows = model_jobs.tune_default_model(spark, small).collect()
    assert [r["max_depth"] for r in rows] == [2, 1, 3] and sum(r["is_best"] for r in rows) == 1
