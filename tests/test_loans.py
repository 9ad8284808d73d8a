"""Loan analysis, imputation and features: hand-derived cases and brute-force checks."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskfold.operators import imputation as imp
from riskfold.operators import loans as ops
from riskfold.plans import loan_jobs as jobs
from riskfold.schemas import LOAN_HISTORY, LOAN_TEXT_COLUMNS

# A sample loan export row (a table without a label).
SAMPLE = {
    "loan_id": 1, "checking_balance": None, "months_loan_duration": 5, "credit_history": "repaid",
    "purpose": "business", "amount": 3448.0, "savings_balance": 3.0, "employment_length": "7 years",
    "installment_rate": 1, "personal_status": "single", "other_debtors": "none",
    "residence_history": "14 years", "property": "real estate", "age": 74, "installment_plan": "none",
    "housing": "own", "existing_credits": 1, "dependents": 1, "telephone": None, "foreign_worker": "yes",
    "job": "unskilled resident", "gender": "male", "default": None,
}


def sample_df(spark):
    return spark.createDataFrame([tuple(SAMPLE[f.name] for f in LOAN_HISTORY.fields)], LOAN_HISTORY)


def test_sample_row_features(spark):
    df = sample_df(spark)
    out = ops.category_crosses(ops.foreign_worker_flag(ops.numerical_features(ops.regroup_installment_plan(imp.add_has_telephone(df)))))
    levels = ops.OrdinalDurations().fit(df).transform(out)
    jobs_model = ops.JobForeignInteractions().fit(levels)
    (row,) = jobs_model.transform(levels).collect()
    assert row["has_telephone"] == 0 and "telephone" not in row.asDict()
    assert (row["employment_ordinal"], row["residence_ordinal"]) == ("84", "168")
    assert row["installment_plan_grouped"] == "None"
    assert row["loan_per_month"] == pytest.approx(689.6)
    assert row["loan_to_checking_ratio"] == pytest.approx(3.448e9)
    assert row["loan_to_savings_ratio"] == pytest.approx(1149.33295022)
    assert row["loan_to_total_ratio"] == pytest.approx(1149.33295022)
    assert row["is_foreign_worker"] == 1 and row["job_unskilled resident_AND_foreign"] == 1
    assert row["job_housing_interaction"] == "unskilled resident_own"
    assert row["personal_status_housing_interaction"] == "single_own"
    assert row["credit_history_purpose_interaction"] == "repaid_business"


@pytest.mark.parametrize(
    "cells,chi2,decision",
    [
        ((10, 20, 40, 30), 3.857, imp.MUST),
        ((5, 13, 45, 37), 3.320, imp.NOT_NECESSARY),
        ((0, 5, 50, 45), None, imp.NOT_NECESSARY),
        ((0, 6, 50, 44), None, imp.MUST),
    ],
)
def test_chi_square_cases(spark, cells, chi2, decision):
    a, b, c, d = cells
    rows = [(None, 0)] * a + [(None, 1)] * b + [(1.0, 0)] * c + [(1.0, 1)] * d
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(rows)], "loan_id bigint, x double, default int")
    (plan,) = imp.imputation_plan(df).collect()
    assert plan["decision"] == decision
    if chi2 is None:
        assert plan["chi2"] is None
    else:
        assert plan["chi2"] == pytest.approx(chi2, abs=1e-3)


@pytest.mark.parametrize(
    "text,months",
    [("7 years", 84), ("6 months", 6), ("10+ years", None), ("3years", None), ("unknown", None), ("5 Years", None), (" 4 years ", 48), (None, None), ("1 year", 12)],
)
def test_duration_months(spark, text, months):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(ops.duration_months(F.col("t"))).first()[0] == months


def _history_pd(folder):
    df = pd.read_parquet(os.path.join(folder, "loan_history.parquet"))
    return df


def _median(values):
    v = sorted(values)
    n = len(v)
    if n == 0:
        return None
    return float(v[n // 2]) if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2.0


def _mode(values):
    values = [v for v in values if v is not None]
    if not values:
        return None
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    best = max(counts.values())
    return min((v for v, c in counts.items() if c == best), key=lambda s: s.encode("utf-8"))


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_fill_values_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    pdf = _history_pd(folder)
    must = [r["column_name"] for r in jobs.imputation_plan(spark, folder).filter(F.col("decision") == imp.MUST).collect()]
    numeric = [c for c in must if pdf[c].dtype.kind in "fi"]
    text = [c for c in must if c not in numeric]
    got = {r["column_name"]: r["median"] for r in jobs.global_medians(spark, folder).collect()}
    assert got == {c: pytest.approx(_median(pdf[c].dropna().tolist())) for c in numeric}
    got = {(r["column_name"], r["label"]): r["median"] for r in jobs.class_medians(spark, folder).collect()}
    labels = sorted(int(x) for x in pdf["default"].dropna().unique())
    exp = {(c, y): _median(pdf.loc[pdf["default"] == y, c].dropna().tolist()) for c in numeric for y in labels}
    assert set(got) == set(exp)
    for k in exp:
        assert got[k] == pytest.approx(exp[k]) if exp[k] is not None else got[k] is None
    got = {r["column_name"]: r["mode"] for r in jobs.global_modes(spark, folder).collect()}
    exp_global = {c: _mode(pdf[c].where(pdf[c].notna(), None).tolist()) for c in text}
    assert got == {c: m for c, m in exp_global.items() if m is not None}
    got = {(r["column_name"], r["label"]): r["mode"] for r in jobs.class_modes(spark, folder).collect()}
    exp = {}
    for c in text:
        for y in labels:
            m = _mode(pdf.loc[pdf["default"] == y, c].where(pdf[c].notna(), None).tolist())
            exp[(c, y)] = m if m is not None else exp_global[c]
    assert got == exp


def test_impute_grouped_and_global(spark, odd):
    df = jobs.history(spark, odd)
    plan = imp.fit_plan(df)
    grouped = imp.impute_grouped(df, plan)
    assert grouped.columns == df.columns and grouped.count() == df.count()
    for entry in plan["columns"]:
        c = entry["name"]
        left = grouped.filter(F.col(c).isNull() & F.col("default").isNotNull()).count()
        empty_classes = [k for k, v in entry["by_class"].items() if v is None]
        if not empty_classes:
            assert left == 0, c
    requests = jobs.requests(spark, odd)
    filled = jobs.impute_global(spark, odd)
    assert filled.count() == requests.count() and filled.columns == requests.columns
    for entry in plan["columns"]:
        assert filled.filter(F.col(entry["name"]).isNull()).count() == 0


def test_indicators_before_filling(spark, medium):
    ind = jobs.missing_indicators(spark, medium)
    df = jobs.history(spark, medium)
    must = imp.must_impute_columns(df)
    assert ind.count() == df.count() * len(must)
    for c in must:
        assert ind.filter((F.col("indicator_name") == f"{c}_missing") & (F.col("missing") == 1)).count() == df.filter(F.col(c).isNull()).count()


def test_smart_imputer_round_trip(spark, medium, scratch):
    df = jobs.history(spark, medium)
    model = imp.SmartImputer().fit(df)
    model.write().overwrite().save(f"{scratch}/imputer")
    again = imp.SmartImputerModel.load(f"{scratch}/imputer")
    a = model.transform(df)
    b = again.transform(df)
    assert a.columns == b.columns and "has_telephone" in a.columns and "telephone" not in a.columns
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_ordinal_levels_and_unseen_codes(spark, odd):
    df = jobs.history(spark, odd)
    model = ops.OrdinalDurations().fit(df)
    levels = model.state["levels"]
    assert levels["employment_length"] == sorted(levels["employment_length"])
    unseen = spark.createDataFrame([("999 months", None)], "employment_length string, residence_history string")
    (row,) = model.transform(unseen).collect()
    assert row["employment_ordinal"] == "999" and row["employment_ordinal_code"] == len(levels["employment_length"]) + 1
    assert row["residence_ordinal"] == "nan" and row["residence_ordinal_code"] == len(levels["residence_history"])


def test_label_is_required(spark, scratch):
    df = sample_df(spark).drop("default")
    with pytest.raises(ValueError):
        ops.split_features_label(df)
    with pytest.raises(ValueError):
        ops.attach_label(df, df.select("loan_id"))
    df.write.parquet(f"{scratch}/loan_history.parquet")
    with pytest.raises(ValueError):
        jobs.history(spark, scratch)
    with pytest.raises(ValueError):
        ops.regroup_installment_plan(df.drop("installment_plan"))


def test_attach_label_keeps_repeats(spark, odd):
    features, labels = ops.split_features_label(jobs.history(spark, odd))
    joined = ops.attach_label(features, labels)
    assert joined.count() == features.count()
    assert jobs.attach_label(spark, odd).columns == [f.name for f in LOAN_HISTORY.fields]


def test_unseen_levels_cover_only_new_values(spark, odd):
    unseen = jobs.unseen_levels_in_requests(spark, odd)
    hist = jobs.history(spark, odd)
    for r in unseen.limit(20).collect():
        assert hist.filter(F.col(r["column_name"]) == r["level"]).count() == 0
    assert set(r[0] for r in unseen.select("column_name").distinct().collect()) <= set(LOAN_TEXT_COLUMNS)


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-5, 5).map(float))), min_size=0, max_size=60),
    st.integers(0, 40),
)
def test_exact_medians_property(spark, rows, heavy):
    # Random labelled values plus one value repeated many times (a third or more of a class).
    rows = rows + [(1, 2.0)] * heavy
    df = spark.createDataFrame([(i, y, x) for i, (y, x) in enumerate(rows)], "loan_id bigint, default int, x double")
    got = {(r["column_name"], r["label"]): r["median"] for r in imp.class_medians(df, ["x"]).collect()}
    exp = {}
    for y in {y for y, _ in rows}:
        exp[("x", y)] = _median([x for yy, x in rows if yy == y and x is not None])
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k] == (pytest.approx(v) if v is not None else None)
    (g,) = imp.global_medians(df, ["x"]).collect() if rows else [None]
    if g is not None:
        assert g["median"] == (pytest.approx(_median([x for _, x in rows if x is not None])) if any(x is not None for _, x in rows) else None)


def test_category_codes_are_dense_ranks(spark, medium):
    got = jobs.encode_categories(spark, medium)
    by_col = {}
    for r in got.collect():
        by_col.setdefault(r["column_name"], []).append((r["level"], r["code"]))
    for col, pairs in by_col.items():
        levels = sorted((l for l, _ in pairs), key=lambda s: s.encode("utf-8"))
        assert sorted(pairs, key=lambda p: p[1]) == [(l, i) for i, l in enumerate(levels)], col
