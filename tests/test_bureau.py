"""Bureau reports: hand-derived sample, odd payloads, and a brute-force comparison."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskfold.operators import bureau as ops
from riskfold.plans import bureau_jobs as jobs
from riskfold.schemas import AGREEMENT_KEYS, EMPLOYMENT_KEYS, ENQUIRY_KEYS, TELEPHONE_KEYS
from tests import bureau_reference as ref

HERE = os.path.dirname(__file__)
SAMPLE_AS_OF = datetime(2024, 7, 1, 12, 0, 0)
PULLS = "pull_id long, application_id long, pulled_at timestamp_ntz, payload string"


def sample_payload() -> dict:
    with open(os.path.join(HERE, "data", "sample_report.json")) as f:
        return json.load(f)


def pulls_of(spark, payloads):
    rows = [(i + 1, 100 + i, datetime(2024, 1, 1 + i % 28), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PULLS)


def features_of(spark, payloads, as_of=SAMPLE_AS_OF):
    reports = ops.parse_reports(pulls_of(spark, payloads))
    return [r.asDict() for r in ops.bureau_features(reports, as_of).orderBy("pull_id").collect()]


def with_section(doc: dict, name: str, value) -> str:
    doc = json.loads(json.dumps(doc))
    cfc = doc["data"]["consumerfullcredit"]
    if value is ...:
        cfc.pop(name, None)
    else:
        cfc[name] = value
    return json.dumps(doc)


def test_sample_report_features(spark):
    (row,) = features_of(spark, [json.dumps(sample_payload())])
    expected = {
        "application_id": 100,
        "Total_Good_Accounts": 6,
        "Total_Bad_Accounts": 2,
        "Credit_Health_Ratio": 0.75,
        "guarantor_count": 0,
        "Days_Since_Home_Update": 30,
        "Days_Since_Mobile_Update": 10,
        "Has_Home_Phone": False,
        "Has_Mobile_Phone": True,
        "Has_Work_Phone": False,
        "Home_Phone_Update_Frequency": -336.0,
        "Mobile_Phone_Update_Frequency": None,
        "Latest_Occupation": "TRADER",
        "Unique_Occupations": 2,
        "Unique_Employers": 1,
        "Employment_Update_Recency": 30,
        "Is_Public_Servant": True,
        "Total_Enquiries": 3,
        "Recent_Enquiry_Days": 1,
        "Credit_Scoring_Enquiries": 1,
        "Consent_Enquiries": 1,
        "Application_Enquiries": 1,
        "Unique_Subscribers": 2,
        "Avg_Time_Between_Enquiries": 13.5,
        "monthsinarrears": 13.0,
        "deliquent_subscriber_name": "Bank B",
        "Account_Age": 6,
        "Is_Recently_Delinquent": True,
        "Total_Accounts": 3,
        "Total_Open_Accounts": 1,
        "Total_Closed_Accounts": 1,
        "Average_Balance": 500.0,
        "Performing_Accounts": 2,
        "Non_Performing_Accounts": 1,
        "Total_Loan_Duration": 18.0,
        "Subcriber_Name_Count": 2,
        "Age": 34,
        "Gender": "Female",
        "Number_of_Dependents": 2,
        "Residential_Stability": False,
        "has_Contact": True,
        "Nationality": "Examplia",
        "Employment_Status": None,
        "Property_Owned": "Flat",
    }
    for k, v in expected.items():
        assert row[k] == v, k
    assert str(row["periodnum"]) == "2024-01-02"
    assert row["open_accounts_ratio"] == pytest.approx(1 / 3)
    assert row["closed_accounts_ratio"] == pytest.approx(1 / 3)
    assert row["performing_accounts_ratio"] == pytest.approx(2 / 3)
    assert list(row) == ["pull_id"] + ops.FEATURE_COLUMNS


@pytest.mark.parametrize("value", [..., None, "", [], {}])
def test_empty_histories(spark, value):
    doc = sample_payload()
    payload = doc
    for name in ["telephonehistory", "employmenthistory", "enquiryhistorytop", "creditagreementsummary"]:
        payload = json.loads(with_section(payload, name, value))
    (row,) = features_of(spark, [json.dumps(payload)])
    assert row["Days_Since_Home_Update"] is None and row["Home_Phone_Update_Frequency"] is None
    assert (row["Has_Home_Phone"], row["Has_Mobile_Phone"], row["Has_Work_Phone"]) == (False, False, False)
    assert row["Latest_Occupation"] is None and row["Unique_Occupations"] is None and row["Unique_Employers"] is None
    assert row["Is_Public_Servant"] is False
    assert [row[k] for k in ["Total_Enquiries", "Credit_Scoring_Enquiries", "Consent_Enquiries", "Application_Enquiries", "Unique_Subscribers"]] == [0] * 5
    assert row["Recent_Enquiry_Days"] is None and row["Avg_Time_Between_Enquiries"] is None
    assert row["Total_Accounts"] == 0 and row["Average_Balance"] == 0.0
    assert row["Total_Loan_Duration"] is None and row["Subcriber_Name_Count"] is None
    assert row["open_accounts_ratio"] is None


def test_lone_object_is_one_entry(spark):
    doc = sample_payload()
    lone = doc["data"]["consumerfullcredit"]["creditagreementsummary"][0]
    (row,) = features_of(spark, [with_section(doc, "creditagreementsummary", lone)])
    assert row["Total_Accounts"] == 1 and row["Total_Open_Accounts"] == 1 and row["Average_Balance"] == pytest.approx(1000.5)


def test_phone_key_absent_versus_null(spark):
    doc = sample_payload()
    # Only the home date key is present: both recency values are null.
    tel = [{"homenoupdatedondate": "01/06/2024", "hometelephonenumber": None}]
    (row,) = features_of(spark, [with_section(doc, "telephonehistory", tel)])
    assert row["Days_Since_Home_Update"] is None and row["Days_Since_Mobile_Update"] is None
    # A null home number counts as unmasked; an absent mobile key gives false.
    assert row["Has_Home_Phone"] is True and row["Has_Mobile_Phone"] is False
    tel = [{"homenoupdatedondate": "01/06/2024", "mobilenoupdatedondate": None}]
    (row,) = features_of(spark, [with_section(doc, "telephonehistory", tel)])
    assert row["Days_Since_Home_Update"] == 30 and row["Days_Since_Mobile_Update"] is None


def test_employment_ties_and_invalid_dates(spark):
    doc = sample_payload()
    tied = [
        {"occupation": "A", "employerdetail": "x", "updateondate": "01/06/2024"},
        {"occupation": "B", "employerdetail": "y", "updateondate": "1/6/2024"},
    ]
    (row,) = features_of(spark, [with_section(doc, "employmenthistory", tied)])
    assert row["Latest_Occupation"] == "A"
    invalid = [{"occupation": "A", "updateondate": "bad"}, {"occupation": "B", "updateondate": "31/02/2020"}]
    (row,) = features_of(spark, [with_section(doc, "employmenthistory", invalid)])
    assert row["Latest_Occupation"] == "A" and row["Employment_Update_Recency"] is None
    no_key = [{"occupation": "A"}]
    (row,) = features_of(spark, [with_section(doc, "employmenthistory", no_key)])
    assert row["Latest_Occupation"] is None and row["Unique_Occupations"] == 1


def test_one_enquiry_and_future_and_periodnum_cutoff(spark):
    doc = sample_payload()
    one = [{"daterequested": "02/07/2024 13:00:00", "enquiryreason": "x", "subscribername": None}]
    payload = with_section(doc, "enquiryhistorytop", one)
    payload = with_section(json.loads(payload), "deliquencyinformation", {"monthsinarrears": "N/A", "periodnum": "20240101"})
    (row,) = features_of(spark, [payload])
    assert row["Recent_Enquiry_Days"] == -2
    assert row["Avg_Time_Between_Enquiries"] is None
    assert row["Is_Recently_Delinquent"] is False
    assert row["monthsinarrears"] == 0.0


def test_payload_kinds_and_quarantine(spark):
    good = json.dumps(sample_payload())
    payloads = [good, "[" + good + "]", "[" + good + "," + good + "]", "{}", good[:200], None, "[]", '"text"', "\n\t " + good]
    pulls = pulls_of(spark, payloads)
    reports = ops.parse_reports(pulls).select("pull_id").collect()
    assert sorted(r[0] for r in reports) == [1, 2, 9]
    reasons = {r["pull_id"]: r["reason"] for r in ops.quarantine(pulls).collect()}
    assert reasons == {3: "no_report", 4: "no_report", 5: "invalid_json", 6: "null", 7: "no_report", 8: "no_report"}


def _spark_rows(df):
    return {r["pull_id"]: r.asDict() for r in df.collect()}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_features_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = pd.read_parquet(os.path.join(folder, "bureau_reports.parquet")).drop_duplicates("pull_id")
    expected = {}
    for r in raw.itertuples():
        ok, _, cfc = ref.load(r.payload)
        if ok:
            f = ref.features(cfc, jobs.AS_OF)
            f["application_id"] = r.application_id
            expected[r.pull_id] = f
    got = _spark_rows(jobs.bureau_features(spark, folder))
    assert set(got) == set(expected)
    employment = _spark_rows(jobs.employment_features(spark, folder))
    for pid, exp in expected.items():
        for col in ops.FEATURE_COLUMNS:
            assert _same(got[pid][col], exp[col]), (pid, col, got[pid][col], exp[col])
        assert employment[pid]["Latest_Employer"] == exp["Latest_Employer"], pid


def test_quarantine_matches_brute_force(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "bureau_reports.parquet")).drop_duplicates("pull_id")
    expected = {}
    for r in raw.itertuples():
        ok, reason, _ = ref.load(r.payload)
        if not ok:
            expected[r.pull_id] = reason
    got = {r["pull_id"]: r["reason"] for r in ops.quarantine(jobs._pulls(spark, odd)).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "section,fields,with_keys",
    [
        ("telephonehistory", TELEPHONE_KEYS, True),
        ("employmenthistory", EMPLOYMENT_KEYS, True),
        ("enquiryhistorytop", ENQUIRY_KEYS, False),
        ("creditagreementsummary", AGREEMENT_KEYS, False),
    ],
)
def test_history_rows_match_brute_force(spark, odd, section, fields, with_keys):
    raw = pd.read_parquet(os.path.join(odd, "bureau_reports.parquet")).drop_duplicates("pull_id")
    expected = []
    for r in raw.itertuples():
        ok, _, cfc = ref.load(r.payload)
        if ok:
            for row in ref.history_rows(cfc, section, fields, with_keys):
                expected.append((r.pull_id, *row[:1], *row[1:]))
    df = jobs._history(spark, odd, section)
    got = [
        (r["pull_id"], r["pos"], *[r[f] for f in fields], *([list(r["present_keys"])] if with_keys else []))
        for r in df.collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_parse_sizes_and_flatten(spark, odd):
    sizes = jobs.parse_bureau_reports(spark, odd)
    raw = pd.read_parquet(os.path.join(odd, "bureau_reports.parquet")).drop_duplicates("pull_id")
    expected = {}
    for r in raw.itertuples():
        ok, _, cfc = ref.load(r.payload)
        if ok:
            expected[r.pull_id] = tuple(len(ref.history(cfc, h)) for h in ref.HISTORIES)
    got = {r["pull_id"]: (r["n_telephone"], r["n_employment"], r["n_enquiries"], r["n_agreements"]) for r in sizes.collect()}
    assert got == expected
    flat = jobs.flatten_reports(spark, odd)
    assert flat.count() == len(expected)


def test_latest_pull_per_application(spark, odd):
    latest = jobs.latest_bureau_features(spark, odd)
    raw = pd.read_parquet(os.path.join(odd, "bureau_reports.parquet"))
    raw = raw[[ref.load(p)[0] for p in raw.payload]]
    best = raw.sort_values(["pulled_at", "pull_id"]).groupby("application_id").tail(1)
    got = {r["application_id"]: r["pull_id"] for r in latest.select("application_id", "pull_id").collect()}
    assert got == dict(zip(best.application_id, best.pull_id))


def test_feature_table_needs_one_shuffle(spark, medium):
    plan = jobs.bureau_features(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_extract_job_writes_features_and_quarantine(spark, odd, scratch):
    pulls = jobs._pulls(spark, odd)
    first = jobs.extract_features(spark, pulls, f"{scratch}/f", f"{scratch}/q").count()
    again = jobs.extract_features(spark, pulls, f"{scratch}/f", f"{scratch}/q").count()
    assert first == again == jobs.bureau_features(spark, odd).count()
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() == ops.quarantine(pulls).count()
    assert set(quarantined.columns) == {"pull_id", "application_id", "pulled_at", "reason", "payload"}


def test_features_csv_round_trip(spark, odd, scratch):
    features = jobs.bureau_features(spark, odd)
    back = jobs.write_features_csv(spark, odd, f"{scratch}/csv")
    assert back.dtypes == features.dtypes
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, features.collect()), key=repr)
    assert back.filter(F.col("Latest_Occupation").isNull()).count() == features.filter(F.col("Latest_Occupation").isNull()).count()


def test_json_documents_single_and_array(spark, scratch):
    from riskfold.sources import read_bureau_json

    doc = sample_payload()
    os.makedirs(f"{scratch}/docs")
    with open(f"{scratch}/docs/one.json", "w") as f:
        json.dump(doc, f, indent=2)
    other = json.loads(json.dumps(doc))
    other["application_id"] = 2
    with open(f"{scratch}/docs/many.json", "w") as f:
        json.dump([other, other], f, indent=2)
    rows = ops.document_features(read_bureau_json(spark, f"{scratch}/docs"), SAMPLE_AS_OF).collect()
    assert sorted(r["application_id"] for r in rows) == [1, 2, 2]
    assert all(r["Total_Good_Accounts"] == 6 and r["Avg_Time_Between_Enquiries"] == 13.5 for r in rows)
    assert list(rows[0].asDict()) == ops.FEATURE_COLUMNS
    with open(f"{scratch}/lines.json", "w") as f:
        f.write(json.dumps(doc) + "\n" + json.dumps(other) + "\n")
    lines = ops.document_features(read_bureau_json(spark, f"{scratch}/lines.json", multi_line=False), SAMPLE_AS_OF)
    assert lines.count() == 2


def test_latest_usable_pulls_agree_with_latest_features(spark, odd):
    chosen = {r["application_id"]: r["pull_id"] for r in jobs.latest_usable_pulls(spark, odd).collect()}
    used = {r["application_id"]: r["pull_id"] for r in jobs.latest_bureau_features(spark, odd).select("application_id", "pull_id").collect()}
    assert chosen == used
