"""Changes in bureau reports since the decision of a loan; all rows are invented."""

from __future__ import annotations

import json
from datetime import datetime

from riskfold.operators import bureau
from riskfold.operators.loan_watch import loan_early_warnings
from riskfold.schemas import BUREAU_PULLS, LOAN_APPLICATIONS

NOON = lambda month, day: datetime(2024, month, day, 12)


def pull(number: int, application: int, at: datetime, arrears: str, enquiries: int) -> tuple:
    report = {"deliquencyinformation": {"monthsinarrears": arrears}, "enquiryhistorytop": [{"enquiryreason": "x"}] * enquiries}
    return number, application, at, json.dumps({"data": {"consumerfullcredit": report}})


def test_the_latest_reports_around_a_decision(spark):
    loans = [(1, 10, NOON(5, 1)), (1, 10, NOON(5, 1)), (2, 10, NOON(7, 1)), (3, 11, NOON(5, 1)), (4, 12, NOON(5, 1)), (5, 13, NOON(5, 1))]
    pulls = [
        pull(100, 10, NOON(4, 1), "9", 9), pull(101, 10, NOON(5, 1), "1", 2), pull(102, 10, NOON(6, 1), "3", 2), pull(102, 10, NOON(6, 1), "3", 2),
        pull(103, 10, NOON(8, 1), "0", 1), pull(104, 10, NOON(8, 1), "2", 5), (105, 10, NOON(9, 1), "{}"),
        pull(106, 11, NOON(6, 1), "4", 0), pull(107, 12, NOON(4, 1), "4", 0), pull(108, 13, NOON(4, 1), "", 1), pull(109, 13, NOON(6, 1), "2", 0),
    ]
    got = loan_early_warnings(spark.createDataFrame(loans, LOAN_APPLICATIONS), spark.createDataFrame(pulls, BUREAU_PULLS))
    rows = {r["loan_id"]: (r["decision_pull_id"], r["latest_pull_id"], r["arrears_change"], r["enquiries_change"], r["worse"]) for r in got.collect()}
    assert rows == {1: (101, 104, 1.0, 3, True), 2: (102, 104, -1.0, 3, False), 3: (None, 106, None, None, None), 5: (108, 109, 2.0, -1, True)}


def test_stored_loans(spark, odd, medium):
    names = ("monthsinarrears", "Non_Performing_Accounts", "Total_Enquiries", "Average_Balance")
    for folder in (odd, medium):
        loans, pulls = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("loan_applications", "bureau_reports"))
        features = {r["pull_id"]: [r[c] for c in names] for r in bureau.bureau_features(bureau.parse_reports(pulls)).collect()}
        reports = {(r["application_id"], r["pulled_at"], r["pull_id"]) for r in pulls.collect() if r["pull_id"] in features}
        want = {}
        for loan, application, decided in {(r["loan_id"], r["application_id"], r["decided_at"]) for r in loans.collect()}:
            own = [(at, number) for a, at, number in reports if a == application]
            new, old = max((x for x in own if x[0] > decided), default=None), max((x for x in own if x[0] <= decided), default=None)
            if new:
                late, early = features[new[1]], features[old[1]] if old else [None] * 4
                change = [None if x is None or y is None else x - y for x, y in zip(late[:3], early)]
                worse = any((x or 0) > 0 for x in change[:2]) if old else None
                want[loan] = (application, old and old[1], new[1], *change, early[3], late[3], worse)
        assert {r[0]: tuple(r)[1:] for r in loan_early_warnings(loans, pulls).collect()} == want
        assert want
