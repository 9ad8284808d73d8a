"""Anonymised bureau pulls: numbers go, everything else stays; the payloads are invented."""

from __future__ import annotations

import json
import re

from riskfold.operators import anonymize, bureau

KEY = b"a key made up for the test"


def test_only_numbers_change():
    report = {
        "telephonehistory": [{"hometelephonenumber": "080 1", "mobiletelephonenumber": None, "x": 1}, {"worktelephonenumber": "XXX"}, {"hometelephonenumber": ""}],
        "personaldetailssummary": {"cellularno": "080 1", "hometelephonenumber": "not a phone field here", "birthdate": None},
        "other": {"cellularno": "kept"},
    }
    text = json.dumps({"application_id": 7, "data": {"consumerfullcredit": report}, "é": "\ud800 \\ \""}).replace(": 7", ": 1.50e3")
    got = anonymize.without_numbers(text, KEY)
    new = json.loads(got)["data"]["consumerfullcredit"]
    number = new["telephonehistory"][0]["hometelephonenumber"]
    assert re.fullmatch("[0-9a-f]{32}", number) and number == new["personaldetailssummary"]["cellularno"]
    assert got.replace(number, "080 1") == text
    assert number not in anonymize.without_numbers(text, b"another key")


def test_histories_in_other_forms():
    lone = '{"data": {"consumerfullcredit": {"telephonehistory": %s}}}'
    for form in ('{"hometelephonenumber": "5551"}', '"[{\\"hometelephonenumber\\": \\"5551\\"}]"', '[{"hometelephonenumber": 5551}]'):
        for text in (lone % form, "[" + lone % form + "]"):
            assert "5551" not in anonymize.without_numbers(text, KEY)
    for form in ('""', "null", "[]", "{}", '"{broken"', "[null]"):
        assert anonymize.without_numbers(lone % form, KEY) == lone % form


def test_features_stay_the_same(spark, odd, medium):
    for folder in (odd, medium):
        pulls = spark.read.parquet(f"{folder}/bureau_reports.parquet")
        hidden = anonymize.anonymize_pulls(pulls, "secret").checkpoint()
        assert hidden.columns == pulls.columns and hidden.count() == pulls.count()
        before, after = (bureau.bureau_features(bureau.parse_reports(x)) for x in (pulls, hidden))
        assert sorted(map(repr, before.collect())) == sorted(map(repr, after.collect()))
        both = [{n for r in bureau.parse_reports(x).selectExpr("explode(telephonehistory) e").collect() for n in r.e.values() if n and re.fullmatch(r"[+\d ]{7,}|[0-9a-f]{32}", n)} for x in (pulls, hidden)]
        assert len(both[0]) == len(both[1]) > 0 and not both[0] & both[1]


def test_other_payloads_become_null(spark):
    rows = [(1, 1, "{}"), (2, 1, None), (3, 1, '{"data": {"consumerfullcredit": {}}}'), (3, 1, '{"data": {"consumerfullcredit": {}}}'), (4, 1, '{"data"')]
    pulls = spark.createDataFrame(rows, "pull_id bigint, application_id bigint, payload string").selectExpr("pull_id", "application_id", "timestamp_ntz'2024-01-01' pulled_at", "payload")
    got = sorted((r["pull_id"], r["payload"] is None) for r in anonymize.anonymize_pulls(pulls).collect())
    assert got == [(1, True), (2, True), (3, False), (3, False), (4, True)]
