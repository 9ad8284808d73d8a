"""Applications linked by phone numbers; all numbers and reports are invented."""

from __future__ import annotations

import json
import random

from riskfold.operators.anonymize import anonymize_pulls
from riskfold.operators.links import application_numbers, connected_groups, linked_applications
from riskfold.schemas import BUREAU_PULLS


def brute_force(numbers: dict[int, set[str]]) -> set[tuple]:
    """Grow each group from its members, one number after the other."""
    rows = set()
    for one, own in numbers.items():
        group, known = {one}, set(own)
        while more := {a for a, n in numbers.items() if n & known} - group:
            group |= more
            known |= set().union(*(numbers[a] for a in more))
        shared = sum(any(n in x for a, x in numbers.items() if a != one) for n in own)
        rows.add((one, min(group), len(group), shared))
    return rows


def pull(number: int, application: int, history: list[dict], cell: str | None = None) -> tuple:
    report = {"telephonehistory": history, "personaldetailssummary": {"cellularno": cell}}
    return number, application, None, json.dumps({"data": {"consumerfullcredit": report}})


def test_private_numbers_link(spark):
    home, mobile, work = "hometelephonenumber", "mobiletelephonenumber", "worktelephonenumber"
    rows = [
        pull(1, 9, [{home: "a", work: "w"}], "XXX"), pull(1, 9, [{home: "a", work: "w"}], "XXX"), pull(2, 9, [{mobile: "b"}]),
        pull(3, 4, [], "b"), pull(4, 7, [{home: "a "}, {mobile: None}], ""), pull(5, 5, [{home: "XXX", work: "w"}], "XXX"),
        pull(6, 3, [{home: "c"}], "b"), pull(7, 2, [{mobile: "c", home: "c"}], "c"), (8, 1, None, None), (9, 1, None, "{}"),
    ]
    got = linked_applications(spark.createDataFrame(rows, BUREAU_PULLS)).collect()
    assert sorted(map(tuple, got)) == [(2, 2, 4, 1), (3, 2, 4, 2), (4, 2, 4, 1), (5, 5, 1, 0), (7, 7, 1, 0), (9, 2, 4, 1)]
    assert linked_applications(spark.createDataFrame([], BUREAU_PULLS)).count() == 0


def test_stored_reports(spark, odd, medium):
    for folder in (odd, medium):
        pulls = spark.read.parquet(f"{folder}/bureau_reports.parquet")
        numbers: dict[int, set[str]] = {}
        for application, number in application_numbers(pulls).collect():
            numbers.setdefault(application, set()).update([number] if number is not None else [])
        got = linked_applications(pulls).collect()
        assert len(got) == len(numbers) and set(map(tuple, got)) == brute_force(numbers)
    assert sorted(map(tuple, linked_applications(anonymize_pulls(pulls)).collect())) == sorted(map(tuple, got))


def test_long_chains_and_hubs(spark):
    shuffled = list(range(1000, 1300))
    random.Random(3).shuffle(shuffled)
    links = [(i, i + 1) for i in range(300)] + list(zip(shuffled, shuffled[1:])) + [(5000, i) for i in range(4000, 4500)] + [(8, 8)]
    got = dict(map(tuple, connected_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    want = {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1300)} | {i: 4000 for i in [*range(4001, 4500), 5000]}
    assert got == want
