"""Trip reports on small hand-built tables: empty, single, tied and null cases."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from riskfold.operators import trips as ops
from riskfold.schemas import BIKE_TRIPS


def trips_of(spark, rows):
    """Rows of (trip_id, start_time, duration, start_id, end_id_text, end_name)."""
    full = [
        (tid, 7, "member", start, start + timedelta(minutes=dur or 0), dur, sid, "S", eid, ename, start)
        for tid, start, dur, sid, eid, ename in rows
    ]
    return spark.createDataFrame(full, BIKE_TRIPS)


MON = datetime(2024, 1, 1, 8)  # a Monday


def test_validity_rules(spark):
    rows = [
        (1, MON, 10, 1, "2", "A"),  # valid
        (2, MON, 10, 1, " 2 ", "A"),  # spaces allowed
        (3, MON, 10, 1, "2.0", "A"),  # not an integer
        (4, MON, 10, 1, "N/A", "A"),
        (5, MON, 10, 1, "", "A"),
        (6, MON, 10, 1, "1", "A"),  # round trip
        (7, MON, 10, None, "2", "A"),
        (8, MON, 10, 1, None, "A"),
        (9, MON, 10, 1, "2", None),
        (10, MON, 10, 1, "2", "Missing"),
        (11, MON, 10, 1, "2", "Stolen"),
        (12, MON, 10, 1, "2", "missing"),  # exact match only
        (13, MON, 10, 1, "2", "Stolen "),
        (14, MON, 10, 1, "99999999999", "A"),  # out of INT range
        (15, MON, 10, 1, "+2", "A"),
    ]
    kept = sorted(r["trip_id"] for r in ops.valid_trips(trips_of(spark, rows)).collect())
    assert kept == [1, 2, 12, 13, 15]


def test_no_valid_trip_gives_no_rows(spark):
    df = trips_of(spark, [(1, MON, 10, 1, "1", "A")])
    assert ops.extreme_trips(df).count() == 0
    assert ops.longest_avg_weekday(df).count() == 0
    assert ops.busiest_month(df).count() == 0


def test_single_trip_wins_both_ranks(spark):
    df = trips_of(spark, [(1, MON, 10, 1, "2", "A")])
    (row,) = ops.extreme_trips(df).collect()
    assert (row["trip_id"], row["rt_longest"], row["rt_shortest"]) == (1, 1, 1)


def test_single_trip_stored_twice(spark):
    df = trips_of(spark, [(1, MON, 10, 1, "2", "A"), (1, MON, 10, 1, "2", "A")])
    (row,) = ops.extreme_trips(df).collect()
    assert (row["rt_longest"], row["rt_shortest"]) == (1, 1)


def test_equal_durations_earliest_wins_both(spark):
    rows = [(3, MON + timedelta(hours=2), 10, 1, "2", "A"), (2, MON, 10, 1, "2", "A"), (1, MON + timedelta(hours=1), 10, 1, "2", "A")]
    (row,) = ops.extreme_trips(trips_of(spark, rows)).collect()
    assert (row["trip_id"], row["rt_longest"], row["rt_shortest"]) == (2, 1, 1)


def test_ranks_with_nulls_and_ties(spark):
    rows = [
        (1, MON, None, 1, "2", "A"),
        (2, MON, 30, 1, "2", "A"),
        (3, MON, 30, 1, "2", "A"),  # ties trip 2 on duration and start: trip id decides
        (4, MON, 5, 1, "2", "A"),
        (5, MON, 5, 1, "2", "A"),
    ]
    got = {r["trip_id"]: (r["rt_longest"], r["rt_shortest"]) for r in ops.extreme_trips(trips_of(spark, rows)).collect()}
    # longest order: 2, 3, 4, 5, 1(null); shortest order: 4, 5, 2, 3, 1(null)
    assert got == {2: (1, 3), 4: (3, 1)}


def test_weekday_ties_and_null_means(spark):
    tue = MON + timedelta(days=1)
    wed = MON + timedelta(days=2)
    rows = [(1, MON, 10, 1, "2", "A"), (2, tue, 10, 1, "2", "A"), (3, wed, None, 1, "2", "A")]
    df = trips_of(spark, rows)
    (row,) = ops.longest_avg_weekday(df).collect()
    assert (row["day_of_week"], row["avg_trip_duration_minutes"]) == ("Mon", 10.0)
    table = {r["day_of_week"]: (r["avg_trip_duration_minutes"], r["trip_count"]) for r in ops.weekday_duration_table(df).collect()}
    assert table == {"Mon": (10.0, 1), "Tue": (10.0, 1), "Wed": (None, 1)}


def test_month_ties_go_to_earliest(spark):
    rows = [(1, datetime(2024, 3, 5), 1, 1, "2", "A"), (2, datetime(2024, 2, 5), 1, 1, "2", "A")]
    (row,) = ops.busiest_month(trips_of(spark, rows)).collect()
    assert (row["year_month"], row["trip_count"]) == ("2024-02", 1)


def test_quantiles_within_rank_error(spark, medium):
    from riskfold.plans import trip_reports

    q = trip_reports.approx_trip_duration_quantiles(spark, medium)
    valid = trip_reports.valid_trips(spark, medium).filter("duration_minutes is not null")
    durations = {}
    for r in valid.select(ops.weekday_name(valid["start_time"]).alias("d"), "duration_minutes").collect():
        durations.setdefault(r["d"], []).append(r["duration_minutes"])
    for r in q.collect():
        values = sorted(durations[r["day_of_week"]])
        n = len(values)
        assert r["n"] == n
        for value, target in [(r["p50_minutes"], 0.5 * n), (r["p90_minutes"], 0.9 * n)]:
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_extreme_trips_plan_has_no_window(spark, medium):
    from riskfold.plans import trip_reports

    plan = trip_reports.extreme_trips(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_extreme_trips_scans_the_table_twice(spark, medium):
    from riskfold.plans import trip_reports

    result = trip_reports.extreme_trips(spark, medium)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    # The plan lists a scan more than once; each scan names its columns anew.
    assert len(set(re.findall(r"FileScan parquet \[\w+#\d+", plan))) == 2


def test_bikes_moved_without_a_trip(spark):
    import random

    draw = random.Random(3)
    rows = []
    for trip in range(400):
        start = MON + timedelta(hours=draw.randrange(300))
        ends = draw.choice(["1", " 2", "3", "N/A", None])
        rows.append((trip, draw.randrange(5), "member", start, None, 5, draw.choice([1, 2, 3, None]), "S", ends, draw.choice(["A", "A", "A", None, "Stolen", "stolen"]), start))
    draw.shuffle(rows)
    moves, last = {}, {}
    for r in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        before = last.get(r[1])
        if before is not None and r[6] is not None and before != r[6]:
            key = before, r[6], r[3].date()
            moves[key] = moves.get(key, 0) + 1
        last[r[1]] = int(r[8]) if r[8] not in (None, "N/A") and r[9] != "Stolen" else None
    got = ops.bike_relocations(spark.createDataFrame(rows + rows[:50], BIKE_TRIPS)).collect()
    assert {(r["from_station_id"], r["to_station_id"], r["day"]): r["moves"] for r in got} == moves
