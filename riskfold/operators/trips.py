"""Trip analytics: the valid-trip filter and the aggregate and ranking reports on it.

All reports are partial aggregate -> small exchange -> final aggregate plans.  The
extreme-trip ranking needs no global window: the two winners come from a
``min_by`` aggregate, and each winner's other rank is one plus the number of rows
ordered before it, counted in a second aggregate.  Both passes combine on the map
side, so no task ever holds more than one partition's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.schemas import TRIP_COLUMNS

# End-station names that mark a trip as not completed; matched exactly.
EXCLUDED_END_NAMES = ["Missing", "Stolen"]

# An end-station id: optional sign and digits, white space around it allowed.
STATION_ID_PATTERN = r"^\s*([+-]?\d+)\s*$"


def end_station_number(end_station_id: Column) -> Column:
    """The end-station id text as an INT, null unless it is a plain integer in range."""
    return F.regexp_extract(end_station_id, STATION_ID_PATTERN, 1).try_cast("int")


def is_valid_trip() -> Column:
    """Named, not missing or stolen end station; both ids known; not a round trip."""
    end_id = end_station_number(F.col("end_station_id"))
    return (
        F.col("end_station_name").isNotNull()
        & ~F.col("end_station_name").isin(EXCLUDED_END_NAMES)
        & F.col("start_station_id").isNotNull()
        & end_id.isNotNull()
        & (F.col("start_station_id") != end_id)
    )


def valid_trips(trips: DataFrame) -> DataFrame:
    """Rows of ``trips`` that the reports count; every stored copy is kept."""
    return trips.filter(is_valid_trip())


def weekday_name(ts: Column) -> Column:
    """Three-letter English weekday name (Mon..Sun)."""
    return F.date_format(ts, "EEE")


def year_month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def weekday_duration_table(trips: DataFrame) -> DataFrame:
    """Mean duration (of non-null durations) and row count of valid trips per weekday."""
    return (
        valid_trips(trips)
        .groupBy(weekday_name(F.col("start_time")).alias("day_of_week"))
        .agg(
            F.avg("duration_minutes").alias("avg_trip_duration_minutes"),
            F.count(F.lit(1)).alias("trip_count"),
        )
    )


def longest_avg_weekday(trips: DataFrame) -> DataFrame:
    """The weekday with the highest mean duration; ties to the alphabetically first name."""
    return (
        weekday_duration_table(trips)
        .orderBy(F.col("avg_trip_duration_minutes").desc_nulls_last(), F.col("day_of_week").asc())
        .limit(1)
        .select("day_of_week", "avg_trip_duration_minutes")
    )


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Valid trip count per ``yyyy-MM`` month of the start time."""
    return valid_trips(trips).groupBy(year_month(F.col("start_time")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def busiest_month(trips: DataFrame) -> DataFrame:
    """The month with the most valid trips; ties to the earliest month."""
    return (
        monthly_trip_counts(trips)
        .orderBy(F.col("trip_count").desc(), F.col("year_month").asc())
        .limit(1)
    )


def _rank_key(prefix: Column | None, descending: bool) -> Column:
    """Sort key of the longest (descending) or shortest ranking as one struct.

    Struct order compares field by field: null durations last, then duration,
    then start time, then trip id.
    """
    get = (lambda n: prefix[n]) if prefix is not None else F.col
    duration = get("duration_minutes").cast("bigint")
    return F.struct(
        get("duration_minutes").isNull().alias("no_duration"),
        (-duration if descending else duration).alias("duration"),
        get("start_time").alias("start_time"),
        get("trip_id").alias("trip_id"),
    )


def extreme_trips(trips: DataFrame) -> DataFrame:
    """The longest and the shortest valid trip, each with both of its ranks.

    Two rows, or one row with both ranks 1 when the same trip wins both rankings;
    no row when there is no valid trip.
    """
    valid = valid_trips(trips)
    trip = F.struct(*TRIP_COLUMNS)
    winners = valid.agg(
        F.min_by(trip, _rank_key(None, descending=True)).alias("longest"),
        F.min_by(trip, _rank_key(None, descending=False)).alias("shortest"),
    )
    # Second and last scan: every trip next to the one row of winners counts towards both ranks.
    won = winners.select(F.struct("longest", "shortest")).scalar()
    ranks = valid.select(
        won.alias("won"), _rank_key(None, descending=True).alias("by_longest"), _rank_key(None, descending=False).alias("by_shortest")
    ).agg(
        F.any_value("won").alias("won"),
        (F.count_if(F.col("by_longest") < _rank_key(F.col("won.shortest"), descending=True)) + 1).cast("int").alias("of_shortest"),
        (F.count_if(F.col("by_shortest") < _rank_key(F.col("won.longest"), descending=False)) + 1).cast("int").alias("of_longest"),
    )

    def ranked(winner: str, rt_longest: Column, rt_shortest: Column) -> Column:
        fields = [F.col("won")[winner][c].alias(c) for c in TRIP_COLUMNS]
        return F.struct(*fields, rt_longest.alias("rt_longest"), rt_shortest.alias("rt_shortest"))

    rows = F.array_distinct(
        F.array(ranked("longest", F.lit(1), F.col("of_longest")), ranked("shortest", F.col("of_shortest"), F.lit(1)))
    )
    return ranks.filter(F.col("won").isNotNull()).select(F.inline(rows))


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id``; copies are identical so any copy is kept."""
    return trips.dropDuplicates(["trip_id"])


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid durations per weekday.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges sketches
    across partitions, so memory does not grow with the table.  Its rank error is
    at most ``n / accuracy``.
    """
    valid = valid_trips(trips).filter(F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    return (
        valid.groupBy(weekday_name(F.col("start_time")).alias("day_of_week"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select(
            "day_of_week",
            F.col("q")[0].cast("int").alias("p50_minutes"),
            F.col("q")[1].cast("int").alias("p90_minutes"),
            "n",
        )
    )


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference for every station and day with at least one of them.

    Counts valid trips, each ``trip_id`` once.  A trip without an end time departs but never arrives.
    """
    kept = valid_trips(trips).select(
        "trip_id", "start_station_id", "start_time", "end_time", end_station_number(F.col("end_station_id")).alias("end_station")
    ).dropDuplicates(["trip_id"])
    moves = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("day"), F.lit(1).alias("out")),
        F.struct(F.col("end_station").alias("station_id"), F.to_date("end_time").alias("day"), F.lit(0).alias("out")),
    )
    counted = kept.select(F.inline(moves)).filter(F.col("day").isNotNull()).groupBy("station_id", "day").agg(
        F.count_if(F.col("out") == 1).alias("departures"), F.count_if(F.col("out") == 0).alias("arrivals")
    )
    return counted.withColumn("net_change", F.col("arrivals") - F.col("departures"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Bikes moved between stations without a trip, for each pair of stations and day.

    A bike was moved when it starts from another station than the one where its last trip ended.  Trips of a bike are ordered by start
    time, then trip id, whenever their records arrived; repeated records count once.  Where either station is unknown
    nothing is said about the move, and no earlier trip stands in for the last one.
    """
    end = F.when(~F.coalesce(F.col("end_station_name").isin(EXCLUDED_END_NAMES), F.lit(False)), end_station_number(F.col("end_station_id")))
    stops = trips.select("trip_id", "bike_id", "start_time", "start_station_id", end.alias("end_station")).dropDuplicates(["trip_id"])
    last = F.lag("end_station").over(Window.partitionBy("bike_id").orderBy("start_time", "trip_id"))
    moved = stops.withColumn("from_station_id", last).where("from_station_id <> start_station_id")
    return moved.groupBy("from_station_id", F.col("start_station_id").alias("to_station_id"), F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("moves")
    )
