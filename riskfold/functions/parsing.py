"""Strict parsing of bureau text fields and whole-day arithmetic, as Column expressions.

Bureau values arrive as text.  Each parser first checks the text against a strict
pattern and only then converts it, so malformed input becomes null instead of an
error or a lenient guess (Spark's ``d/M/yyyy`` alone would read ``001/02/2020``).

Moments are carried as naive seconds since 1970-01-01 (a BIGINT), computed from
``unix_date`` and the clock fields.  Day differences are then integer arithmetic
and do not depend on the session time zone.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year with 1-2 digit day and month and a 4-digit year.
DMY_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
# The same date followed by hour:minute:second, each 1-2 digits.
DMY_MOMENT_PATTERN = r"^(\d{1,2}/\d{1,2}/\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
# Eight digits read as yyyyMMdd.
YYYYMMDD_PATTERN = r"^\d{8}$"
# An integer with optional sign, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# A decimal number with optional sign, fraction and exponent, white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

SECONDS_PER_DAY = 86400


def integer_text(c: Column, type_name: str = "bigint") -> Column:
    """Text holding an integer (spaces allowed) as a number; anything else is null."""
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast(type_name))


def number_text(c: Column) -> Column:
    """Text holding a decimal number (spaces allowed) as a double; anything else is null."""
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def dmy_date(c: Column) -> Column:
    """``d/M/yyyy`` text naming a real calendar date, else null."""
    return F.when(c.rlike(DMY_DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def yyyymmdd_date(c: Column) -> Column:
    """Eight-digit ``yyyyMMdd`` text naming a real date, else null."""
    return F.when(c.rlike(YYYYMMDD_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def dmy_moment(c: Column) -> Column:
    """``d/M/yyyy H:m:s`` text as naive epoch seconds (BIGINT), null unless a real moment."""
    day = F.try_to_date(F.regexp_extract(c, DMY_MOMENT_PATTERN, 1), "d/M/yyyy")
    hour = F.regexp_extract(c, DMY_MOMENT_PATTERN, 2).try_cast("int")
    minute = F.regexp_extract(c, DMY_MOMENT_PATTERN, 3).try_cast("int")
    second = F.regexp_extract(c, DMY_MOMENT_PATTERN, 4).try_cast("int")
    clock_ok = (hour < 24) & (minute < 60) & (second < 60)
    seconds = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour * 3600 + minute * 60 + second
    return F.when(c.rlike(DMY_MOMENT_PATTERN) & clock_ok, seconds)


def as_of_seconds(as_of: datetime | str, months_back: int = 0) -> Column:
    """Naive epoch seconds of the as-of time, moved back by calendar months.

    ``as_of`` is one moment for all rows, or the name of a TIMESTAMP_NTZ column with a moment for each.
    """
    if isinstance(as_of, str):
        moment = F.col(as_of)
        day = F.add_months(F.to_date(moment), -months_back)
        clock = F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)
        return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + clock
    delta = months_before(as_of, months_back) - datetime(1970, 1, 1)
    return F.lit(delta.days * SECONDS_PER_DAY + delta.seconds)


def days_from_moment(moment_seconds: Column, as_of: datetime | str) -> Column:
    """Whole days from a moment to ``as_of``, floored (minus one hour is -1)."""
    return F.floor((as_of_seconds(as_of) - moment_seconds) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def days_from_date(day: Column, as_of: datetime | str) -> Column:
    """Whole days from midnight of ``day`` to ``as_of``, floored."""
    return days_from_moment(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY, as_of)


def months_before(as_of: datetime, months: int) -> datetime:
    """``as_of`` moved back by calendar months, clamping the day to the month's end."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return as_of.replace(year=year, month=month, day=day)
