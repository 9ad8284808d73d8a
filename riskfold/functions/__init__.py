"""Column-expression helpers shared by the jobs (parsing text, day arithmetic)."""

from riskfold.functions.parsing import (
    as_of_seconds,
    days_from_date,
    days_from_moment,
    dmy_date,
    dmy_moment,
    integer_text,
    months_before,
    number_text,
    yyyymmdd_date,
)

__all__ = [
    "as_of_seconds",
    "days_from_date",
    "days_from_moment",
    "dmy_date",
    "dmy_moment",
    "integer_text",
    "months_before",
    "number_text",
    "yyyymmdd_date",
]
