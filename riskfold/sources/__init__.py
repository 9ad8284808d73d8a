"""Readers for the raw tables and sinks for the job outputs."""

from riskfold.sources.files import read_csv, read_table, write_csv, write_table
from riskfold.sources.tables import (
    read_bureau_json,
    read_bureau_pulls,
    read_loan_applications,
    read_loan_history,
    read_loan_requests,
    read_loans_csv,
    read_trips,
    require_columns,
    table_path,
    typed_columns,
)

__all__ = [
    "read_bureau_json",
    "read_bureau_pulls",
    "read_csv",
    "read_loan_applications",
    "read_loan_history",
    "read_loan_requests",
    "read_loans_csv",
    "read_table",
    "read_trips",
    "require_columns",
    "table_path",
    "typed_columns",
    "write_csv",
    "write_table",
]
