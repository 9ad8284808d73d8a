"""CSV and parquet sinks read back unchanged; the CSV loan reader keeps raw text."""

from __future__ import annotations

import os
from datetime import date, datetime

from riskfold.schemas import LOAN_HISTORY
from riskfold.sources import read_csv, read_loans_csv, write_csv


def test_csv_round_trip_of_awkward_text(spark, scratch):
    # Made-up rows whose text needs quoting: commas, quotes, line breaks, edge spaces.
    rows = [
        (1, "plain", 1.5, date(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5, 678901), True),
        (2, 'has, comma and "quotes"', None, None, None, None),
        (3, "line\nbreak", 0.1 + 0.2, date(1999, 12, 31), datetime(1999, 12, 31, 23, 59, 59), False),
        (4, "", -0.0, None, None, None),
        (5, None, 1e-300, None, None, None),
        (6, "  spaced  ", 123456789.123456789, None, None, None),
    ]
    schema = "id bigint, text string, x double, d date, t timestamp_ntz, b boolean"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/out")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = [f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]
    with open(os.path.join(scratch, "out", header[0])) as f:
        assert f.readline().strip() == "id,text,x,d,t,b"


def test_loan_csv_reader_keeps_none_and_nulls(spark, scratch):
    path = os.path.join(scratch, "loans.csv")
    names = [f.name for f in LOAN_HISTORY.fields]
    values = {
        "loan_id": "7", "checking_balance": "", "months_loan_duration": "5", "credit_history": "repaid",
        "purpose": "business", "amount": "3448", "savings_balance": "3.0", "employment_length": "7 years",
        "installment_rate": "1", "personal_status": "single", "other_debtors": "none", "residence_history": "14 years",
        "property": "real estate", "age": "74", "installment_plan": "none", "housing": "own", "existing_credits": "1",
        "dependents": "1", "telephone": "", "foreign_worker": "yes", "job": "unskilled resident", "gender": "male",
        "default": "0",
    }
    with open(path, "w") as f:
        f.write("Unnamed: 0," + ",".join(names) + "\n")
        f.write("0," + ",".join(values[n] for n in names) + "\n")
    df = read_loans_csv(spark, path)
    (row,) = df.collect()
    assert row["checking_balance"] is None and row["telephone"] is None
    assert row["other_debtors"] == "none" and row["installment_plan"] == "none"
    assert row["amount"] == 3448.0 and row["months_loan_duration"] == 5
    assert dict(df.dtypes)["loan_id"] == "bigint"
