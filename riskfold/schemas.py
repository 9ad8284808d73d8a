"""Explicit schemas for every table the jobs read.

No job infers a schema: the loan export, the loan requests, the bureau pulls and
the trip records are read with these types, and the bureau payload is parsed
with a nested schema in which every leaf is text.
"""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "default"

# The 21 applicant and loan fields of a loan export, in export order.
LOAN_FIELDS = [
    T.StructField("checking_balance", T.DoubleType()),
    T.StructField("months_loan_duration", T.IntegerType()),
    T.StructField("credit_history", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("savings_balance", T.DoubleType()),
    T.StructField("employment_length", T.StringType()),
    T.StructField("installment_rate", T.IntegerType()),
    T.StructField("personal_status", T.StringType()),
    T.StructField("other_debtors", T.StringType()),
    T.StructField("residence_history", T.StringType()),
    T.StructField("property", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("installment_plan", T.StringType()),
    T.StructField("housing", T.StringType()),
    T.StructField("existing_credits", T.IntegerType()),
    T.StructField("dependents", T.IntegerType()),
    T.StructField("telephone", T.StringType()),
    T.StructField("foreign_worker", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("gender", T.StringType()),
]
LOAN_COLUMNS = [f.name for f in LOAN_FIELDS]
LOAN_TEXT_COLUMNS = [f.name for f in LOAN_FIELDS if isinstance(f.dataType, T.StringType)]
LOAN_NUMERIC_COLUMNS = [f.name for f in LOAN_FIELDS if not isinstance(f.dataType, T.StringType)]

LOAN_HISTORY = T.StructType(
    [T.StructField("loan_id", T.LongType())] + LOAN_FIELDS + [T.StructField(LABEL, T.IntegerType())]
)
LOAN_REQUESTS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
    + LOAN_FIELDS
)

BUREAU_PULLS = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("pulled_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

BIKE_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("rider_type", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("start_station_id", T.IntegerType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
TRIP_COLUMNS = [f.name for f in BIKE_TRIPS.fields]


LOAN_APPLICATIONS = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("decided_at", T.TimestampNTZType()),
    ]
)


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Leaf keys of the scalar sections of a bureau report.
ACCOUNT_RATING_KEYS = [
    "noofotheraccountsgood",
    "noofretailaccountsgood",
    "noofcreditcardaccountsgood",
    "noofpersonalloanaccountsgood",
    "noofotheraccountsbad",
    "noofretailaccountsbad",
    "noofcreditcardaccountsbad",
    "noofpersonalloanaccountsbad",
]
GUARANTOR_KEYS = ["guarantorssecured"]
DELINQUENCY_KEYS = ["monthsinarrears", "periodnum", "subscribername"]
PERSONAL_KEYS = [
    "birthdate",
    "gender",
    "dependants",
    "residentialaddress1",
    "residentialaddress2",
    "cellularno",
    "nationality",
    "employerdetail",
    "propertyownedtype",
]

# Keys of the entries of each history list.
TELEPHONE_KEYS = [
    "homenoupdatedondate",
    "mobilenoupdatedondate",
    "hometelephonenumber",
    "mobiletelephonenumber",
    "worktelephonenumber",
]
EMPLOYMENT_KEYS = ["occupation", "employerdetail", "updateondate"]
ENQUIRY_KEYS = ["daterequested", "enquiryreason", "subscribername"]
AGREEMENT_KEYS = ["currentbalanceamt", "accountstatus", "performancestatus", "loanduration", "subscribername"]

HISTORY_SECTIONS = ["telephonehistory", "employmenthistory", "enquiryhistorytop", "creditagreementsummary"]

# Entries whose key presence matters are maps; the others are structs.
TEXT_MAP = T.MapType(T.StringType(), T.StringType())
HISTORY_ENTRY_TYPES = {
    "telephonehistory": TEXT_MAP,
    "employmenthistory": TEXT_MAP,
    "enquiryhistorytop": _text_struct(ENQUIRY_KEYS),
    "creditagreementsummary": _text_struct(AGREEMENT_KEYS),
}

# The report as parsed from the payload.  Histories are captured as raw JSON text
# so that a lone object, ``{}`` or ``""`` can be normalised before the list parse.
CONSUMER_FULL_CREDIT = T.StructType(
    [
        T.StructField("accountrating", _text_struct(ACCOUNT_RATING_KEYS)),
        T.StructField("guarantorcount", _text_struct(GUARANTOR_KEYS)),
        T.StructField("telephonehistory", T.StringType()),
        T.StructField("employmenthistory", T.StringType()),
        T.StructField("enquiryhistorytop", T.StringType()),
        T.StructField("deliquencyinformation", _text_struct(DELINQUENCY_KEYS)),
        T.StructField("creditagreementsummary", T.StringType()),
        T.StructField("personaldetailssummary", _text_struct(PERSONAL_KEYS)),
    ]
)
CORRUPT = "_corrupt_record"
REPORT_DOCUMENT = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("data", T.StructType([T.StructField("consumerfullcredit", CONSUMER_FULL_CREDIT)])),
    ]
)
REPORT_DOCUMENT_WITH_CORRUPT = T.StructType(REPORT_DOCUMENT.fields + [T.StructField(CORRUPT, T.StringType())])
