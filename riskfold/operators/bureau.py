"""Credit-bureau reports: payload parsing, validation, history lists and the 48 features.

Parsing
    The payload is parsed once with an explicit nested schema in which every leaf
    is text and every history list is captured as raw JSON text.  A history is
    then normalised (absent, null, ``""`` and ``{}`` give no entries, a lone object
    is one entry) and parsed as a list: telephone and employment entries as maps,
    because an absent key differs from a null value; enquiry and agreement entries
    as structs.  A payload that is a one-element JSON array holding the report is
    unwrapped.

Features
    Every feature is a higher-order array expression (``exists``, ``filter``,
    ``transform``, ``aggregate``, ``array_max``) evaluated inside the JVM on one
    report at a time, so the feature table is one narrow projection of the parsed
    reports: no join, no shuffle.  Dates are validated strictly and day counts use
    integer arithmetic on naive epoch seconds (see :mod:`riskfold.functions`).

De-duplication
    Pulls delivered twice are identical rows.  The feature table is de-duplicated
    on ``pull_id`` *after* featurisation, so the shuffle moves compact feature rows
    rather than raw payloads.
"""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.functions import (
    as_of_seconds,
    days_from_date,
    days_from_moment,
    dmy_date,
    dmy_moment,
    integer_text,
    number_text,
    yyyymmdd_date,
)

AS_OF = datetime(2025, 1, 1, 12, 0, 0)

# Masked phone numbers in the telephone history.
MASKED_NUMBER = "XXX"
# Occupation text that marks a public servant; matched exactly.
PUBLIC_SERVANT = "PUBLIC SERVANTS"
# Keywords counted in enquiry reasons, case-sensitive.
CREDIT_SCORING_KEYWORD = "Credit scoring"
CONSENT_KEYWORD = "consent"
APPLICATION_KEYWORD = "application"
# Account status and performance values counted in credit agreements.
OPEN_STATUS = "Open"
CLOSED_STATUS = "Closed"
PERFORMING_STATUS = "Performing"

# The 48 feature columns of one report, in output order.
FEATURE_COLUMNS = [
    "application_id",
    "Total_Good_Accounts",
    "Total_Bad_Accounts",
    "Credit_Health_Ratio",
    "guarantor_count",
    "Days_Since_Home_Update",
    "Days_Since_Mobile_Update",
    "Has_Home_Phone",
    "Has_Mobile_Phone",
    "Has_Work_Phone",
    "Home_Phone_Update_Frequency",
    "Mobile_Phone_Update_Frequency",
    "Latest_Occupation",
    "Unique_Occupations",
    "Unique_Employers",
    "Employment_Update_Recency",
    "Is_Public_Servant",
    "Total_Enquiries",
    "Recent_Enquiry_Days",
    "Credit_Scoring_Enquiries",
    "Consent_Enquiries",
    "Application_Enquiries",
    "Unique_Subscribers",
    "Avg_Time_Between_Enquiries",
    "monthsinarrears",
    "periodnum",
    "deliquent_subscriber_name",
    "Account_Age",
    "Is_Recently_Delinquent",
    "Total_Accounts",
    "Total_Open_Accounts",
    "Total_Closed_Accounts",
    "Average_Balance",
    "Performing_Accounts",
    "Non_Performing_Accounts",
    "Total_Loan_Duration",
    "Subcriber_Name_Count",
    "Age",
    "Gender",
    "Number_of_Dependents",
    "Residential_Stability",
    "has_Contact",
    "Nationality",
    "Employment_Status",
    "Property_Owned",
    "open_accounts_ratio",
    "closed_accounts_ratio",
    "performing_accounts_ratio",
]

# ---------------------------------------------------------------------------
# Payload validation and parsing
# ---------------------------------------------------------------------------


# White space JSON allows before a value.
JSON_WHITESPACE = " \t\n\r"


def _first_char(payload: Column) -> Column:
    return F.substring(F.ltrim(payload, F.lit(JSON_WHITESPACE)), 1, 1)


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value: nothing follows it, and it still parses inside a list and an object."""
    listed = F.concat(F.lit("["), text, F.lit("]"))
    held = F.concat(F.lit('{"v":'), text, F.lit("}"))
    return F.try_parse_json(listed).isNotNull() & F.try_parse_json(held).isNotNull() & (F.json_array_length(listed) == 1)


def parse_payload(pulls: DataFrame) -> DataFrame:
    """Add ``report`` (the ``consumerfullcredit`` struct, or null) and ``is_report``.

    A payload is a report when it is valid JSON whose value is an object holding
    an object at ``data.consumerfullcredit``, or an array of exactly one such
    object.  Valid JSON with an unexpected leaf type still counts; truncated text, and a
    report that other text follows, do not.
    """
    p = F.col("payload")
    as_object = F.from_json(p, schemas.REPORT_DOCUMENT_WITH_CORRUPT, {"columnNameOfCorruptRecord": schemas.CORRUPT})
    as_array = F.from_json(p, T.ArrayType(schemas.REPORT_DOCUMENT))
    staged = pulls.withColumns(
        {
            "_head": _first_char(p),
            "_object": as_object,
        }
    )
    head = F.col("_head")
    obj = F.col("_object")
    valid = is_json(p)
    single = F.json_array_length(p) == 1
    report = (
        F.when(head == "{", F.when(valid, obj["data"]["consumerfullcredit"]))
        .when(head == "[", F.when(valid & single, F.get(as_array, 0)["data"]["consumerfullcredit"]))
    )
    return staged.withColumn("report", report).withColumn("is_report", F.col("report").isNotNull()).drop(
        "_head", "_object"
    )


def rejection_reason() -> Column:
    """Why a non-report payload is set aside: ``null``, ``invalid_json`` or ``no_report``."""
    p = F.col("payload")
    return F.when(p.isNull(), "null").when(is_json(p), "no_report").otherwise("invalid_json")


def _history_list_text(raw: Column) -> Column:
    """Raw history JSON text as the text of a JSON list."""
    t = F.trim(raw)
    return (
        F.when(raw.isNull() | (t == "") | t.rlike(r"^\{\s*\}$"), F.lit("[]"))
        .when(t.startswith("{"), F.concat(F.lit("["), t, F.lit("]")))
        .when(t.startswith("["), t)
        .otherwise(F.lit("[]"))
    )


def _history_entries(raw: Column, entry_type: T.DataType) -> Column:
    list_type = T.ArrayType(entry_type)
    parsed = F.from_json(_history_list_text(raw), list_type)
    return F.coalesce(parsed, F.array().cast(list_type))


def report_sections(report: Column) -> list[Column]:
    """The four scalar sections and the four normalised history lists of a report."""
    cols = [report[s].alias(s) for s in ["accountrating", "guarantorcount", "deliquencyinformation", "personaldetailssummary"]]
    for section in schemas.HISTORY_SECTIONS:
        cols.append(_history_entries(report[section], schemas.HISTORY_ENTRY_TYPES[section]).alias(section))
    return cols


def parse_reports(pulls: DataFrame, *more: str) -> DataFrame:
    """Structured reports of the pulls whose payload is a report.

    Columns: ``pull_id``, ``application_id``, ``pulled_at``, the four scalar
    sections as structs of text, and the four histories as lists; and the columns
    named by ``more``.  Repeated deliveries are kept; callers de-duplicate where the result needs it.

    Non-reports are dropped by exploding a zero- or one-element array rather than
    by a filter: a filter would be pushed below the parse and evaluate the JSON
    parse a second time.
    """
    parsed = parse_payload(pulls)
    r = F.col("report")
    kept = parsed.select(
        "pull_id", "application_id", "pulled_at", *more, F.explode(F.when(r.isNotNull(), F.array(r))).alias("report")
    )
    return kept.select("pull_id", "application_id", "pulled_at", *more, *report_sections(F.col("report")))


def document_features(documents: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The 48 features of report documents read with :func:`riskfold.sources.read_bureau_json`.

    One row per document holding an object at ``data.consumerfullcredit``;
    ``application_id`` comes from the document.
    """
    as_of = as_of or AS_OF
    r = F.col("data")["consumerfullcredit"]
    kept = documents.select(
        F.col("application_id").try_cast("bigint").alias("application_id"),
        F.explode(F.when(r.isNotNull(), F.array(r))).alias("report"),
    )
    reports = with_derived(kept.select("application_id", *report_sections(F.col("report"))))
    return reports.select(*all_feature_columns(as_of))


def features_or_rejections(pulls: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Every pull once parsed: a ``features`` struct for reports, else a rejection.

    Columns: ``pull_id``, ``application_id``, ``pulled_at``, ``features`` (the 48
    features, null for a rejected pull), ``reason`` and ``payload`` (both null for
    a report).  One parse serves both the feature table and the quarantine.
    """
    as_of = as_of or AS_OF
    parsed = parse_payload(pulls)
    staged = with_derived(
        parsed.select(
            "pull_id", "application_id", "pulled_at", "payload", F.col("is_report"), *report_sections(F.col("report"))
        )
    )
    ok = F.col("is_report")
    features = F.struct(*[c for c in all_feature_columns(as_of)][1:])
    return staged.select(
        "pull_id",
        "application_id",
        "pulled_at",
        F.when(ok, features).alias("features"),
        F.when(~ok, rejection_reason()).alias("reason"),
        F.when(~ok, F.col("payload")).alias("payload"),
    )


def quarantine(pulls: DataFrame) -> DataFrame:
    """Distinct pulls whose payload is not a report, with the reason and raw text."""
    return (
        parse_payload(pulls)
        .filter(~F.col("is_report"))
        .select("pull_id", "application_id", "pulled_at", rejection_reason().alias("reason"), "payload")
        .dropDuplicates(["pull_id"])
    )


def pull_summary(pulls: DataFrame) -> DataFrame:
    """Per application: distinct pulls, usable reports, rejections by reason, pull times.

    Repeated deliveries count once.  It shows how complete the bureau feed is for
    each application.
    """
    # Classify every stored row first (row-local), then de-duplicate the compact
    # rows: the shuffle moves a few bytes per pull instead of its payload.
    classified = distinct_pulls(
        parse_payload(pulls).select(
            "pull_id",
            "application_id",
            "pulled_at",
            "is_report",
            F.when(~F.col("is_report"), rejection_reason()).alias("reason"),
        )
    )
    return classified.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.count_if("is_report").alias("reports"),
        F.count_if(F.col("reason") == "null").alias("null_payloads"),
        F.count_if(F.col("reason") == "invalid_json").alias("invalid_payloads"),
        F.count_if(F.col("reason") == "no_report").alias("non_report_payloads"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
        F.max(F.when(F.col("is_report"), F.col("pulled_at"))).alias("last_report_pulled_at"),
    )


def history_sizes(reports: DataFrame) -> DataFrame:
    """One row per report with the number of entries of each normalised history."""
    return reports.select(
        "pull_id",
        "application_id",
        "pulled_at",
        F.size("telephonehistory").alias("n_telephone"),
        F.size("employmenthistory").alias("n_employment"),
        F.size("enquiryhistorytop").alias("n_enquiries"),
        F.size("creditagreementsummary").alias("n_agreements"),
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """The scalar sections as one wide row of raw text leaves."""
    leaves = (
        [F.col("accountrating")[k].alias(k) for k in schemas.ACCOUNT_RATING_KEYS]
        + [F.col("guarantorcount")[k].alias(k) for k in schemas.GUARANTOR_KEYS]
        + [F.col("deliquencyinformation")[k].alias(k) for k in schemas.DELINQUENCY_KEYS]
        + [F.col("personaldetailssummary")[k].alias(k) for k in schemas.PERSONAL_KEYS]
    )
    return reports.select("pull_id", "application_id", *leaves)


def history_rows(reports: DataFrame, section: str) -> DataFrame:
    """One row per entry of a history list, with its 0-based position.

    Map entries (telephone, employment) also report ``present_keys``, the keys the
    entry holds, null-valued keys included, sorted ascending.
    """
    keys = {
        "telephonehistory": schemas.TELEPHONE_KEYS,
        "employmenthistory": schemas.EMPLOYMENT_KEYS,
        "enquiryhistorytop": schemas.ENQUIRY_KEYS,
        "creditagreementsummary": schemas.AGREEMENT_KEYS,
    }[section]
    is_map = isinstance(schemas.HISTORY_ENTRY_TYPES[section], T.MapType)
    exploded = reports.select("pull_id", "application_id", F.posexplode(section).alias("pos", "entry"))
    e = F.col("entry")
    values = [(F.try_element_at(e, F.lit(k)) if is_map else e[k]).alias(k) for k in keys]
    if is_map:
        values.append(F.coalesce(F.sort_array(F.map_keys(e)), F.array().cast("array<string>")).alias("present_keys"))
    return exploded.select("pull_id", "application_id", F.col("pos").cast("int").alias("pos"), *values)


# ---------------------------------------------------------------------------
# Feature groups.  Each returns named Column expressions over parsed reports.
# ---------------------------------------------------------------------------


def _key(entry: Column, name: str) -> Column:
    return F.try_element_at(entry, F.lit(name))


def _holds_key(history: str, name: str) -> Column:
    return F.coalesce(F.exists(F.col(history), lambda e: F.map_contains_key(e, F.lit(name))), F.lit(False))


def _mean(values: Column) -> Column:
    """Mean of a list of numbers as a double; null for an empty list."""
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.size(values).cast("double"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def _non_null(values: Column) -> Column:
    return F.filter(values, lambda x: x.isNotNull())


def _distinct_count(values: Column) -> Column:
    return F.size(F.array_distinct(_non_null(values))).cast("bigint")


def _count(history: str, predicate) -> Column:
    return F.size(F.filter(F.col(history), predicate)).cast("bigint")


def credit_health() -> dict[str, Column]:
    ar = F.col("accountrating")

    def total(kind: str) -> Column:
        parts = [integer_text(ar[f"noof{a}accounts{kind}"]) for a in ["other", "retail", "creditcard", "personalloan"]]
        return F.try_add(F.try_add(parts[0], parts[1]), F.try_add(parts[2], parts[3]))

    good, bad = total("good"), total("bad")
    return {
        "Total_Good_Accounts": good,
        "Total_Bad_Accounts": bad,
        "Credit_Health_Ratio": F.try_divide(good.cast("double"), F.try_add(good, bad).cast("double")),
    }


def guarantor_count() -> dict[str, Column]:
    return {"guarantor_count": integer_text(F.col("guarantorcount")["guarantorssecured"])}


def _phone_dates(key: str) -> Column:
    return F.transform(F.col("telephonehistory"), lambda e: dmy_date(_key(e, key)))


def _latest_job() -> Column:
    # Greatest valid date wins; a struct compares field by field, so ties (and the
    # all-invalid case, where every date is null) go to the smallest position.
    candidates = F.transform(
        F.col("employmenthistory"),
        lambda e, i: F.struct(
            dmy_date(_key(e, "updateondate")).alias("day"),
            (-i).alias("neg_pos"),
            _key(e, "occupation").alias("occupation"),
            _key(e, "employerdetail").alias("employer"),
        ),
    )
    return F.array_max(candidates)


def _valid_moments() -> Column:
    moments = F.transform(F.col("enquiryhistorytop"), lambda e: dmy_moment(e["daterequested"]))
    return F.array_sort(_non_null(moments))


# Per-report values that several features read, element by element.  They are
# computed once in a projection of their own: referenced inside a lambda, an
# inline expression would be re-evaluated for every element of the list.
DERIVED = {
    "_home_dates": lambda: _phone_dates("homenoupdatedondate"),
    "_mobile_dates": lambda: _phone_dates("mobilenoupdatedondate"),
    "_latest_job": _latest_job,
    "_moments": _valid_moments,
}


@functools.lru_cache(maxsize=1)
def _derived_items() -> tuple[tuple[str, Column], ...]:
    return tuple((name, make()) for name, make in DERIVED.items())


def with_derived(reports: DataFrame) -> DataFrame:
    """Add the shared per-report values the feature expressions read."""
    return reports.withColumns(dict(_derived_items()))


def phone_recency(as_of: datetime | str = AS_OF) -> dict[str, Column]:
    both_keys = _holds_key("telephonehistory", "homenoupdatedondate") & _holds_key(
        "telephonehistory", "mobilenoupdatedondate"
    )
    out = {}
    for name, dates in [("Days_Since_Home_Update", "_home_dates"), ("Days_Since_Mobile_Update", "_mobile_dates")]:
        out[name] = F.when(both_keys, days_from_date(F.array_max(F.col(dates)), as_of))
    return out


def phone_presence() -> dict[str, Column]:
    def unmasked_somewhere(key: str) -> Column:
        return F.exists(F.col("telephonehistory"), lambda e: ~_key(e, key).eqNullSafe(F.lit(MASKED_NUMBER)))

    work = F.exists(
        F.col("telephonehistory"),
        lambda e: _key(e, "worktelephonenumber").isNotNull() & (_key(e, "worktelephonenumber") != MASKED_NUMBER),
    )
    return {
        "Has_Home_Phone": _holds_key("telephonehistory", "hometelephonenumber") & unmasked_somewhere("hometelephonenumber"),
        "Has_Mobile_Phone": _holds_key("telephonehistory", "mobiletelephonenumber")
        & unmasked_somewhere("mobiletelephonenumber"),
        "Has_Work_Phone": F.coalesce(work, F.lit(False)),
    }


def _mean_neighbour_gap(dates: Column) -> Column:
    """Mean of ``dates[i+1] - dates[i]`` in days over pairs with both dates, in list order."""
    n = F.size(dates)
    later = F.slice(dates, 2, F.greatest(n - 1, F.lit(0)))
    gaps = F.transform(later, lambda d, i: F.datediff(d, F.get(dates, i)))
    return _mean(_non_null(gaps))


def phone_update_frequency() -> dict[str, Column]:
    out = {}
    for name, key, dates in [
        ("Home_Phone_Update_Frequency", "homenoupdatedondate", "_home_dates"),
        ("Mobile_Phone_Update_Frequency", "mobilenoupdatedondate", "_mobile_dates"),
    ]:
        out[name] = F.when(_holds_key("telephonehistory", key), _mean_neighbour_gap(F.col(dates)))
    return out


def employment_features(as_of: datetime | str = AS_OF, with_employer: bool = True) -> dict[str, Column]:
    emp = F.col("employmenthistory")
    latest = F.col("_latest_job")
    has_date_key = _holds_key("employmenthistory", "updateondate")
    empty = F.size(emp) == 0
    out = {
        "Latest_Occupation": F.when(has_date_key, latest["occupation"]),
        "Latest_Employer": F.when(has_date_key, latest["employer"]),
        "Unique_Occupations": F.when(~empty, _distinct_count(F.transform(emp, lambda e: _key(e, "occupation")))),
        "Unique_Employers": F.when(~empty, _distinct_count(F.transform(emp, lambda e: _key(e, "employerdetail")))),
        "Employment_Update_Recency": F.when(has_date_key, days_from_date(latest["day"], as_of)),
        "Is_Public_Servant": F.coalesce(
            F.exists(emp, lambda e: _key(e, "occupation") == PUBLIC_SERVANT), F.lit(False)
        ),
    }
    if not with_employer:
        out.pop("Latest_Employer")
    return out


def enquiry_counts() -> dict[str, Column]:
    enq = F.col("enquiryhistorytop")

    def reason_count(word: str) -> Column:
        return _count("enquiryhistorytop", lambda e: e["enquiryreason"].contains(word))

    return {
        "Total_Enquiries": F.size(enq).cast("bigint"),
        "Credit_Scoring_Enquiries": reason_count(CREDIT_SCORING_KEYWORD),
        "Consent_Enquiries": reason_count(CONSENT_KEYWORD),
        "Application_Enquiries": reason_count(APPLICATION_KEYWORD),
        "Unique_Subscribers": _distinct_count(F.transform(enq, lambda e: e["subscribername"])),
    }


def enquiry_timing(as_of: datetime | str = AS_OF) -> dict[str, Column]:
    moments = F.col("_moments")
    n = F.size(moments)
    later = F.slice(moments, 2, F.greatest(n - 1, F.lit(0)))
    whole_day_gaps = F.transform(later, lambda m, i: F.floor((m - F.get(moments, i)) / F.lit(86400)))
    return {
        "Recent_Enquiry_Days": days_from_moment(F.array_max(moments), as_of),
        "Avg_Time_Between_Enquiries": F.when(n >= 2, _mean(whole_day_gaps)),
    }


def delinquency_features(as_of: datetime | str = AS_OF) -> dict[str, Column]:
    di = F.col("deliquencyinformation")
    period = yyyymmdd_date(di["periodnum"])
    cutoff = as_of_seconds(as_of, months_back=6)
    period_seconds = F.unix_date(period).cast("bigint") * 86400
    return {
        "monthsinarrears": F.coalesce(number_text(di["monthsinarrears"]), F.lit(0.0)),
        "periodnum": period,
        "deliquent_subscriber_name": di["subscribername"],
        "Account_Age": F.coalesce(F.floor(days_from_date(period, as_of) / F.lit(30)).cast("bigint"), F.lit(0).cast("bigint")),
        "Is_Recently_Delinquent": F.coalesce(period_seconds >= cutoff, F.lit(False)),
    }


def _agreement_counts() -> dict[str, Column]:
    total = F.size(F.col("creditagreementsummary")).cast("bigint")
    performing = _count("creditagreementsummary", lambda e: e["performancestatus"] == PERFORMING_STATUS)
    return {
        "Total_Accounts": total,
        "Total_Open_Accounts": _count("creditagreementsummary", lambda e: e["accountstatus"] == OPEN_STATUS),
        "Total_Closed_Accounts": _count("creditagreementsummary", lambda e: e["accountstatus"] == CLOSED_STATUS),
        "Performing_Accounts": performing,
        "Non_Performing_Accounts": total - performing,
    }


def credit_agreement_features() -> dict[str, Column]:
    agr = F.col("creditagreementsummary")
    empty = F.size(agr) == 0
    balances = _non_null(F.transform(agr, lambda e: number_text(F.regexp_replace(e["currentbalanceamt"], r"[$,]", ""))))
    durations = _non_null(F.transform(agr, lambda e: number_text(e["loanduration"])))
    counts = _agreement_counts()
    return {
        "Total_Accounts": counts["Total_Accounts"],
        "Total_Open_Accounts": counts["Total_Open_Accounts"],
        "Total_Closed_Accounts": counts["Total_Closed_Accounts"],
        "Average_Balance": F.when(empty, F.lit(0.0)).otherwise(_mean(balances)),
        "Performing_Accounts": counts["Performing_Accounts"],
        "Non_Performing_Accounts": counts["Non_Performing_Accounts"],
        "Total_Loan_Duration": F.when(~empty, _sum(durations)),
        "Subcriber_Name_Count": F.when(~empty, _distinct_count(F.transform(agr, lambda e: e["subscribername"]))),
    }


def account_ratios() -> dict[str, Column]:
    counts = _agreement_counts()
    total = counts["Total_Accounts"].cast("double")
    return {
        "open_accounts_ratio": F.try_divide(counts["Total_Open_Accounts"].cast("double"), total),
        "closed_accounts_ratio": F.try_divide(counts["Total_Closed_Accounts"].cast("double"), total),
        "performing_accounts_ratio": F.try_divide(counts["Performing_Accounts"].cast("double"), total),
    }


def personal_features(as_of: datetime | str = AS_OF) -> dict[str, Column]:
    pd_ = F.col("personaldetailssummary")
    birth = dmy_date(pd_["birthdate"])
    return {
        "Age": F.floor(days_from_date(birth, as_of) / F.lit(365)).cast("bigint"),
        "Gender": pd_["gender"],
        "Number_of_Dependents": F.coalesce(integer_text(pd_["dependants"]), F.lit(0).cast("bigint")),
        "Residential_Stability": F.coalesce(
            pd_["residentialaddress1"].isNotNull() & pd_["residentialaddress2"].isNotNull(), F.lit(False)
        ),
        "has_Contact": F.coalesce(pd_["cellularno"].isNotNull(), F.lit(False)),
        "Nationality": pd_["nationality"],
        "Employment_Status": pd_["employerdetail"],
        "Property_Owned": pd_["propertyownedtype"],
    }


FEATURE_GROUPS = {
    "credit_health": credit_health,
    "guarantor_count": guarantor_count,
    "phone_recency": phone_recency,
    "phone_presence": phone_presence,
    "phone_update_frequency": phone_update_frequency,
    "employment_features": employment_features,
    "enquiry_counts": enquiry_counts,
    "enquiry_timing": enquiry_timing,
    "delinquency_features": delinquency_features,
    "credit_agreement_features": credit_agreement_features,
    "personal_features": personal_features,
    "account_ratios": account_ratios,
}

_DATED_GROUPS = {"phone_recency", "employment_features", "enquiry_timing", "delinquency_features", "personal_features"}


@functools.lru_cache(maxsize=64)
def _group_items(name: str, as_of: datetime | str) -> tuple[tuple[str, Column], ...]:
    fn = FEATURE_GROUPS[name]
    return tuple((fn(as_of) if name in _DATED_GROUPS else fn()).items())


def _group_columns(name: str, as_of: datetime | str) -> dict[str, Column]:
    """The named expressions of one feature group.

    Building the expression trees costs about a second of Python and Py4J calls, so
    they are built once per group and as-of time and reused; they are unresolved
    expressions, valid in any DataFrame.
    """
    return dict(_group_items(name, as_of))


def feature_group(reports: DataFrame, name: str, as_of: datetime | str = AS_OF) -> DataFrame:
    """One feature group for every report row: ``pull_id``, ``application_id`` and its columns."""
    cols = _group_columns(name, as_of)
    return with_derived(reports).select("pull_id", "application_id", *[c.alias(n) for n, c in cols.items()])


@functools.lru_cache(maxsize=16)
def _feature_tuple(as_of: datetime | str) -> tuple[Column, ...]:
    merged: dict[str, Column] = {"application_id": F.col("application_id")}
    for name in FEATURE_GROUPS:
        merged.update(_group_columns(name, as_of))
    return tuple(merged[n].alias(n) for n in FEATURE_COLUMNS)


def all_feature_columns(as_of: datetime | str = AS_OF) -> list[Column]:
    """The 48 feature expressions (``application_id`` first) in output order.

    ``as_of`` is the moment from which days are counted, or the name of a column that holds one for each report.
    """
    return list(_feature_tuple(as_of))


def bureau_features(reports: DataFrame, as_of: datetime | str = AS_OF) -> DataFrame:
    """``pull_id`` and the 48 features for every report row (one narrow projection)."""
    return with_derived(reports).select("pull_id", *all_feature_columns(as_of))


def distinct_pulls(df: DataFrame) -> DataFrame:
    """One row per ``pull_id``; rows sharing a pull id are identical."""
    return df.dropDuplicates(["pull_id"])


def latest_usable_pulls(reports: DataFrame) -> DataFrame:
    """Per application: the latest usable pull (ties to the greatest pull id), its time, and
    the number of distinct usable pulls considered.

    It audits the choice behind :func:`latest_by_application` without computing
    features; one aggregate that combines on the map side.
    """
    order = F.struct("pulled_at", "pull_id")
    return reports.groupBy("application_id").agg(
        F.max_by("pull_id", order).alias("pull_id"),
        F.max("pulled_at").alias("pulled_at"),
        F.count_distinct("pull_id").alias("usable_pulls"),
    ).select("application_id", "pull_id", "pulled_at", "usable_pulls")


def latest_by_application(features: DataFrame) -> DataFrame:
    """Per application, the feature row of the latest pull (ties to the greatest pull id).

    ``features`` must carry ``pulled_at``.  One ``max_by`` aggregate: partial
    aggregation keeps one row per application per map task, so an application
    with very many pulls does not skew the shuffle.
    """
    cols = [c for c in features.columns if c not in ("application_id", "pulled_at")]
    order = F.struct("pulled_at", "pull_id")
    latest = features.groupBy("application_id").agg(F.max_by(F.struct(*cols), order).alias("f"))
    return latest.select(F.col("f")["pull_id"].alias("pull_id"), "application_id", *[F.col("f")[c].alias(c) for c in cols if c != "pull_id"])
