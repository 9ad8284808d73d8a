"""A plain-Python statement of the bureau report rules, used as a brute-force oracle.

It parses each payload with the ``json`` module and computes every feature with
ordinary loops and ``datetime`` arithmetic, independently of the Spark
expressions.  Tests compare both over whole tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import date, datetime, timedelta

DMY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")
DMY_HMS = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")
YMD8 = re.compile(r"^(\d{4})(\d{2})(\d{2})$")
INT = re.compile(r"^\s*[+-]?\d+\s*$")
NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")

HISTORIES = ["telephonehistory", "employmenthistory", "enquiryhistorytop", "creditagreementsummary"]


def load(payload):
    """(is_report, reason, consumerfullcredit dict)."""
    if payload is None:
        return False, "null", None
    try:
        doc = json.loads(payload)
    except ValueError:
        return False, "invalid_json", None
    if isinstance(doc, list):
        doc = doc[0] if len(doc) == 1 else None
    if isinstance(doc, dict) and isinstance(doc.get("data"), dict) and isinstance(doc["data"].get("consumerfullcredit"), dict):
        return True, None, doc["data"]["consumerfullcredit"]
    return False, "no_report", None


def history(cfc, name):
    h = cfc.get(name)
    if h is None:
        return []
    if isinstance(h, str):
        return []
    if isinstance(h, dict):
        return [h] if h else []
    if isinstance(h, list):
        return h
    return []


def section(cfc, name):
    s = cfc.get(name)
    return s if isinstance(s, dict) else {}


def to_int(s):
    if s is None or not INT.match(s):
        return None
    return int(s.strip())


def to_num(s):
    if s is None or not NUM.match(s):
        return None
    return float(s.strip())


def dmy(s):
    m = DMY.match(s) if isinstance(s, str) else None
    if not m:
        return None
    d, mo, y = (int(x) for x in m.groups())
    try:
        return date(y, mo, d)
    except ValueError:
        return None


def moment(s):
    m = DMY_HMS.match(s) if isinstance(s, str) else None
    if not m:
        return None
    d, mo, y, hh, mi, ss = (int(x) for x in m.groups())
    try:
        return datetime(y, mo, d, hh, mi, ss)
    except ValueError:
        return None


def ymd8(s):
    m = YMD8.match(s) if isinstance(s, str) else None
    if not m:
        return None
    y, mo, d = (int(x) for x in m.groups())
    try:
        return date(y, mo, d)
    except ValueError:
        return None


def midnight(d):
    return datetime(d.year, d.month, d.day)


def days(a: datetime, b: datetime) -> int:
    return math.floor((b - a).total_seconds() / 86400)


def six_months_before(t: datetime) -> datetime:
    y, m = t.year, t.month - 6
    while m <= 0:
        m += 12
        y -= 1
    last = (date(y + (m == 12), m % 12 + 1, 1) - timedelta(days=1)).day
    return t.replace(year=y, month=m, day=min(t.day, last))


def mean(xs):
    return sum(xs) / len(xs) if xs else None


def features(cfc: dict, as_of: datetime) -> dict:
    out = {}
    ar = section(cfc, "accountrating")
    parts = {k: [to_int(ar.get(f"noof{a}accounts{k}")) for a in ["other", "retail", "creditcard", "personalloan"]] for k in ["good", "bad"]}
    good = None if None in parts["good"] else sum(parts["good"])
    bad = None if None in parts["bad"] else sum(parts["bad"])
    out["Total_Good_Accounts"] = good
    out["Total_Bad_Accounts"] = bad
    out["Credit_Health_Ratio"] = good / (good + bad) if good is not None and bad is not None and good + bad != 0 else None
    out["guarantor_count"] = to_int(section(cfc, "guarantorcount").get("guarantorssecured"))

    tel = history(cfc, "telephonehistory")
    keys = lambda e: e if isinstance(e, dict) else {}
    holds = lambda hist, k: any(k in keys(e) for e in hist)
    both = holds(tel, "homenoupdatedondate") and holds(tel, "mobilenoupdatedondate")
    for name, k in [("Days_Since_Home_Update", "homenoupdatedondate"), ("Days_Since_Mobile_Update", "mobilenoupdatedondate")]:
        ds = [dmy(keys(e).get(k)) for e in tel]
        ds = [d for d in ds if d is not None]
        out[name] = days(midnight(max(ds)), as_of) if both and ds else None
    out["Has_Home_Phone"] = holds(tel, "hometelephonenumber") and any(keys(e).get("hometelephonenumber") != "XXX" for e in tel)
    out["Has_Mobile_Phone"] = holds(tel, "mobiletelephonenumber") and any(keys(e).get("mobiletelephonenumber") != "XXX" for e in tel)
    out["Has_Work_Phone"] = any(keys(e).get("worktelephonenumber") not in (None, "XXX") for e in tel)
    for name, k in [("Home_Phone_Update_Frequency", "homenoupdatedondate"), ("Mobile_Phone_Update_Frequency", "mobilenoupdatedondate")]:
        if not holds(tel, k):
            out[name] = None
            continue
        ds = [dmy(keys(e).get(k)) for e in tel]
        gaps = [(b - a).days for a, b in zip(ds, ds[1:]) if a is not None and b is not None]
        out[name] = mean(gaps)

    emp = history(cfc, "employmenthistory")
    has_upd = holds(emp, "updateondate")
    best = None
    for i, e in enumerate(emp):
        d = dmy(keys(e).get("updateondate"))
        if best is None or (d is not None and (best[0] is None or d > best[0])):
            best = (d, i, keys(e).get("occupation"), keys(e).get("employerdetail"))
    out["Latest_Occupation"] = best[2] if has_upd and best else None
    out["Latest_Employer"] = best[3] if has_upd and best else None
    out["Unique_Occupations"] = len({keys(e).get("occupation") for e in emp} - {None}) if emp else None
    out["Unique_Employers"] = len({keys(e).get("employerdetail") for e in emp} - {None}) if emp else None
    out["Employment_Update_Recency"] = days(midnight(best[0]), as_of) if has_upd and best and best[0] else None
    out["Is_Public_Servant"] = any(keys(e).get("occupation") == "PUBLIC SERVANTS" for e in emp)

    enq = history(cfc, "enquiryhistorytop")
    reasons = [keys(e).get("enquiryreason") for e in enq]
    out["Total_Enquiries"] = len(enq)
    out["Credit_Scoring_Enquiries"] = sum(1 for r in reasons if r is not None and "Credit scoring" in r)
    out["Consent_Enquiries"] = sum(1 for r in reasons if r is not None and "consent" in r)
    out["Application_Enquiries"] = sum(1 for r in reasons if r is not None and "application" in r)
    out["Unique_Subscribers"] = len({keys(e).get("subscribername") for e in enq} - {None})
    ms = sorted(m for m in (moment(keys(e).get("daterequested")) for e in enq) if m is not None)
    out["Recent_Enquiry_Days"] = days(ms[-1], as_of) if ms else None
    out["Avg_Time_Between_Enquiries"] = mean([math.floor((b - a).total_seconds() / 86400) for a, b in zip(ms, ms[1:])]) if len(ms) >= 2 else None

    di = section(cfc, "deliquencyinformation")
    months = to_num(di.get("monthsinarrears"))
    out["monthsinarrears"] = months if months is not None else 0.0
    period = ymd8(di.get("periodnum"))
    out["periodnum"] = period
    out["deliquent_subscriber_name"] = di.get("subscribername")
    out["Account_Age"] = math.floor(days(midnight(period), as_of) / 30) if period else 0
    out["Is_Recently_Delinquent"] = bool(period) and midnight(period) >= six_months_before(as_of)

    agr = history(cfc, "creditagreementsummary")
    total = len(agr)
    perf = sum(1 for e in agr if keys(e).get("performancestatus") == "Performing")
    out["Total_Accounts"] = total
    out["Total_Open_Accounts"] = sum(1 for e in agr if keys(e).get("accountstatus") == "Open")
    out["Total_Closed_Accounts"] = sum(1 for e in agr if keys(e).get("accountstatus") == "Closed")
    balances = []
    for e in agr:
        raw = keys(e).get("currentbalanceamt")
        v = to_num(raw.replace("$", "").replace(",", "")) if raw is not None else None
        if v is not None:
            balances.append(v)
    out["Average_Balance"] = 0.0 if not agr else mean(balances)
    out["Performing_Accounts"] = perf
    out["Non_Performing_Accounts"] = total - perf
    durations = [v for v in (to_num(keys(e).get("loanduration")) for e in agr) if v is not None]
    out["Total_Loan_Duration"] = float(sum(durations)) if agr else None
    out["Subcriber_Name_Count"] = len({keys(e).get("subscribername") for e in agr} - {None}) if agr else None

    pdx = section(cfc, "personaldetailssummary")
    birth = dmy(pdx.get("birthdate"))
    out["Age"] = math.floor(days(midnight(birth), as_of) / 365) if birth else None
    out["Gender"] = pdx.get("gender")
    deps = to_int(pdx.get("dependants"))
    out["Number_of_Dependents"] = deps if deps is not None else 0
    out["Residential_Stability"] = pdx.get("residentialaddress1") is not None and pdx.get("residentialaddress2") is not None
    out["has_Contact"] = pdx.get("cellularno") is not None
    out["Nationality"] = pdx.get("nationality")
    out["Employment_Status"] = pdx.get("employerdetail")
    out["Property_Owned"] = pdx.get("propertyownedtype")
    out["open_accounts_ratio"] = out["Total_Open_Accounts"] / total if total else None
    out["closed_accounts_ratio"] = out["Total_Closed_Accounts"] / total if total else None
    out["performing_accounts_ratio"] = perf / total if total else None
    return out


def history_rows(cfc: dict, name: str, fields: list[str], with_keys: bool):
    rows = []
    for pos, e in enumerate(history(cfc, name)):
        e = e if isinstance(e, dict) else {}
        row = [pos] + [e.get(f) for f in fields]
        if with_keys:
            row.append(sorted(e.keys()))
        rows.append(row)
    return rows
