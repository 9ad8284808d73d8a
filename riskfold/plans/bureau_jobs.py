"""Bureau jobs over the ``bureau_reports`` table of a folder.

Feature queries parse and featurise every stored pull in one narrow stage and
de-duplicate the compact feature rows on ``pull_id`` afterwards.  The end-to-end
extraction parses each pull once, caches the compact per-pull outcome (features
or rejection), and writes the feature table and the quarantine table from it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import bureau as ops, links, loan_watch
from riskfold.operators.anonymize import anonymize_pulls
from riskfold.session import output_path
from riskfold.sources import read_bureau_pulls, read_csv, read_loan_applications, read_table, table_path, write_csv, write_table

AS_OF = ops.AS_OF
# Session setting with the secret behind replaced phone numbers; needed only where feeds of several runs are to be joined.
SECRET_KEY = "spark.riskfold.anonymize.secret"


def _pulls(spark: SparkSession, folder: str) -> DataFrame:
    return read_bureau_pulls(spark, table_path(folder, "bureau_reports"))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_reports(_pulls(spark, folder))


def _group(spark: SparkSession, folder: str, name: str, as_of: datetime = AS_OF) -> DataFrame:
    return ops.distinct_pulls(ops.feature_group(_reports(spark, folder), name, as_of))


def credit_health(spark: SparkSession, folder: str) -> DataFrame:
    """Good and bad account totals and the share of good accounts."""
    return _group(spark, folder, "credit_health")


def guarantor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secured guarantors."""
    return _group(spark, folder, "guarantor_count")


def phone_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the latest home and mobile number updates."""
    return _group(spark, folder, "phone_recency")


def phone_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether an unmasked home, mobile and work number is shown."""
    return _group(spark, folder, "phone_presence")


def phone_update_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean signed day gap between neighbouring number updates, in list order."""
    return _group(spark, folder, "phone_update_frequency")


def employment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Latest occupation and employer, distinct counts, recency, public-servant flag."""
    return _group(spark, folder, "employment_features")


def enquiry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enquiry counts in total, by reason keyword and by distinct subscriber."""
    return _group(spark, folder, "enquiry_counts")


def enquiry_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the latest enquiry and mean whole-day gap between enquiries."""
    return _group(spark, folder, "enquiry_timing")


def delinquency_features(spark: SparkSession, folder: str) -> DataFrame:
    """Arrears, delinquency date and lender, account age and recent-delinquency flag."""
    return _group(spark, folder, "delinquency_features")


def credit_agreement_features(spark: SparkSession, folder: str) -> DataFrame:
    """Account counts by status and performance, balance, duration, lender count."""
    return _group(spark, folder, "credit_agreement_features")


def personal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Age, gender, dependants, stability, contact, nationality, employer, property."""
    return _group(spark, folder, "personal_features")


def account_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of open, closed and performing accounts."""
    return _group(spark, folder, "account_ratios")


def bureau_features(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The 48-column feature table, one row per distinct report pull."""
    return ops.distinct_pulls(ops.bureau_features(_reports(spark, folder), as_of))


def latest_bureau_features(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Features of the most recent usable pull of each application."""
    reports = ops.with_derived(_reports(spark, folder))
    features = reports.select("pull_id", "pulled_at", *ops.all_feature_columns(as_of))
    return ops.latest_by_application(features)


def bureau_pull_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per application: pulls, usable reports, rejections by reason and pull times."""
    return ops.pull_summary(_pulls(spark, folder))


def latest_usable_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, the pull chosen as its latest usable report."""
    reports = _reports(spark, folder).select("pull_id", "application_id", "pulled_at")
    return ops.latest_usable_pulls(reports)


def parse_bureau_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct report pulls with the size of each normalised history."""
    return ops.distinct_pulls(ops.history_sizes(_reports(spark, folder)))


def flatten_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Scalar sections of each distinct report as raw text leaves."""
    return ops.distinct_pulls(ops.flatten_reports(_reports(spark, folder)))


def _history(spark: SparkSession, folder: str, section: str) -> DataFrame:
    return ops.history_rows(_reports(spark, folder), section).dropDuplicates(["pull_id", "pos"])


def telephone_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per telephone history entry, in list order."""
    return _history(spark, folder, "telephonehistory")


def employment_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per employment history entry, in list order."""
    return _history(spark, folder, "employmenthistory")


def enquiry_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per enquiry entry, in list order."""
    return _history(spark, folder, "enquiryhistorytop")


def credit_agreement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per credit agreement entry, in list order."""
    return _history(spark, folder, "creditagreementsummary")


def dedupe_bureau_deliveries(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the pull table with one row per pull id and return the written table."""
    out = out_path or output_path(spark, "tables", "bureau_pulls_deduplicated", folder)
    write_table(ops.distinct_pulls(_pulls(spark, folder)), out)
    return read_table(spark, out)


def bureau_payload_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the pulls whose payload is not a report, with the reason, and return them."""
    out = out_path or output_path(spark, "tables", "bureau_quarantine", folder)
    write_table(ops.quarantine(_pulls(spark, folder)), out)
    return read_table(spark, out)


def extract_features(
    spark: SparkSession,
    pulls: DataFrame,
    features_path: str,
    quarantine_path: str,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Parse, validate and featurise pulls; write features and quarantine; return features.

    Both outputs are replaced on rerun.  The per-pull outcome is computed once and
    persisted, so the payloads are parsed a single time for both tables.
    """
    outcome = ops.features_or_rejections(pulls, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = outcome.filter(F.col("features").isNotNull()).select(
            "pull_id", "application_id", *[F.col("features")[c].alias(c) for c in ops.FEATURE_COLUMNS[1:]]
        )
        write_table(ops.distinct_pulls(features), features_path)
        rejected = outcome.filter(F.col("features").isNull()).select(
            "pull_id", "application_id", "pulled_at", "reason", "payload"
        )
        write_table(ops.distinct_pulls(rejected), quarantine_path)
    finally:
        outcome.unpersist()
    return read_table(spark, features_path)


def extract_bureau_features(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """End-to-end bureau job: read raw pulls, quarantine unusable ones, write the features."""
    root = out_root or output_path(spark, "jobs", "bureau_extract", folder)
    pulls = _pulls(spark, folder)
    return extract_features(spark, pulls, f"{root}/features", f"{root}/quarantine")


def write_features_csv(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the feature table as header CSV and read it back with the feature types."""
    out = out_path or output_path(spark, "csv", "bureau_features", folder)
    features = bureau_features(spark, folder)
    write_csv(features, out)
    return read_csv(spark, out, features.schema)


def anonymize_bureau_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """The bureau feed with every phone number replaced, for use outside the company."""
    return anonymize_pulls(_pulls(spark, folder), spark.conf.get(SECRET_KEY, None))


def linked_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of applications that share private phone numbers, directly or through others: possible fraud rings."""
    return links.linked_applications(_pulls(spark, folder))


def loan_early_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Booked loans whose borrower has a newer bureau report, with what changed since the decision."""
    applications = read_loan_applications(spark, table_path(folder, "loan_applications"))
    return loan_watch.loan_early_warnings(applications, _pulls(spark, folder))
