"""Loan analysis, imputation and feature jobs over ``loan_history`` / ``loan_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators import drift
from riskfold.operators import imputation as imp
from riskfold.operators import loans as ops
from riskfold.operators.model import fit_loan_features
from riskfold.schemas import LABEL, LOAN_TEXT_COLUMNS
from riskfold.session import output_path
from riskfold.sources import read_loan_history, read_loan_requests, table_path, write_table


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_loan_history(spark, table_path(folder, "loan_history"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_loan_requests(spark, table_path(folder, "loan_requests"))


def read_loan_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled loan export with its explicit schema (fails without a label)."""
    return history(spark, folder)


def split_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature rows, keyed by ``loan_id``, as a table and return the label side of the split."""
    features, labels = ops.split_features_label(history(spark, folder))
    write_table(features, feature_rows_path(spark, folder))
    return labels


def feature_rows_path(spark: SparkSession, folder: str) -> str:
    """Where :func:`split_features_label` writes the feature rows."""
    return output_path(spark, "tables", "loan_feature_rows", folder)


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The feature side of the split: every column but the label, keyed by ``loan_id``."""
    features, _ = ops.split_features_label(history(spark, folder))
    return features


def attach_label(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with the label attached by ``loan_id``."""
    features, labels = ops.split_features_label(history(spark, folder))
    joined = ops.attach_label(features, labels)
    return joined.select(*features.columns, LABEL)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every loan column and whether it is an imputation candidate."""
    return imp.null_profile(history(spark, folder))


def missingness_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and present counts by default class for each candidate column."""
    return imp.missingness_crosstab(history(spark, folder))


def missingness_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Yates-corrected chi-square of missingness against default."""
    return imp.missingness_chi2(history(spark, folder))


def imputation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: missing count and share, chi-square and the imputation decision."""
    return imp.imputation_plan(history(spark, folder))


def multiclass_imputation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The imputation decision of every column for a target of several classes, the credit history."""
    return imp.multiclass_imputation_plan(history(spark, folder), "credit_history")


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the loan requests have drifted from the loans in the history, column by column."""
    return drift.request_drift(history(spark, folder), requests(spark, folder))


def _must_impute(df: DataFrame) -> tuple[list[str], list[str]]:
    must = imp.must_impute_columns(df)
    numeric = [c for c in must if isinstance(df.schema[c].dataType, T.NumericType)]
    text = [c for c in must if c not in numeric]
    return numeric, text


def global_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median fill value of each numeric must-impute column."""
    df = history(spark, folder)
    numeric, _ = _must_impute(df)
    return imp.global_medians(df, numeric)


def class_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median fill value of each numeric must-impute column per default class."""
    df = history(spark, folder)
    numeric, _ = _must_impute(df)
    return imp.class_medians(df, numeric)


def global_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Mode fill value of each text must-impute column."""
    df = history(spark, folder)
    _, text = _must_impute(df)
    return imp.global_modes(df, text)


def class_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Mode fill value of each text must-impute column per default class."""
    df = history(spark, folder)
    _, text = _must_impute(df)
    return imp.class_modes(df, text)


def missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator of each must-impute column for every stored loan row, before filling."""
    df = history(spark, folder)
    return imp.missing_indicator_rows(df, imp.must_impute_columns(df))


def impute_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Loan rows with must-impute nulls filled from the row's own default class."""
    df = history(spark, folder)
    return imp.impute_grouped(df, imp.fit_plan(df))


def impute_global(spark: SparkSession, folder: str) -> DataFrame:
    """Loan requests with must-impute nulls filled by the values fitted on the history."""
    plan = imp.fit_plan(history(spark, folder), with_class_values=False)
    return imp.impute_global(requests(spark, folder), plan)


def has_telephone(spark: SparkSession, folder: str) -> DataFrame:
    """The 0/1 telephone flag of every stored loan row."""
    return imp.add_has_telephone(history(spark, folder)).select("loan_id", "has_telephone")


def smart_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the label-aware imputer on the history and apply it to the history."""
    df = history(spark, folder)
    return imp.SmartImputer().fit(df).transform(df)


def approx_global_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and exact non-null count of every numeric loan column.

    ``percentile_approx`` merges fixed-size sketches, so this scales to training
    tables too large for exact medians; the rank error is at most ``n / accuracy``.
    """
    df = history(spark, folder)
    cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.IntegerType)) and f.name not in ("loan_id", LABEL)
    ]
    agg = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"q{i}") for i, c in enumerate(cols)],
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("approx_median"), F.col(f"n{i}").alias("n")) for i, c in enumerate(cols)]
    )
    return agg.select(F.inline(rows)).filter(F.col("n") > 0)


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted levels of every text loan column, each with its code in binary text order."""
    df = history(spark, folder)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return ops.category_levels(df, text)


def duration_months(spark: SparkSession, folder: str) -> DataFrame:
    """Employment and residence duration text as whole months."""
    df = history(spark, folder)
    return df.select(
        "loan_id",
        ops.duration_months(F.col("employment_length")).alias("employment_months"),
        ops.duration_months(F.col("residence_history")).alias("residence_months"),
    )


def ordinal_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered month categories of employment and residence length, fitted on the history."""
    df = history(spark, folder)
    model = ops.OrdinalDurations().fit(df)
    return model.transform(df).select(
        "loan_id", "employment_ordinal", "employment_ordinal_code", "residence_ordinal", "residence_ordinal_code"
    )


def regroup_installment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Bank and store plans grouped, ``none`` kept apart."""
    return ops.regroup_installment_plan(history(spark, folder)).select(
        "loan_id", "installment_plan", "installment_plan_grouped"
    )


def loan_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loan amount per month of loan duration."""
    return ops.numerical_features(history(spark, folder)).select("loan_id", "loan_per_month")


def loan_balance_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Loan amount relative to checking, savings and total balances."""
    return ops.numerical_features(history(spark, folder)).select(
        "loan_id", "loan_to_checking_ratio", "loan_to_savings_ratio", "loan_to_total_ratio"
    )


def foreign_worker_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The 0/1 foreign-worker flag."""
    return ops.foreign_worker_flag(history(spark, folder)).select("loan_id", "is_foreign_worker")


def job_foreign_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 column per fitted job level: that job and a foreign worker."""
    df = ops.foreign_worker_flag(history(spark, folder))
    model = ops.JobForeignInteractions().fit(df)
    out = model.transform(df)
    return out.select("loan_id", *[c for c in out.columns if c.endswith("_AND_foreign")])


def category_crosses(spark: SparkSession, folder: str) -> DataFrame:
    """Job x housing, personal status x housing and credit history x purpose."""
    return ops.category_crosses(history(spark, folder)).select(
        "loan_id", *[name for _, _, name in ops.CATEGORY_CROSSES]
    )


def build_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the whole loan feature chain, with category codes, on the labelled loans and apply it to every stored one."""
    df = history(spark, folder)
    labelled = df.filter(F.col(LABEL).isNotNull()).cache()
    try:
        features, _, _ = fit_loan_features(labelled)
    finally:
        labelled.unpersist()
    return features.transform(df)


def installment_plan_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per exact installment plan value."""
    return ops.installment_plan_default_rates(history(spark, folder))


def default_rates_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate for every level of every text loan column."""
    df = history(spark, folder)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return ops.default_rates_by_category(df, text)


def unseen_levels_in_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Text values in the requests that never occur in the training loans."""
    req = requests(spark, folder)
    hist = history(spark, folder)
    shared = [c for c in LOAN_TEXT_COLUMNS if c in req.columns and c in hist.columns]
    return ops.unseen_levels(req, hist, shared)
