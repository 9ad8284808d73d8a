"""Typed readers for the four raw tables.

Each reader applies the explicit schema from :mod:`riskfold.schemas`; no schema is
inferred from the data.  Parquet readers project the typed columns, so Catalyst
prunes unread columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.sources.files import CSV_OPTIONS, read_csv


def table_path(folder: str, name: str) -> str:
    """Path of a named table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _nan_to_null(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)
    return F.col(f"`{c}`")


def typed_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``schema``'s columns of ``df``, with floating NaN turned into null."""
    return df.select([_nan_to_null(f.name, f.dataType) for f in schema.fields])


def _typed_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return typed_columns(spark.read.schema(schema).parquet(path), schema)


def require_columns(spark: SparkSession, path: str, required: list[str], fmt: str = "parquet") -> None:
    """Fail when the stored table lacks a required column.

    An explicit read schema fills absent columns with nulls, which would turn a
    missing label into an all-null label silently; this check reads only the
    file footer.
    """
    present = set(spark.read.format(fmt).load(path).columns) if fmt == "parquet" else set(
        spark.read.option("header", True).csv(path).columns
    )
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"table at {path} lacks required column(s): {', '.join(missing)}")


def read_loan_history(spark: SparkSession, path: str) -> DataFrame:
    """Labelled loan export: 21 fields, ``loan_id`` and the ``default`` label.

    Floating NaN becomes null; text is kept exactly as stored.  A table without
    the label column is an error.
    """
    require_columns(spark, path, ["loan_id", schemas.LABEL])
    return _typed_parquet(spark, path, schemas.LOAN_HISTORY)


def read_loan_requests(spark: SparkSession, path: str) -> DataFrame:
    """New loan applications to score (no label)."""
    return _typed_parquet(spark, path, schemas.LOAN_REQUESTS)


def read_bureau_pulls(spark: SparkSession, path: str) -> DataFrame:
    """Raw bureau pulls: ids, pull time and the JSON payload as text."""
    return spark.read.schema(schemas.BUREAU_PULLS).parquet(path)


def read_loan_applications(spark: SparkSession, path: str) -> DataFrame:
    """Which application each loan came from, and when it was decided."""
    return spark.read.schema(schemas.LOAN_APPLICATIONS).parquet(path)


def read_bureau_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Bureau report documents from JSON files, with the explicit report schema.

    With ``multi_line`` each file holds one report or an array of reports (a
    whole file is one split, so prefer JSON Lines for large inputs); without it
    every line is one report.  Histories are captured as raw JSON text, exactly as
    when payloads are parsed from a table.
    """
    return (
        spark.read.schema(schemas.REPORT_DOCUMENT_WITH_CORRUPT)
        .option("multiLine", multi_line)
        .option("columnNameOfCorruptRecord", schemas.CORRUPT)
        .json(path)
    )


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Bike-share trip records."""
    return spark.read.schema(schemas.BIKE_TRIPS).parquet(path)


def read_loans_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.LOAN_HISTORY, required: tuple[str, ...] = ()) -> DataFrame:
    """A header CSV loan export, its columns found by name and typed by ``schema``.

    A bare empty field is null and a quoted one is empty text; lower-case ``none`` is a
    real value; line breaks inside quotes stay in their field.  An index column named
    ``Unnamed: 0`` is dropped.  A file without a ``required`` column is an error.
    """
    header = spark.read.options(**CSV_OPTIONS).option("multiLine", True).csv(path).columns
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"file at {path} lacks required column(s): {', '.join(missing)}")
    fields = {f.name: f for f in schema.fields}
    types = T.StructType([fields.get(c, T.StructField(c, T.StringType())) for c in header])
    return typed_columns(read_csv(spark, path, types), types).drop("Unnamed: 0")
