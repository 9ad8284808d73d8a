"""Sinks: header CSV folders and parquet tables that read back unchanged.

CSV is written with ``"`` as both quote and escape character, so text holding
commas, quotes or line breaks survives; nulls are empty fields and empty text is
written as ``""``; surrounding spaces are kept.  Reading back uses the same options plus ``multiLine`` and the
writer's schema.  Timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of header CSV files, replacing any earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Stands for "null" while reading: the parser turns an unquoted empty field into it,
# while a quoted empty field stays empty text.  It never occurs as a whole field.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the given column types.

    An unquoted empty field reads as null and a quoted one (``""``) as empty text.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a parquet table, replacing any earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
