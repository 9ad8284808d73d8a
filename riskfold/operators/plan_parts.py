"""An imputation plan that is kept current from small stored results of each loan batch.

A batch is read once.  What it adds to the plan is stored in three tables that can be merged:
the cells of the missingness test, which add up; the counts of text values, which add up; and a quantile
sketch for each numeric column.  The plan of any number of batches is fitted from these alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators import imputation as imp
from riskfold.schemas import LABEL

#: Size of a sketch.  The rank of its median is off by some 0.1 % of the rows, merged or not.
SKETCH_SIZE = 4000
CELLS = ("missing_count", "n_rows", "a", "b", "c", "d")
PARTS = {
    "cells": "column_name string, " + ", ".join(f"{c} bigint" for c in CELLS),
    "values": "column_name string, value string, n bigint",
    "sketches": "column_name string, sketch binary",
}


def store_batch(batch: DataFrame, store: str, number: int, label: str = LABEL) -> None:
    """Store what a batch adds to the plan.  The same batch again replaces what it had stored, so a repeated run changes nothing."""
    columns = imp.feature_columns(batch, label)
    text = [c for c in columns if isinstance(batch.schema[c].dataType, T.StringType)]
    numeric = [c for c in columns if isinstance(batch.schema[c].dataType, T.NumericType)]
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in text))
    present = {c: F.nullif(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in numeric}
    sketches = batch.agg(*(F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(f"s{i}") for i, v in enumerate(present.values())), *(F.count(v).alias(f"n{i}") for i, v in enumerate(present.values())))
    rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.when(F.col(f"n{i}") > 0, F.col(f"s{i}")).alias("sketch")) for i, c in enumerate(numeric)))
    parts = {
        "cells": imp.missingness_counts(batch, label),
        "values": batch.select(F.inline(values)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n")),
        "sketches": sketches.select(F.inline(rows)).where("sketch is not null"),
    }
    for kind, part in parts.items():
        part.write.mode("overwrite").parquet(f"{store}/{kind}/batch={number}")


def stored_plan(spark: SparkSession, store: str, last: int) -> DataFrame:
    """The imputation plan over all stored batches up to the number ``last``, read from their stored results only.

    One row for each column with missing values: missing_count, chi2 and decision, and for a column that must be
    imputed the most frequent text or a median of the numbers.  Columns without any value have neither.
    """

    def merged(kind: str) -> DataFrame:
        # The batch is read as a column, so that only the folders of these batches are opened.
        schema = T.StructType.fromDDL(f"{PARTS[kind]}, batch int")
        return spark.read.schema(schema).parquet(f"{store}/{kind}").where(F.col("batch") <= last)

    plan = imp.plan_from_counts(merged("cells").groupBy("column_name").agg(*(F.sum(c).alias(c) for c in CELLS)))
    counts = merged("values").groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    modes = counts.groupBy("column_name").agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"))
    median = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("sketch", SKETCH_SIZE), F.lit(0.5))
    medians = merged("sketches").groupBy("column_name").agg(median.alias("approx_median"))
    must = F.col("decision") == imp.MUST
    return plan.join(modes, "column_name", "left").join(medians, "column_name", "left").select(
        "column_name", "missing_count", "chi2", "decision", F.when(must, F.col("mode")).alias("mode"), F.when(must, F.col("approx_median")).alias("approx_median")
    )
