"""Drift of new loan requests away from the loans that the default model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators.imputation import TELEPHONE, is_missing

#: Smallest share of a group that enters the index, so that a group missing from one table stays finite.
LEAST_SHARE = 0.0001
#: Ranges of a numeric column.
RANGES = 10
#: Slices into which the ordered values of a column are cut to be added up in parallel.
SLICES = 200


def range_cuts(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Exact cut points of numeric columns: cut i is the smallest value with at least i tenths of the values at or below it.

    Values are counted first.  A sketch of fixed size then cuts the order of the distinct values into slices of about equal
    size, and each slice is added up on its own, so that no column is sorted by one task.  A column without values has no cuts.
    """
    if not columns:
        return {}
    cells = [F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(df, c), F.col(c).cast("double")).alias("value")) for c in columns]
    counts = df.select(F.inline(F.array(*cells))).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    steps = [i / SLICES for i in range(1, SLICES)]
    bounds = counts.groupBy("column_name").agg(F.percentile_approx("value", steps).alias("bounds"))
    sliced = counts.join(F.broadcast(bounds), "column_name").withColumn("slice", _below(F.col("bounds"), F.col("value"))).drop("bounds")
    totals = sliced.groupBy("column_name", "slice").agg(F.sum("n").alias("rows"))
    column = Window.partitionBy("column_name")
    before = F.sum("rows").over(column.orderBy("slice")) - F.col("rows")
    totals = totals.select("column_name", "slice", before.alias("before"), F.sum("rows").over(column).alias("total"))
    inside = F.sum("n").over(Window.partitionBy("column_name", "slice").orderBy("value"))
    reached = sliced.withColumn("inside", inside).join(F.broadcast(totals), ["column_name", "slice"])
    cuts = [F.min(F.when(RANGES * (F.col("before") + F.col("inside")) >= i * F.col("total"), F.col("value"))) for i in range(1, RANGES)]
    found = {r["column_name"]: r["cuts"] for r in reached.groupBy("column_name").agg(F.array(*cuts).alias("cuts")).collect()}
    return {c: found.get(c, []) for c in columns}


def _below(bounds: Column, value: Column) -> Column:
    """How many of the bounds lie below a value."""
    return F.size(F.filter(bounds, lambda b: b < value))


def request_drift(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Population stability index of every column that both tables share, apart from keys and times.

    Text columns are compared by exact value, telephone by whether it is given, and numeric columns by the tenths of the
    history.  Null is a group of its own.  All stored rows count.  A table without rows has no null share.
    """
    shared = [
        c for c in history.columns
        if c in requests.columns and isinstance(history.schema[c].dataType, (T.StringType, T.NumericType))
    ]
    cuts = range_cuts(history, [c for c in shared if isinstance(history.schema[c].dataType, T.NumericType)])

    def groups(df: DataFrame, old: int) -> DataFrame:
        def group(c: str) -> Column:
            if c in cuts:
                bounds = F.array(*map(F.lit, cuts[c])).cast("array<double>")
                kind = _below(bounds, F.col(c).cast("double")).cast("string")
            else:
                kind = F.lit("given") if c == TELEPHONE else F.col(c)
            return F.when(~is_missing(df, c), kind)

        cells = [F.struct(F.lit(c).alias("column_name"), group(c).alias("group")) for c in shared]
        return df.select(F.inline(F.array(*cells)), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    # Every column has a null group, if an empty one, and so a row in the result.
    empty = history.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, shared))).alias("column_name"), F.lit(None).cast("string").alias("group"), F.lit(0).alias("old"), F.lit(0).alias("new")
    )
    counts = groups(history, 1).unionAll(groups(requests, 0)).unionAll(empty).groupBy("column_name", "group").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    p = F.try_divide("old", history.select(F.count(F.lit(1))).scalar())
    q = F.try_divide("new", requests.select(F.count(F.lit(1))).scalar())
    shares = counts.select("column_name", "group", p.alias("p"), q.alias("q"))
    p, q = (F.greatest(F.coalesce(F.col(x), F.lit(0.0)), F.lit(LEAST_SHARE)) for x in "pq")
    null_share = [F.max(F.when(F.col("group").isNull(), F.col(x))) for x in "pq"]
    return shares.groupBy("column_name").agg(
        F.sum((q - p) * F.ln(q / p)).alias("drift"), null_share[0].alias("history_null_share"), null_share[1].alias("requests_null_share")
    )
