"""Loan feature engineering: durations, ordinals, regrouping, ratios, flags and crosses.

Row-local features are column expressions.  Steps that learn levels from the
training rows (duration ordinals, job one-hots) are ``pyspark.ml`` estimators
whose fitted levels are small JSON params; applying them is a literal lookup in
one projection, so codes are the same for a row scored alone or in a batch, and
values never seen in training get a reserved code instead of failing.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.schemas import LABEL
from riskfold.session import work_root

# A tiny positive amount that keeps divisions defined.
EPSILON = 1e-6

# Installment plan values grouped together, and the value kept apart; exact text.
GROUPED_PLANS = ["bank", "stores"]
GROUPED_PLAN_LABEL = "Bank/Stores Plan"
NO_PLAN = "none"
NO_PLAN_LABEL = "None"

# Pairs of text columns crossed into one category each, with the output name.
CATEGORY_CROSSES = [
    ("job", "housing", "job_housing_interaction"),
    ("personal_status", "housing", "personal_status_housing_interaction"),
    ("credit_history", "purpose", "credit_history_purpose_interaction"),
]
NULL_TEXT = "nan"

# Duration columns turned into ordered month categories, and their output names.
ORDINAL_COLUMNS = [("employment_length", "employment_ordinal"), ("residence_history", "residence_ordinal")]


def duration_months(text: Column) -> Column:
    """Duration text as whole months (INT).

    Contains ``month``: the first white-space-separated token; else contains
    ``year``: that token times 12; else null.  A token that is not an optional
    sign and digits gives null.  Matching is case-sensitive.
    """
    token = F.regexp_extract(text, r"^\s*(\S+)", 1)
    number = F.when(token.rlike(r"^[+-]?\d+$"), token.try_cast("int"))
    return F.when(text.contains("month"), number).when(text.contains("year"), F.try_multiply(number, F.lit(12)))


def regroup_installment_plan(df: DataFrame, column: str = "installment_plan") -> DataFrame:
    """Add ``<column>_grouped``: bank and store plans together, ``none`` apart, else null."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} is required to regroup installment plans")
    c = F.col(column)
    grouped = F.when(c.isin(GROUPED_PLANS), GROUPED_PLAN_LABEL).when(c == NO_PLAN, NO_PLAN_LABEL)
    return df.withColumn(f"{column}_grouped", grouped)


def loan_per_month(amount: Column, months: Column) -> Column:
    """Amount per month of loan duration; a zero duration counts as ``EPSILON``."""
    duration = F.when(months == 0, F.lit(EPSILON)).otherwise(months.cast("double"))
    return F.try_divide(amount.cast("double"), duration)


def balance_ratio(amount: Column, balance: Column) -> Column:
    """``amount / (balance + EPSILON)``; a null balance counts as 0, a zero denominator gives null."""
    return F.try_divide(amount.cast("double"), F.coalesce(balance.cast("double"), F.lit(0.0)) + F.lit(EPSILON))


def numerical_features(df: DataFrame) -> DataFrame:
    """Add ``loan_per_month`` and the three loan-to-balance ratios where their inputs exist."""
    cols = set(df.columns)
    out = {}
    if {"amount", "months_loan_duration"} <= cols:
        out["loan_per_month"] = loan_per_month(F.col("amount"), F.col("months_loan_duration"))
    if {"amount", "checking_balance"} <= cols:
        out["loan_to_checking_ratio"] = balance_ratio(F.col("amount"), F.col("checking_balance"))
    if {"amount", "savings_balance"} <= cols:
        out["loan_to_savings_ratio"] = balance_ratio(F.col("amount"), F.col("savings_balance"))
    if {"amount", "checking_balance", "savings_balance"} <= cols:
        total = F.coalesce(F.col("checking_balance").cast("double"), F.lit(0.0)) + F.coalesce(
            F.col("savings_balance").cast("double"), F.lit(0.0)
        )
        out["loan_to_total_ratio"] = F.try_divide(F.col("amount").cast("double"), total + F.lit(EPSILON))
    return df.withColumns(out)


def foreign_worker_flag(df: DataFrame) -> DataFrame:
    """Add ``is_foreign_worker`` (1 for exactly ``yes``); defined when ``job`` also exists."""
    if not {"foreign_worker", "job"} <= set(df.columns):
        return df
    return df.withColumn("is_foreign_worker", F.when(F.col("foreign_worker") == "yes", 1).otherwise(0))


def cross(a: Column, b: Column) -> Column:
    """``a + '_' + b`` with a null part written as ``nan``; text kept exactly."""
    return F.concat(F.coalesce(a, F.lit(NULL_TEXT)), F.lit("_"), F.coalesce(b, F.lit(NULL_TEXT)))


def category_crosses(df: DataFrame) -> DataFrame:
    """Add the crossed categories whose two source columns exist."""
    cols = set(df.columns)
    return df.withColumns({name: cross(F.col(a), F.col(b)) for a, b, name in CATEGORY_CROSSES if {a, b} <= cols})


def interaction_name(level: str) -> str:
    return f"job_{level}_AND_foreign"


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column, each distinct non-null value with its 0-based code in binary order.

    The rank is computed without gathering a column's levels in one task: the
    distinct levels are range-partitioned by (column, level), numbered within
    each partition, and shifted by the number of levels of the same column in
    earlier partitions (a table of one row per partition and column).  The
    partitioned levels are stored once, because partition bounds are sampled and
    would differ if they were computed again.
    """
    from pyspark.sql import Window

    work_root(df.sparkSession)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level")) for c in columns])
    distinct = df.select(F.inline(rows)).filter(F.col("level").isNotNull()).distinct()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct.repartitionByRange(parts, "column_name", "level").withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", "column_name").orderBy("level"))
    )
    sizes = ranged.groupBy("_part", "column_name").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_part", "column_name", "_offset")), ["_part", "column_name"]).select(
        "column_name", "level", (F.col("_offset") + F.col("_local") - 1).cast("int").alias("code")
    )


def unseen_levels(requests: DataFrame, history: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``requests`` text columns that never occur in ``history``, with request counts.

    Request values are counted first (map-side combined), so the anti join works
    on distinct values only and a frequent value cannot skew it.
    """

    def stacked(df: DataFrame) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level")) for c in columns])
        return df.select(F.inline(rows)).filter(F.col("level").isNotNull())

    counts = stacked(requests).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("request_count"))
    seen = stacked(history).select("column_name", "level").distinct()
    return counts.join(seen, ["column_name", "level"], "left_anti")


def installment_plan_default_rates(df: DataFrame, column: str = "installment_plan", label: str = LABEL) -> DataFrame:
    """Loans, defaults and default rate per exact installment plan value (null is a group)."""
    return (
        df.filter(F.col(label).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col(label) == 1).alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("loans"))
    )


def default_rates_by_category(df: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    """Loans, defaults and default rate for every level (null included) of each text column.

    One pass: the text columns are unpivoted into (column, level) rows of the
    labelled loans and counted with map-side combining.
    """
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level")) for c in columns])
    labelled = df.filter(F.col(label).isNotNull()).select(F.col(label).alias("_y"), F.inline(rows))
    return (
        labelled.groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("_y") == 1).alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("loans"))
    )


def split_features_label(df: DataFrame, label: str = LABEL, key: str = "loan_id") -> tuple[DataFrame, DataFrame]:
    """Feature rows and label rows, both keyed; ``Unnamed: 0`` is dropped from both."""
    if label not in df.columns:
        raise ValueError(f"the label column {label!r} is required")
    df = df.drop("Unnamed: 0")
    features = df.drop(label)
    labels = df.select(key, label)
    return features, labels


def attach_label(features: DataFrame, labels: DataFrame | None, label: str = LABEL, key: str = "loan_id") -> DataFrame:
    """Feature rows with the label: kept if already present, else joined on the key.

    Label rows of one key are identical copies, so they are de-duplicated before
    the join and every feature row (repeats included) gets exactly one label.
    """
    if label in features.columns:
        return features
    if labels is None or label not in labels.columns:
        raise ValueError(f"no label column {label!r} on the feature rows or the label rows")
    one_per_key = labels.select(key, label).dropDuplicates([key])
    return features.join(one_per_key, key, "left")


# ---------------------------------------------------------------------------
# Fitted stages
# ---------------------------------------------------------------------------


class _JsonState(Params):
    stateJson = Param(Params._dummy(), "stateJson", "fitted levels as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(stateJson="{}")

    @property
    def state(self) -> dict:
        return json.loads(self.getOrDefault("stateJson"))


class OrdinalDurations(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Ordered month categories of employment and residence length.

    Levels are the distinct month values seen at fit, in numeric order, then
    ``nan``.  Codes are positions in that list; a month value not seen at fit gets
    the reserved code ``len(levels)`` (one past ``nan``).  Sources are dropped.
    """

    def _fit(self, dataset: DataFrame) -> "OrdinalDurationsModel":
        present = [(src, out) for src, out in ORDINAL_COLUMNS if src in dataset.columns]
        levels = {}
        if present:
            rows = F.array(*[F.struct(F.lit(src).alias("c"), duration_months(F.col(src)).alias("m")) for src, _ in present])
            distinct = dataset.select(F.inline(rows)).filter(F.col("m").isNotNull()).distinct().collect()
            for src, _ in present:
                levels[src] = sorted(r["m"] for r in distinct if r["c"] == src)
        model = OrdinalDurationsModel()
        model._set(stateJson=json.dumps({"levels": levels}))
        return model


class OrdinalDurationsModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        levels = self.state.get("levels", {})
        out = {}
        for src, name in ORDINAL_COLUMNS:
            if src not in dataset.columns or src not in levels:
                continue
            known = levels[src]
            months = duration_months(F.col(src))
            position = F.array_position(F.array(*[F.lit(v) for v in known]).cast("array<int>"), months) if known else F.lit(0)
            out[name] = F.when(months.isNull(), F.lit(NULL_TEXT)).otherwise(months.cast("string"))
            out[f"{name}_code"] = (
                F.when(months.isNull(), F.lit(len(known)))
                .when(position > 0, position - 1)
                .otherwise(F.lit(len(known) + 1))
                .cast("int")
            )
        return dataset.withColumns(out).drop(*[src for src, name in ORDINAL_COLUMNS if name in out])


class LoanFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Regrouped installment plan, amount ratios, foreign-worker flag and crosses.

    ``withFlagsAndCrosses`` switches the foreign-worker flag and the category
    crosses on (they are off in the plain feature chain).
    """

    withFlagsAndCrosses = Param(Params._dummy(), "withFlagsAndCrosses", "add flags and crosses", TypeConverters.toBoolean)

    def __init__(self, withFlagsAndCrosses: bool = True):
        super().__init__()
        self._setDefault(withFlagsAndCrosses=True)
        self._set(withFlagsAndCrosses=withFlagsAndCrosses)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = numerical_features(regroup_installment_plan(dataset))
        if self.getOrDefault("withFlagsAndCrosses"):
            out = category_crosses(foreign_worker_flag(out))
        return out


class JobForeignInteractions(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per job level seen at fit: that job and a foreign worker."""

    def _fit(self, dataset: DataFrame) -> "JobForeignInteractionsModel":
        levels = []
        if "job" in dataset.columns:
            levels = sorted(r[0] for r in dataset.select("job").filter(F.col("job").isNotNull()).distinct().collect())
        model = JobForeignInteractionsModel()
        model._set(stateJson=json.dumps({"levels": levels}))
        return model


class JobForeignInteractionsModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "job" not in dataset.columns or "is_foreign_worker" not in dataset.columns:
            return dataset
        levels = self.state.get("levels", [])
        new = {
            interaction_name(v): F.col("job").eqNullSafe(F.lit(v)).cast("int") * F.col("is_foreign_worker")
            for v in levels
            if interaction_name(v) not in dataset.columns
        }
        return dataset.withColumns(new)
