"""Missing-value analysis and label-aware imputation of loan tables.

Analysis
    One aggregate pass counts nulls per column overall and per default class; the
    result is unpivoted into one row per column.  The decision rule (missing share
    and a Yates-corrected chi-square of missingness against the label) is column
    arithmetic on those counts.

Fill values
    Exact medians bracket the middle ranks with a bounded-memory quantile sketch
    and order only the distinct values inside the bracket (:func:`exact_medians`),
    so no group's values are gathered in one task.  Modes are computed as distributed value
    counts, ``groupBy(column, [label,] value).count()``, followed by a ``min_by``
    that prefers non-null values, then the highest count, then the smallest text
    in binary order; both steps combine on the map side, so a very frequent value
    never piles up in one task.

Fitted state
    :class:`SmartImputer` fits the plan and the fill values and returns a
    :class:`SmartImputerModel` whose only state is a small JSON param, so it saves
    and loads with ``pyspark.ml`` persistence.  Applying it is one projection.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "default"
KEY_COLUMNS = ("loan_id", "request_id", "received_at")
MUST = "must-impute"
NOT_NECESSARY = "not-necessary"
# Critical value of the chi-square distribution with one degree of freedom at p = 0.05.
CHI2_CRITICAL_1DF = 3.841458820694124
# Share of missing rows above which a column is imputed when the test is skipped.
MISSING_SHARE_LIMIT = 0.05
TELEPHONE = "telephone"


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def feature_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    return [c for c in df.columns if c != label and c not in KEY_COLUMNS]


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


# ---------------------------------------------------------------------------
# Analysis tables
# ---------------------------------------------------------------------------


def null_profile(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Null count of every column and whether it is an imputation candidate."""
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    excluded = F.col("column_name").isin([label, *KEY_COLUMNS])
    return counts.select(F.inline(rows)).withColumn("is_candidate", (F.col("null_count") > 0) & ~excluded)


def missingness_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per feature column: missing count over all rows and the 2x2 cells against 0/1 labels.

    Columns: ``column_name``, ``missing_count``, ``n_rows``, ``a`` (missing, 0),
    ``b`` (missing, 1), ``c`` (present, 0), ``d`` (present, 1).  One aggregate pass.
    """
    cols = feature_columns(df, label)
    y = F.col(label)
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(y == 0).alias("n0"),
        F.count_if(y == 1).alias("n1"),
    ]
    for i, c in enumerate(cols):
        m = is_missing(df, c)
        aggs += [
            F.count_if(m).alias(f"m{i}"),
            F.count_if(m & (y == 0)).alias(f"a{i}"),
            F.count_if(m & (y == 1)).alias(f"b{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").alias("missing_count"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"a{i}").alias("a"),
                F.col(f"b{i}").alias("b"),
                (F.col("n0") - F.col(f"a{i}")).alias("c"),
                (F.col("n1") - F.col(f"b{i}")).alias("d"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def missingness_crosstab(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Missing and present counts per candidate column and present label value."""
    cols = feature_columns(df, label)
    candidates = null_profile(df, label).filter("is_candidate").select("column_name")
    per_class = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
    long = per_class.select("label", "n", F.inline(rows))
    return long.join(F.broadcast(candidates), "column_name").select(
        "column_name",
        F.col("label").cast("int").alias("label"),
        F.col("missing").cast("bigint").alias("missing"),
        (F.col("n") - F.col("missing")).cast("bigint").alias("present"),
    )


def yates_chi2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected chi-square of a 2x2 table; null when any cell is zero."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    corrected = F.greatest(F.abs(a * d - b * c) - n / 2.0, F.lit(0.0))
    chi2 = n * corrected * corrected / (r1 * r2 * c1 * c2)
    return F.when((a > 0) & (b > 0) & (c > 0) & (d > 0), chi2)


def missingness_chi2(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Yates chi-square of missingness against the label for each candidate column."""
    counts = missingness_counts(df, label).filter(F.col("missing_count") > 0)
    chi2 = yates_chi2(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    return counts.select(
        "column_name",
        chi2.alias("chi2"),
        F.coalesce(chi2 > CHI2_CRITICAL_1DF, F.lit(False)).alias("significant"),
    )


def imputation_plan(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Decision per candidate column: ``must-impute`` or ``not-necessary``.

    With a full 2x2 table the column is imputed when the Yates chi-square exceeds
    the 5% critical value; otherwise when over 5% of all rows are missing.
    """
    return plan_from_counts(missingness_counts(df, label))


def plan_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`imputation_plan` from the output of :func:`missingness_counts`, which can be added up over parts of a table."""
    counts = counts.filter(F.col("missing_count") > 0)
    chi2 = yates_chi2(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    share = F.col("missing_count") / F.col("n_rows")
    decision = F.when(
        chi2.isNull(), F.when(share > MISSING_SHARE_LIMIT, MUST).otherwise(NOT_NECESSARY)
    ).otherwise(F.when(chi2 > CHI2_CRITICAL_1DF, MUST).otherwise(NOT_NECESSARY))
    return counts.select(
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        share.cast("double").alias("missing_share"),
        chi2.alias("chi2"),
        decision.alias("decision"),
    )


def multiclass_imputation_plan(df: DataFrame, target: str) -> DataFrame:
    """Decision per column that holds a null, for a target whose distinct values are the classes.

    The chi-square test of missingness against the class has one degree of freedom less than there are classes; two
    classes get the Yates correction.  With fewer, or with an empty cell, the share of missing rows decides.
    """
    cols = [c for c in df.columns if c != target and c not in KEY_COLUMNS]
    per_class = df.groupBy(F.col(target).alias("class")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("m")) for i, c in enumerate(cols)])
    classified = F.col("class").isNotNull()
    column = Window.partitionBy("column_name")
    cells = per_class.select("class", "n", F.inline(rows)).withColumns(
        {"missing": F.sum(F.when(classified, F.col("m"))).over(column), "total": F.sum(F.when(classified, F.col("n"))).over(column)}
    )
    # In a class, the missing and the present cell are off by the same amount.
    share = F.try_divide("missing", "total")
    off = F.col("m") - F.col("n") * share
    part = F.when(classified, F.try_divide(off * off, F.col("n") * share * (1 - share)))
    counts = cells.groupBy("column_name").agg(
        F.sum("m").alias("missing_count"), F.sum("n").alias("n_rows"), F.count("class").alias("classes"), F.sum(part).alias("chi2"),
        F.coalesce(F.bool_or(classified & ((F.col("m") == 0) | (F.col("m") == F.col("n")))), F.lit(True)).alias("hollow"),
        *[f(F.when(classified, F.col(x)), "class").alias(f"{x}_{k}") for k, f in enumerate((F.min_by, F.max_by)) for x in ("m", "n")],
    )
    corrected = yates_chi2(F.col("m_0"), F.col("m_1"), F.col("n_0") - F.col("m_0"), F.col("n_1") - F.col("m_1"))
    tested = (F.col("classes") >= 2) & ~F.col("hollow")
    chi2 = F.when(tested, F.when(F.col("classes") == 2, corrected).otherwise(F.col("chi2")))
    missing_share = F.col("missing_count") / F.col("n_rows")
    critical = chi2_critical(df.sparkSession, df.select(F.count_distinct(target)).first()[0] - 1)
    must = F.coalesce(chi2 > critical, missing_share > MISSING_SHARE_LIMIT)
    return counts.where("missing_count > 0").select(
        "column_name", "missing_count", missing_share.alias("missing_share"), chi2.alias("chi2"),
        F.when(must, MUST).otherwise(NOT_NECESSARY).alias("decision"),
    )


def chi2_critical(spark: SparkSession, freedom: int) -> float:
    """The 0.95 quantile of the chi-square distribution, from the statistics library that comes with Spark."""
    distribution = spark._jvm.org.apache.commons.math3.distribution.ChiSquaredDistribution
    return distribution(float(max(freedom, 1))).inverseCumulativeProbability(0.95)


def must_impute_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Names of the must-impute columns (a small list collected to the driver)."""
    rows = imputation_plan(df, label).filter(F.col("decision") == MUST).select("column_name").collect()
    order = {c: i for i, c in enumerate(df.columns)}
    return sorted((r[0] for r in rows), key=order.get)


# ---------------------------------------------------------------------------
# Fill values
# ---------------------------------------------------------------------------


# Rank margin, in units of the sketch's relative error, of the bracket around the middle ranks.
BRACKET_MARGIN = 2.0
# Largest number of distinct values the exact step may have to order within one group.
BRACKET_TARGET = 1_000_000


def _long_values(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in columns])
    return df.select(*keys, F.inline(rows)).filter(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_medians(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Exact interpolated median of each column (per group of ``keys``), computed at scale.

    No group's values are gathered in one task.  A ``percentile_approx`` sketch
    (bounded memory, rank error at most ``n / accuracy``) brackets the two middle
    ranks; one more pass counts the rows below the bracket and the rows of each
    distinct value inside it.  Only those distinct values (a few per ten thousand
    rows, and repeated values collapse into one count) are ordered per group to
    find the values at ranks ``(n - 1) // 2`` and ``n // 2``.  The sketch accuracy
    grows with the largest group so that bracket stays small.

    Returns ``*keys, column_name, median``, one row per group holding a non-null value.
    """
    keys = list(keys or [])
    group = keys + ["column_name"]
    long = _long_values(df, columns, keys)
    largest = long.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    accuracy = int(max(10000, min(2**31 - 1, 4 * BRACKET_MARGIN * largest / BRACKET_TARGET)))
    margin = BRACKET_MARGIN / accuracy
    bracket = long.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("q"),
    ).select(*group, "n", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
    near = long.join(F.broadcast(bracket), group).filter(F.col("v") <= F.col("hi"))
    counted = near.groupBy(*group, "n", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("value")).agg(
        F.count(F.lit(1)).alias("c")
    )
    from pyspark.sql import Window

    below = F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).over(Window.partitionBy(*group))
    running = F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).over(
        Window.partitionBy(*group).orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = counted.withColumn("end", below + running).withColumn("start", F.col("end") - F.col("c"))
    k1 = F.floor((F.col("n") - 1) / 2)
    k2 = F.floor(F.col("n") / 2)
    at = lambda k: F.max(F.when(F.col("value").isNotNull() & (F.col("start") <= k) & (k < F.col("end")), F.col("value")))
    return ranked.groupBy(*group).agg(((at(k1) + at(k2)) / 2.0).alias("median"))


def _column_rows(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """One row per column name (and per distinct key value present)."""
    base = df.select(*keys).distinct() if keys else df.sparkSession.range(1).select()
    names = F.array(*[F.lit(c) for c in columns])
    return base.select(*keys, F.explode(names).alias("column_name"))


def global_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median of each listed numeric column over all its non-null values."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, median double")
    medians = exact_medians(df, columns)
    return _column_rows(df, columns, []).join(medians, "column_name", "left").select("column_name", "median")


def class_medians(df: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    """Exact median of each listed numeric column within each non-null label value."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, label int, median double")
    labelled = df.filter(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("int"))
    medians = exact_medians(labelled, columns, ["label"])
    pairs = _column_rows(labelled, columns, ["label"])
    return pairs.join(medians, ["label", "column_name"], "left").select("column_name", "label", "median")


def _stacked_values(df: DataFrame, columns: list[str], extra: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    return df.select(*extra, F.inline(rows))


def _mode_order() -> Column:
    """Non-null values first, then the highest count, then the smallest text."""
    return F.struct(F.col("value").isNull(), -F.col("n"), F.col("value"))


def global_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-null value of each listed column, smallest text on ties.

    Columns with no non-null value give no row.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, mode string")
    counts = _stacked_values(df, columns, []).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.groupBy("column_name").agg(F.min_by("value", _mode_order()).alias("mode"))


def class_modes(df: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    """Mode of each listed column within each non-null label value.

    A class whose values are all null falls back to the column's global mode.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, label int, mode string")
    labelled = df.filter(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("int"))
    counts = _stacked_values(labelled, columns, ["label"]).groupBy("column_name", "label", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_class = counts.groupBy("column_name", "label").agg(F.min_by("value", _mode_order()).alias("class_mode"))
    fallback = global_modes(df, columns)
    return per_class.join(F.broadcast(fallback), "column_name", "left").select(
        "column_name", "label", F.coalesce("class_mode", "mode").alias("mode")
    )


# ---------------------------------------------------------------------------
# Fitting and applying the plan
# ---------------------------------------------------------------------------


def fit_plan(df: DataFrame, label: str = LABEL, with_class_values: bool = True) -> dict:
    """Fit the imputation plan: must-impute columns with global and per-class fills.

    Returns a JSON-serialisable dict.  Only small per-column statistics reach the
    driver.  A text column without any non-null value leaves the plan.
    """
    if label not in df.columns:
        raise ValueError(f"the label column {label!r} is required to fit the imputation plan")
    must = must_impute_columns(df, label)
    numeric = [c for c in must if _is_numeric(df, c)]
    text = [c for c in must if not _is_numeric(df, c)]
    global_values: dict[str, object] = {r["column_name"]: r["median"] for r in global_medians(df, numeric).collect()}
    global_values.update({r["column_name"]: r["mode"] for r in global_modes(df, text).collect()})
    by_class: dict[str, dict[str, object]] = {}
    if with_class_values:
        for r in class_medians(df, numeric, label).collect():
            by_class.setdefault(r["column_name"], {})[str(r["label"])] = r["median"]
        for r in class_modes(df, [c for c in text if c in global_values], label).collect():
            by_class.setdefault(r["column_name"], {})[str(r["label"])] = r["mode"]
    columns = []
    for c in must:
        if c in text and c not in global_values:
            continue
        columns.append(
            {
                "name": c,
                "kind": "numeric" if c in numeric else "text",
                "indicator": f"{c}_missing",
                "global": global_values.get(c),
                "by_class": by_class.get(c, {}),
            }
        )
    return {"label": label, "columns": columns}


def _fill_value(entry: dict, value) -> Column:
    if entry["kind"] == "numeric":
        return F.lit(value).cast("double")
    return F.lit(value).cast("string")


def _source(entry: dict) -> Column:
    """The planned column as it is filled: numeric columns as double, NaN as missing."""
    c = F.col(f"`{entry['name']}`")
    if entry["kind"] != "numeric":
        return c
    value = c.cast("double")
    return F.when(~F.isnan(value), value)


def add_missing_indicators(df: DataFrame, plan: dict) -> DataFrame:
    """``<col>_missing`` (0/1) for every planned column, taken before filling."""
    present = [e for e in plan["columns"] if e["name"] in df.columns]
    return df.withColumns({e["indicator"]: is_missing(df, e["name"]).cast("int") for e in present})


def impute_global(df: DataFrame, plan: dict) -> DataFrame:
    """Fill planned columns with their global value; needs no label."""
    present = [e for e in plan["columns"] if e["name"] in df.columns]
    return df.withColumns({e["name"]: F.coalesce(_source(e), _fill_value(e, e["global"])) for e in present})


def impute_grouped(df: DataFrame, plan: dict) -> DataFrame:
    """Fill planned columns with the value of the row's own label class.

    The fitted class values are a handful of literals, so the lookup is a ``CASE``
    on the label rather than a join.  A null or unseen label stays null.
    """
    label = plan["label"]
    if label not in df.columns:
        raise ValueError(f"grouped imputation needs the label column {label!r}")
    y = F.col(label)
    fills = {}
    for e in plan["columns"]:
        if e["name"] not in df.columns:
            continue
        lookup = None
        for k, v in sorted(e["by_class"].items()):
            cond = y == int(k)
            lookup = F.when(cond, _fill_value(e, v)) if lookup is None else lookup.when(cond, _fill_value(e, v))
        fills[e["name"]] = F.coalesce(_source(e), lookup) if lookup is not None else _source(e)
    return df.withColumns(fills)


def impute(df: DataFrame, plan: dict, mode: str = "global") -> DataFrame:
    if mode == "global":
        return impute_global(df, plan)
    if mode == "grouped":
        return impute_grouped(df, plan)
    raise ValueError(f"unknown imputation mode {mode!r}; use 'global' or 'grouped'")


def add_has_telephone(df: DataFrame, column: str = TELEPHONE) -> DataFrame:
    """Replace ``telephone`` by the 0/1 flag ``has_telephone`` (empty text counts as given)."""
    if column not in df.columns:
        return df
    return df.withColumn("has_telephone", F.col(column).isNotNull().cast("int")).drop(column)


def missing_indicator_rows(df: DataFrame, columns: list[str], key: str = "loan_id") -> DataFrame:
    """Long form of the indicators: one row per stored row and planned column."""
    rows = F.array(
        *[F.struct(F.lit(f"{c}_missing").alias("indicator_name"), is_missing(df, c).cast("int").alias("missing")) for c in columns]
    )
    if not columns:
        return df.sparkSession.createDataFrame([], f"{key} bigint, indicator_name string, missing int")
    return df.select(key, F.inline(rows))


class _ImputerParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "label column used to fit the plan", TypeConverters.toString)
    fill = Param(Params._dummy(), "fill", "fill planned columns with their global value", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol=LABEL, fill=True)


class SmartImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Label-aware imputation: fit the plan on labelled rows, apply it without the label.

    The model adds ``<col>_missing`` indicators for planned columns, fills them
    with the global median (numeric) or mode (text) when ``fill`` is true, and
    replaces ``telephone`` by ``has_telephone``.
    """

    def __init__(self, labelCol: str = LABEL, fill: bool = True):
        super().__init__()
        self._set(labelCol=labelCol, fill=fill)

    def _fit(self, dataset: DataFrame) -> "SmartImputerModel":
        plan = fit_plan(dataset, self.getOrDefault("labelCol"), with_class_values=False)
        model = SmartImputerModel()
        model._set(planJson=json.dumps(plan), fill=self.getOrDefault("fill"), labelCol=self.getOrDefault("labelCol"))
        return model


class SmartImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    planJson = Param(Params._dummy(), "planJson", "fitted imputation plan as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(planJson=json.dumps({"label": LABEL, "columns": []}))

    @property
    def plan(self) -> dict:
        return json.loads(self.getOrDefault("planJson"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        plan = self.plan
        out = add_missing_indicators(dataset, plan)
        if self.getOrDefault("fill"):
            out = impute_global(out, plan)
        return add_has_telephone(out)
