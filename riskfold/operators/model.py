"""The loan default model: feature chain, boosted trees, scoring and persistence.

Training
    The feature chain (imputation, duration ordinals, regrouping, ratios, flags,
    crosses, job one-hots) is fitted on the labelled training rows.  Every text
    column is then indexed with ``StringIndexer`` (levels in ascending order, an
    extra code for unseen or null values), leftover numeric nulls are replaced by
    a fitted value below the column minimum, and a ``GBTClassifier`` is trained
    with the standard settings: 100 trees of depth 9, learning rate
    0.16455239155781587, every row and feature for each tree, seed 42.  Indexed
    columns carry nominal metadata, so trees split on them as categories.

Scoring
    One ``transform`` of the fitted ``PipelineModel``.  Raw input columns travel
    through the pipeline in a struct and come out unchanged next to
    ``Prediction`` and ``Probability_Default``.

Persistence
    All stages are MLlib stages or ``DefaultParamsWritable`` Python stages with
    JSON params, so ``PipelineModel.save``/``load`` round-trips them exactly.
"""

from __future__ import annotations

import functools
import hashlib
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from types import ModuleType

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators import imputation, loans
from riskfold.operators.imputation import KEY_COLUMNS, SmartImputer
from riskfold.operators.loans import JobForeignInteractions, LoanFeatures, OrdinalDurations
from riskfold.operators.running import roc_areas, totals_before
from riskfold.schemas import LABEL

# Boosted-tree settings of the default model.
GBT_SETTINGS = {
    "maxIter": 100,
    "maxDepth": 9,
    "stepSize": 0.16455239155781587,
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "all",
    "seed": 42,
}
#: Training rows behind one task.  Every task sends the statistics of all nodes of a tree level, so small tables are best left whole.
ROWS_PER_TASK = 50_000
CODE_SUFFIX = "__code"
HIGH_SUFFIX = "__high"
RAW = "__raw"
# Clip bounds of probabilities inside the log-loss.
LOG_LOSS_EPS = 1e-15


class NumericSentinel(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn, per numeric column, a fill value one below the column minimum.

    The fitted model replaces null and NaN with it, since MLlib trees accept neither.  A split can then send missing
    values only to the side of the small ones.  With ``bothSides`` every column that misses values in training gets a
    copy, ``<column>__high``, filled one above the maximum, so that a tree can choose the side.
    """

    inputCols = Param(Params._dummy(), "inputCols", "numeric columns", TypeConverters.toListString)
    bothSides = Param(Params._dummy(), "bothSides", "add copies filled above the maximum", TypeConverters.toBoolean)

    def __init__(self, inputCols: list[str] | None = None, bothSides: bool = False):
        super().__init__()
        self._set(inputCols=inputCols or [], bothSides=bothSides)

    def _fit(self, dataset: DataFrame) -> "NumericSentinelModel":
        cols = self.getOrDefault("inputCols")
        fills, highs = {}, {}
        if cols:
            value = {c: _number(c) for c in cols}
            row = dataset.agg(F.count(F.lit(1)), *(f(value[c]) for c in cols for f in (F.min, F.max, F.count))).first()
            for i, c in enumerate(cols):
                low, high, present = row[3 * i + 1 : 3 * i + 4]
                fills[c] = (low - 1.0) if low is not None else -1.0
                if self.getOrDefault("bothSides") and 0 < present < row[0]:
                    highs[c] = high + 1.0
        model = NumericSentinelModel()
        model._set(fillJson=json.dumps(fills), highJson=json.dumps(highs))
        return model


def _number(name: str) -> Column:
    """A column as a double, NaN as null."""
    value = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(value), value)


class NumericSentinelModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    fillJson = Param(Params._dummy(), "fillJson", "fill value per column as JSON", TypeConverters.toString)
    highJson = Param(Params._dummy(), "highJson", "fill value per copied column as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(fillJson="{}", highJson="{}")

    @property
    def outputs(self) -> list[str]:
        """The filled columns, and the copies."""
        fills, highs = (json.loads(self.getOrDefault(p)) for p in ("fillJson", "highJson"))
        return [*fills, *(c + HIGH_SUFFIX for c in highs)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills, highs = (json.loads(self.getOrDefault(p)) for p in ("fillJson", "highJson"))
        filled = {c: F.coalesce(_number(c), F.lit(float(v))) for c, v in fills.items() if c in dataset.columns}
        copies = {c + HIGH_SUFFIX: F.coalesce(_number(c), F.lit(float(v))) for c, v in highs.items() if c in dataset.columns}
        return dataset.withColumns(filled | copies)


def feature_stages(with_flags_and_crosses: bool = True, fill: bool = True) -> list:
    """The loan feature chain as unfitted pipeline stages."""
    return [
        SmartImputer(labelCol=LABEL, fill=fill),
        OrdinalDurations(),
        LoanFeatures(withFlagsAndCrosses=with_flags_and_crosses),
        JobForeignInteractions(),
    ]


def fit_feature_chain(train: DataFrame, with_flags_and_crosses: bool = True, more: Sequence[Estimator] = ()) -> PipelineModel:
    """Fit the feature chain, and after it the stages in ``more``, on labelled rows."""
    return Pipeline(stages=[*feature_stages(with_flags_and_crosses), *more]).fit(train)


def _model_inputs(featured: DataFrame, label: str) -> tuple[list[str], list[str]]:
    skip = {label, RAW, *KEY_COLUMNS}
    text = [f.name for f in featured.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
    numeric = [f.name for f in featured.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]
    return text, numeric


def fit_loan_features(labelled: DataFrame, label: str = LABEL, more: Sequence[Estimator] = ()) -> tuple[PipelineModel, list[str], list[str]]:
    """Fit the feature chain and the category encoding on labelled rows.

    Returns the fitted stages as one ``PipelineModel`` and the names of the text
    and numeric feature columns it produces.  Text columns are encoded by
    ``StringIndexer`` into ``<column>__code``: levels in ascending order, one more
    code for unseen or null values.
    """
    chain = fit_feature_chain(labelled, more=more)
    featured = chain.transform(labelled)
    text, numeric = _model_inputs(featured, label)
    indexer = StringIndexer(
        inputCols=text,
        outputCols=[c + CODE_SUFFIX for c in text],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    ).fit(featured)
    return PipelineModel(stages=[*chain.stages, indexer]), text, numeric


def fit_default_model(
    train: DataFrame, settings: dict | None = None, label: str = LABEL, more: Sequence[Estimator] = (), both_sides: bool = False
) -> PipelineModel:
    """Fit the whole scoring pipeline on the rows of ``train`` with a non-null label.

    ``more`` are stages that make further inputs after the loan features.  With ``both_sides`` splits can send
    missing numbers to either side.
    """
    settings = {**GBT_SETTINGS, **(settings or {})}
    # Every fitted stage makes a pass over the training rows; keep them cached
    # for the whole fit instead of reading the table once per pass.
    labelled = train.filter(F.col(label).isNotNull())
    labelled = _dealt(labelled, _tasks(labelled)).persist()
    try:
        return _fit_on(labelled, settings, label, more, both_sides)
    finally:
        labelled.unpersist()


def _tasks(rows: DataFrame) -> int:
    """Tasks for one pass over training rows: no more than there are cores, however the table is stored."""
    return max(1, min(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK)))


def _dealt(rows: DataFrame, tasks: int) -> DataFrame:
    """Rows in equal parts, since each level of a tree waits for its longest task."""
    return rows.repartition(tasks) if tasks > 1 else rows.coalesce(1)


def side_by_side(train: DataFrame, fits: Sequence[Callable]) -> list:
    """Results of several fits on rows like ``train``, run at the same time as long as one fit leaves cores idle."""
    workers = train.sparkSession.sparkContext.defaultParallelism // _tasks(train)
    with ThreadPool(max(1, min(len(fits), workers))) as pool:
        return pool.map(lambda fit: fit(), [inheritable_thread_target(train.sparkSession)(fit) for fit in fits], chunksize=1)


def _fit_on(labelled: DataFrame, settings: dict, label: str, more: Sequence[Estimator], both_sides: bool) -> PipelineModel:
    features, text, numeric = fit_loan_features(labelled, label, more)
    indexer = features.stages[-1]
    indexed = features.transform(labelled)
    sentinel = NumericSentinel(inputCols=numeric, bothSides=both_sides).fit(indexed)
    assembler = VectorAssembler(inputCols=sentinel.outputs + [c + CODE_SUFFIX for c in text], outputCol="features")
    max_levels = max([len(levels) + 1 for levels in indexer.labelsArray] or [2])
    gbt = GBTClassifier(
        labelCol=label,
        featuresCol="features",
        maxBins=max(32, max_levels),
        # Rows find their node faster through the few levels of a tree than in a table of node ids, which is written out for every tree.
        cacheNodeIds=False,
        checkpointInterval=10,
        **settings,
    )
    assembled = assembler.transform(sentinel.transform(indexed)).select(
        "features", F.col(label).cast("double").alias(label)
    )
    assembled = assembled.persist()
    try:
        trees = gbt.fit(assembled)
    finally:
        assembled.unpersist()
    return PipelineModel(stages=[*features.stages, sentinel, assembler, trees])


def probability_of_default(model: PipelineModel, df: DataFrame, *more: str) -> DataFrame:
    """``df`` with ``probability_default`` appended, and other outputs named by ``more``; every input column is kept unchanged."""
    cols = df.columns
    scored = model.transform(df.withColumn(RAW, F.struct(*[F.col(f"`{c}`") for c in cols])))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*[F.col(RAW)[c].alias(c) for c in cols], prob.alias("probability_default"), *more)


def score_loans(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Raw request rows plus ``Prediction`` (probability above 0.5) and ``Probability_Default``."""
    scored = probability_of_default(model, requests)
    p = F.col("probability_default")
    return scored.select(
        *requests.columns,
        F.when(p > 0.5, 1).otherwise(0).cast("int").alias("Prediction"),
        p.alias("Probability_Default"),
    )


def held_out(df: DataFrame, key: str = "loan_id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split on the key: rows with ``key % folds == 0`` are held out."""
    hold = (F.col(key) % folds) == 0
    return df.filter(~hold), df.filter(hold)


def roc_auc(scored: DataFrame, label: str = LABEL, score: str = "probability_default") -> float:
    """Exact area under the ROC curve (no down-sampling of score thresholds)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))


def log_loss_column(y, p):
    clipped = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    return -(y * F.log(clipped) + (1 - y) * F.log(1 - clipped))


def evaluation(train: DataFrame, scored_holdout: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: held-out rows, ROC area, log-loss and the base-rate log-loss."""
    auc = roc_auc(scored_holdout, label)
    base_rate = train.filter(F.col(label).isNotNull()).select(F.avg(F.col(label).cast("double")).alias("r"))
    y = F.col(label).cast("double")
    return scored_holdout.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.lit(auc).alias("auc"),
        F.avg(log_loss_column(y, F.col("probability_default"))).alias("log_loss"),
        F.avg(log_loss_column(y, base_rate.scalar())).alias("base_rate_log_loss"),
    )


# ---------------------------------------------------------------------------
# Model store
# ---------------------------------------------------------------------------


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def data_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of the stored table: changes when the data changes."""
    fs, hpath = _hadoop_fs(spark, path)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}"


def store_key(*parts: object) -> str:
    return hashlib.sha1(json.dumps([str(p) for p in parts]).encode()).hexdigest()[:16]


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_version(*more: ModuleType) -> str:
    """Changes with the code that builds features, fills and the model, so that no stored model outlives it."""
    code = "".join(inspect.getsource(m) for m in (imputation, loans, sys.modules[__name__], *more))
    return hashlib.sha1(code.encode()).hexdigest()[:16]


def fit_and_store(path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """Fit a model and store it at ``path`` in place of any earlier one."""
    model = fit()
    save_model(model, path)
    return model


def load_or_fit(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model stored at ``path``; where none was stored yet it is fitted first.  A broken store is an error."""
    return load_model(path) if path_exists(spark, f"{path}/metadata") else fit_and_store(path, fit)


def outcomes_by_group(scored: DataFrame, group: str, limit: float = 0.5) -> DataFrame:
    """Approvals and errors of the model for each value of a column, null included.

    A loan is approved when its ``probability_default`` is at most ``limit``.  The share of approved loans among the repaid
    or the defaulted ones is null where a group has none of them.
    """
    approved, label = F.col("probability_default") <= limit, F.col(LABEL)
    rate = F.avg(approved.cast("int"))
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(label == 1).alias("defaults"), F.count_if(approved).alias("approved"),
        rate.alias("approval_rate"),
        F.avg(F.when(label == 0, approved.cast("int"))).alias("repaid_approval_rate"),
        F.avg(F.when(label == 1, approved.cast("int"))).alias("defaulted_approval_rate"),
        F.avg("probability_default").alias("mean_probability"),
    )


def quality_by_group(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Loans, share of defaults, exact ROC area and log-loss of ``probability_default`` in each group."""
    y, p = F.col(LABEL).cast("double"), F.col("probability_default")
    measures = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("held_out_loans"), F.avg(y).alias("default_rate"), F.avg(log_loss_column(y, p)).alias("log_loss")
    )
    areas = roc_areas(scored, groups, LABEL, "probability_default")
    return measures.join(areas, groups, "left").select(*groups, "held_out_loans", "default_rate", "auc", "log_loss")


def approval_cutoffs(scored: DataFrame) -> DataFrame:
    """For every distinct ``probability_default`` what approving all loans up to it would mean.

    Takes rows with the label, the probability and ``amount``, of which a missing one counts as 0.
    """
    amount = F.coalesce(_number("amount"), F.lit(0.0))
    bad = F.col(LABEL) == 1
    sums = {"approved": F.count(F.lit(1)), "defaults": F.count_if(bad), "amount_approved": F.sum(amount), "amount_defaulted": F.sum(F.when(bad, amount).otherwise(0.0))}
    at = scored.groupBy(F.col("probability_default").alias("cutoff")).agg(*(v.alias(k) for k, v in sums.items()))
    up_to = {k: F.col(k) + F.col(f"{k}_before") for k in sums}
    rows = totals_before(at, [], "cutoff", list(sums)).select("cutoff", *(v.alias(k) for k, v in up_to.items()))
    every = scored.agg(F.count(F.lit(1)).alias("loans"))
    return rows.join(F.broadcast(every)).select(
        "cutoff", "approved", (F.col("approved") / F.col("loans")).alias("approval_rate"), "defaults",
        (F.col("defaults") / F.col("approved")).alias("default_rate"), "amount_approved", "amount_defaulted",
    )


class Calibration(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn how a model's scores turn into frequencies of default, from loans that the model was not fitted on.

    Takes ``probability_default`` and the label, and fits a logistic curve over the log-odds of the scores.  Its slope is never
    negative, so the order of the scores stays; overconfident scores get a slope below 1.
    """

    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)

    def __init__(self, labelCol: str = LABEL):
        super().__init__()
        self._set(labelCol=labelCol)

    def _fit(self, dataset: DataFrame) -> CalibrationModel:
        rows = dataset.select(F.array(_log_odds(F.col("probability_default"))).alias("x"), F.col(self.getOrDefault("labelCol")).cast("double").alias("y"))
        curve = LogisticRegression(featuresCol="v", labelCol="y", lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]), standardization=False)
        fitted = curve.fit(rows.select(array_to_vector("x").alias("v"), "y"))
        model = CalibrationModel()
        model._set(slope=float(fitted.coefficients[0]), intercept=float(fitted.intercept))
        return model


class CalibrationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``calibrated_probability`` next to the probability vector of a classifier."""

    slope = Param(Params._dummy(), "slope", "slope over the log-odds", TypeConverters.toFloat)
    intercept = Param(Params._dummy(), "intercept", "calibrated log-odds at even odds", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(slope=1.0, intercept=0.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        odds = _log_odds(vector_to_array(F.col("probability"))[1]) * self.getOrDefault("slope") + self.getOrDefault("intercept")
        return dataset.withColumn("calibrated_probability", 1 / (1 + F.exp(-odds)))


def _log_odds(p: Column) -> Column:
    clipped = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    return F.log(clipped / (1 - clipped))


def out_of_fold_scores(train: DataFrame, fit: Callable[[DataFrame], PipelineModel], folds: int = 3, key: str = "loan_id") -> DataFrame:
    """Training rows, each scored by a model fitted without it and without any other row of the same key."""
    fold = F.pmod(F.xxhash64(key), F.lit(folds))
    models = side_by_side(train, [functools.partial(fit, train.where(fold != i)) for i in range(folds)])
    return functools.reduce(DataFrame.union, [probability_of_default(model, train.where(fold == i)) for i, model in enumerate(models)])
