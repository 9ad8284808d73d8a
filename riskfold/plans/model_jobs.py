"""Training, evaluation, scoring and persistence jobs for the loan default model.

Fitted models live in a model store below the shared work folder, keyed by a
fingerprint of the training table, the settings and the code of the feature chain.
Training jobs always fit and replace the stored model; scoring and evaluation load
it, and train only where nothing was stored yet.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import model as mdl
from riskfold.operators.explain import explain_scores
from riskfold.plans.loan_jobs import history, requests
from riskfold.schemas import LABEL, LOAN_COLUMNS, LOAN_HISTORY, LOAN_REQUESTS
from riskfold.session import job_path, output_path
from riskfold.sources import read_csv, read_loans_csv, read_table, table_path, write_csv, write_table


def _store_path(spark: SparkSession, folder: str, kind: str, settings: dict) -> str:
    fingerprint = mdl.data_fingerprint(spark, table_path(folder, "loan_history"))
    return job_path(spark, "models", f"{kind}-{mdl.store_key(fingerprint, sorted(settings.items()), mdl.feature_version())}")


def full_model_path(spark: SparkSession, folder: str, settings: dict | None = None) -> str:
    """Where the model fitted on every labelled row of ``folder`` is stored."""
    return _store_path(spark, folder, "all-rows", {**mdl.GBT_SETTINGS, **(settings or {})})


def full_model(spark: SparkSession, folder: str, settings: dict | None = None, train: bool = False) -> PipelineModel:
    """The default model fitted on every labelled history row: the stored one, or with ``train`` a new one."""
    settings = {**mdl.GBT_SETTINGS, **(settings or {})}
    path = full_model_path(spark, folder, settings)
    return _model(spark, path, lambda: mdl.fit_default_model(history(spark, folder), settings), train)


def _model(spark: SparkSession, path: str, fit: Callable[[], PipelineModel], train: bool) -> PipelineModel:
    return mdl.fit_and_store(path, fit) if train else mdl.load_or_fit(spark, path, fit)


def holdout_model(spark: SparkSession, folder: str, settings: dict | None = None, train: bool = False) -> PipelineModel:
    """The default model fitted without the held-out rows (``loan_id % 5 == 0``)."""
    settings = {**mdl.GBT_SETTINGS, **(settings or {})}
    path = _store_path(spark, folder, "holdout", settings)
    rows, _ = mdl.held_out(history(spark, folder))
    return _model(spark, path, lambda: mdl.fit_default_model(rows, settings), train)


def _held_out_scores(spark: SparkSession, folder: str, model: PipelineModel, *more: str) -> DataFrame:
    _, test = mdl.held_out(history(spark, folder).filter(F.col(LABEL).isNotNull()))
    return mdl.probability_of_default(model, test).select("loan_id", LABEL, "probability_default", *more)


def train_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train without the held-out loans and score them."""
    return _held_out_scores(spark, folder, holdout_model(spark, folder, train=True))


def evaluate_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ROC area and log-loss of the default model, next to the base rate."""
    train, _ = mdl.held_out(history(spark, folder))
    scored = _held_out_scores(spark, folder, holdout_model(spark, folder))
    return mdl.evaluation(train, scored)


def audit_gender_outcomes(spark: SparkSession, folder: str, settings: dict | None = None) -> DataFrame:
    """Approvals and errors of the default model for each gender among the held-out loans."""
    scored = _held_out_scores(spark, folder, holdout_model(spark, folder, settings), "gender")
    return mdl.outcomes_by_group(scored, "gender")


def approval_cutoffs(spark: SparkSession, folder: str, settings: dict | None = None) -> DataFrame:
    """What every possible approval cutoff would mean among the held-out loans."""
    return mdl.approval_cutoffs(_held_out_scores(spark, folder, holdout_model(spark, folder, settings), "amount"))


def calibrate_default_model(spark: SparkSession, folder: str, settings: dict | None = None) -> DataFrame:
    """Correct the model's overconfident scores, save it with the correction, and score the held-out loans with both.

    The correction is learned from training loans, each scored by a model that was fitted without it.
    """
    settings = {**mdl.GBT_SETTINGS, **(settings or {})}
    train, test = mdl.held_out(history(spark, folder).filter(F.col(LABEL).isNotNull()))
    base, scores = mdl.side_by_side(train, [
        lambda: holdout_model(spark, folder, settings),
        lambda: mdl.out_of_fold_scores(train, lambda rows: mdl.fit_default_model(rows, settings)),
    ])
    model = PipelineModel(stages=[*base.stages, mdl.Calibration().fit(scores)])
    mdl.save_model(model, _store_path(spark, folder, "calibrated", settings))
    scored = mdl.probability_of_default(model, test, "calibrated_probability")
    return scored.select("loan_id", LABEL, F.col("probability_default").alias("raw_probability"), "calibrated_probability")


def score_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loan requests with the default prediction and probability."""
    return mdl.score_loans(full_model(spark, folder), requests(spark, folder))


def explain_loan_scores(spark: SparkSession, folder: str, settings: dict | None = None) -> DataFrame:
    """The reasons behind each score of :func:`score_loans`: what every loan column added to it."""
    return explain_scores(full_model(spark, folder, settings), requests(spark, folder), LOAN_COLUMNS)


def train_loan_model(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end training: read labelled loans, fit everything, store the model.

    Returns the in-sample scores of the labelled rows.
    """
    df = history(spark, folder)
    model = full_model(spark, folder, train=True)
    labelled = df.filter(F.col(LABEL).isNotNull())
    return mdl.probability_of_default(model, labelled).select("loan_id", LABEL, "probability_default")


def score_loan_requests(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """End-to-end scoring: load the stored model, score requests, write the predictions."""
    model = full_model(spark, folder)
    reqs = spark.read.schema(LOAN_REQUESTS).parquet(table_path(folder, "loan_requests"))
    out = out_path or output_path(spark, "tables", "loan_predictions", folder)
    write_table(mdl.score_loans(model, reqs), out)
    return read_table(spark, out)


def write_predictions_csv(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write scored requests as header CSV and read them back with the output types."""
    scored = score_loans(spark, folder)
    out = out_path or output_path(spark, "csv", "loan_predictions", folder)
    write_csv(scored, out)
    return read_csv(spark, out, scored.schema)


def score_applications_csv(spark: SparkSession, model: PipelineModel, path: str, out_path: str) -> DataFrame:
    """Score a CSV file of applications, which needs no key and no label, and write a CSV file of predictions.

    Returns the written file as read back: the columns of the input, then prediction and probability.
    """
    scored = mdl.score_loans(model, read_loans_csv(spark, path, LOAN_REQUESTS))
    write_csv(scored, out_path)
    return read_csv(spark, out_path, scored.schema)


def train_from_csv(spark: SparkSession, path: str, model_path: str, settings: dict | None = None) -> DataFrame:
    """Train the default model on a CSV export of labelled loans and store it.

    The index column of the export is dropped; a file without the label is an error and stores nothing.
    Returns the in-sample scores of the labelled records.
    """
    loans = read_loans_csv(spark, path, LOAN_HISTORY, required=(LABEL,)).filter(F.col(LABEL).isNotNull())
    model = mdl.fit_and_store(model_path, lambda: mdl.fit_default_model(loans, {**mdl.GBT_SETTINGS, **(settings or {})}))
    return mdl.probability_of_default(model, loans).select(*loans.columns, "probability_default")


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit the model, save it, load it in a fresh session; score requests with both.

    Both probabilities sit on the same row, so repeated request rows need no key.
    """
    fitted = mdl.fit_default_model(history(spark, folder))
    target = path or output_path(spark, "models", "roundtrip", folder)
    mdl.save_model(fitted, target)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(target)
    reqs = requests(spark, folder)
    first = mdl.probability_of_default(fitted, reqs).withColumnRenamed("probability_default", "probability_in_memory")
    both = mdl.probability_of_default(reloaded, first).withColumnRenamed("probability_default", "probability_reloaded")
    return both.select("request_id", "probability_in_memory", "probability_reloaded")


# Candidate settings searched by the tuning job besides the standard settings.
TUNING_GRID = [
    {"maxDepth": 3, "maxIter": 50, "stepSize": 0.1},
    {"maxDepth": 5, "maxIter": 50, "stepSize": 0.1},
]


def tune_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare boosted-tree settings on the held-out loans and mark the best one.

    One row per candidate: its settings, held-out ROC area and log-loss, and
    ``is_best`` for the highest ROC area.
    """
    train, _ = mdl.held_out(history(spark, folder))
    rows = []
    candidates = [dict(mdl.GBT_SETTINGS)] + [{**mdl.GBT_SETTINGS, **g} for g in TUNING_GRID]
    models = mdl.side_by_side(train, [functools.partial(holdout_model, spark, folder, candidate) for candidate in candidates])
    for candidate, model in zip(candidates, models, strict=True):
        scored = _held_out_scores(spark, folder, model)
        metrics = mdl.evaluation(train, scored).first()
        rows.append(
            (int(candidate["maxIter"]), int(candidate["maxDepth"]), float(candidate["stepSize"]), metrics["auc"], metrics["log_loss"])
        )
    best = max(rows, key=lambda r: r[3])
    schema = "max_iter int, max_depth int, step_size double, auc double, log_loss double, is_best boolean"
    return spark.createDataFrame([(*r, r == best) for r in rows], schema)
