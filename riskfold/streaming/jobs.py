"""Structured Streaming jobs: trip feed, live trip counts, bureau features, request scoring.

Sources are file streams over a landing folder (``readStream`` with the explicit
table schema), so a feed is a folder that new parquet files arrive in.  Every job
keeps its progress in a checkpoint folder: a stopped job resumes where it left off
and neither loses nor repeats input.

* Row-by-row feeds (valid trips, scored requests) append to a parquet file sink,
  which commits each micro-batch exactly once.
* Running aggregates (month counts, weekday durations) have no watermark: a trip
  counts in its start month however late it arrives.  Their state is one row per
  month or weekday, so it stays small.  Each micro-batch overwrites a small result
  table with the complete current aggregate, which is idempotent on replay.
* Bureau pulls are de-duplicated on ``pull_id`` without a watermark, so a pull is
  taken however late it arrives.  The state holds one id for each pull ever seen; for
  a large feed keep it on disk with Spark's RocksDB state store.  Each micro-batch is parsed once and
  written to the feature table and the quarantine table under its batch id, so a
  replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold import schemas
from riskfold.operators import bureau as bureau_ops
from riskfold.operators import model as mdl
from riskfold.operators import trips as trip_ops
from riskfold.operators.model import data_fingerprint
from riskfold.session import output_path
from riskfold.sources import table_path, typed_columns


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of ``<name>.parquet`` or ``<name>-*.parquet`` in ``folder``, each a file or a folder of part files.

    Columns are typed by ``schema`` and floating NaN becomes null, as in the batch readers.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return typed_columns(reader.parquet(f"{folder}/{name}{{,-*}}.parquet"), schema)


def stream_root(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """Sink and checkpoint folder of a job that drains a stored table.

    A table that was replaced under the same path gets a new folder.  A feed that grows
    must keep its checkpoint; start its job with a root of your own.
    """
    return output_path(spark, "streams", job, data_fingerprint(spark, table_path(folder, table)))


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# ---------------------------------------------------------------------------
# Trips
# ---------------------------------------------------------------------------


def start_valid_trips(spark: SparkSession, folder: str, root: str, once: bool = True, files_per_batch: int | None = None):
    """Forward valid trips from the trip feed to a clean parquet trip table."""
    trips = table_stream(spark, folder, "bike_trips", schemas.BIKE_TRIPS, files_per_batch)
    writer = (
        trip_ops.valid_trips(trips)
        .writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    return _trigger(writer, once).start()


def _complete_table_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_monthly_trip_counts(spark: SparkSession, folder: str, root: str, once: bool = True, files_per_batch: int | None = None):
    """Keep per-month valid trip counts in a result table; late records count in their start month."""
    trips = table_stream(spark, folder, "bike_trips", schemas.BIKE_TRIPS, files_per_batch)
    counts = trip_ops.monthly_trip_counts(trips)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(_complete_table_writer(f"{root}/table"))
    )
    return _trigger(writer, once).start()


def start_weekday_durations(spark: SparkSession, folder: str, root: str, once: bool = True, files_per_batch: int | None = None):
    """Keep per-weekday mean duration and trip count in a result table."""
    trips = table_stream(spark, folder, "bike_trips", schemas.BIKE_TRIPS, files_per_batch)
    table = trip_ops.weekday_duration_table(trips)
    writer = (
        table.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(_complete_table_writer(f"{root}/table"))
    )
    return _trigger(writer, once).start()


# ---------------------------------------------------------------------------
# Bureau
# ---------------------------------------------------------------------------


def _bureau_batch_writer(root: str, as_of: datetime):
    def write(batch: DataFrame, batch_id: int) -> None:
        outcome = bureau_ops.features_or_rejections(batch, as_of).persist()
        try:
            features = outcome.filter(F.col("features").isNotNull()).select(
                "pull_id", "application_id", *[F.col("features")[c].alias(c) for c in bureau_ops.FEATURE_COLUMNS[1:]]
            )
            features.write.mode("overwrite").parquet(f"{root}/features/batch={batch_id}")
            rejected = outcome.filter(F.col("features").isNull()).select(
                "pull_id", "application_id", "pulled_at", "reason", "payload"
            )
            rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            outcome.unpersist()

    return write


def start_bureau_features(
    spark: SparkSession,
    folder: str,
    root: str,
    as_of: datetime = bureau_ops.AS_OF,
    once: bool = True,
    files_per_batch: int | None = None,
):
    """Featurise bureau pulls as they arrive; repeated deliveries are dropped."""
    pulls = table_stream(spark, folder, "bureau_reports", schemas.BUREAU_PULLS, files_per_batch)
    writer = pulls.dropDuplicates(["pull_id"]).writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
        _bureau_batch_writer(root, as_of)
    )
    return _trigger(writer, once).start()


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------


def start_request_scoring(
    spark: SparkSession, folder: str, model: PipelineModel, root: str, once: bool = True, files_per_batch: int | None = None
):
    """Score loan requests as they arrive with a fixed model; append predictions."""
    reqs = table_stream(spark, folder, "loan_requests", schemas.LOAN_REQUESTS, files_per_batch)
    writer = (
        mdl.score_loans(model, reqs)
        .writeStream.format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    return _trigger(writer, once).start()


# ---------------------------------------------------------------------------
# Reading the results
# ---------------------------------------------------------------------------


def read_sink(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/table")


def read_result_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/table")


def _empty_outcome(spark: SparkSession) -> DataFrame:
    return bureau_ops.features_or_rejections(spark.createDataFrame([], schemas.BUREAU_PULLS))


def read_bureau_features(spark: SparkSession, root: str) -> DataFrame:
    """Features written by all committed micro-batches."""
    empty = _empty_outcome(spark)
    schema = empty.select(
        "pull_id", "application_id", *[F.col("features")[c].alias(c) for c in bureau_ops.FEATURE_COLUMNS[1:]]
    ).schema
    return spark.read.schema(schema).option("basePath", f"{root}/features").parquet(f"{root}/features/batch=*").drop("batch")


def read_bureau_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected pulls written by all committed micro-batches."""
    schema = _empty_outcome(spark).select("pull_id", "application_id", "pulled_at", "reason", "payload").schema
    return spark.read.schema(schema).option("basePath", f"{root}/quarantine").parquet(f"{root}/quarantine/batch=*").drop("batch")
