"""Reasons for the scores of the default model: what each loan column added to a score."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.loans import CATEGORY_CROSSES, ORDINAL_COLUMNS
from riskfold.operators.model import CODE_SUFFIX, HIGH_SUFFIX
from riskfold.session import job_path

#: Features made from other columns than their name says, with those columns.
SOURCES = {
    "loan_per_month": ("amount", "months_loan_duration"),
    "loan_to_checking_ratio": ("amount", "checking_balance"),
    "loan_to_savings_ratio": ("amount", "savings_balance"),
    "loan_to_total_ratio": ("amount", "checking_balance", "savings_balance"),
    "installment_plan_grouped": ("installment_plan",),
    "is_foreign_worker": ("foreign_worker",),
    "has_telephone": ("telephone",),
    **{name: (a, b) for a, b, name in CATEGORY_CROSSES},
    **{name + end: (source,) for source, name in ORDINAL_COLUMNS for end in ("", "_code")},
}
REASONS = "column_name string, contribution double, position int, base_score double, score double"
#: Requests that one task follows through all trees at a time.
ROWS = 2000


def source_columns(feature: str) -> tuple[str, ...]:
    """The loan columns from which a model input is made."""
    name = re.sub(f"({CODE_SUFFIX}|{HIGH_SUFFIX})$", "", feature)
    if re.fullmatch("job_.*_AND_foreign", name, re.DOTALL):
        return "job", "foreign_worker"
    return SOURCES.get(name) or (name.removesuffix("_missing"),)


class Trees:
    """All nodes of boosted trees as arrays, so that many rows walk through all trees at once.

    The value of a node is the log-odds that its tree would add on average over the training rows that reach it.
    A model has at most ``maxIter * 2 ** (maxDepth + 1)`` nodes, whatever the size of its training table.
    """

    def __init__(self, spark: SparkSession, model: GBTClassificationModel) -> None:
        path = job_path(spark, "trees", uuid.uuid4().hex)  # a saved model is the only form that tells the values of inner nodes
        model.save(path)
        node = F.col("nodeData")
        columns = [node[c] for c in ("id", "prediction", "leftChild", "rightChild")] + [node["split"][c] for c in ("featureIndex", "leftCategoriesOrThreshold", "numCategories")]
        names = ["tree", "id", "value", "left", "right", "feature", "cut", "levels"]
        nodes = spark.read.parquet(f"{path}/data").select("treeID", *columns).toDF(*names).toPandas().sort_values(["tree", "id"])
        tree = nodes["tree"].to_numpy()
        self.roots = np.searchsorted(tree, np.arange(tree[-1] + 1))
        start = self.roots[tree]
        # Log-odds are twice the weighted sum of the trees.
        self.values = nodes["value"].to_numpy() * 2 * np.asarray(model.treeWeights)[tree]
        self.left, self.right = (np.where(nodes[x] >= 0, nodes[x] + start, -1) for x in ("left", "right"))
        self.feature, self.by_level = nodes["feature"].to_numpy(), nodes["levels"].to_numpy() >= 0
        cuts = nodes["cut"].tolist()
        self.threshold = np.array([np.inf if level or not len(cut) else cut[0] for level, cut in zip(self.by_level, cuts)])
        self.width = int(max(nodes["levels"].max(), 0)) + 1
        left = [i * self.width + np.asarray(cut, np.int64) for i, (level, cut) in enumerate(zip(self.by_level, cuts)) if level]
        self.left_levels = np.sort(np.concatenate([np.array([-1]), *left]))
        self.base = float(self.values[self.roots].sum())

    def changes(self, features: np.ndarray) -> np.ndarray:
        """For each row and feature: the changes of value at all splits over that feature on the row's ways to its leaves."""
        out = np.zeros(features.size)
        at = np.tile(self.roots, len(features))
        row = np.repeat(np.arange(len(features)), len(self.roots))
        while len(at := at[(inner := self.left[at] >= 0)]):
            row = row[inner]
            feature = self.feature[at]
            value, by_level = features[row, feature], self.by_level[at]
            code = at * self.width + np.where(by_level, value, 0).astype(np.int64)
            found = self.left_levels[np.minimum(np.searchsorted(self.left_levels, code), len(self.left_levels) - 1)] == code
            after = np.where(np.where(by_level, found, value <= self.threshold[at]), self.left[at], self.right[at])
            out += np.bincount(row * features.shape[1] + feature, self.values[after] - self.values[at], out.size)
            at = after
        return out.reshape(features.shape)


def explain_scores(model: PipelineModel, requests: DataFrame, columns: list[str], key: str = "request_id") -> DataFrame:
    """How much every loan column raised or lowered the score of each request, in log-odds of a default.

    Along a request's way through a tree, each split changes the value expected from that tree.  The change belongs to the
    column from which the split's feature is made, in equal parts if there are several.  ``base_score`` is the mean
    over the training rows; it and the contributions of a request add up to its ``score``.

    One row for each distinct key and column, ``position`` 1 being the strongest; ties go by name.
    """
    *_, assembler, classifier = model.stages
    spark = requests.sparkSession
    names = assembler.getInputCols()
    share = np.zeros((len(names), len(columns)))
    for i, name in enumerate(names):
        sources = source_columns(name)
        share[i, [columns.index(c) for c in sources]] = 1 / len(sources)
    trees = spark.sparkContext.broadcast(Trees(spark, classifier))
    by_name = np.argsort(np.argsort(columns))
    scored = model.transform(requests.dropDuplicates([key])).select(
        key, vector_to_array("features").alias("features"), (2 * vector_to_array("rawPrediction")[1]).alias("score")
    )
    schema = f"{key} {requests.schema[key].dataType.simpleString()}, {REASONS}"

    def reasons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            n, width = batch.num_rows, len(columns)
            parts = trees.value.changes(batch.column("features").flatten().to_numpy().reshape(n, -1)) @ share
            order = np.lexsort((np.broadcast_to(by_name, parts.shape), -np.abs(parts)), axis=1)
            position = np.argsort(order, axis=1).astype(np.int32) + 1
            every = pa.array(np.repeat(np.arange(n), width))
            yield pa.record_batch(
                [batch.column(key).take(every), pa.array(columns * n), pa.array(parts.ravel()), pa.array(position.ravel()),
                 pa.array(np.full(n * width, trees.value.base)), batch.column("score").take(every)],
                names=[key, *(x.split()[0] for x in REASONS.split(", "))],
            )

    return scored.mapInArrow(reasons, schema)
