"""Corpus preparation: from raw documents to token-id shards, in stages that each write Parquet for the next.

    run(spark, folder)

reads ``documents`` and ``benchmark`` in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import decontamination, mixing, near_duplicates, quality, queries
from riskfold.session import output_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_texts(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; those without an id cannot be compared and stay."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.remove_contaminated(docs, queries.read(spark, folder, "benchmark")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs)).where("mix_copies > 0")
    return mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token-id shards of all documents; returns place, length and checksum of each as read back."""
    path = output_path(spark, "token_files", "corpus", folder)
    queries.write_tokens(docs, path)
    return queries.token_digests(spark, path)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is that of the last."""
    docs = queries.read(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = output_path(spark, "corpus", f"{i}-{name.replace(' ', '-')}", folder)
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
