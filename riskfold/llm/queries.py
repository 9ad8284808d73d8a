"""Jobs of (spark, folder) over the text tables ``documents``, ``benchmark`` and ``pages`` in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import (
    decontamination, language, mixing, near_duplicates, passages, quality, ranked_search, suffixes, token_files,
    url_filter,
)
from riskfold.session import output_path

#: Token that closes each document, and the vocabulary file in the folder that TOKENIZER_DIR names.
END_ID, VOCABULARY = 1, "word_bpe_49k.json"
URL_RULES = [
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(parts: int) -> Column:
    """Documents kept from training: those whose id falls in part 2 of ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: words, words inside benchmark passages of ten words, and a digest of the items they come from."""
    found = find(spark, folder)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def find(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: words, words removed as part of earlier passages of 50 words, and a digest of what is kept."""
    cut = passages.remove_repeated_passages(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its size, the size and target of its source, and the words that the mix takes from it."""
    documents = read(spark, folder, "documents")
    mixed = mixing.mix_sources(documents, mixing.cycled_weights(documents))
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its language as predicted from the text, by a model that never saw a quarter of them."""
    documents = read(spark, folder, "documents")
    model = language.learn_languages(documents.where(~held_out(4)))
    return language.identify_languages(documents, model).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each page: host, path, the rule that fits its url, and whether to allow or block it."""
    judged = url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select(
        "page_id", F.col("url_host").alias("host"), F.col("url_path").alias("path"), F.col("url_rule").alias("rule"),
        F.col("url_verdict").alias("verdict"), F.col("url_template").alias("template"), F.col("url_purity").alias("purity"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: shingles of four words, its group of near duplicates, and whether it stays."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), words=4)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: measures of its words, symbols and repetition, and whether it is kept."""
    judged = quality.judge_texts(read(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *quality.MEASURES, failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to shards, and read back for each its place, length and checksum."""
    path = output_path(spark, "token_files", "documents", folder)
    write_tokens(read(spark, folder, "documents"), path)
    return token_digests(spark, path)


def write_tokens(documents: DataFrame, path: str) -> None:
    """Token-id shards with the job's vocabulary."""
    token_files.write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), END_ID)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document in the shards under a path."""
    read_back = token_files.read_token_files(spark, path)
    return read_back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: bytes, bytes and runs removed as part of earlier strings of 100 bytes, and a digest of the rest."""
    cut = suffixes.remove_repeated_strings(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item: the 50 documents that match its words best, to look for sources and paraphrases."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
