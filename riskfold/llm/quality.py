"""Quality rules for texts, run as a cascade that puts cheap and strict rules first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import rolling

#: Texts on which cost and selectivity of the rules are estimated, about.
SAMPLE = 2000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A name and a test: texts of an Arrow column to a boolean array, true for those to reject."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true bytes in each text."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def count_words(texts: pa.Array) -> np.ndarray:
    """Words, parted by ASCII white space."""
    data, offsets = rolling.text_buffer(texts)
    return np.bincount(rolling.word_spans(data, offsets)[2], minlength=len(texts))


def word_characters(texts: pa.Array) -> np.ndarray:
    """Code points inside words."""
    data, offsets = rolling.text_buffer(texts)
    return _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)


def symbols(texts: pa.Array) -> np.ndarray:
    """Characters that belong to markup and code more than to prose."""
    data, offsets = rolling.text_buffer(texts)
    return _per_text(SYMBOLS[data], offsets)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    out = []
    for text in texts.to_pylist():
        lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
        out.append(len(lines) - len(set(lines)))
    return np.array(out, np.int64)


def repeated_words(texts: pa.Array, window: int = 5) -> np.ndarray:
    """Words inside a window that occurs more than once in the text, its first occurrence included."""
    data, offsets = rolling.text_buffer(texts)
    starts, ends, row = rolling.word_spans(data, offsets)
    key = rolling.window_hashes(rolling.word_hashes(data, starts, ends), window)
    inside = np.flatnonzero(row[window - 1 :] == row[: len(key)])
    key = rolling.mix(key[inside] + row[inside].astype(np.uint64) * np.uint64(rolling.SECOND_BASE))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return np.bincount(row, rolling.covered(inside[again], window, len(row)), len(texts)).astype(np.int64)


#: Shares above which prose is unlikely; texts without words are left to the rule on length.
RULES = (
    Rule("short", lambda t: count_words(t) < 3),
    Rule("symbols", lambda t: 10 * symbols(t) > count_words(t)),
    Rule("word length", lambda t: word_characters(t) > 15 * np.maximum(count_words(t), 1)),
    Rule("repeated lines", lambda t: repeated_lines(t) > 3 + count_words(t) // 50),
    Rule("repetition", lambda t: 2 * repeated_words(t) > count_words(t)),
)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Sort rules by the share of texts they reject for each second they take, measured on a seeded sample.

    The order changes the cost of a cascade, never its verdict.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            spent, hit = [], []
            for rule in rules:
                began = time.perf_counter()
                hit.append(int(rule.rejects(batch.column("text")).sum()))
                spent.append(time.perf_counter() - began)
            yield pa.record_batch([pa.array(range(len(rules)), pa.int32()), pa.array(spent), pa.array(hit, pa.int64())], names=["rule", "spent", "hit"])

    total = documents.count()
    sample = documents.select(F.col("text").cast("string").alias("text")).sample(min(1.0, SAMPLE / max(1, total)), seed=8)
    found = sample.mapInArrow(measure, "rule int, spent double, hit bigint").groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("hit").alias("hit"))
    gain = {r.rule: r.hit / max(r.spent, 1e-9) for r in found.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0)))


def passes(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Texts that no rule rejects; each rule sees only what those before it left."""
    left = np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        left = left[~rule.rejects(texts.take(pa.array(left)) if len(left) < len(texts) else texts)]
    out = np.zeros(len(texts), bool)
    out[left] = True
    return out


def judge_texts(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every text: doc_id, the columns of ``MEASURES`` and passed.

    One row for each input row.  Null and empty texts have zeros everywhere and fail the rule on length.
    """
    rules = order_rules(documents, rules)
    measures = (count_words, word_characters, symbols, repeated_lines, repeated_words)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            texts = batch.column("text")
            columns = [pa.array(m(texts).astype(np.int64)) for m in measures]
            yield pa.record_batch([batch.column("doc_id"), *columns, pa.array(passes(texts, rules))], names=["doc_id", *MEASURES, "passed"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(judge, "doc_id bigint, " + ", ".join(f"{x} bigint" for x in MEASURES) + ", passed boolean")


def keep_good_texts(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    rules = order_rules(documents, rules)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            yield batch.filter(pa.array(passes(batch.column("text"), rules)))

    return documents.mapInArrow(keep, documents.schema)
