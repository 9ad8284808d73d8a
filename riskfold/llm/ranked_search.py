"""The best documents for each of many queries by words, found without scoring every document."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm import rolling

#: Bytes of query text that are searched for at once; more are searched block by block.
BLOCK_BYTES = 4_000_000
#: Bytes of documents whose lists of occurrences a task holds at a time.
SHARD_BYTES = 8 * rolling.CHUNK
#: Entries of each list that are read first; each later step reads so many times more.
FIRST_READ, MORE = 64, 4

#: Bytes that belong to terms: digits, letters, and all of characters beyond ASCII.
_term = np.zeros(256, bool)
_term[48:58] = _term[65:91] = _term[97:123] = _term[128:] = True

COUNTS = "term bigint, n bigint"
_COUNTS = pa.schema([("term", pa.int64()), ("n", pa.int64())])
FOUND = "item bigint, doc_id bigint, score bigint"
_FOUND = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
#: Stand for documents with a term and for all terms in the counts.
DOCUMENTS, TERMS = -1, -2


class Queries(NamedTuple):
    """Items by number, the sorted hashes of all their terms, and the terms of each item as places in these."""

    ids: list
    terms: np.ndarray
    of_item: list[np.ndarray]


class Corpus(NamedTuple):
    """Documents with at least one term, their terms with repeats, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def search(documents: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """Rank documents for each item of ``items`` (item_id, text) by the words that they share.

    Terms are unbroken stretches of letters, digits and characters beyond ASCII, with A-Z lower-cased.  A
    term counts the more, the fewer documents hold it, and the more often it occurs in a document for its length.

    Each task takes its documents piece by piece.  For every query term it sorts the occurrences in a piece by their
    part of the score, largest first, and reads the lists of an item from the top, step by step.  What was read bounds
    the score of each document from below; what the unread rest of its lists can still add bounds it from above.  Reading stops when
    no document can reach the best ones any more and their scores are final.  The best scores of earlier
    pieces are kept, so later pieces are left the sooner.  The best of all tasks are then ranked together.

    Returns item_id, rank (from 1), doc_id and score: the ``top`` best documents with a score above 0,
    equal scores by ascending doc_id.  Null texts have no terms.  Documents without a doc_id are left out.  Rows that share a
    doc_id are ranked each for itself; items that share an item_id are one, with the terms of all, and those without an item_id too.
    Other columns are ignored.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks)))
    kind = items.schema["item_id"].dataType
    ranked = [_search_block(texts, _queries(items.where(block == i)), kind, top) for i in range(blocks)]
    result = documents.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id bigint, score bigint")
    for part in ranked:
        result = result.union(part)
    return result


def _queries(items: DataFrame) -> Queries:
    """The terms of a block of items."""
    hashes = defaultdict(list)
    for row in items.toLocalIterator():
        hashes[row.item_id].append(_terms(pa.array([row.text]))[1])
    every = {k: np.unique(np.concatenate(v)) for k, v in hashes.items()}
    terms = np.unique(np.concatenate(list(every.values()))) if every else np.zeros(0, np.uint64)
    return Queries(list(every), terms, [np.searchsorted(terms, x) for x in every.values()])


def _search_block(texts: DataFrame, queries: Queries, kind: object, top: int) -> DataFrame:
    """Search all documents for the items of one block."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, with_terms, every = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in rolling.slices(batches, "text", SHARD_BYTES):
            lengths, _, term, _ = _occurrences(batch.column("text"), shared.value.terms)
            held += np.bincount(term, minlength=len(held))
            with_terms, every = with_terms + int((lengths > 0).sum()), every + int(lengths.sum())
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(some, [DOCUMENTS, TERMS])), pa.array(np.append(held[some], [with_terms, every]))], schema=_COUNTS)

    counts = {r.term: r.n for r in texts.mapInArrow(count, COUNTS).groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n, every = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
    frequency = np.array([counts.get(i, 0) for i in range(len(queries.terms))], np.int64)
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * frequency + 1))).astype(np.int64)
    corpus = spark.sparkContext.broadcast(Corpus(n, every, weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus_ = shared.value, corpus.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        for batch in rolling.slices(batches, "text", SHARD_BYTES):
            lists = _Lists(batch, queries.terms, corpus_)
            for i, terms in enumerate(queries.of_item):
                best[i] = lists.best(terms, *best[i], top)
        docs, scores = (np.concatenate([x[k] for x in best] or [np.zeros(0, np.int64)]) for k in (0, 1))
        item = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
        yield pa.record_batch([pa.array(x) for x in (item, docs, scores)], schema=_FOUND)

    order = [F.desc("score"), F.asc("doc_id")]
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    ranked = texts.mapInArrow(find, FOUND).withColumn("rank", rank).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, x) for i, x in enumerate(queries.ids)], f"item bigint, item_id {kind.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


class _Lists:
    """Occurrences of the query terms in some documents: a list for each term, largest part of the score first."""

    def __init__(self, batch: pa.RecordBatch, terms: np.ndarray, corpus: Corpus) -> None:
        lengths, row, term, times = _occurrences(batch.column("text"), terms)
        length = 50 + 50 * lengths * corpus.documents // max(1, corpus.terms)
        parts = corpus.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
        order = np.lexsort((-parts, term))
        self.ids = batch.column("doc_id").to_numpy()
        self.rows, self.parts = row[order], parts[order]
        self.begins = np.searchsorted(term[order], np.arange(len(terms) + 1))

    def best(self, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of some documents with known scores and those in the lists, best first."""
        begins, ends = self.begins[terms], self.begins[terms + 1]
        begins, ends = begins[begins < ends], ends[begins < ends]
        depth = FIRST_READ
        while len(begins):
            read = np.minimum(begins + depth, ends)
            # What the next entry of each list would add; nothing at its end.
            rest = np.where(read < ends, self.parts[np.minimum(read, len(self.parts) - 1)], 0)
            count = read - begins
            at = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())
            seen, row = np.unique(self.rows[at], return_inverse=True)
            low, known = np.zeros((2, len(seen)), np.int64)
            np.add.at(low, row, self.parts[at])
            np.add.at(known, row, np.repeat(rest, count))
            high = low + rest.sum() - known
            floor = np.concatenate((scores, low))
            bar = max(1, np.partition(floor, -top)[-top]) if len(floor) >= top else 1
            open_ = high >= bar
            if rest.sum() < bar and (low == high)[open_].all():
                docs, scores = np.concatenate((docs, self.ids[seen[open_]])), np.concatenate((scores, low[open_]))
                order = np.lexsort((docs, -scores))[:top]
                return docs[order], scores[order]
            depth *= MORE
        return docs, scores


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term."""
    data, offsets = rolling.text_buffer(column)
    starts, ends, row = rolling.solid_spans(_term[data], offsets)
    return row, rolling.word_hashes(data, starts, ends, fold_case=True)


def _occurrences(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text; and text number, query term and number of occurrences wherever a text holds a query term."""
    row, key = _terms(column)
    lengths = np.bincount(row, minlength=len(column))
    if not len(terms):
        none = np.zeros(0, np.int64)
        return lengths, none, none, none
    term = np.minimum(np.searchsorted(terms, key), len(terms) - 1)
    held = terms[term] == key
    both, times = np.unique(row[held] * len(terms) + term[held], return_counts=True)
    return lengths, both // len(terms), both % len(terms), times
