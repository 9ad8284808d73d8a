"""Removal of long word passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import buckets, rolling

#: Bytes of text behind one bucket: some two million probes.
PER_BUCKET = 16_000_000


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Cut every passage of ``window`` or more words that also stands in a document with a smaller id.

    Words are parted by ASCII white space.  The index holds non-overlapping blocks of
    half a window; any repeated window covers a whole block wherever the blocks of the
    earlier document begin.  Every rolling half window of every text probes that
    index.  Around each hit the repeat is extended: full windows are compared by a
    96-bit hash, the smallest id that holds each is kept, and overlapping repeated
    windows join into maximal passages.  Windows are judged on the texts as given.

    Blocks and probes are shuffled packed; a task first settles what repeats among
    its own texts, so a passage that a third of all documents share sends one entry
    for each task and not one for each document.

    Returns one row for each input row: doc_id, n_words, n_removed, kept (the words
    left, joined by single spaces).  Null and empty texts have no words.  A row without
    a doc_id keeps its words and does not count as earlier.  Rows that share a
    doc_id are copies of one document, which never shadow each other.  Other columns
    are ignored.
    """
    half = window // 2
    texts = documents.select(buckets.identified(F.col("doc_id")).alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where((F.col("doc_id") != buckets.NO_ID) & (F.length("text") >= 2 * window - 1))
    n = buckets.bucket_count(named, "text", PER_BUCKET)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            ids = batch.column("doc_id").to_numpy()
            row, place, words = _words(batch)
            inside = _within(row, half)
            key = rolling.window_hashes(words, half)[inside]
            row, place = row[: len(inside)][inside], place[: len(inside)][inside]
            block = (place % half == 0).astype(np.uint8)
            order, group, begins = buckets.key_groups(key)
            shared, indexed = _several(ids[row[order]], begins), np.maximum.reduceat(block[order], begins) if len(key) else block
            # Of a window that several of these texts hold, one entry speaks for all.
            alone, speaks = order[~shared[group]], order[begins[shared]]
            at, settled = np.concatenate((alone, speaks)), order[shared[group]]
            mark, key = np.concatenate((block[alone], indexed[shared])), key[at]
            bucket = ((key & np.uint64(0xFFFFFFFF)) % np.uint64(n)).astype(np.int64)
            yield buckets.batch(
                buckets.blocks(n, ids, row[at], place[at], mark, (key >> np.uint64(32)).astype(np.uint32), bucket)
                + buckets.answers(n, ids, row[settled], place[settled], block[settled])
            )

    def hits(table: pa.Table) -> pa.Table:
        (docs, places, marks, keys), settled = buckets.gathered(table, np.uint32, np.uint8)
        order, group, begins = buckets.key_groups(keys)
        hit = _several(docs[order], begins) & (np.maximum.reduceat(marks[order], begins) > 0 if len(keys) else False)
        at = order[hit[group]]
        return buckets.found(n, (docs[at], places[at], marks[at]), settled)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            ids = batch.column("doc_id").to_numpy()
            row, place, words = _words(batch)
            near = np.zeros(len(words), bool)
            begin = np.searchsorted(row, np.arange(len(ids) + 1))
            for i, places in enumerate(batch.column("places").to_pylist()):
                at = buckets.from_steps(places)
                before = np.minimum(at, window - half)
                near[begin[i] : begin[i + 1]] = rolling.covered(at - before, before + 1, begin[i + 1] - begin[i])
            inside = _within(row, window)
            inside &= near[: len(inside)]
            key, row, place = np.zeros(inside.sum(), buckets.WIDE), row[: len(inside)][inside], place[: len(inside)][inside]
            key["near"] = rolling.window_hashes(words, window)[inside]
            key["far"] = rolling.window_hashes(words, window, rolling.SECOND_BASE)[inside]
            order, group, begins = buckets.key_groups(key["near"])
            later = ids[row[order]] > np.minimum.reduceat(ids[row[order]], begins)[group] if len(key) else inside[:0]
            at, settled = order[~later], order[later]
            yield buckets.batch(
                buckets.blocks(n, ids, row[at], place[at], np.zeros(len(at), np.uint8), key[at], (key["far"][at] % np.uint64(n)).astype(np.int64))
                + buckets.answers(n, ids, row[settled], place[settled], np.zeros(len(settled), np.uint8))
            )

    def repeats(table: pa.Table) -> pa.Table:
        (docs, places, marks, keys), settled = buckets.gathered(table, buckets.WIDE, np.uint8)
        order, group, begins = buckets.key_groups(keys)
        at = order[docs[order] > np.minimum.reduceat(docs[order], begins)[group]] if len(keys) else order
        return buckets.found(n, (docs[at], places[at], marks[at]), settled)

    found = buckets.by_document(named.mapInArrow(probes, buckets.BLOCK).groupBy("bucket").applyInArrow(hits, buckets.BLOCK), np.uint8)
    candidates = texts.join(found, "doc_id").mapInArrow(windows, buckets.BLOCK)
    repeated = buckets.by_document(candidates.groupBy("bucket").applyInArrow(repeats, buckets.BLOCK), np.uint8)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text", 4 * rolling.CHUNK):
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                words = (text or "").encode().split()
                kept = words
                if found:
                    gone = rolling.covered(buckets.from_steps(found), window, len(words))
                    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = list(zip(*out, strict=True)) if out else [(), (), ()]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return texts.join(repeated, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(buckets.NO_ID))
    )


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in the text and hash of every word."""
    data, offsets = rolling.text_buffer(batch.column("text"))
    starts, ends, row = rolling.word_spans(data, offsets)
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(batch.num_rows))[row]
    return row, place, rolling.word_hashes(data, starts, ends)


def _within(row: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` words stay in one text."""
    return row[width - 1 :] == row[: max(0, len(row) - width + 1)]


def _several(docs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether each group of sorted entries has more than one document."""
    if not len(docs):
        return np.zeros(0, bool)
    return np.minimum.reduceat(docs, begins) < np.maximum.reduceat(docs, begins)
