"""Exact removal of repeated byte strings by a sorted, sparse suffix array of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import buckets, rolling

#: The bits of a lead's hash that rank it; the others hold its place.
HIGH = np.uint64(0xFFFFFFFF00000000)
#: Length of the leading string by which suffixes are chosen and first compared.
LEAD = 20
#: Bytes of text behind one bucket of chosen suffixes.
PER_BUCKET = 32_000_000
#: Bytes of shuffled suffix text for each range of the sorted order.
PER_RANGE = 16_000_000

SUFFIX = "suffix binary, before binary, doc_id bigint, place int"
SUFFIX_TYPE = pa.schema([("suffix", pa.binary()), ("before", pa.binary()), ("doc_id", pa.int64()), ("place", pa.int32())])


def remove_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one;
    the two may overlap.  Strings are judged on the texts as given, as UTF-8 bytes, and
    never span two documents.

    A suffix array over every byte would be many times the corpus.  So of each
    ``length``-byte string one suffix is chosen, the one whose leading ``LEAD`` bytes
    hash lowest: equal strings choose the same one, and neighbouring strings mostly
    share theirs, which leaves one suffix for some forty bytes.  Suffixes whose lead
    occurs once in the corpus cannot repeat and are dropped.  The others are put in
    order: Spark samples splitters and range-partitions them by their leading bytes,
    then sorts each range.  Inside a sorted batch the strings around each suffix are
    compared key after key (leading bytes, then two hashes, each only among ties), and
    all but the first of equal strings are repeats.  A lead that reaches over the edge of a
    batch or range may go on beyond it: the first of its strings are compared once
    more across the boundaries.

    Returns one row for each input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (binary).  A null text is empty.  A row without a doc_id stays
    whole and is not earlier than any.  Rows that share a doc_id are copies of one
    document and are judged as one.  Other columns are ignored.
    """
    texts = documents.select(
        buckets.identified(F.col("doc_id")).alias("doc_id"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text")
    )
    named = texts.where((F.col("doc_id") != buckets.NO_ID) & (F.octet_length("text") >= length))
    n = buckets.bucket_count(named, "text", PER_BUCKET)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            ids = batch.column("doc_id").to_numpy()
            data, offsets = rolling.text_buffer(batch.column("text"))
            lead = rolling.byte_window_hashes(data, LEAD)
            # High bits of the hash, then the place: of equal leads the leftmost is chosen.
            ranked = (lead & HIGH) | np.arange(len(lead), dtype=np.uint64)
            chosen = rolling.sliding_minimum(ranked, length - LEAD + 1)
            inside = np.ones(len(chosen), bool)
            for edge in offsets[1:-1].tolist():
                inside[max(0, edge - length + 1) : edge] = False
            starts = np.flatnonzero(inside)
            chosen = chosen[starts]
            first = np.ones(len(starts), bool)
            first[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(starts) != 1)
            begins = np.flatnonzero(first)
            at = (chosen[begins] & ~HIGH).astype(np.int64)
            run, count = starts[begins], np.diff(begins, append=len(starts))
            row = np.searchsorted(offsets, run, side="right") - 1
            place, mark, key = run - offsets[row], ((at - run) << 16 | count).astype(np.uint32), lead[at]
            order, group, edges = buckets.key_groups(key)
            shared = np.diff(edges, append=len(key)) > 1
            sent, settled = order[edges], order[shared[group]]
            bucket = ((key[sent] & np.uint64(0xFFFFFFFF)) % np.uint64(n)).astype(np.int64)
            yield buckets.batch(
                buckets.blocks(n, ids, row[sent], place[sent], mark[sent], (key[sent] >> np.uint64(32)).astype(np.uint32), bucket)
                + buckets.answers(n, ids, row[settled], place[settled], mark[settled])
            )

    def recurring(table: pa.Table) -> pa.Table:
        (docs, places, marks, keys), settled = buckets.gathered(table, np.uint32, np.uint32)
        order, group, edges = buckets.key_groups(keys)
        at = order[(np.diff(edges, append=len(keys)) > 1)[group]]
        return buckets.found(n, (docs[at], places[at], marks[at]), settled)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            out = []
            for doc, text, places, marks in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "places", "marks")), strict=True):
                places, marks = buckets.from_steps(places), buckets.unpack(marks, np.uint32).astype(np.int64)
                middle, ends = places + (marks >> 16), places + (marks & 0xFFFF) - 1 + length
                out += [(text[m:e], text[p:m], doc, p) for p, m, e in zip(places.tolist(), middle.tolist(), ends.tolist(), strict=True)]
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, SUFFIX_TYPE, strict=True)], schema=SUFFIX_TYPE)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = rolling.text_buffer(batch.column("suffix"))
            lead = rolling.byte_window_hashes(data, LEAD)[offsets[:-1]]
            edge = (lead == lead[0]) | (lead == lead[-1])
            docs, places = batch.column("doc_id").to_numpy(), batch.column("place").to_numpy().astype(np.int64)
            order = np.lexsort((places, docs))
            docs, places, edge = docs[order], places[order], edge[order]
            joined = pc.binary_join_element_wise(batch.column("before"), batch.column("suffix"), b"").take(pa.array(order))
            data, offsets = rolling.text_buffer(joined)
            count = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at, place = offsets[row] + inner, places[row] + inner
            key = np.zeros(len(at), buckets.WIDE)
            key["near"] = rolling.byte_window_hashes(data, length)[at]
            key["far"] = rolling.byte_window_hashes(data, length, rolling.SECOND_BASE)[at]
            ids, doc = np.unique(docs, return_inverse=True)
            later, first = _later(key, doc[row], place)
            begins = np.flatnonzero(later & ~(np.concatenate(([False], later[:-1])) & (inner > 0)))
            ends = np.flatnonzero(later & ~(np.concatenate((later[1:], [False])) & np.concatenate((inner[1:] > 0, [False]))))
            sent = np.flatnonzero(first & edge[row])
            yield buckets.batch(
                buckets.blocks(n, ids, doc[row[sent]], place[sent], np.ones(len(sent), np.uint32), key[sent], (key["far"][sent] % np.uint64(n)).astype(np.int64))
                + buckets.answers(n, ids, doc[row[begins]], place[begins], (ends - begins + 1).astype(np.uint32))
            )

    def across(table: pa.Table) -> pa.Table:
        (docs, places, marks, keys), settled = buckets.gathered(table, buckets.WIDE, np.uint32)
        order = np.lexsort((places, docs))
        at = order[_later(keys[order], docs[order], places[order])[0]]
        return buckets.found(n, (docs[at], places[at], marks[at]), settled)

    chosen = buckets.by_document(named.mapInArrow(choose, buckets.BLOCK).groupBy("bucket").applyInArrow(recurring, buckets.BLOCK), np.uint32)
    ranges = max(1, n * PER_BUCKET // PER_RANGE)
    in_order = (
        texts.join(chosen, "doc_id").mapInArrow(suffixes, SUFFIX)
        .repartitionByRange(ranges, "suffix", "doc_id", "place").sortWithinPartitions("suffix", "doc_id", "place")
    )
    repeated = buckets.by_document(in_order.mapInArrow(compare, buckets.BLOCK).groupBy("bucket").applyInArrow(across, buckets.BLOCK), np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            out = []
            for text, places, marks in zip(*(batch.column(x).to_pylist() for x in ("text", "places", "marks")), strict=True):
                text, removed, spans = text or b"", 0, 0
                size = len(text)
                if places:
                    reach = buckets.unpack(marks, np.uint32).astype(np.int64) + length - 1
                    gone = rolling.covered(buckets.from_steps(places), reach, size)
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    removed, spans = int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((size, removed, spans, text))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(columns, (pa.int64(),) * 3 + (pa.binary(),), strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return texts.join(repeated, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(buckets.NO_ID))
    )


def _later(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of strings in order of document and place: which equal one that starts earlier, and which are the first.

    Sorts by the first hash; only ties go on to the second.
    """
    order, group, begins = buckets.key_groups(key["near"])
    far = key["far"][order]
    if len(order) and (far != far[begins][group]).any():
        order = np.lexsort((far, group))
        order = np.argsort(key["near"], kind="stable")[order]
        both = key[order]
        first = np.ones(len(order), bool)
        first[1:] = both[1:] != both[:-1]
        group, begins = np.cumsum(first) - 1, np.flatnonzero(first)
    later, leads = np.zeros(len(order), bool), np.zeros(len(order), bool)
    lead = order[begins]
    leads[lead] = True
    later[order] = (doc[order] != doc[lead][group]) | (place[order] != place[lead][group])
    return later, leads
