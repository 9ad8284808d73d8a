"""Shuffle of (document, place, key) entries in packed blocks.

Corpus-wide matching sends one entry for every window of every text.  As rows these
would take some 40 bytes each; packed by the task that makes them they take little
more than their key.  Each task sorts its entries into buckets by key, Spark shuffles
the blocks, and one group holds one bucket, whose mean size is fixed: the number of
buckets grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = "bucket int, ids binary, row binary, place binary, mark binary, key binary"
BLOCK_TYPE = pa.schema([("bucket", pa.int32())] + [(x, pa.binary()) for x in ("ids", "row", "place", "mark", "key")])
#: Stands for a missing document id, so that joins on it need no filter and can share one shuffle of the texts.
NO_ID = -(2**63)
#: All that was found for a document: places and a small number for each.
FOUND = "doc_id bigint, places binary, marks binary"
FOUND_TYPE = pa.schema([("doc_id", pa.int64()), ("places", pa.binary()), ("marks", pa.binary())])
#: A 96-bit key.
WIDE = np.dtype([("near", np.uint64), ("far", np.uint32)])


def identified(doc_id: Column) -> Column:
    """The document id as a number that is never null."""
    return F.coalesce(doc_id.cast("bigint"), F.lit(NO_ID))


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of bytes, lowest first: the high planes of small numbers take next to nothing."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def steps(values: np.ndarray) -> bytes:
    """Packed differences of whole numbers."""
    return pack(np.diff(values.astype(np.int64), prepend=0))


def from_steps(data: bytes) -> np.ndarray:
    """The numbers that ``steps`` wrote."""
    return np.cumsum(unpack(data, np.int64))


def bucket_count(documents: DataFrame, text: str, per_bucket: int) -> int:
    """Buckets so that each gets the entries of about ``per_bucket`` bytes of text."""
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // per_bucket))


def blocks(
    n: int, ids: np.ndarray, row: np.ndarray, place: np.ndarray, mark: np.ndarray, key: np.ndarray, bucket: np.ndarray
) -> list[tuple]:
    """One block for each bucket that occurs; entries keep their order.  ``row`` numbers the documents in ``ids``."""
    order = np.argsort(bucket.astype(np.uint16 if n < 65536 else np.int64), kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(n + 1))
    out = []
    for b in np.flatnonzero(np.diff(edges)):
        at = order[edges[b] : edges[b + 1]]
        docs, rows = np.unique(row[at], return_inverse=True)
        out.append((int(b), steps(ids[docs]), steps(rows), pack(_since_last(rows, place[at])), pack(mark[at]), pack(key[at])))
    return out


def _since_last(row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Distance of each place from the one before it in the same document, or from its start."""
    out = np.diff(place, prepend=0)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    out[first] = place[first]
    return out.astype(np.int32)


def _places(row: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The places that ``_since_last`` took."""
    total = np.cumsum(distance, dtype=np.int64)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    return total - np.repeat(total[first] - distance[first], np.diff(first, append=len(row)))


def answers(n: int, ids: np.ndarray, row: np.ndarray, place: np.ndarray, mark: np.ndarray) -> list[tuple]:
    """Blocks of what a task could settle itself: no key, dealt by document."""
    return [(*x[:5], b"") for x in blocks(n, ids, row, place, mark, np.zeros(len(row), np.uint8), ids[row] % n)]


def batch(rows: list[tuple]) -> pa.RecordBatch:
    """Blocks as an Arrow batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(BLOCK_TYPE)
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, BLOCK_TYPE, strict=True)], schema=BLOCK_TYPE)


def gathered(table: pa.Table, key: np.dtype, mark: np.dtype, answer: np.dtype | None = None) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Of one bucket: document, place, mark and key of the open entries; document, place and mark of the answers.

    Marks of answers are of the type ``answer`` if that is given.
    """
    none = np.zeros(0, np.int64)
    open_, settled = [(none, none, np.zeros(0, mark), np.zeros(0, key))], [(none, none, np.zeros(0, answer or mark))]
    for x in table.to_pylist():
        rows = from_steps(x["row"])
        entry = from_steps(x["ids"])[rows], _places(rows, unpack(x["place"], np.int32))
        if x["key"]:
            open_.append((*entry, unpack(x["mark"], mark), unpack(x["key"], key)))
        else:
            settled.append((*entry, unpack(x["mark"], answer or mark)))
    return tuple(tuple(np.concatenate(x) for x in zip(*part, strict=True)) for part in (open_, settled))


def found(n: int, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    """What a bucket found, as documents, places and marks: blocks that are dealt by document."""
    docs, places, marks = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((places, docs))
    ids, row = np.unique(docs[order], return_inverse=True)
    return pa.Table.from_batches([batch(answers(n, ids, row, places[order], marks[order]))])


def by_document(results: DataFrame, mark: np.dtype) -> DataFrame:
    """Join the blocks of ``found`` to one row for each document."""

    def merge(table: pa.Table) -> pa.Table:
        docs, places, marks = gathered(table, np.uint8, mark)[1]
        order = np.lexsort((places, docs))
        docs, places, marks = docs[order], places[order], marks[order]
        ids, cuts = np.unique(docs, return_index=True)
        columns = ids, [steps(x) for x in np.split(places, cuts[1:])], [pack(x) for x in np.split(marks, cuts[1:])]
        return pa.table([pa.array(x[: len(ids)], f.type) for x, f in zip(columns, FOUND_TYPE, strict=True)], schema=FOUND_TYPE)

    return results.groupBy("bucket").applyInArrow(merge, FOUND)


def key_groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries sorted by key (else in the given order), the group number of each sorted entry, and where groups begin."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.ones(len(key), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return order, np.cumsum(first) - 1, np.flatnonzero(first)
