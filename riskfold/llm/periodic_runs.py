"""Stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import rolling

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def find_runs(documents: DataFrame, copies: int = 4, least: int = 6) -> DataFrame:
    """Find every run of words in each text, and the text with each run cut to its first period.

    A run is a stretch of at least ``least`` consecutive words in which words ``period`` apart
    are equal, for the smallest such period, that fills at least ``copies`` periods and
    cannot be extended on either side.  Words are parted by ASCII white space and compared as they are.

    Where a run starts, the same words start again one period later and go on to its end: a
    maximal pair, whose two sides have different words before and after them.  The
    suffixes of the words are sorted, and their intervals of common prefixes are joined bottom-up.
    Each interval lists its places in order, classed by the word to the left.  When two intervals
    join, a place and its neighbour from the other one form a maximal pair if their classes
    differ.  If their distance fits into the common prefix ``copies - 1`` times, the pair is a run; nothing is left to extend.

    Returns one row for each input row: doc_id, n_words, runs (start as a word number from 0, length and
    period in words; in order of start, then period) and collapsed (the words that no run holds after its first period,
    joined by single spaces).  A null text has no words.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rolling.slices(batches, "text"):
            data, offsets = rolling.text_buffer(batch.column("text"))
            starts, ends, row = rolling.word_spans(data, offsets)
            begins = np.searchsorted(row, np.arange(batch.num_rows + 1))
            found = _runs(rolling.word_hashes(data, starts, ends), begins, row, copies, least)
            edges = np.searchsorted(found[:, 0], begins).tolist()
            runs, collapsed = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words, own = (text or "").encode().split(), found[edges[i] : edges[i + 1]] - [begins[i], 0, 0]
                if len(own):
                    gone = rolling.covered(own[:, 0] + own[:, 2], own[:, 1] - own[:, 2], len(words))
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                runs.append([dict(zip(("start", "length", "period"), x, strict=True)) for x in own.tolist()])
                collapsed.append(b" ".join(words).decode())
            columns = [pa.array(np.diff(begins)), pa.array(runs, _RUNS.field("runs").type), pa.array(collapsed, pa.string())]
            yield pa.record_batch([batch.column("doc_id"), *columns], schema=_RUNS)

    return texts.mapInArrow(search, RUNS)


def _runs(words: np.ndarray, begins: np.ndarray, row: np.ndarray, copies: int, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts of hashed words; text i begins at ``begins[i]``."""
    # The shortest stretch that a run shares with itself one period later.
    overlap = min(max(least, copies * period) - period for period in range(1, least + 1))
    at = _repetitive(words, row, begins, overlap, copies)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    order, common = _sorted_suffixes(words, row, at)
    # The word before each place; the first word of a text has none, which equals no other.
    left = words[at - 1].astype(object)
    for i in np.flatnonzero(np.isin(at, begins)).tolist():
        left[i] = -1 - i
    pairs = _maximal_pairs(at[order].tolist(), left[order].tolist(), common, overlap, copies)
    pairs = [(i, j - i + shared, j - i) for i, j, shared in pairs if j - i + shared >= least]
    # Several periods of one stretch are multiples of the smallest.
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in pairs:
        smallest[start, length] = min(period, smallest.get((start, length), period))
    return np.array(sorted((s, n, p) for (s, n), p in smallest.items()), np.int64).reshape(-1, 3)


def _repetitive(words: np.ndarray, row: np.ndarray, begins: np.ndarray, overlap: int, copies: int) -> np.ndarray:
    """Places of all words that can belong to a run, with one more on each side.

    Every place of a run but its last ones is followed by the same ``overlap`` words at most one period later,
    and a stretch of such places bounds the period.
    """
    grams = rolling.window_hashes(words, overlap)
    order = np.argsort(grams, kind="stable")
    again = np.full(len(grams), len(words), np.int64)
    same = (grams[order[1:]] == grams[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    alive = again < len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], alive.astype(np.int8), [0]))))
        first, end = edges[::2], edges[1::2]
        period = (end - first + overlap - 1) // (copies - 1)
        keep = alive.copy()
        keep[alive] = again[alive] <= np.repeat(period, end - first)
        if keep.sum() == alive.sum():
            break
        alive = keep
    low = np.maximum(first - 1, begins[row[first]])
    high = np.minimum(end + overlap + period + 1, begins[row[first] + 1])
    steps = np.bincount(low, minlength=len(words) + 1) - np.bincount(high, minlength=len(words) + 1)
    return np.flatnonzero(np.cumsum(steps[:-1]) > 0)


def _sorted_suffixes(words: np.ndarray, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes that start at the given places, and how many words each shares with the one before it.

    A suffix ends with its unbroken stretch of places.  Ranks by 1, 2, 4, ... leading words are
    made from each other, and tell shared lengths afterwards.
    """
    broken = np.ones(len(at), bool)
    broken[:-1] = (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]])
    reach = np.flatnonzero(broken)[np.cumsum(broken) - broken] - np.arange(len(at)) + 1
    rank = np.unique(words[at], return_inverse=True)[1].astype(np.int64) + 1
    ranks, width = [rank.astype(np.int32)], 1
    place = np.arange(len(at))
    while width < reach.max():
        # Beyond the end of its stretch a suffix has rank 0 there, which is the smallest.
        beyond = np.where(reach > width, rank[np.minimum(place + width, len(at) - 1)], 0)
        kinds, rank = np.unique(rank * (len(at) + 1) + beyond, return_inverse=True)
        rank = rank.astype(np.int64) + 1
        ranks.append(rank.astype(np.int32))
        width *= 2
        if len(kinds) == len(at):
            break
    order = np.argsort(rank, kind="stable")
    one, two, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(at) - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = 1 << level
        fits = (reach[order[:-1]] - shared >= step) & (reach[order[1:]] - shared >= step)
        one_at, two_at = np.minimum(one, len(at) - 1), np.minimum(two, len(at) - 1)
        more = np.where(fits & (ranks[level][one_at] == ranks[level][two_at]), step, 0)
        shared, one, two = shared + more, one + more, two + more
    return order, np.concatenate(([0], shared))


def _maximal_pairs(places: list[int], left: list, common: np.ndarray, overlap: int, copies: int) -> Iterator[tuple[int, int, int]]:
    """Neighbouring places with a common prefix that neither side can extend and that spans their distance ``copies - 1`` times.

    Intervals of sorted suffixes join in order of their common prefix, longest first; the smaller is put into the larger.
    """
    classes = dict(zip(places, left, strict=True))
    groups: list[list[int] | None] = [[p] for p in places]
    begin, end = list(range(len(places))), list(range(len(places)))
    joins = np.flatnonzero(common >= overlap)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    for k, shared in zip(joins.tolist(), common[joins].tolist(), strict=True):
        low, high = begin[k - 1], end[k]
        small, large = sorted((groups[low], groups[k]), key=len)
        reach = shared // (copies - 1)
        for place in small:
            i = bisect_left(large, place)
            for other in large[max(0, i - 1) : i + 1]:
                if abs(other - place) <= reach and classes[other] != classes[place]:
                    yield min(place, other), max(place, other), shared
        for place in small:
            insort(large, place)
        groups[low], groups[k] = large, None
        begin[high], end[low] = low, high
