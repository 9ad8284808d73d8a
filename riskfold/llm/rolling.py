"""Word and window hashes over many texts at once, as NumPy arrays.

Texts come as one byte buffer with offsets, the form in which Arrow hands them to a
task, so no Python string is made for a word.  Hashes are polynomials modulo 2^64
whose prefix sums give the hash of any slice by one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes hashed in one go; bounds the memory of the byte-wide arrays.
CHUNK = 1 << 20
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

_letters = np.random.default_rng(20).integers(0, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_folded = _letters.copy()
_folded[65:91] = _letters[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(n: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, CHUNK + 4096)
        have = tuple(
            np.concatenate(([U64(1)], np.cumprod(np.full(size - 1, b, U64)))) for b in (base, pow(base, -1, 2**64))
        )
        if size <= 8 * CHUNK:
            _powers[base] = have
    return have[0][:n], have[1][:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 * CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take about ``size`` bytes; a text stays whole."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; space, tab, line feed to carriage return part words."""
    return solid_spans(~((data == 32) | ((data >= 9) & (data <= 13))), offsets)


def solid_spans(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every unbroken stretch of ``solid`` bytes within a text."""
    inner = offsets[(offsets > 0) & (offsets < len(solid))]
    before = np.concatenate(([False], solid[:-1]))
    before[inner] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.concatenate((solid[1:], [False]))[: len(solid)]
    after[inner - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` treats A-Z as a-z."""
    table, out, begin = _folded if fold_case else _letters, np.empty(len(starts), U64), 0
    while begin < len(starts):
        low = starts[begin]
        end = max(begin + 1, int(np.searchsorted(ends, low + CHUNK, side="right")))
        piece = data[low : ends[end - 1]]
        up, down = powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, U64)
        np.cumsum(table[piece] * up[:-1], out=sums[1:])
        first = starts[begin:end] - low
        out[begin:end] = (sums[ends[begin:end] - low] - sums[first]) * down[first]
        begin = end
    return mix(out)


def window_hashes(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, U64)
    up, down = powers(len(values) + 1, base)
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(values) - width + 1])


def byte_window_hashes(data: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive bytes."""
    return window_hashes(_letters[data], width, base)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in an interval that begins at one of ``starts``; what lies beyond is ignored."""
    steps = np.bincount(np.minimum(starts, size), minlength=size + 1) - np.bincount(np.minimum(starts + lengths, size), minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
