"""Whole-column text kernels for use inside Spark tasks.

A batch of texts is seen as one array of UTF-8 bytes plus the start of every
row in it, so words, lines and n-grams of thousands of documents are found and
hashed by a handful of numpy passes instead of a loop over words. All hashes
have 64 bits and depend on the bytes alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
CODES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]
SLICE_BYTES = 1 << 20
#: So much of a longer text is worked on at once where its parts can be added up.
PIECE_BYTES = 1 << 20
INVERSE = pow(BASE, -1, 1 << 64)
STEP, STEP_BACK = np.array([[pow(b, PIECE_BYTES, 1 << 64)] for b in (BASE, INVERSE)], np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most `limit` bytes of text (or values of
    lists), or one row. Memory then doesn't follow the size of a batch, but a text that is longer
    than `limit` comes whole."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, end to end, and where each row starts (with one
    entry more for the end). A null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or rows[-1] == rows[0]:
        return np.zeros(0, np.uint8), rows - rows[0]
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (in a new array)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@cache
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    return _powers(max(20, int(n).bit_length()), base)[:n]


def span_hashes(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = CODES
) -> np.ndarray:
    """A hash of the bytes in each [start, end), from running sums of a
    polynomial, so the cost doesn't depend on how the spans overlap. Both
    `start` and `end` must ascend: the sums are kept for a piece at a time."""
    total, scale = np.zeros((2, len(start)), np.uint64)
    before, unit, back = np.array([[0], [1], [1]], np.uint64)
    for at in range(0, len(data) + 1, PIECE_BYTES):
        piece = data[at : at + PIECE_BYTES]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * powers(len(piece)), out=sums[1:])
        sums = sums * unit + before
        i, j = np.searchsorted(end, [at, at + PIECE_BYTES])
        total[i:j] += sums[end[i:j] - at]
        i, j = np.searchsorted(start, [at, at + PIECE_BYTES])
        total[i:j] -= sums[start[i:j] - at]
        scale[i:j] = powers(PIECE_BYTES, INVERSE)[start[i:j] - at] * back
        before, unit, back = sums[-1:], unit * STEP, back * STEP_BACK
    return mix(total * scale)


def runs(solid: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that don't cross rows: starts, ends, and the number
    of runs before each row."""
    filled = rows[:-1][rows[:-1] < rows[1:]]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[filled] = solid[filled]
    ends = rows[1:][rows[:-1] < rows[1:]] - 1
    last[ends] = solid[ends]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, rows)


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words are runs of anything but space and the control characters 9 to 13:
    their starts, ends, and the number of words before each row."""
    return runs(~SPACE[data], rows)


def grams(h: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `n` neighbours within a row, and where each begins."""
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(h) - n + 1, np.uint64)
    for j in range(n):
        total += h[j : len(h) - n + 1 + j] * np.uint64(pow(BASE, 2 * j + 1, 1 << 64))
    row = row_numbers(rows)
    at = np.flatnonzero(row[: len(total)] == row[n - 1 :])
    return mix(total[at]), at


def row_numbers(rows: np.ndarray) -> np.ndarray:
    """The row of every value."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows))


def byte_grams(data: np.ndarray, rows: np.ndarray, n: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A bucket of 2 ** bits for every `n` bytes within a row, and the row of
    each, a piece of the data at a time. Directly repeated words, which leave no
    trace in single n-grams, add one to bucket 0 each, which stands for them alone."""
    start, end, before = words(data, rows)
    h = span_hashes(data, start, end)
    owner = row_numbers(before)
    twice = owner[1:][(h[1:] == h[:-1]) & (owner[1:] == owner[:-1])]
    yield np.zeros(len(twice), np.int64), twice
    for at in range(0, len(data) - n + 1, PIECE_BYTES):
        piece = data[at : at + PIECE_BYTES + n - 1]
        key = np.zeros(len(piece) - n + 1, np.uint64)
        for j in range(n):
            key = (key << np.uint64(8)) | piece[j : len(key) + j]
        row = row_numbers(np.clip(rows - at, 0, len(piece)))
        whole = row[: len(key)] == row[n - 1 :]
        bucket = (mix(key[whole]) >> np.uint64(64 - bits)).astype(np.int64)
        yield np.maximum(bucket, 1), row[: len(key)][whole]


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of `values` in each row."""
    total, full = np.zeros(len(rows) - 1, np.int64), rows[:-1] < rows[1:]
    if full.any():
        total[full] = np.add.reduceat(values, rows[:-1][full], dtype=np.int64)
    return total
