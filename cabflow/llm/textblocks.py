"""Words, lines and hashes of many texts at once, on numpy arrays of UTF-8 bytes.

Operators read text columns through ``mapInArrow``. An Arrow string column is one byte buffer and
one offset per row, so words of a whole block of rows are found with a few array operations instead
of a Python loop per word. A block ends at a row boundary and holds about ``BLOCK_BYTES`` bytes; a
longer text is a block by itself. Nothing is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def lower_table() -> np.ndarray:
    """Byte translation that lower-cases A-Z only."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 32
    return table


def members(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


LOWER = lower_table()
#: Every byte but the ASCII white space: words are runs of these.
NOT_SPACE = ~members((0x09, 0x0D), (0x20, 0x20))
#: Digits, lower-case letters and every byte of a character beyond ASCII.
ALPHANUMERIC = members((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the row offsets into them; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not (pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)):
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), ends


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets into them) for runs of whole rows of about ``size`` bytes."""
    data, ends = buffers(column)
    row, rows = 0, len(ends) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
        stop = min(stop, rows)
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal true runs, which never cross a row offset."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


@lru_cache(maxsize=2)
def _powers(base: int, exponent_bits: int) -> np.ndarray:
    out = np.full(1 << exponent_bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``slice_hashes`` gets the hash of any slice."""
    powers = _powers(MULTIPLIER, max(20, int(len(data)).bit_length()))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte slices; equal bytes give equal hashes in every block and process."""
    inverse = _powers(INVERSE, max(20, int(len(sums)).bit_length()))
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the row of each; a row with fewer words is one run.

    ``words`` holds one hash per word and ``offsets`` where each row's words begin.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    rows = np.repeat(np.arange(len(counts)), made)
    first = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made) + offsets[rows]
    length = np.minimum(counts, size)[rows]
    out = length.astype(np.uint64)
    for k in range(size):
        here = length > k
        step = mixed(out * np.uint64(MULTIPLIER) + words[np.minimum(first + k, max(len(words) - 1, 0))]) if len(words) else out
        out = np.where(here, step, out)
    return out, rows


def distinct_by_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs in order of row and value."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[keep], rows[keep]
