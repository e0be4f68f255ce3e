"""Words and windows of many texts at once, as numpy arrays over their UTF-8 bytes.

Tasks receive texts as Arrow columns.  Instead of a Python loop over words,
the functions here look at the column's byte buffer: a word is a run of bytes
other than space and 0x09-0x0D, and its 64-bit hash comes from prefix sums of
random byte codes times powers of an odd number.  Work runs in slices of
bounded size, so memory does not depend on the batch; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the longest table of a slice is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Texts(NamedTuple):
    """Consecutive rows of a text column: their bytes, and where each row begins (n + 1 values)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in slices of about ``slice_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, cut at text borders, and each text's first run (n + 1 values)."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    borders = offsets[:-1][offsets[:-1] < len(inside)]
    begins[borders] = inside[borders]
    last = borders[borders > 0] - 1
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span [start, end)."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    codes = _BYTE_CODES[data]
    codes *= _powers_of(_BASE, len(data))
    np.cumsum(codes, out=sums[1:])
    shift = _powers_of(_INVERSE, len(data))[starts] if len(starts) else np.zeros(0, np.uint64)
    return mix((sums[ends] - sums[starts]) * shift)


class Words(NamedTuple):
    """Words of a slice: byte spans, hashes, and each text's first word (n + 1 values)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words_of(texts: Texts) -> Words:
    """Words of every text of a slice."""
    starts, ends, offsets = runs(~IS_SPACE[texts.data], texts.offsets)
    return Words(starts, ends, span_hashes(texts.data, starts, ends), offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive word hashes, by doubling; windows run over text borders."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out, covered = None, 0
    block, length, power = hashes, 1, _STEP
    rest = size
    while rest:
        if rest & 1:
            if out is None:
                out = block
            else:
                n = len(hashes) - covered - length + 1
                out = out[:n] * np.uint64(power) + block[covered:covered + n]
            covered += length
        rest >>= 1
        if rest:
            block = block[:-length] * np.uint64(power) + block[length:]
            length *= 2
            power = power * power % 2**64
    return mix(out[:len(hashes) - size + 1])


def whole_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie within one text; one flag for each window start."""
    n = int(offsets[-1])
    if n < size:
        return np.zeros(0, bool)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(n - size + 1) + size <= ends[:n - size + 1]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by a column of longs."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        keys = table[key].to_numpy()
        edge = int(np.searchsorted(keys, keys[-1]))
        if edge:
            yield table.slice(0, edge)
        rest = table.slice(edge)
    if rest is not None and len(rest):
        yield rest
