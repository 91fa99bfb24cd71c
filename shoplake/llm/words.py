"""Words of whole text columns as NumPy arrays.

An Arrow text column is one run of UTF-8 bytes with offsets, so words can be
found and hashed for thousands of texts at once.  A word is a maximal run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return; none of those bytes occurs inside a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"): ord("Z") + 1] += 32

# A fixed random value per byte, and an odd multiplier with its inverse modulo 2^64.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


class TextBlock(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column; row i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of words; the words of row i are first[i]:first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts in blocks of bounded size; a null is an empty text."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row])
        row = end


def find_words(block: TextBlock) -> Words:
    """Where each word of a block starts and ends."""
    data, offsets = block.data, block.offsets
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    gap = SEPARATOR[data]
    after_gap, before_gap = np.ones(len(data), bool), np.ones(len(data), bool)
    after_gap[1:], before_gap[:-1] = gap[:-1], gap[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    after_gap[inner], before_gap[inner - 1] = True, True
    starts = np.flatnonzero(after_gap & ~gap)
    ends = np.flatnonzero(before_gap & ~gap) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each range; starts and ends must ascend."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")), done + 1)
        span = data[base: ends[upto - 1]]
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[span] * _powers(_STEP, len(span))[: len(span)], out=sums[1:])
        low, high = starts[done:upto] - base, ends[done:upto] - base
        out[done:upto] = (sums[high] - sums[low]) * _powers(_STEP_INVERSE, len(span) + 1)[low]
        done = upto
    return mix(out)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, by its first word."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_STEP) + hashes[k: k + count]
    return mix(out)


def run_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the runs of ``size`` words lying inside one row, and offsets of each row's runs."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    shift = np.repeat(first[:-1] - offsets[:-1], counts)
    return np.arange(offsets[-1]) + shift, offsets
