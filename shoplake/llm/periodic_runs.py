"""Periodic runs in texts: stretches in which the same words come round again and again.

The words of likely stretches are compressed by a grammar in the manner of
Re-Pair: pairs of neighbouring symbols become new symbols, frequent pairs
first, until one symbol is left per stretch.  A run lies in the smallest symbol
that holds all of it, across the boundary between that symbol's two parts.  So
the runs over a boundary are computed once for each different symbol and then
copied to every place that the symbol stands for; what an edge of a symbol cut
short lies within a run found higher up and is merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import words

# A run has at least so many words and periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

# In any run so many words in a row equal those one period later, whatever the period.
_SHARED = LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS
# Words after a boundary, or before it, that its runs must repeat.
_KEY_WORDS = 4
# Pairs of places compared at once.
_PLACES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of words[start:end] with their smallest period, ascending by start, then period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


class WordSequence:
    """Hashed words, with sums that compare any two stretches of them at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, size = hashes, len(hashes)
        steps = np.full(size + 1, _STEP)
        steps[0] = 1
        self.powers = np.multiply.accumulate(steps)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(hashes * self.powers[:size], out=self.sums[1:])
        keys = np.unique(words.hash_runs(hashes, _KEY_WORDS), return_inverse=True)[1].astype(np.int64)
        self.keys = keys
        self.by_key = np.argsort(keys, kind="stable")
        self.sorted_keys = keys[self.by_key] * (size + 1) + self.by_key
        self.rank = np.empty(len(keys), np.int64)
        self.rank[self.by_key] = np.arange(len(keys))

    def same(self, i: np.ndarray, j: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from i on and from j on are equal, for i < j."""
        return (self.sums[i + size] - self.sums[i]) * self.powers[j - i] == self.sums[j + size] - self.sums[j]

    def common(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from i and j on, or before them, are equal, up to ``limit``."""
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            middle = (low + high + 1) >> 1
            back = 0 if forward else middle
            equal = self.same(i - back, j - back, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def _places(self, start: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Other places from ``first`` to ``last`` with the key words at ``start``, and whose they are."""
        key = self.keys[start] * (len(self.hashes) + 1)
        low = np.searchsorted(self.sorted_keys, key + first)
        counts = np.maximum(np.searchsorted(self.sorted_keys, key + last, side="right") - low, 0)
        owner = np.repeat(np.arange(len(start)), counts)
        return self.by_key[np.arange(len(owner)) + np.repeat(low - (np.cumsum(counts) - counts), counts)], owner

    def boundary_runs(self, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, Runs]:
        """Runs within words[begin:end] over each ``middle``, and the number of their boundary."""
        found = []
        reach = (end - begin) // LEAST_PERIODS
        for size in range(0, len(begin), step := max(1, _PLACES // max(int(reach.max(initial=1)), 1))):
            own = np.arange(size, min(size + step, len(begin)))
            # At least half of a run lies on one side, and repeats the words beside the boundary there.
            after = own[middle[own] + _KEY_WORDS <= end[own]]
            places, owner = self._places(middle[after], middle[after] + 1, np.minimum(end[after] - _KEY_WORDS, middle[after] + reach[after]))
            before = own[middle[own] - _KEY_WORDS >= begin[own]]
            key = middle[before] - _KEY_WORDS
            earlier, earlier_owner = self._places(key, np.maximum(begin[before], key - reach[before]), key - 1)
            for side, at, i, j in (
                (1, after[owner], middle[after[owner]], places),
                (-1, before[earlier_owner], earlier + _KEY_WORDS, middle[before[earlier_owner]]),
            ):
                period = j - i
                least = np.maximum(LEAST_WORDS // 2 - period, (period + 1) // 2)
                fits = j + least <= end[at] if side > 0 else i - least >= begin[at]
                at, i, j, period, least = (x[fits] for x in (at, i, j, period, least))
                back = 0 if side > 0 else least
                equal = self.same(i - back, j - back, least)
                at, i, j, period = (x[equal] for x in (at, i, j, period))
                start = i - self.common(i, j, i - begin[at], forward=False)
                stop = j + self.common(i, j, end[at] - j, forward=True)
                run = (stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)) & (start < middle[at]) & (middle[at] < stop)
                found.append(np.stack([at, start, stop, period], axis=1)[run])
        rows = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 4), np.int64)
        for number, (at, start, stop, period) in enumerate(rows.tolist()):
            # Sums can be equal by chance or by design: the words themselves decide.
            if not (self.hashes[start: stop - period] == self.hashes[start + period: stop]).all():
                rows[number, 1:3] = self._checked(begin[at], middle[at], end[at], period)
        rows = rows[rows[:, 2] - rows[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * rows[:, 3])]
        return rows[:, 0], Runs(*rows[:, 1:].T)

    def _checked(self, begin: int, middle: int, end: int, period: int) -> tuple[int, int]:
        """The longest stretch of a period over a boundary, word by word."""
        breaks = np.flatnonzero(self.hashes[begin: end - period] != self.hashes[begin + period: end]) + begin
        edges = np.concatenate([[begin - 1], breaks, [end - period]])
        spans = [(a + 1, b + period) for a, b in zip(edges[:-1], edges[1:], strict=True) if a + 1 < middle < b + period]
        return max(spans, key=lambda span: span[1] - span[0], default=(middle, middle))


def likely_stretches(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of texts can lie: ascending stretches of words, each within one text.

    All words of a run lie in ``_SHARED`` words that occur again in the same
    text, at a distance of at most a third of the stretch that they make up.
    """
    starts, offsets = words.run_starts(first, _SHARED)
    text = np.repeat(np.arange(len(first) - 1), np.diff(offsets))
    shared = words.hash_runs(hashes, _SHARED)[starts] ^ words.mix(text.astype(np.uint64))
    order = np.argsort(shared, kind="stable")
    gaps = np.diff(starts[order])
    gaps[shared[order[1:]] != shared[order[:-1]]] = len(hashes) + 1
    edge = [len(hashes) + 1] * bool(len(order))
    nearest = np.empty(len(order), np.int64)
    nearest[order] = np.minimum(np.append(edge, gaps), np.append(gaps, edge))
    likely = np.flatnonzero(nearest <= len(hashes))
    for _ in range(3):
        steps = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(steps, starts[likely], 1)
        np.subtract.at(steps, starts[likely] + _SHARED, 1)
        covered = np.cumsum(steps[:-1]) > 0
        opens, closes = covered.copy(), covered.copy()
        inner = first[(first > 0) & (first < len(hashes))]
        is_edge = np.zeros(len(hashes) + 1, bool)
        is_edge[inner] = True
        opens[1:] &= ~covered[:-1] | is_edge[1:-1]
        closes[:-1] &= ~covered[1:] | is_edge[1:-1]
        begins, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sizes = ends - begins
        if not len(sizes):
            break
        near = nearest[likely] * LEAST_PERIODS <= sizes[np.searchsorted(begins, starts[likely], side="right") - 1]
        if near.all():
            break
        likely = likely[near]
    long = ends - begins >= LEAST_WORDS
    return begins[long], ends[long]


def _pairs_to_join(symbols: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose symbol joins the next one in this step, and the number of each one's pair.

    A pair is joined where it is more frequent, up to a factor of two, than the
    pairs that overlap it; equals are ranked by hash.  Repeated passages are so
    joined alike.  In a row of one symbol every other pair is taken.
    """
    width = np.int64(symbols.max() + 1)
    distinct, pair, counts = np.unique(symbols[:-1] * width + symbols[1:], return_inverse=True, return_counts=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((words.mix(distinct.astype(np.uint64)), np.frexp(counts.astype(float))[1]))] = np.arange(len(distinct))
    worth = np.where(inside, rank[pair], -1)
    rows = np.flatnonzero(np.append(True, worth[1:] != worth[:-1]))
    value = worth[rows]
    best = (value > np.append(-1, value[:-1])) & (value > np.append(value[1:], -1))
    sizes = np.diff(np.append(rows, len(worth)))
    within = np.arange(len(worth)) - np.repeat(rows, sizes)
    taken = np.flatnonzero(np.repeat(best, sizes) & (within % 2 == 0))
    return taken, pair[taken]


def find_runs(hashes: np.ndarray, first: np.ndarray) -> Runs:
    """All runs in the texts hashes[first[i]:first[i + 1]], none reaching over two texts."""
    begins, ends = likely_stretches(hashes, first)
    sizes = ends - begins
    stretch = np.repeat(np.arange(len(begins)), sizes)
    places = np.arange(len(stretch)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    if not len(places):
        return Runs(*np.zeros((3, 0), np.int64))
    text = WordSequence(hashes[places])
    symbols = np.unique(text.hashes, return_inverse=True)[1].astype(np.int64)
    at, size = np.arange(len(symbols)), np.ones(len(symbols), np.int64)
    found = []
    while (inside := stretch[1:] == stretch[:-1]).any():
        taken, pair = _pairs_to_join(symbols, inside)
        _, example, symbol = np.unique(pair, return_index=True, return_inverse=True)
        begin, middle = at[taken[example]], at[taken[example] + 1]
        end = middle + size[taken[example] + 1]
        long = np.flatnonzero(end - begin >= LEAST_WORDS)
        number, runs = text.boundary_runs(begin[long], middle[long], end[long])
        if len(number):
            number = long[number]
            copies = np.argsort(symbol, kind="stable")
            low = np.searchsorted(symbol[copies], number)
            counts = np.searchsorted(symbol[copies], number, side="right") - low
            copy = copies[np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)]
            moved = at[taken[copy]] - np.repeat(begin[number], counts)
            found.append(np.stack([np.repeat(runs.starts, counts) + moved, np.repeat(runs.ends, counts) + moved, np.repeat(runs.periods, counts)]))
        size[taken] += size[taken + 1]
        symbols[taken] = symbols.max() + 1 + symbol
        symbols, at, size, stretch = (np.delete(x, taken + 1) for x in (symbols, at, size, stretch))
    if not found:
        return Runs(*np.zeros((3, 0), np.int64))
    start, end, period = np.concatenate(found, axis=1)
    # Of one period, what lies within a longer stretch is part of that.
    order = np.lexsort((-end, start, period))
    reach = (period * (len(places) + 1) + end)[order]
    order = order[np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])]
    start, end, period = start[order], end[order], period[order]
    # Of one stretch, the smallest period counts.
    order = np.lexsort((period, end, start))
    fresh = np.append(True, (np.diff(start[order]) != 0) | (np.diff(end[order]) != 0))
    start, end, period = (x[order[fresh]] for x in (start, end, period))
    order = np.lexsort((period, start))
    return Runs(places[start[order]], places[end[order] - 1] + 1, period[order])


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to its first period.

    A run is a longest stretch of at least ``LEAST_WORDS`` words in which words
    a period apart are equal and which holds ``LEAST_PERIODS`` periods or more.
    Returns one row per input row: the id column, the columns of ``keep``,
    ``n_words``, ``runs`` (an array of start, length and period in words, by
    start, then period) and ``collapsed_text``, which keeps the white space
    after each kept word.  A word goes if any run has it after its first
    period.  A null text has no words and stays null; other columns are left out.
    """
    schema = docs.select(id_col, *keep).schema
    names = [f"_c{i}" for i in range(len(schema))]
    rows = docs.select(
        *[F.col(field.name).alias(name) for field, name in zip(schema, names, strict=True)], F.col(text_col).alias("text")
    )
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                part = batch.slice(block.first, block.rows)
                found = words.find_words(block)
                runs = find_runs(words.hash_ranges(block.data, found.starts, found.ends), found.first)
                owner = np.searchsorted(found.first, runs.starts, side="right") - 1
                steps = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(steps, runs.starts + runs.periods, 1)
                np.subtract.at(steps, runs.ends, 1)
                kept = np.cumsum(steps[:-1]) == 0
                text = part.column("text")
                if len(owner):
                    text = pa.array(_without(block, found, kept, text.to_pylist(), np.unique(owner).tolist()), pa.string())
                values = [runs.starts - found.first[owner], runs.ends - runs.starts, runs.periods]
                listed = pa.StructArray.from_arrays([pa.array(x) for x in values], fields=list(run_type))
                offsets = pa.array(np.searchsorted(owner, np.arange(block.rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(name) for name in names], pa.array(np.diff(found.first)), pa.ListArray.from_arrays(offsets, listed), text],
                    names=[*names, "n_words", "runs", "collapsed_text"],
                )

    types = ", ".join(f"{name} {field.dataType.simpleString()}" for field, name in zip(schema, names, strict=True))
    runs = "array<struct<start: long, length: long, period: long>>"
    result = rows.mapInArrow(collapse, f"{types}, n_words long, runs {runs}, collapsed_text string")
    return result.select(
        *[F.col(name).alias(field.name) for field, name in zip(schema, names, strict=True)], "n_words", "runs", "collapsed_text"
    )


def _without(block: words.TextBlock, found: words.Words, kept: np.ndarray, texts: list[str | None], rows: list[int]) -> list[str | None]:
    """The block's texts, those of ``rows`` with their kept words only."""
    raw = block.data.tobytes()
    for row in rows:
        own = slice(found.first[row], found.first[row + 1])
        limits = np.append(found.starts[own], block.offsets[row + 1])
        edges = np.flatnonzero(np.diff(kept[own].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        texts[row] = b"".join(raw[limits[a]: limits[b]] for a, b in edges).decode("utf-8")
    return texts
