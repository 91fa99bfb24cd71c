"""Removal of long passages that an earlier document has too.

Texts are cut into overlapping segments around content-chosen word runs, so
equal passages give segments with equal runs.  Segments whose run occurs in
several texts meet in a shard, which indexes them and streams them through the
index to find the windows that an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import words
from shoplake.llm.fm_index import FmIndex
from shoplake.llm.storage import shard_count, stored

# Words of a window, of a symbol of the index (half a window) and of an anchor run.
WINDOW = 50
SYMBOL = WINDOW // 2
ANCHOR = 16

# An anchor in more texts than this has its segments dealt out window by window.
HOT_ANCHOR = 2_000

# Bytes of text whose anchors are counted in one shard, and segments that are indexed in one.
COUNTED_BYTES = 1 << 29
INDEXED_SEGMENTS = 50_000

_FILTER_BITS = 27


def find_anchors(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text, each with the first and last window that chose it.

    A window chooses the smallest hash of its runs, the rightmost among equal
    ones, so equal windows choose equal anchors.
    """
    span = WINDOW - ANCHOR + 1
    if len(runs) < span:
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing
    # Minimum of every window by doubling, over hashes with places in their low bits.
    places = np.arange(len(runs), dtype=np.uint64)
    low = np.uint64((1 << 24) - 1)
    keyed = (runs & ~low) | (low - (places & low))
    size, least = 1, keyed
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = span - size
    least = np.minimum(least[: len(runs) - span + 1], least[rest: rest + len(runs) - span + 1])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    # The place modulo 2^24 is unique within a window.
    offset = ((low - (least[first] & low)).astype(np.int64) - first) & int(low)
    return first + offset, first, last


def _text_runs(block: words.TextBlock) -> tuple[words.Words, np.ndarray]:
    found = words.find_words(block)
    return found, words.hash_runs(words.hash_ranges(block.data, found.starts, found.ends), ANCHOR)


def _anchor_counts(rows: DataFrame, shards: int) -> DataFrame:
    """Anchors that occur in several texts: ``anchor`` and ``texts``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            anchors, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            shard = ((anchors >> np.uint64(30)) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(shards), pa.int32()),
                    pa.array([anchors[x].tobytes() for x in parts], pa.binary()),
                    pa.array([counts[x].astype(np.uint32).tobytes() for x in parts], pa.binary()),
                ],
                names=["shard", "anchors", "counts"],
            )

        for batch in batches:
            digests = batch.column("digest").to_pylist()
            for block in words.text_blocks(batch.column("text")):
                found, runs = _text_runs(block)
                for row in range(block.rows):
                    begin, end = int(found.first[row]), int(found.first[row + 1])
                    if end - begin >= WINDOW and digests[block.first + row] not in seen:
                        seen.add(digests[block.first + row])
                        own = runs[begin: end - ANCHOR + 1]
                        waiting.append(np.unique(own[find_anchors(own)[0]]))
                if sum(map(len, waiting)) > 2_000_000:
                    yield flush()
        if waiting:
            yield flush()

    def add_up(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
        anchors, where = np.unique(read("anchors", np.uint64), return_inverse=True)
        texts = np.bincount(where, read("counts", np.uint32), len(anchors)).astype(np.int64)
        several = texts > 1
        return pa.table({"anchor": anchors[several].view(np.int64), "texts": texts[several]})

    spread_out = rows.select("digest", "text").mapInArrow(spread, "shard int, anchors binary, counts binary")
    return spread_out.repartition(shards, "shard").groupBy("shard").applyInArrow(add_up, "anchor long, texts long")


def _anchor_filter(anchors: DataFrame) -> np.ndarray:
    """A bit for each low part of the anchors; its size is fixed, and a false hit costs only time."""
    low = F.col("anchor").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    cells = anchors.groupBy(F.shiftright(low, 5).alias("cell")).agg(
        F.bit_or(F.pow(F.lit(2.0), low.bitwiseAND(F.lit(31))).cast("long")).alias("bits")
    )
    found = cells.toArrow()
    bits = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    bits[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _marked(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which anchors have their bit set in a filter."""
    low = anchors & np.uint64((1 << _FILTER_BITS) - 1)
    return bits[(low >> np.uint64(5)).astype(np.int64)] >> (low & np.uint64(31)).astype(np.uint32) & 1 != 0


def _segments(rows: DataFrame, repeated: np.ndarray, hot: np.ndarray) -> DataFrame:
    """Segments around repeated anchors, to be compared with others of their ``place``.

    ``repeated`` and ``hot`` are filters.  An anchor passes or fails them alike
    in every text, so equal windows always meet.

    Of equal segments of one batch only the first document's has its text; the
    others repeat an earlier document as they are.
    """
    names = ["place", "id", "digest", "start", "windows", "segment"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = batch.column("id").to_numpy(), batch.column("digest").to_numpy()
            found: dict[bytes, list[tuple]] = {}
            copies: list[tuple] = []
            texts: dict[int, int] = {}
            for row in np.argsort(ids, kind="stable").tolist():
                texts.setdefault(int(digests[row]), row)
            for block in words.text_blocks(batch.column("text")):
                spans, runs = _text_runs(block)
                raw = block.data.tobytes()
                for row in range(block.rows):
                    begin, end = int(spans.first[row]), int(spans.first[row + 1])
                    source = block.first + row
                    if end - begin < WINDOW or texts[int(digests[source])] != source:
                        continue
                    own = runs[begin: end - ANCHOR + 1]
                    at, first, last = find_anchors(own)
                    anchors = own[at]
                    several = _marked(anchors, repeated)
                    anchors = anchors[several]
                    parts = []
                    for anchor, many, a, b in zip(
                        anchors.view(np.int64).tolist(), _marked(anchors, hot).tolist(), first[several].tolist(),
                        last[several].tolist(), strict=True,
                    ):
                        parts += [(None, i, i) for i in range(a, b + 1)] if many else [(anchor, a, b)]
                    for anchor, a, b in parts:
                        text = raw[spans.starts[begin + a]: spans.ends[begin + b + WINDOW - 1]]
                        text = b" ".join(text.split())
                        entry = (anchor, int(ids[source]), int(digests[source]), a, b - a + 1)
                        known = found.setdefault(text, [entry])
                        if known[0][1] == entry[1]:
                            if known[-1] is not entry:
                                known.append(entry)
                        elif known[0][1] < entry[1]:
                            copies.append(entry)
                        else:
                            copies += known
                            found[text] = [entry]
                if len(found) > 20_000:
                    yield _segment_batch(found, copies, names)
                    found, copies = {}, []
            if found:
                yield _segment_batch(found, copies, names)

    schema = "place long, id long, digest long, start long, windows long, segment binary"
    return rows.where("id is not null").mapInArrow(cut, schema)


def _segment_batch(found: dict[bytes, list[tuple]], copies: list[tuple], names: list[str]) -> pa.RecordBatch:
    # A single window of a hot anchor meets its equals by its text, a copy needs to meet nobody.
    texts = [text for text, own in found.items() for _ in own]
    entries = [entry for own in found.values() for entry in own] + copies
    places = np.array([entry[0] or 0 for entry in entries], np.int64)
    alone = np.flatnonzero([entry[0] is None for entry in entries[: len(texts)]])
    if len(alone):
        ends = np.cumsum([len(texts[i]) for i in alone])
        data = np.frombuffer(b"".join(texts[i] for i in alone), np.uint8)
        places[alone] = words.hash_ranges(data, np.concatenate([[0], ends[:-1]]), ends).view(np.int64)
    places[len(texts):] = words.mix(np.array([entry[1] for entry in copies], np.int64).view(np.uint64)).view(np.int64)
    columns = [pa.array([entry[k] for entry in entries], pa.int64()) for k in range(1, 5)]
    texts += [None] * len(copies)
    return pa.RecordBatch.from_arrays([pa.array(places), *columns, pa.array(texts, pa.binary())], names=names)


def earlier_windows(texts: list[bytes], owners: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, whether each of its windows is in a text of a smaller owner."""
    block = next(words.text_blocks(pa.array([text.decode("utf-8") for text in texts], pa.large_string()), 1 << 62))
    found = words.find_words(block)
    runs = words.hash_runs(words.hash_ranges(block.data, found.starts, found.ends), SYMBOL)
    starts, offsets = words.run_starts(found.first, SYMBOL)
    _, symbols = np.unique(runs[starts], return_inverse=True)
    owner = np.repeat(owners, np.diff(offsets))
    follows = np.arange(len(symbols)) + SYMBOL
    follows[follows >= np.repeat(offsets[1:], np.diff(offsets))] = -1
    index = FmIndex(symbols, follows, owner, int(symbols.max()) + 1)
    whole = np.flatnonzero(follows >= 0)
    earlier = np.zeros(len(symbols), bool)
    for at in range(0, len(whole), 1 << 18):
        part = whole[at: at + (1 << 18)]
        earlier[part] = index.smallest_owner(symbols[part], symbols[follows[part]]) < owner[part]
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield earlier[begin: end - SYMBOL]


def _repeats(table: pa.Table) -> pa.Table:
    """Word ranges of documents that an earlier document has, from the segments of one shard."""
    ids, digests, starts, windows = (table.column(c).to_numpy() for c in ("id", "digest", "start", "windows"))
    segments = table.column("segment").to_pylist()
    out_row, out_start, out_end = [], [], []
    first: dict[bytes, int] = {}
    judged: list[int] = []
    for row in np.argsort(ids, kind="stable").tolist():
        text = segments[row]
        if text is None or ids[first.setdefault(text, row)] < ids[row]:
            out_row.append(row)
            out_start.append(int(starts[row]))
            out_end.append(int(starts[row] + windows[row]) + WINDOW - 1)
        else:
            judged.append(row)
    if judged:
        for row, earlier in zip(judged, earlier_windows([segments[row] for row in judged], ids[judged]), strict=True):
            if earlier.any():
                edges = np.flatnonzero(np.diff(earlier.astype(np.int8), prepend=0, append=0))
                for begin, end in edges.reshape(-1, 2).tolist():
                    out_row.append(row)
                    out_start.append(int(starts[row]) + begin)
                    out_end.append(int(starts[row]) + end + WINDOW - 1)
    rows = np.array(out_row, np.int64)
    return pa.table({"id": ids[rows], "digest": digests[rows], "begin": pa.array(out_start, pa.int64()), "end": pa.array(out_end, pa.int64())})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every text without the passages that a document with a smaller id has.

    A word goes if it lies in ``WINDOW`` consecutive words that also occur in
    an earlier document; all texts are judged as given.  Returns one row per
    input row: the id column, the columns of ``keep``, ``n_words``,
    ``n_removed`` and ``kept_text``, which keeps the white space after each
    kept word.  Ids must be integers; texts of equal ids do not count as
    earlier than one another, and rows with a null id are left whole and
    remove nothing.  A null text stays null.  Other columns are left out.
    """
    fields = docs.select(*keep).schema if keep else []
    names = [f"_c{i}" for i in range(len(fields))]
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"),
        *[F.col(field.name).alias(name) for field, name in zip(fields, names, strict=True)],
    )
    counting = shard_count(rows, F.octet_length("text"), COUNTED_BYTES)
    anchors = stored(_anchor_counts(rows, counting), "anchors")
    hot = _anchor_filter(anchors.where(F.col("texts") > HOT_ANCHOR))
    segments = _segments(rows.select("id", "digest", "text"), _anchor_filter(anchors), hot)
    shards = shard_count(anchors, F.col("texts"), INDEXED_SEGMENTS)
    segments = segments.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards))).repartition(shards, "shard")
    repeats = segments.groupBy("shard").applyInArrow(_repeats, "id long, digest long, begin long, end long")

    # Whole texts that an earlier document has word for word.
    copies = rows.where("id is not null and text is not null").select("id", "digest").distinct()
    firsts = copies.groupBy("digest").agg(F.min("id").alias("first"))
    copies = copies.join(firsts, "digest").where("id > first").select("id", "digest", F.lit(0).cast("long").alias("begin"), F.lit(2**62).alias("end"))
    ranges = repeats.unionByName(copies).groupBy("id", "digest").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                part = batch.slice(block.first, block.rows)
                found = words.find_words(block)
                counts = np.diff(found.first)
                removed = np.zeros(block.rows, np.int64)
                texts = {}
                raw = block.data.tobytes()
                begins, ends = part.column("begins"), part.column("ends")
                for row in np.flatnonzero(begins.is_valid().to_numpy(zero_copy_only=False) & (counts >= WINDOW)):
                    steps = np.zeros(counts[row] + 1, np.int64)
                    np.add.at(steps, np.array(begins[int(row)].as_py()), 1)
                    np.subtract.at(steps, np.minimum(np.array(ends[int(row)].as_py()), counts[row]), 1)
                    kept = np.cumsum(steps[:-1]) == 0
                    removed[row] = counts[row] - kept.sum()
                    own = slice(found.first[row], found.first[row + 1])
                    limits = np.append(found.starts[own], block.offsets[row + 1])
                    edges = np.flatnonzero(np.diff(kept.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    texts[int(row)] = b"".join(raw[limits[a]: limits[b]] for a, b in edges).decode("utf-8")
                text = part.column("text")
                if texts:
                    text = pa.array([texts.get(i, x) for i, x in enumerate(text.to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(name) for name in ("id", *names)], pa.array(counts), pa.array(removed), text],
                    names=["id", *names, "n_words", "n_removed", "kept_text"],
                )

    types = "".join(f"{name} {field.dataType.simpleString()}, " for field, name in zip(fields, names, strict=True))
    joined = rows.join(ranges, ["id", "digest"], "left").select("id", *names, "text", "begins", "ends")
    result = joined.mapInArrow(remove, f"id long, {types}n_words long, n_removed long, kept_text string")
    return result.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        *[F.col(name).alias(field.name) for field, name in zip(fields, names, strict=True)],
        "n_words", "n_removed", "kept_text",
    )
