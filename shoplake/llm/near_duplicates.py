"""Near-duplicate documents: a Jaccard join of word shingles by parity sketches.

Each shingle is XOR-ed into one cell of a document's sketch, so two sketches
differ in no more cells than there are shingles in one document alone.  The
number of cells exceeds the most that two linked documents of a size band can
differ by; some cells of linked documents are then equal, and equal cells are
joined.  Documents joined so are gathered, and their sets compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import words
from shoplake.llm.graph import components
from shoplake.llm.storage import shard_count, stored

SHINGLE_WORDS = 5
LEAST_PERCENT = 75

# Sets of at most so many shingles have too few cells to rely on; they are
# joined on their rarest shingles, of which linked sets always share one.
SMALL_SET = 160

# Sketch cells joined for each size band.  Two linked sets are expected to
# agree in over a third of them; the chance that fewer than two agree is below
# one in a million for sets that are just alike enough, and far lower for others.
JOINED_CELLS = 40

# Sets sharing a cell that are linked in pairs; larger groups are linked to one member.
PAIRED_GROUP = 12

# Bits of the sketch that pairs are sifted by before their sets are gathered.
SKETCH_BITS = 512

# Added to the evidence of a pair that stands for a larger group.
_HUB = 1 << 20

# Sets compared in one task; larger groups are compared block by block.
BLOCK_SETS = 8_000

# Join keys that meet in one shard, and the most keys that a set has.
SHARD_KEYS = 4_000_000
SET_KEYS = 135

# Shingles known to be frequent: at most so many of a task, and of all tasks.
TASK_FREQUENT = 5_000
ALL_FREQUENT = 100_000

# Bytes sent of a join key, of a set's id while candidates are looked for, and of a shingle to be compared.  Two keys or
# ids that agree in them are rare, and cost a comparison only; two shingles of a pair of sets do so less than once in
# a hundred million pairs.
KEY_BYTES = 5
ID_BYTES = 5
SHINGLE_BYTES = 6

_BAND = np.log(100 / LEAST_PERCENT)
_FILTER_BITS = 27
_SHORT_ID = (1 << 8 * ID_BYTES) - 1


def shingle_sets(block: words.TextBlock) -> Iterator[np.ndarray]:
    """For every text of a block, the ascending hashes of its distinct shingles.

    A-Z are lower-cased.  A text with fewer words than a shingle has its whole
    word sequence as its only one; a text without words has none.
    """
    block = block._replace(data=words.LOWER_ASCII[block.data])
    found = words.find_words(block)
    hashes = words.hash_ranges(block.data, found.starts, found.ends)
    runs = words.hash_runs(hashes, SHINGLE_WORDS)
    for begin, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(runs[begin: end - SHINGLE_WORDS + 1])
        elif end > begin:
            yield words.hash_runs(hashes[begin:end], end - begin)
        else:
            yield runs[:0]


def set_id(shingles: np.ndarray) -> int:
    """One hash for a set, as a signed 64-bit integer; 0 for the empty set."""
    return int(words.mix(shingles * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def packed(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of every value: all lowest ones first, then all second ones, so that bytes alike compress."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unpacked(data: pa.Buffer | bytes, size: int) -> np.ndarray:
    """The values behind the bytes of :func:`packed`."""
    found = np.frombuffer(data, np.uint8).reshape(size, -1)
    out = np.zeros((found.shape[1], 8), np.uint8)
    out[:, :size] = found.T
    return out.view("<u8").ravel()


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Which bits an odd number of shingles falls on.

    Every shingle that only one of two sets has changes one bit, so no more
    bits differ than there are such shingles.
    """
    counts = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _prefix(size: int) -> int:
    """Shingles of a set that must include one of any linked set's."""
    return size - -(-size * LEAST_PERCENT // 100) + 1


def join_keys(shingles: np.ndarray, frequent: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keys of which linked sets share some.

    The lowest bit is 1 for a single shingle, which is evidence enough, and 0
    for a sketch cell, of which two are wanted.  ``frequent`` are the known
    frequent shingles, ascending, and ``ranks`` their order by frequency; rare
    shingles come first.
    """
    size = len(shingles)
    parts = []
    if 3 <= size <= SMALL_SET * 100 // LEAST_PERCENT:
        at = np.searchsorted(frequent, shingles)
        known = at < len(frequent)
        known[known] = frequent[at[known]] == shingles[known]
        order = np.zeros(size, np.int64)
        order[known] = ranks[at[known]]
        rarest = np.lexsort((shingles, order))[: _prefix(size)]
        parts.append(shingles[rarest] | np.uint64(1))
    if size > SMALL_SET:
        own = int(np.log(size) / _BAND)
        for band in (own, own + 1):
            # The largest set of the band, and how much a linked pair of such sets can differ.
            largest = np.exp((band + 1) * _BAND)
            cells = int(2 * largest * (100 - LEAST_PERCENT) / (100 + LEAST_PERCENT)) + 1
            mixed = words.mix(shingles + np.uint64(band))
            cell = (mixed >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)
            used = cell < JOINED_CELLS
            cell, mixed = cell[used].astype(np.int64), mixed[used]
            order = np.argsort(cell, kind="stable")
            cell, mixed = cell[order], mixed[order]
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            if len(first):
                parity = np.bitwise_xor.reduceat(words.mix(mixed), first)
                place = (cell[first] + JOINED_CELLS * band).astype(np.uint64)
                parts.append(words.mix(parity + place * np.uint64(0x9E3779B97F4A7C15)) & ~np.uint64(1))
    return np.concatenate(parts) if parts else shingles[:0]


def _describe(docs: DataFrame) -> DataFrame:
    """Per document its set's size and id; per task also one row of frequent shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_shingles", "set_id", "sketch", "shingles", "counts"]
        tally, counts, waiting, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], set()

        def add_up() -> None:
            nonlocal tally, counts
            distinct, where = np.unique(np.concatenate([tally, *waiting]), return_inverse=True)
            weights = np.concatenate([counts, np.ones(sum(map(len, waiting)), np.int64)])
            totals = np.bincount(where, weights).astype(np.int64)
            keep = totals > 1 if len(distinct) > 1_000_000 else slice(None)
            tally, counts = distinct[keep], totals[keep]
            waiting.clear()

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for block in words.text_blocks(batch.column("text")):
                sizes, ids, sketches = [], [], []
                for shingles in shingle_sets(block):
                    sizes.append(len(shingles))
                    sketches.append(parity_sketch(shingles))
                    ids.append(set_id(shingles))
                    if ids[-1] not in seen and len(shingles) <= SMALL_SET * 100 // LEAST_PERCENT:
                        seen.add(ids[-1])
                        waiting.append(shingles)
                if sum(map(len, waiting)) > 500_000:
                    add_up()
                nothing = pa.nulls(block.rows, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, block.rows), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     pa.array(sketches, pa.binary()), nothing, nothing],
                    names=names,
                )
        if id_type is not None:
            add_up()
            often = np.argsort(-counts, kind="stable")[:TASK_FREQUENT]
            often = often[counts[often] >= 4]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, id_type), pa.array([0], pa.int64()), pa.array([0], pa.int64()), pa.nulls(1, pa.binary()),
                 pa.array([tally[often].tobytes()]), pa.array([counts[often].tobytes()])],
                names=names,
            )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {id_type}, n_shingles long, set_id long, sketch binary, shingles binary, counts binary")


def _frequent(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of small sets, ascending, and their ranks by frequency.

    Ranks only order a set's shingles, so a shingle missing here costs time but no link.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles, counts in zip(batch.column("shingles"), batch.column("counts"), strict=True):
                values = [np.frombuffer(x.as_py(), np.int64) for x in (shingles, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], names=["shingle", "count"])

    rows = described.where("shingles is not null").select("shingles", "counts").mapInArrow(spell, "shingle long, count long")
    top = rows.groupBy("shingle").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "shingle").limit(ALL_FREQUENT)
    found = top.toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], (len(shingles) - np.arange(len(shingles)))[order]


def _groups(keys: np.ndarray, sets: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, set) pairs by key, whether the set is a larger group's head there, and where each key's begin."""
    order = np.lexsort((~heads, sets, keys))
    keys, sets, heads = keys[order], sets[order], heads[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    keys, sets, heads = keys[fresh], sets[fresh], heads[fresh]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys, sets, heads, first


def _pairs(keys: np.ndarray, sets: np.ndarray, heads: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets that share a key: all pairs of small groups, else every set with the first; and the evidence each gives.

    A pair with a set of ``heads`` stands for the larger group behind that set.
    """
    sizes = np.diff(np.append(first, len(keys)))
    left, right, weight, hub = [], [], [], []
    for gap in range(1, PAIRED_GROUP):
        small = np.repeat((sizes > gap) & (sizes <= PAIRED_GROUP), sizes)
        at = np.flatnonzero(small[: len(keys) - gap] & (keys[: len(keys) - gap] == keys[gap:])) if len(keys) > gap else first[:0]
        left.append(sets[at])
        right.append(sets[at + gap])
        weight.append(keys[at])
        hub.append(heads[at] | heads[at + gap])
    large = np.repeat(sizes > PAIRED_GROUP, sizes)
    begin = np.repeat(first, sizes)
    at = np.flatnonzero(large & (begin != np.arange(len(keys))))
    left.append(sets[begin[at]])
    right.append(sets[at])
    weight.append(keys[at])
    hub.append(np.ones(len(at), bool))
    evidence = (np.concatenate(weight) & np.uint64(1)).astype(np.int64) + 1
    evidence[np.concatenate(hub)] += _HUB
    return np.concatenate(left), np.concatenate(right), evidence


def _add_up(left: np.ndarray, right: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different pair once, the smaller set first, with all its evidence."""
    if not len(left):
        return left, right, evidence
    a, b = np.minimum(left, right), np.maximum(left, right)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return a[first], b[first], np.add.reduceat(evidence[order], first)


def _candidates(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], shards: int) -> DataFrame:
    """Pairs of sets, by their short ids, that share enough keys, directly or by way of a common partner."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> pa.RecordBatch:
            # A key held by many sets of this task leaves it once; the others are linked to that set here.
            sets = np.repeat(np.array(owners, np.int64), [len(x) for x in keys])
            own, sets, heads, first = _groups(np.concatenate(keys), sets, np.zeros(len(sets), bool))
            sizes = np.diff(np.append(first, len(own)))
            large = np.repeat(sizes > PAIRED_GROUP, sizes)
            begins = np.zeros(len(own), bool)
            begins[first] = True
            inner = _add_up(*_pairs(own[large], sets[large], heads[large], np.flatnonzero(begins[large])))
            leaving = ~large | begins
            own, sets, heads = own[leaving], sets[leaving], large[leaving]
            keys.clear()
            owners.clear()
            # The high part of a key tells its shard, and only the low part is sent there, as steps from key to key.
            shard = ((own >> np.uint64(8 * KEY_BYTES)) % np.uint64(shards)).astype(np.int64)
            own = own & np.uint64((1 << 8 * KEY_BYTES) - 1)
            order = np.lexsort((own, shard))
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            place = inner[1] % shards
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(shards), pa.int32()),
                    pa.array([packed(np.diff(own[x], prepend=np.uint64(0)), KEY_BYTES) for x in parts], pa.binary()),
                    pa.array([packed(sets[x], ID_BYTES) for x in parts], pa.binary()),
                    pa.array([heads[x].tobytes() for x in parts], pa.binary()),
                    pa.array([np.stack([y[place == s] for y in inner]).tobytes() for s in range(shards)], pa.binary()),
                ],
                names=["shard", "keys", "sets", "heads", "inner"],
            )

        waiting = 0
        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                for shingles in shingle_sets(block):
                    own = set_id(shingles)
                    if len(shingles) < 3 or own in seen:
                        continue
                    seen.add(own)
                    keys.append(join_keys(shingles, *frequent))
                    owners.append(own & _SHORT_ID)
                    waiting += len(keys[-1])
                if waiting > 2_000_000:
                    yield flush()
                    waiting = 0
        if keys:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpacked(x.as_buffer(), KEY_BYTES), dtype=np.uint64) for x in table.column("keys")])
        sets = np.concatenate([unpacked(x.as_buffer(), ID_BYTES) for x in table.column("sets")]).astype(np.int64)
        heads = np.concatenate([np.frombuffer(x.as_buffer(), bool) for x in table.column("heads")])
        left, right, evidence = _pairs(*_groups(keys, sets, heads))
        inner = [np.frombuffer(x.as_py(), np.int64).reshape(3, -1) for x in table.column("inner")]
        a, b, evidence = (np.concatenate([x, *y]) for x, y in zip((left, right, evidence), zip(*inner, strict=True), strict=True))
        return pa.table(dict(zip(("a", "b", "evidence"), _add_up(a, b, evidence), strict=True)))

    spread_out = docs.select("text").mapInArrow(spread, "shard int, keys binary, sets binary, heads binary, inner binary")
    pairs = spread_out.repartition(shards, "shard").groupBy("shard").applyInArrow(meet, "a long, b long, evidence long")
    return pairs.groupBy("a", "b").agg(F.sum("evidence").alias("evidence")).where(F.col("evidence") % _HUB >= 2)


def _sift(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """``pairs`` without those whose sketches differ in more bits than linked sets can.

    A pair that stands for a larger group stays, since others of the group may
    be linked to each other.
    """
    sets = described.where("sketch is not null and n_shingles > 0").select("set_id", "n_shingles", "sketch")
    sets = sets.groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    sets = sets.withColumn("set_id", F.col("set_id").bitwiseAND(F.lit(_SHORT_ID)))
    sides = [sets.select(*[F.col(c).alias(f"{side}{c}") for c in sets.columns]) for side in "xy"]
    near = pairs.where(F.col("evidence") < _HUB)
    near = near.join(sides[0], F.col("a") == F.col("xset_id")).join(sides[1], F.col("b") == F.col("yset_id"))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(f"{side}sketch").to_pylist()), np.uint64) for side in "xy")
                differ = np.bitwise_count(x ^ y).reshape(batch.num_rows, -1).sum(axis=1, dtype=np.int64)
                sizes = batch.column("xsize").to_numpy() + batch.column("ysize").to_numpy()
                close = (100 + LEAST_PERCENT) * differ <= (100 - LEAST_PERCENT) * sizes
                yield batch.select(["a", "b"]).filter(pa.array(close))

    close = near.select("a", "b", "xsize", "xsketch", "ysize", "ysketch").mapInArrow(sift, "a long, b long")
    return close.union(pairs.where(F.col("evidence") >= _HUB).select("a", "b"))


def link_sets(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set values[first[i]:first[i + 1]], the first set that it is linked to, directly or over others.

    Only sets that hold one of a set's rarest values are compared with it, and
    none that are connected already.
    """
    count = len(first) - 1
    sizes = np.diff(first)
    _, local, often = np.unique(values, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), sizes)
    local = local[np.lexsort((local, often[local], owner))]
    holders = owner[np.argsort(local, kind="stable")]
    held = np.concatenate([[0], np.cumsum(often)])
    label = np.arange(count)
    marked = np.zeros(len(often), bool)
    for i in range(count):
        own = local[first[i]: first[i + 1]]
        near = np.concatenate([holders[held[x]: held[x + 1]] for x in own[: _prefix(len(own))]] or [owner[:0]])
        near = near[(near > i) & (label[near] != label[i])]
        near = near[100 * np.minimum(sizes[near], len(own)) >= LEAST_PERCENT * np.maximum(sizes[near], len(own))]
        if not len(near):
            continue
        near = np.unique(near)
        marked[own] = True
        ends = np.cumsum(sizes[near])
        at = np.arange(ends[-1]) + np.repeat(first[near] - (ends - sizes[near]), sizes[near])
        shared = np.add.reduceat(marked[local[at]].astype(np.int64), ends - sizes[near])
        marked[own] = False
        linked = near[100 * shared >= LEAST_PERCENT * (sizes[near] + len(own) - shared)]
        if len(linked):
            joined = np.unique(np.append(label[linked], label[i]))
            label[np.isin(label, joined)] = joined[0]
    return label


def _member_filter(members: DataFrame) -> np.ndarray:
    """A bit for each low part of a member's id, so that few other sets are sent on; its size is fixed."""
    low = F.col("node").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    cells = members.groupBy(F.shiftright(low, 5).alias("cell")).agg(
        F.bit_or(F.pow(F.lit(2.0), low.bitwiseAND(F.lit(31))).cast("long")).alias("bits")
    )
    found = cells.toArrow()
    bits = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    bits[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact links inside each group of ``groups`` (node, a short id, and component), enough to connect what is linked."""
    bits = _member_filter(groups)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                ids, values = [], []
                for shingles in shingle_sets(block):
                    own = set_id(shingles)
                    low = own & ((1 << _FILTER_BITS) - 1)
                    if own not in seen and int(bits[low >> 5]) >> (low & 31) & 1:
                        seen.add(own)
                        ids.append(own)
                        high = shingles >> np.uint64(64 - 8 * SHINGLE_BYTES)
                        values.append(packed(np.diff(high, prepend=np.uint64(0)), SHINGLE_BYTES))
                if ids:
                    short = pa.array([own & _SHORT_ID for own in ids], pa.int64())
                    yield pa.RecordBatch.from_arrays([short, pa.array(ids, pa.int64()), pa.array(values)], names=["node", "set_id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        nodes, where = np.unique(table.column("set_id").to_numpy(), return_index=True)
        column = table.column("shingles")
        sets = [np.cumsum(unpacked(column[int(i)].as_buffer(), SHINGLE_BYTES), dtype=np.uint64) for i in where]
        label = link_sets(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])]))
        linked = label != np.arange(len(label))
        return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})

    # A group of more than one block is compared by pairs of blocks.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = groups.join(sizes, "component").select("node", "component", own.alias("own"), other.alias("other"))
    placed = placed.select("node", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    sets = docs.select("text").mapInArrow(gather, "node long, set_id long, shingles binary")
    return sets.join(placed, "node").groupBy("component", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their sets of five-word shingles share at least
    75 % of their union; groups are the connected components.  Returns one row
    per input row: the id column, ``n_shingles`` and ``component_id``, the
    smallest id of the group.  A document without text or words has no shingle
    and is a group of its own, as is one linked with nothing.  Rows with equal
    ids are judged by their texts; a null id never names a group that has
    another.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stored(_describe(rows), "shingle-sets")
    shards = shard_count(described, F.least("n_shingles", F.lit(SET_KEYS)), SHARD_KEYS)
    pairs = stored(_candidates(rows, _frequent(described), shards), "pairs")
    near = components(_sift(pairs, described))
    near = stored(near, "candidates")
    exact = components(_links(rows, near)) if not near.isEmpty() else near
    sets = described.where("shingles is null").select("id", "n_shingles", "set_id")
    exact = exact.select(F.col("node").alias("set_id"), "component")
    grouped = stored(
        sets.join(exact, "set_id", "left").select("id", "n_shingles", F.coalesce("component", "set_id").alias("component")),
        "near-duplicates",
    )
    firsts = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("first"))
    named = grouped.join(firsts, "component", "left")
    first = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("id"))
    return named.select(F.col("id").alias(id_col), "n_shingles", first.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Of repeated rows with that id one stays.  All columns are kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    # Ids in a struct, where null equals null.  Both steps then need rows of one id together, so texts are shuffled once.
    key = F.struct(F.col(id_col).alias("id")).alias("_key")
    chosen = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(key).distinct()
    left = docs.select("*", key, F.xxhash64(text_col).alias("_text")).join(chosen, "_key", "left_semi")
    return left.dropDuplicates(["_key", "_text"]).drop("_key", "_text")
