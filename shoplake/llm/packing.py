"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import words
from shoplake.llm.storage import stored

MAX_TOKENS = 4096
END_ID = 1

# Pieces packed together in one task.  A group leaves at most a few sequences
# partly empty, which so many pieces make negligible.
GROUP_PIECES = 50_000

# Token ids of words already seen by a process; the table starts anew when full.
_KNOWN_WORDS = 1_000_000


@functools.lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per process."""
    # Spark runs a task on every core, so threads of the tokenizer's own would only wait for one another.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordTokens:
    """Token ids of texts, looked up word by word.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words in order, and a repeated word is encoded
    once.  Known words are kept by hash in one sorted array, with the place and
    number of their ids in another.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.reset()

    def reset(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, counts.sum())
        begins = len(self.ids) + np.cumsum(counts) - counts
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids])

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)] == hashes

    def split(self, block: words.TextBlock) -> words.Words:
        """The parts of a block's texts that are encoded on their own."""
        return words.find_words(block)

    def of_block(self, block: words.TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and the offsets of each text's ids."""
        found = self.split(block)
        hashes = words.hash_ranges(block.data, found.starts, found.ends)
        distinct, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > _KNOWN_WORDS:
            self.reset()
        new = ~self._is_known(distinct)
        if new.any():
            raw = block.data.tobytes()
            spans = zip(found.starts[where[new]].tolist(), found.ends[where[new]].tolist(), strict=True)
            self._learn(distinct[new], [raw[a:b].decode("utf-8") for a, b in spans])
        rows = np.searchsorted(self.keys, distinct)[inverse]
        counts = self.counts[rows]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        positions = np.arange(offsets[-1]) + np.repeat(self.begins[rows] - offsets[:-1], counts)
        return self.ids[positions], offsets[found.first]


@functools.lru_cache(maxsize=1)
def known_words(tokenizer_file: str) -> WordTokens:
    """The words that this process has seen, kept from one task to the next."""
    return WordTokens(load_tokenizer(tokenizer_file))


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every whole text and a closing ``end_id``, cut into pieces of ``max_tokens``.

    Returns one row per piece: the id column, ``piece`` (from 0), ``start``
    (ids of the text before it), ``length`` and ``ids`` (binary, little-endian
    unsigned 32-bit).  Only texts with more than ``max_tokens`` ids are cut.  A
    null or empty text has the closing id alone.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this process left
        known = known_words(tokenizer_file)
        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                ids, offsets = known.of_block(block)
                source, piece, start, values = [], [], [], []
                for row in range(block.rows):
                    own = np.append(ids[offsets[row]: offsets[row + 1]], np.uint32(end_id)).astype("<u4")
                    for number, at in enumerate(range(0, len(own), max_tokens)):
                        source.append(block.first + row)
                        piece.append(number)
                        start.append(at)
                        values.append(own[at: at + max_tokens].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(source, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in values], pa.int64()),
                        pa.array(values, pa.binary()),
                    ],
                    names=["id", "piece", "start", "length", "ids"],
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(tokenize, schema).withColumnRenamed("id", id_col)


class OpenBins:
    """Open bins by remaining capacity, with a segment tree to find the tightest one that fits.

    Leaf c of the tree tells whether some open bin has exactly c tokens left,
    and each inner node whether any leaf below it does.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, left: int, bin_: int) -> None:
        self.bins[left].append(bin_)
        node = left + self.leaves
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity left, bin) of the fullest bin with room for ``length``."""
        tree, node = self.tree, length + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: go on above
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        left = node - self.leaves
        bin_ = self.bins[left].pop()
        if not self.bins[left]:
            tree[node] = 0
            node >>= 1
            while node and not (tree[2 * node] or tree[2 * node + 1]):
                tree[node] = 0
                node >>= 1
        return left, bin_


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece by best-fit decreasing."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, used = OpenBins(capacity), 0
    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        found = open_bins.take_tightest(length)
        if found is None:
            found = capacity, used
            used += 1
        left, bins[row] = found
        offsets[row] = capacity - left
        if left > length:
            open_bins.add(left - length, int(bins[row]))
    return bins, offsets


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece in a sequence of at most ``max_tokens``.

    ``pieces`` has a ``length`` column (1 to ``max_tokens``); the rows come
    back with ``sequence_id`` and ``offset``, their place in the sequence.
    Sequences are filled from offset 0 without gaps.  Pieces are dealt at
    random into groups of about ``group_pieces``, so a group fits one task at
    any table size, and each group is packed by best-fit decreasing.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // group_pieces))
    order = [c for c in pieces.columns]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), max_tokens)
        return (
            table.drop_columns(["_group"])
            .append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32), pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents and pack them into as few sequences as best fit finds.

    Returns one row per piece: the id column, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the piece's ids, to check written shards against),
    ``sequence_id`` and ``offset``.  Texts are tokenized once and only lengths
    are shuffled.  Nulls and empty texts count as one closing token each.
    """
    pieces = tokenize_pieces(docs, tokenizer_file, max_tokens, end_id, id_col, text_col)
    slim = pieces.select(id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(slim, "pieces"), max_tokens)
