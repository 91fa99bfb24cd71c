"""Token ids of a corpus as flat binary files with compressed document boundaries.

A file holds the ids of many documents as one array, ready to be mapped into
memory.  Where documents end is an ascending sequence, and so are their ids;
both are stored by Elias-Fano coding: of each value the low bits stand as they
are and the high bits in unary, which takes about two bits more than the low
ones.  A directory of counts over the unary part lets any boundary be selected
without decoding those before it.

Layout, little-endian: eight 64-bit integers (``HEADER``), the ids (2 or 4
bytes each), the boundaries, the document ids, and one line feed.  Each part
starts at a multiple of 8 bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import words
from shoplake.llm.packing import WordTokens, load_tokenizer

END_ID = 2
MAGIC = int.from_bytes(b"EFTOKENS", "little")
HEADER = ("magic", "id_bytes", "n_documents", "n_ids", "n_null_doc_ids", "first_doc_id", "doc_id_span", "unused")

# Bytes of text per task, and ids per file: one file of about 16 MB at two bytes an id.  Tasks hold a few copies
# of a file at a time; executors with more memory can write larger ones.
TASK_BYTES = 32 << 20
FILE_IDS = 1 << 23

# Bits per entry of the directory over the unary part.
BLOCK_BITS = 512

# White space that ``words`` does not split at, by the number of its UTF-8 bytes.
_OTHER_SPACES = [c.encode() for c in map(chr, range(0x3001)) if c.isspace() and not (ord(c) < 128 and words.SEPARATOR[ord(c)])]
_SPACE_CODES = {n: np.array([int.from_bytes(x, "big") for x in _OTHER_SPACES if len(x) == n]) for n in (1, 2, 3)}


class EliasFano:
    """An ascending sequence of ``size`` integers from 0 to ``last``, over its stored bytes."""

    def __init__(self, data: bytes | memoryview, size: int, last: int, at: int = 0):
        self.size, self.low_bits = size, _low_bits(size, last)
        n_low = -(-size * self.low_bits // 8)
        n_blocks = -(-(size + (last >> self.low_bits) + 1) // BLOCK_BITS)
        self.low = np.frombuffer(data, np.uint8, n_low, at)
        self.blocks = np.frombuffer(data, np.uint8, n_blocks * BLOCK_BITS // 8, at + n_low).reshape(n_blocks, -1)
        self.before = np.frombuffer(data, np.uint8, 4 * n_blocks, at + n_low + self.blocks.size).view("<u4")
        self.n_bytes = n_low + self.blocks.size + 4 * n_blocks

    @staticmethod
    def encode(values: np.ndarray, last: int) -> bytes:
        """The bytes of ascending unsigned ``values``, none above ``last``."""
        size = len(values)
        bits = _low_bits(size, last)
        values = values.astype(np.uint64)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        n_blocks = -(-(size + (last >> bits) + 1) // BLOCK_BITS)
        unary = np.zeros(n_blocks * BLOCK_BITS, np.uint8)
        unary[(values >> np.uint64(bits)).astype(np.int64) + np.arange(size)] = 1
        ones = unary.reshape(n_blocks, -1).sum(axis=1)
        before = (np.cumsum(ones) - ones).astype("<u4")
        return np.packbits(low.astype(np.uint8).reshape(-1)).tobytes() + np.packbits(unary).tobytes() + before.tobytes()

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The values at the given places of the sequence."""
        out = np.zeros(len(ranks), np.uint64)
        for at in range(0, len(ranks), 4096):
            some = ranks[at: at + 4096]
            block = np.searchsorted(self.before, some, side="right") - 1
            ones = np.cumsum(np.unpackbits(self.blocks[block], axis=1), axis=1, dtype=np.int16)
            place = (ones <= (some - self.before[block])[:, None]).sum(axis=1)
            high = (block * BLOCK_BITS + place - some).astype(np.uint64) << np.uint64(self.low_bits)
            bit = some[:, None] * self.low_bits + np.arange(self.low_bits)
            low = (self.low[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1
            out[at: at + 4096] = high | (low.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return out


def _low_bits(size: int, last: int) -> int:
    return max((last // max(size, 1)).bit_length() - 1, 0)


class TokenFile:
    """The documents of one file's content."""

    def __init__(self, content: bytes | memoryview):
        header = dict(zip(HEADER, np.frombuffer(content, "<i8", len(HEADER)).tolist(), strict=True))
        if header["magic"] != MAGIC:
            raise ValueError("not a token file")
        self.n_documents, self.n_ids = header["n_documents"], header["n_ids"]
        self._nulls, self._first = header["n_null_doc_ids"], header["first_doc_id"]
        at = 8 * len(HEADER)
        self.ids = np.frombuffer(content, f"<u{header['id_bytes']}", self.n_ids, at)
        at += _padded(self.ids.nbytes)
        self.ends = EliasFano(content, self.n_documents, self.n_ids, at)
        at += _padded(self.ends.n_bytes)
        self._doc_ids = EliasFano(content, self.n_documents - self._nulls, header["doc_id_span"] % 2**64, at)

    def boundaries(self, first: int = 0, count: int | None = None) -> np.ndarray:
        """Where ``count`` documents from number ``first`` on start, and where the last of them ends."""
        count = self.n_documents - first if count is None else count
        ends = self.ends.select(np.arange(max(first - 1, 0), first + count)).astype(np.int64)
        return ends if first else np.concatenate([[0], ends])

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, the first being number 0."""
        start, end = self.boundaries(number, 1)
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        """The document ids, nulls first."""
        spans = self._doc_ids.select(np.arange(self.n_documents - self._nulls))
        known = (spans + np.uint64(self._first % 2**64)).view(np.int64)
        return pa.concat_arrays([pa.nulls(self._nulls, pa.int64()), pa.array(known)])


def _padded(size: int) -> int:
    return -(-size // 8) * 8


def file_content(ids: np.ndarray, counts: np.ndarray, doc_ids: pa.Array) -> bytes:
    """The bytes of one file: all ids, their number per document, and the ascending document ids, nulls first."""
    known = doc_ids.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
    first = int(known[0]) if len(known) else 0
    spans = known.view(np.uint64) - np.uint64(first % 2**64)
    span = int(spans[-1]) if len(known) else 0
    signed_span = span - 2**64 if span >= 2**63 else span
    header = [MAGIC, ids.itemsize, len(counts), len(ids), doc_ids.null_count, first, signed_span, 0]
    parts = [np.array(header, "<i8").data, ids.data, EliasFano.encode(np.cumsum(counts), len(ids)), EliasFano.encode(spans, span)]
    sizes = [memoryview(part).nbytes for part in parts]
    return b"".join(x for part, size in zip(parts, sizes, strict=True) for x in (part, bytes(_padded(size) - size)))


class PartTokens(WordTokens):
    """Token ids of a byte-level tokenizer, looked up part by part.

    Such a tokenizer splits a text by a pattern before it joins bytes.  No
    match of the pattern reaches from a character into the white space after
    it, so a text is cut there, and each different part is encoded once.
    """

    def split(self, block: words.TextBlock) -> words.Words:
        found = words.find_words(block)
        data, ends = block.data, found.ends
        code, open_end = np.zeros(len(ends), np.int64), np.zeros(len(ends), bool)
        for size, codes in _SPACE_CODES.items():
            code += data[np.maximum(ends - size, 0)].astype(np.int64) << (8 * (size - 1))
            open_end |= np.isin(code, codes)
        # Places are marked in an array over the text, which is several times faster than sorting out equal ones.
        cut = np.zeros(len(data) + 1, bool)
        cut[ends[~open_end]] = cut[block.offsets] = True
        cuts = np.flatnonzero(cut)
        return words.Words(cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], block.offsets))


@functools.lru_cache(maxsize=1)
def known_parts(tokenizer_file: str) -> PartTokens:
    """The parts that this process has seen, kept from one task to the next."""
    return PartTokens(load_tokenizer(tokenizer_file))


def own_ids(column: pa.Array, first: int, count: int) -> pa.Array:
    """Some document ids of a batch as a copy, since a slice would keep all texts of the batch in memory."""
    return column.take(pa.array(np.arange(first, first + count)))


class _Open(NamedTuple):
    """Documents waiting to be written to the next file."""

    ids: list[np.ndarray]
    counts: list[np.ndarray]
    doc_ids: list[pa.Array]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    task_bytes: int = TASK_BYTES,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize whole documents and write their ids, in ascending order of ``id_col``, to a new folder.

    Each document's ids are followed by ``end_id``; a null or empty text has
    that alone.  Ids must be integers; null ones come first, and rows of equal
    ids stand next to each other in any order.  Texts are dealt to tasks by
    ranges of the id, about ``task_bytes`` each.  A file gets at least
    ``file_ids`` ids unless its task ends first, and its folder names tell its
    place and number of ids.  Files are committed by Spark, so a lost executor
    leaves no broken one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + 16)).collect()[0][0] or 0
    # Equal ids are told apart by their texts, so that even they can be spread.
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    dealt = rows.repartitionByRange(-(-total // task_bytes) or 1, *order).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this process left
        known = known_parts(tokenizer_file)
        size = "<u2" if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        task, number, held, waiting = TaskContext.get().partitionId(), 0, 0, _Open([], [], [])

        def content() -> pa.RecordBatch:
            ids, counts, doc_ids = np.concatenate(waiting.ids), np.concatenate(waiting.counts), pa.concat_arrays(waiting.doc_ids)
            for part in waiting:
                part.clear()
            data = file_content(ids, counts, doc_ids)
            # The file's bytes as a column of one row, without another copy of them.
            bounds = np.array([0, len(data)], np.int32)
            value = pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays(
                [value, pa.array([(task << 32) + number]), pa.array([len(ids)])], names=["value", "file", "n_ids"]
            )

        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                ids, offsets = known.of_block(block)
                waiting.ids.append(np.insert(ids, offsets[1:], end_id).astype(size))
                waiting.counts.append(np.diff(offsets) + 1)
                waiting.doc_ids.append(own_ids(batch.column("id"), block.first, block.rows))
                held += len(waiting.ids[-1])
                if held >= file_ids:
                    yield content()
                    number, held = number + 1, 0
        if held:
            yield content()

    files = dealt.mapInArrow(pack, "value binary, file long, n_ids long")
    # Spark's text writer stores the bytes of a string as they are and ends them with a line feed.
    files.withColumn("value", F.col("value").cast("string")).write.partitionBy("file", "n_ids").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by :func:`write_token_files`.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_ids``
    and ``ids`` (binary, little-endian unsigned 32-bit integers).
    """
    schema = "doc_id long, start long, n_ids long, ids binary"
    files = spark.read.format("binaryFile").load(path)
    if "file" not in files.columns:  # a corpus without documents has no file
        return spark.createDataFrame([], schema)
    files = files.select(F.col("file").cast("long"), F.col("n_ids").cast("long"), "content")
    # One number per file, whose names Spark's driver lists anyway; no file is opened for it.
    sizes = files.select("file", "n_ids").toArrow().sort_by("file")
    names, totals = sizes.column("file").to_numpy(), sizes.column("n_ids").to_numpy()
    starts = np.cumsum(totals) - totals

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                file = TokenFile(memoryview(content.as_buffer()))
                first = int(starts[np.searchsorted(names, name)])
                doc_ids, bounds = file.doc_ids(), file.boundaries()
                for at in range(0, file.n_documents, 1000):
                    own = bounds[at: at + 1001]
                    ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(own[:-1], own[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.slice(at, len(ids)), pa.array(own[:-1] + first), pa.array(np.diff(own)), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_ids", "ids"],
                    )

    return files.select("file", "content").mapInArrow(unpack, schema)
