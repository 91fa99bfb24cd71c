"""Byte-level BPE encoding and decoding of whole texts by a local rank file."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, then runs of letters, digits or other symbols with one space
# before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded in one call.
PART_CHARS = 1 << 16

# White space after something else: no match of the split pattern reaches over
# such a place, and none looks further back.  Only characters that are white
# space to the tokenizer too count; U+001C to U+001F are so to Python alone.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")

# What the split pattern takes for white space, and long runs of it.  The
# pattern looks ahead from every character of a run, which fails beyond a
# million of them.
_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(f"(?<!{_SPACE}){_SPACE}{{{PART_CHARS},}}")


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per process."""
    ranks = {}
    with open(rank_file, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut where the split pattern always splits, in parts of about ``part_chars``."""
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start: cut.start()]
        start = cut.start()
    yield text[start:]


@functools.lru_cache(maxsize=4)
def _unsplit(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same ranks for texts that are one match of the split pattern."""
    ranks = {encoding.decode_single_token_bytes(rank): rank for rank in range(encoding.n_vocab)}
    return tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of one whole text as little-endian 32-bit integers.

    A long run of white space is encoded by itself: all of it is one match of
    the split pattern, but for its last character if something follows.
    """
    parts, done = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= PART_CHARS else ():
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_ordinary(part) for part in safe_parts(text[done: run.start()])]
        parts.append(_unsplit(encoding).encode_ordinary(text[run.start(): end]))
        done = end
    parts += [encoding.encode_ordinary(part) for part in safe_parts(text[done:] if done else text)]
    arrays = [np.array(part, "<u4") for part in parts]
    return arrays[0] if len(arrays) == 1 else np.concatenate(arrays)


def encode_and_decode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes that they decode to.

    Returns one row per input row: the id column, ``ids`` (binary: the token
    ids as little-endian unsigned 32-bit integers, ready for training shards)
    and ``decoded`` (binary).  Special tokens' spellings are ordinary text.  A
    null text counts as empty and gives empty values; a null id stays null.
    Other columns are left out.  ``rank_file`` must be readable on executors.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encode_text(encoding, text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.array([encoding.decode_bytes(x.tolist()) for x in ids], pa.binary()),
                    ],
                    names=["id", "ids", "decoded"],
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded binary"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
