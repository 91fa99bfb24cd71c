"""Personal data in texts: entities of fixed form, secret values, and terms that reveal them.

Emails, network addresses, card and phone numbers have a fixed form.  Secrets,
such as access tokens, are long values in which letters and digits alternate as
in no word.  A name is found by what it tells: if a term stands next to the same
entity in several different passages and rarely anywhere else, it discloses
that entity and is removed with it.  All secrets count as one entity there, so
that the words that announce them are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import words

FIXED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FIXED_KINDS, "term", "secret")

# Words on each side of an entity that may disclose it.
NEAR_WORDS = 3
# A term discloses an entity if they meet among at least so many different
# neighbours, and at least this share of all the term's different passages has
# it next to the entity.  Copies of a passage count once.
LEAST_PASSAGES = 3
LEAST_DISCLOSURE = 0.75
# Words on each side of a term that make its passage; enough to reach over an entity.
PASSAGE_WORDS = 10

# Occurrences of terms compared at once.
OCCURRENCE_BLOCK = 500_000

# Terms sent to the executors at once: 8 bytes each.
TERM_BLOCK = 500_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A value without spaces, and a change between letter and digit in it; of a secret's characters at least one in six
# is such a change, where random hexadecimal digits have one in two and random letters and digits one in four.
_VALUE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+")
_CHANGE = re.compile("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")
_TERM = re.compile("[A-Za-z\x80-\U0010ffff]+")

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord("@"), *range(ord("0"), ord("9") + 1)]] = True


class Span(NamedTuple):
    """text[start:end] is of KINDS[kind]."""

    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield Span(start, 0, done)
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """Emails, network addresses, card and phone numbers of a text, by place.

    Of each kind the leftmost matches that do not overlap are taken; a match
    with too large a number, a wrong check digit or too few digits is dropped.
    """
    spans = list(_emails(text))
    for found in _ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            spans.append(Span(found.start(), 1, found.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for found in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", found[0])
            if least <= len(digits) <= most and (kind == 3 or _passes_luhn(digits)):
                spans.append(Span(found.start(), kind, found.end()))
    return sorted(spans)


def find_secrets(text: str) -> list[Span]:
    """Long values in which letters and digits alternate often."""
    kind = KINDS.index("secret")
    return [Span(m.start(), kind, m.end()) for m in _VALUE.finditer(text) if 6 * len(_CHANGE.findall(m[0])) >= len(m[0])]


def find_protected(text: str) -> list[Span]:
    """Entities of fixed form, and secrets apart from them, by place."""
    spans, secrets = find_entities(text), find_secrets(text)
    apart = ~_overlap(spans, np.array([x.start for x in secrets], np.int64), np.array([x.end for x in secrets], np.int64))
    return sorted(spans + [x for x, free in zip(secrets, apart.tolist(), strict=True) if free])


def _overlap(spans: list[Span], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the ranges share a character with any of the spans, which are sorted."""
    reach = np.maximum.accumulate(np.array([0, *(x.end for x in spans)]))
    return reach[np.searchsorted([x.start for x in spans], ends)] > starts


def _likely_rows(block: words.TextBlock) -> np.ndarray:
    """Rows of a block with a digit or an at sign, which every entity has."""
    sums = np.concatenate([[0], np.cumsum(_SIGN[block.data])])
    return np.flatnonzero(sums[block.offsets[1:]] > sums[block.offsets[:-1]])


def _row_text(block: words.TextBlock, row: int) -> str:
    return block.data[block.offsets[row]: block.offsets[row + 1]].tobytes().decode("utf-8")


def _hash_terms(terms: list[str]) -> np.ndarray:
    data = [term.encode("utf-8") for term in terms]
    ends = np.cumsum([len(x) for x in data], dtype=np.int64)
    joined = words.LOWER_ASCII[np.frombuffer(b"".join(data), np.uint8)]
    return words.hash_ranges(joined, ends - [len(x) for x in data], ends)


def _neighbours(text: str, span: Span) -> list[re.Match[str]]:
    """The whole terms nearest to a span, at most NEAR_WORDS on each side."""
    begin = max(0, span.start - 40 * NEAR_WORDS)
    before = [m for m in _TERM.finditer(text, begin, span.start) if m.start() > begin or begin == 0]
    limit = min(len(text), span.end + 40 * NEAR_WORDS)
    after = [m for m in _TERM.finditer(text, span.end, limit) if m.end() < limit or limit == len(text)]
    return before[-NEAR_WORDS:] + after[:NEAR_WORDS]


def _plain_terms(block: words.TextBlock) -> tuple[words.Words, np.ndarray]:
    data = words.LOWER_ASCII[block.data]
    plain = words.TextBlock(block.first, np.where(_LETTER[data], data, 0x20).astype(np.uint8), block.offsets)
    found = words.find_words(plain)
    return found, words.hash_ranges(plain.data, found.starts, found.ends)


def _passages(found: words.Words, hashes: np.ndarray) -> np.ndarray:
    """For each word a hash of it and the words around it in the same text."""
    rows = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    at = np.arange(len(hashes)) + PASSAGE_WORDS * rows
    padded = np.zeros(len(hashes) + PASSAGE_WORDS * len(found.first), np.uint64)
    padded[at + PASSAGE_WORDS] = hashes
    return words.hash_runs(padded, 2 * PASSAGE_WORDS + 1)[at]


def _meetings(docs: DataFrame) -> DataFrame:
    """One row per term next to an entity: hashes of the term, the entity, the entity's neighbours and the term's passage."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                terms, entities, neighbours, places = [], [], [], []
                for row in _likely_rows(block):
                    text = _row_text(block, row)
                    spans = find_protected(text)
                    if spans:
                        data = block.data[block.offsets[row]: block.offsets[row + 1]]
                        chars = np.flatnonzero(data & 0xC0 != 0x80) + block.offsets[row]
                    for span in spans:
                        near = _neighbours(text, span)
                        terms += [m[0] for m in near]
                        entity = KINDS[span.kind] if KINDS[span.kind] == "secret" else text[span.start: span.end]
                        entities += [entity] * len(near)
                        neighbours += [" ".join(m[0] for m in near)] * len(near)
                        places += [chars[m.start()] for m in near]
                if terms:
                    found, hashes = _plain_terms(block)
                    passages = _passages(found, hashes)[np.searchsorted(found.starts, places, side="right") - 1]
                    columns = [*map(_hash_terms, (terms, entities, neighbours)), passages]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64)) for x in columns], names=["term", "entity", "neighbours", "passage"]
                    )

    return docs.mapInArrow(collect, "term long, entity long, neighbours long, passage long")


def _places(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hashes`` are among the ascending ``terms``, and where there."""
    at = np.searchsorted(terms, hashes)
    hits = np.flatnonzero(at < len(terms))
    hits = hits[terms[at[hits]] == hashes[hits]]
    return hits, at[hits]


def _blocks(terms: DataFrame, value: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The table's ``term`` hashes in ascending arrays of bounded size, each with the terms' values."""
    count = terms.count()
    parts = -(-count // TERM_BLOCK)
    for part in range(parts):
        found = terms.where(F.pmod("term", F.lit(parts)) == part).select("term", value).toArrow()
        hashes = found.column("term").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        yield hashes[order], found.column(value).to_numpy()[order]


def _term_passages(texts: DataFrame, terms: np.ndarray, seen: np.ndarray) -> DataFrame:
    """The passages of each term, some repeated; one that is null for a term with too many to disclose anything.

    ``seen`` are the passages in which each term is next to its entity.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.ones(len(terms), bool)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            at, passages = (np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting.clear()
            order = np.lexsort((passages, at))
            at, passages = at[order], passages[order]
            fresh = np.ones(len(at), bool)
            fresh[1:] = (at[1:] != at[:-1]) | (passages[1:] != passages[:-1])
            at, passages = at[fresh], passages[fresh]
            common = LEAST_DISCLOSURE * np.bincount(at, minlength=len(terms)) > seen
            wanted[common] = False
            at, passages = at[wanted[at]], passages[wanted[at]]
            ended = np.flatnonzero(common)
            known = pa.array(passages.view(np.int64))
            return pa.RecordBatch.from_arrays(
                [pa.array(terms[np.append(at, ended)].view(np.int64)), pa.concat_arrays([known, pa.nulls(len(ended), pa.int64())])],
                names=["term", "passage"],
            )

        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                found, hashes = _plain_terms(block)
                hits, at = _places(hashes, terms)
                hits, at = hits[wanted[at]], at[wanted[at]]
                if len(hits):
                    waiting.append((at, _passages(found, hashes)[hits]))
                if sum(len(x) for x, _ in waiting) > OCCURRENCE_BLOCK:
                    yield flush()
        if waiting:
            yield flush()

    return texts.mapInArrow(collect, "term long, passage long")


def disclosing_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Terms that reveal an entity, from co-occurrence over all texts.

    Returns ``term`` (a 64-bit hash) and ``disclosure``, the share of the
    term's different passages in which it stands next to the entity it reveals.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    pairs = _meetings(texts).groupBy("term", "entity").agg(
        F.count_distinct("neighbours").alias("neighbours"), F.count_distinct("passage").alias("seen")
    )
    pairs = pairs.where(F.col("neighbours") >= LEAST_PASSAGES)
    likely = pairs.groupBy("term").agg(F.max("seen").alias("seen")).cache()
    passages = None
    for terms, seen in _blocks(likely, "seen"):
        part = _term_passages(texts, terms, seen)
        passages = part if passages is None else passages.unionByName(part)
    if passages is None:
        return likely.select("term", F.lit(0.0).alias("disclosure"))
    totals = passages.distinct().groupBy("term").agg(
        F.count("*").alias("total"), F.bool_or(F.col("passage").isNull()).alias("common")
    )
    share = F.col("seen") / F.col("total")
    rare = likely.join(totals.where(~F.col("common")), "term")
    return rare.select("term", share.alias("disclosure")).where(F.col("disclosure") >= LEAST_DISCLOSURE)


def _add_spans(block: words.TextBlock, terms: np.ndarray, entities: bool, known: list[list[Span]]) -> None:
    """Add a block's entities and occurrences of ``terms`` to the spans known of each row."""
    if entities:
        for row in _likely_rows(block):
            known[row] = find_protected(_row_text(block, row))
    if len(terms):
        found, hashes = _plain_terms(block)
        hits, _ = _places(hashes, terms)
        if not len(hits):
            return
        chars = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])
        rows = np.searchsorted(found.first, hits, side="right") - 1
        edges = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            row, own = int(rows[low]), hits[low:high]
            starts, ends = (chars[x[own]] - chars[block.offsets[row]] for x in (found.starts, found.ends))
            apart = ~_overlap(known[row], starts, ends)
            known[row] += [Span(a, KINDS.index("term"), b) for a, b in zip(starts[apart].tolist(), ends[apart].tolist(), strict=True)]
            known[row].sort()


def sanitise(text: str, spans: list[Span]) -> str:
    """``text`` with entities generalised to their kind and disclosing terms removed."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done: span.start], "" if KINDS[span.kind] == "term" else f"[{KINDS[span.kind]}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
    clean: bool = False,
) -> DataFrame:
    """Personal data in every whole text and, if ``clean`` is set, the text without it.

    Returns one row per input row: the id column, the columns of ``keep``,
    ``spans`` (an array of start, end and kind, in code points, end exclusive,
    by start) and, if asked for, ``clean_text``.  A null text has no spans and
    stays null.  Statistics come from all rows; other columns are left out.
    """
    schema = docs.select(id_col, *keep).schema
    names = [f"_c{i}" for i in range(len(schema))]
    rows = docs.select(
        *[F.col(field.name).alias(name) for field, name in zip(schema, names, strict=True)], F.col(text_col).alias("text")
    )
    types = ", ".join(f"{name} {field.dataType.simpleString()}" for field, name in zip(schema, names, strict=True))
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    blocks = [terms for terms, _ in _blocks(disclosing_terms(docs, text_col), "disclosure")] or [np.zeros(0, np.uint64)]
    for number, terms in enumerate(blocks):
        first, last = number == 0, number == len(blocks) - 1

        def scan(
            batches: Iterator[pa.RecordBatch], terms: np.ndarray = terms, first: bool = first, last: bool = last
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column("text")
                for block in words.text_blocks(column):
                    part = batch.slice(block.first, block.rows)
                    known: list[list[Span]] = [[] for _ in range(block.rows)]
                    if not first:
                        known = [[Span(**x) for x in row] for row in part.column("spans").to_pylist()]
                    _add_spans(block, terms, first, known)
                    spans = pa.array([[x._asdict() for x in row] for row in known], span_type)
                    text = part.column("text")
                    if last and not clean:
                        text = pa.nulls(block.rows, pa.string())
                    elif last and any(known):
                        texts = zip(text.to_pylist(), known, strict=True)
                        text = pa.array([sanitise(x, row) if row else x for x, row in texts], pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [*[part.column(name) for name in names], text, spans], names=[*names, "text", "spans"]
                    )

        rows = rows.mapInArrow(scan, f"{types}, text string, spans array<struct<start: int, kind: int, end: int>>")
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    spans = F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), kinds[x["kind"]].alias("kind")))
    return rows.select(
        *[F.col(name).alias(field.name) for field, name in zip(schema, names, strict=True)],
        spans.alias("spans"), *[F.col("text").alias("clean_text")] * clean,
    )
