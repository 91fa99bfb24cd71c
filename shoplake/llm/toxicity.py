"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import words

# Labelled documents per class that the model learns from.
TRAIN_DOCS = 4_000

# Training documents that a term of the model is in, at least.
LEAST_DOCS = 4

# Deviations from chance at which the labels of a term's documents, or of those with both terms of a pair, tell
# something.  So many hardly ever come about by chance among all terms, or all pairs.
TELLING_TERM = 4.0
TELLING_PAIR = 6.0
# Terms in at least this share of the training documents are looked at in pairs too.
PAIR_SHARE = 0.02

FACTORS = 4
EPOCHS = 10

# Bytes of a word's beginning that count as a term too, so that inflected and
# compound forms share one.
STEM_BYTES = (4, 5, 6)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class FactorizationMachine(NamedTuple):
    """score = sigmoid(bias + sum of weights + sum over pairs of the dot products of their factors)."""

    terms: np.ndarray  # ascending 64-bit hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def block_terms(block: words.TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of every text of a block, and each term's row.

    Words are runs of letters, A-Z lower-cased; a word and its first bytes are
    terms.
    """
    data = words.LOWER_ASCII[block.data]
    plain = words.TextBlock(block.first, np.where(_LETTER[data], data, 0x20).astype(np.uint8), block.offsets)
    found = words.find_words(plain)
    rows = np.searchsorted(found.first, np.arange(len(found.starts)), side="right") - 1
    hashes, owners = [words.hash_ranges(plain.data, found.starts, found.ends)], [rows]
    for size in STEM_BYTES:
        long = found.ends - found.starts >= size
        starts = found.starts[long]
        hashes.append(words.hash_ranges(plain.data, starts, starts + size) ^ np.uint64(size))
        owners.append(rows[long])
    return np.concatenate(hashes), np.concatenate(owners)


def _sets(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values, by row."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[keep], rows[keep]


def _raw_scores(model: FactorizationMachine, columns: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    sums = np.zeros((count, model.factors.shape[1]))
    squares = np.zeros(count)
    linear = np.bincount(rows, model.weights[columns], count)
    own = model.factors[columns]
    for k in range(own.shape[1]):
        sums[:, k] = np.bincount(rows, own[:, k], count)
    squares = np.bincount(rows, (own * own).sum(axis=1), count)
    return model.bias + linear + 0.5 * ((sums * sums).sum(axis=1) - squares)


def telling_terms(columns: np.ndarray, rows: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Terms whose documents' labels differ from chance, alone or together with another term.

    A word can be as common in toxic texts as in others and still mark them
    next to a second word.  So common terms are also judged in pairs, and both
    terms of a pair are kept if it tells clearly more than either of them.
    """
    share = labels.mean() if len(labels) else 0.5
    spread = share * (1 - share)
    alone = np.abs(np.bincount(columns, labels[rows], len(counts)) - counts * share) / np.sqrt(counts * spread + 1)
    alone[counts < LEAST_DOCS] = 0
    kept = alone >= TELLING_TERM
    common = np.flatnonzero(counts >= max(LEAST_DOCS, PAIR_SHARE * len(labels)))
    place = np.full(len(counts), -1)
    place[common] = np.arange(len(common))
    known = place[columns] >= 0
    present = np.zeros((len(common), len(labels)), bool)
    present[place[columns[known]], rows[known]] = True
    alone, is_toxic = alone[common], labels == 1
    # Pairs of blocks of terms, so that only few columns are held as numbers at a time.
    for at in range(0, len(common), 512):
        left = present[at: at + 512].astype(np.float32)
        for other in range(at, len(common), 512):
            right = present[other: other + 512].astype(np.float32)
            both = left @ right.T
            surplus = np.abs((left * is_toxic) @ right.T - both * share) / np.sqrt(both * spread + 1)
            telling = surplus >= np.maximum(TELLING_PAIR, 1.5 * np.maximum(alone[at: at + 512, None], alone[other: other + 512]))
            kept[common[at: at + 512][telling.any(axis=1)]] = True
            kept[common[other: other + 512][telling.any(axis=0)]] = True
    return np.flatnonzero(kept)


def fit_machine(hashes: np.ndarray, rows: np.ndarray, labels: np.ndarray, positive_share: float) -> FactorizationMachine:
    """Learn from documents' term sets.

    All terms take part that tell the classes apart, alone or in a pair; see
    :func:`telling_terms`.
    ``positive_share`` is the share of label 1 among all labelled documents;
    the bias is shifted to it if the sample has another.
    """
    terms, columns, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    share = labels.mean() if len(labels) else 0.5
    kept = telling_terms(columns, rows, labels, counts)
    place = np.full(len(terms), -1)
    place[kept] = np.arange(len(kept))
    columns = place[columns]
    columns, rows = columns[columns >= 0], rows[columns >= 0]
    first = np.searchsorted(rows, np.arange(len(labels) + 1))

    rng = np.random.default_rng(11)
    prior = np.clip(positive_share, 1e-3, 1 - 1e-3)
    log_odds = np.log(prior / (1 - prior))
    drawn = np.clip(share, 1e-3, 1 - 1e-3)
    weights = np.zeros(len(kept))
    factors = rng.normal(0, 0.01, (len(kept), FACTORS))
    bias = np.array([np.log(drawn / (1 - drawn))])
    parameters = [weights, factors]
    steps = [np.full_like(p, 1e-4) for p in parameters]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            counts = first[batch + 1] - first[batch]
            own = np.repeat(np.arange(len(batch)), counts)
            at = np.arange(len(own)) + np.repeat(first[batch] - (np.cumsum(counts) - counts), counts)
            cols = columns[at]
            model = FactorizationMachine(terms, float(bias[0]), weights, factors)
            error = 1 / (1 + np.exp(-np.clip(_raw_scores(model, cols, own, len(batch)), -30, 30))) - labels[batch]
            error /= len(batch)
            sums = np.stack([np.bincount(own, factors[cols, k], len(batch)) for k in range(FACTORS)], axis=1)
            slope = error[own]
            used, inverse = np.unique(cols, return_inverse=True)
            parts = [np.bincount(inverse, slope, len(used)) + 1e-5 * weights[used]]
            pair = slope[:, None] * (sums[own] - factors[cols])
            parts.append(np.stack([np.bincount(inverse, pair[:, k], len(used)) for k in range(FACTORS)], axis=1)
                         + 1e-4 * factors[used])
            for value, square, gradient in zip(parameters, steps, parts, strict=True):
                square[used] += gradient * gradient
                value[used] -= 0.05 * gradient / np.sqrt(square[used])
            bias -= 0.5 * error.sum()
    return FactorizationMachine(terms[kept], float(bias[0] + log_odds - np.log(drawn / (1 - drawn))), weights, factors)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    train_docs: int = TRAIN_DOCS,
) -> FactorizationMachine:
    """Learn from labelled documents, at most about ``train_docs`` of each class.

    The sample is chosen by a hash of the id, and only hashed terms reach the
    Spark driver.  Labels other than 0 and 1 are left out, and an id with
    several rows counts by each.  Raises ``ValueError`` if a class is missing.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)").distinct()
    counts = {label: n for label, n in marks.groupBy("label").count().collect()}
    if len(counts) < 2:
        raise ValueError("both toxic and clean labels are needed")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("label") == 1, min(1.0, train_docs / counts[1])).otherwise(min(1.0, train_docs / counts[0]))
    # About ``train_docs`` ids per class at any input size, so the texts stay where they are.
    chosen = F.broadcast(marks.where(place < share))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("label", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.text_blocks(batch.column("text")):
                terms, owners = _sets(*block_terms(block))
                first = np.searchsorted(owners, np.arange(block.rows + 1))
                values = [terms[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                label = batch.column("label").slice(block.first, block.rows).cast(pa.int32())
                yield pa.RecordBatch.from_arrays([label, pa.array(values, pa.binary())], names=["label", "terms"])

    found = rows.mapInArrow(hashed, "label int, terms binary").toArrow().sort_by([("label", "ascending"), ("terms", "ascending")])
    is_toxic = found.column("label").to_numpy().astype(float)
    sets = [np.frombuffer(x, np.uint64) for x in found.column("terms").to_pylist()]
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets])
    hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
    del found, sets
    return fit_machine(hashes, owners, is_toxic, counts[1] / (counts[0] + counts[1]))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The probability that each whole text is toxic.

    Returns one row per input row: the id column and ``score`` (0 to 1).  A
    null or empty text has no term and gets the bias alone.  Other columns are
    left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most terms are unknown; a bit per low hash value tells them quickly.
        bits = np.uint64((1 << 22) - 1)
        maybe = np.zeros(1 << 22, bool)
        maybe[model.terms & bits] = True
        for batch in batches:
            scores = [np.zeros(0)]
            for block in words.text_blocks(batch.column("text")):
                terms, owners = block_terms(block)
                likely = maybe[terms & bits]
                terms, owners = _sets(terms[likely], owners[likely])
                columns = np.searchsorted(model.terms, terms)
                known = columns < len(model.terms)
                known[known] = model.terms[columns[known]] == terms[known]
                raw = _raw_scores(model, columns[known], owners[known], block.rows)
                scores.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.concatenate(scores), pa.float64())], names=["id", "score"]
            )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)
