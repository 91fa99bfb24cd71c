"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import words

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12

# Documents per language that the network learns from, and characters taken
# from the middle of each.
TRAIN_DOCS = 1_500
TRAIN_CHARS = 512
EPOCHS = 12

UNKNOWN = "und"

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class ByteNetwork(NamedTuple):
    """Weights: per filter width one table [tap, byte, filter] and a bias; then a softmax layer."""

    languages: tuple[str, ...]
    taps: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into windows of fixed length, the last one padded with spaces, and each window's row.

    An empty text has no window.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    rows = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = offsets[:-1][rows] + number * WINDOW
    where = begins[:, None] + np.arange(WINDOW)
    inside = where < offsets[1:][rows][:, None]
    padded = np.where(inside, data[np.where(inside, where, 0)] if len(data) else 0, ord(" "))
    return words.LOWER_ASCII[padded], rows


def _pooled(network: ByteNetwork, windows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Largest response of every filter over each window, with its position."""
    out = []
    for taps, bias in zip(network.taps, network.biases, strict=True):
        span = WINDOW - len(taps) + 1
        response = taps[0][windows[:, :span]]
        for k in range(1, len(taps)):
            response += taps[k][windows[:, k: k + span]]
        best = response.argmax(axis=1)
        out.append((np.take_along_axis(response, best[:, None], axis=1)[:, 0] + bias, best))
    return out


def window_scores(network: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """Log-probabilities of the languages for each window."""
    parts = []
    for at in range(0, len(windows), 512):
        layer = np.hstack([np.maximum(top, 0) for top in _peaks(network, windows[at: at + 512])])
        parts.append(_log_softmax(layer @ network.weights + network.bias))
    return np.concatenate(parts) if parts else np.zeros((0, len(network.languages)), np.float32)


def _peaks(network: ByteNetwork, windows: np.ndarray) -> list[np.ndarray]:
    """Largest response of every filter over each window."""
    out = []
    for taps, bias in zip(network.taps, network.biases, strict=True):
        span = WINDOW - len(taps) + 1
        response = np.take(taps[0], windows[:, :span], axis=0)
        for k in range(1, len(taps)):
            response += np.take(taps[k], windows[:, k: k + span], axis=0)
        out.append(response.max(axis=1) + bias)
    return out


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def fit_network(windows: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], epochs: int = EPOCHS) -> ByteNetwork:
    """Train on labelled windows by mini-batches with per-weight step sizes."""
    rng = np.random.default_rng(7)
    taps = tuple(rng.normal(0, 0.3, (k, 256, FILTERS)).astype(np.float32) for k in WIDTHS)
    biases = tuple(np.zeros(FILTERS, np.float32) for _ in WIDTHS)
    weights = rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    network = ByteNetwork(languages, taps, biases, weights, np.zeros(len(languages), np.float32))
    parameters = [*taps, *biases, weights, network.bias]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch / 4)
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 128)):
            gradients = _gradients(network, windows[batch], labels[batch])
            for value, square, gradient in zip(parameters, squares, gradients, strict=True):
                square += gradient * gradient
                value -= rate * gradient / np.sqrt(square)
    return network


def _gradients(network: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    pooled = _pooled(network, windows)
    layer = np.hstack([np.maximum(top, 0) for top, _ in pooled])
    error = np.exp(_log_softmax(layer @ network.weights + network.bias))
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ network.weights.T) * (layer > 0)
    tap_parts, bias_parts = [], []
    columns = np.arange(FILTERS)
    for number, (taps, (_, best)) in enumerate(zip(network.taps, pooled, strict=True)):
        own = back[:, number * FILTERS: (number + 1) * FILTERS]
        gradient = np.zeros_like(taps)
        for k in range(len(taps)):
            chars = np.take_along_axis(windows, best + k, axis=1)
            np.add.at(gradient[k], (chars, np.broadcast_to(columns, chars.shape)), own)
        tap_parts.append(gradient)
        bias_parts.append(own.sum(axis=0))
    return [*tap_parts, *bias_parts, layer.T @ error, error.sum(axis=0)]


def train_language_network(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    train_docs: int = TRAIN_DOCS,
) -> ByteNetwork:
    """Learn the languages of ``labelled``, from at most about ``train_docs`` documents of each.

    The sample is chosen by a hash of the id; each document gives
    ``TRAIN_CHARS`` characters from its middle.  Rows without a language or
    text are left out.  Raises ``ValueError`` if none remains.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("lang is not null and text is not null and text != ''")
    counts = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    if not counts:
        raise ValueError("no labelled text to learn languages from")
    languages = tuple(sorted(counts))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, train_docs / counts[lang]))])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - TRAIN_CHARS) / 2).cast("int"))
    sample = rows.where(place < shares[F.col("lang")]).select(
        "lang", F.substring("text", begin, F.lit(TRAIN_CHARS)).alias("text")
    )
    found = sample.orderBy("lang", "text").toArrow()
    windows, labels = [], []
    langs = np.searchsorted(languages, found.column("lang").to_pylist())
    at = 0
    for chunk in found.column("text").chunks:
        for block in words.text_blocks(chunk):
            own, source = text_windows(block.data, block.offsets)
            windows.append(own)
            labels.append(langs[at + block.first + source])
        at += len(chunk)
    return fit_network(np.concatenate(windows), np.concatenate(labels), languages)


def has_letter(block: words.TextBlock) -> np.ndarray:
    """For each text of a block, whether it holds a letter of any script."""
    sums = np.concatenate([[0], np.cumsum(_ASCII_LETTER[block.data])])
    found = sums[block.offsets[1:]] > sums[block.offsets[:-1]]
    for row in np.flatnonzero(~found & (np.diff(block.offsets) > 0)):
        text = block.data[block.offsets[row]: block.offsets[row + 1]].tobytes().decode("utf-8")
        found[row] = any(char.isalpha() for char in text)
    return found


def identify_languages(
    docs: DataFrame,
    network: ByteNetwork,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The likeliest language of every whole text.

    Every window of a text is scored and the log-probabilities are averaged.
    Returns one row per input row: the id column, the columns of ``keep``,
    ``lang_pred`` and ``score`` (0 to 1).  A null text, or one without a
    letter, is ``und`` with score 0.  Other columns are left out.
    """
    schema = docs.select(id_col, *keep).schema
    carried = [f"_c{i}" for i in range(len(schema))]
    rows = docs.select(
        *[F.col(field.name).alias(name) for field, name in zip(schema, carried, strict=True)], F.col(text_col).alias("text")
    )

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNKNOWN], object)
        for batch in batches:
            langs, scores = [], []
            for block in words.text_blocks(batch.column("text")):
                total = np.zeros((block.rows, len(network.languages)))
                windows, source = text_windows(block.data, block.offsets)
                np.add.at(total, source, window_scores(network, windows))
                total /= np.maximum(np.bincount(source, minlength=block.rows), 1)[:, None]
                known = has_letter(block)
                langs.append(np.where(known, total.argmax(axis=1), len(network.languages)))
                scores.append(np.where(known, np.exp(_log_softmax(total).max(axis=1)), 0.0))
            if langs:
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(name) for name in carried],
                        pa.array(names[np.concatenate(langs)], pa.string()),
                        pa.array(np.concatenate(scores), pa.float64()),
                    ],
                    names=[*carried, "lang_pred", "score"],
                )

    types = ", ".join(f"{name} {field.dataType.simpleString()}" for field, name in zip(schema, carried, strict=True))
    found = rows.mapInArrow(identify, f"{types}, lang_pred string, score double")
    return found.select(*[F.col(n).alias(f.name) for f, n in zip(schema, carried, strict=True)], "lang_pred", "score")
