"""Periodic runs against a search over every period."""

import random

import numpy as np
import pytest

from shoplake.llm import periodic_runs, words
from tests.llm.texts import documents, odd_documents, prose


def every_period(own):
    """Each longest stretch of every period that is long enough, by its smallest period."""
    found = {}
    for q in range(len(own) // 3, 0, -1):
        start = 0
        for i in range(len(own) - q + 1):
            if i == len(own) - q or own[i] != own[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found[start, i + q] = q
                start = i + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapsed(own, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return [w for i, w in enumerate(own) if i not in gone]


def periodic(rng):
    """Invented texts of repeated parts, some with a word changed or nested repeats."""
    own = prose(rng.random(), rng.randrange(40), rng.choice([2, 3, 400]))
    for _ in range(rng.randrange(4)):
        part = prose(rng.random(), rng.randrange(1, 30), rng.choice([2, 5, 400]))
        part = part * rng.randrange(1, 7) + part[: rng.randrange(len(part))]
        own += part * rng.choice([1, 1, 3]) + prose(rng.random(), rng.randrange(5), 5)
        if rng.random() < 0.3:
            own[rng.randrange(len(own))] = "x"
    return own


def hashed(texts):
    lengths = np.cumsum([0, *map(len, texts)])
    return words.mix(np.array([hash(w) & (2**64 - 1) for own in texts for w in own], np.uint64)), lengths


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_over_every_period(seed):
    rng = random.Random(seed)
    texts = [periodic(rng) for _ in range(300)]
    runs = periodic_runs.find_runs(*hashed(texts))
    first = np.cumsum([0, *map(len, texts)])
    owner = np.searchsorted(first, runs.starts, side="right") - 1
    rows = list(zip((runs.starts - first[owner]).tolist(), (runs.ends - runs.starts).tolist(), runs.periods.tolist(), strict=True))
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for own, low, high in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert rows[low:high] == every_period(own), own


def test_sequences_built_to_fool_sums_are_compared_by_words():
    # Two words in the order of the parity of set bits: sums of powers are equal where the words are not.
    parity = [f"{i.bit_count() % 2}" for i in range(8192)]
    text = parity + ["a", "b", "c"] * 40 + parity[::-1]
    runs = periodic_runs.find_runs(*hashed([text]))
    assert [tuple(x) for x in zip(*runs)] == [(8192, 8192 + 120, 3)]


def test_collapsed_texts(spark):
    rng = random.Random(9)
    texts = [periodic(rng) for _ in range(80)] + [["same"] * 20_000]
    docs = documents(spark, ["\n ".join(own) + " " for own in texts])
    for row in periodic_runs.collapse_runs(docs, keep=("ids",)).collect():
        own = texts[row.doc_id]
        want = every_period(own) if len(own) < 10_000 else [(0, len(own), 1)]
        assert [tuple(run) for run in row.runs] == want and row.n_words == len(own) and row.ids == "y"
        assert row.collapsed_text.split() == collapsed(own, want)
    assert row.collapsed_text in ("same\n ", "same ")


def test_odd_rows(spark):
    rows = periodic_runs.collapse_runs(odd_documents(spark)).collect()
    assert len(rows) == 9
    assert {r.doc_id: (r.n_words, len(r.runs)) for r in rows} == {1: (0, 0), 2: (0, 0), 3: (0, 0), None: (4, 0), 4: (3, 0), 5: (60_000, 1), 6: (1, 0), 7: (0, 0)}
    assert {r.doc_id for r in rows if r.collapsed_text is None} == {1, 7}
    assert periodic_runs.collapse_runs(documents(spark, ["a"]).limit(0)).count() == 0
