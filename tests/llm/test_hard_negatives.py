"""Hard negatives against a search over all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector int, rank int, window string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2, "y") for row in rows], SCHEMA)


def all_pairs(rows, every, n_positives=5, n_negatives=3, low=50, high=95):
    rows = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in rows if i % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i, label) for i, (label, v) in rows.items() if i != a)
        same = [(-s, i) for s, i, label in scores if label == rows[a][0]][:n_positives]
        others = [(-s, i) for s, i, label in scores if label != rows[a][0]]
        for score, p in same:
            hits = [(s, i) for s, i in others if low * score <= 100 * s <= high * score][:n_negatives]
            out |= {(a, p, k + 1, i, score, s) for k, (s, i) in enumerate(hits)}
    return out


def clustered(seed, count, spread, dims=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    return [(int(i), int(rng.integers(4)), [float(x) for x in centres[i % 6] + spread * rng.normal(size=dims)]) for i in range(count)]


@pytest.mark.parametrize("spread, pass_anchors", [(0.05, 1000), (1.0, 7)])
def test_equals_all_pairs(spark, spread, pass_anchors):
    rows = clustered(3, 500, spread)
    rows += [(1000 + i, i % 3, rows[8][2]) for i in range(60)]  # many copies, so that ids decide
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [nan, 1.0]), (2030, 1, [1.0, None]), (2040, 2, [inf]),
           (None, 1, rows[1][2]), (2050, 2, []), (2060, 1, [3.0]), (-10, 1, rows[4][2])]
    found = hard_negatives.mine_hard_negatives(
        table(spark, random.Random(1).sample(rows, len(rows)) + odd + rows[:40]), F.col("vec_id") % 10 == 0, pass_anchors=pass_anchors)
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == all_pairs(rows + odd, 10)


def test_bounds_spare_most_scores_among_close_anchors():
    ids = np.arange(3_000)
    rng = np.random.default_rng(5)
    values = np.floor(256 * (rng.normal(size=(30, 16))[ids % 30] + 0.01 * rng.normal(size=(3_000, 16))))
    rows = hard_negatives.Vectors(ids, ids % 2, values)
    anchors = hard_negatives.Vectors(*(x[:300] for x in rows))
    unbounded = np.full((300, 1), np.inf)
    best = hard_negatives.BestMatches(anchors, [hard_negatives.spanning_tree(anchors.values, np.arange(300))],
                                      hard_negatives.Search(-unbounded, unbounded, 5, True))
    for at in range(0, 3_000, 500):
        best.add(hard_negatives.Vectors(*(x[at:at + 500] for x in rows)))
    assert best.n_scored < 0.25 * 300 * 1_500


def test_a_row_repeated_in_another_block_counts_once():
    rows = hard_negatives.Vectors(np.arange(9), np.zeros(9, int), np.arange(9.0)[:, None] + 1)
    unbounded = np.full((1, 1), np.inf)
    best = hard_negatives.BestMatches(hard_negatives.Vectors(*(x[:1] for x in rows)), [hard_negatives.spanning_tree(rows.values[:1], np.arange(1))],
                                      hard_negatives.Search(-unbounded, unbounded, 3, True))
    for _ in range(3):
        best.add(rows)
    assert best.ids.tolist() == [[[8, 7, 6]]]


def test_tables_without_rows_or_anchors(spark):
    rows = table(spark, clustered(1, 20, 0.1))
    for empty in (rows.limit(0), rows.where("vec_id > 0")):
        assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") == 0).count() == 0
