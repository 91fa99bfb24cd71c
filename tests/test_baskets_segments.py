"""Products bought together, and segments of users."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import silver_frame
from shoplake.operators import baskets, segments
from shoplake.operators.features import FEATURE_NAMES
from shoplake.plans import jobs, queries
from shoplake.sources.tables import read_table


def test_companions_equal_counting_by_hand(spark):
    rng = np.random.default_rng(3)
    rows = [(int(u), int(p), "purchase", None, "2024-01-01 10:00:00") for u, p in zip(rng.zipf(1.5, 600) % 40, rng.zipf(1.4, 600) % 25)]
    rows += [(1, p, "purchase", 1.0, "2024-01-02 10:00:00") for p in range(30)]    # buys everything
    rows += [(2, None, "purchase", 1.0, "2024-01-01 10:00:00"), (2, 99, "view", 0.0, "2024-01-01 10:00:00"),
             (77, 98, "purchase", 1.0, "2024-01-01 10:00:00")]
    bought = defaultdict(set)
    for user, product, kind, *_ in rows:
        if kind == "purchase" and product is not None:
            bought[user].add(product)
    buyers = Counter(p for own in bought.values() for p in own)
    common = Counter(pair for own in bought.values() for pair in itertools.permutations(own, 2))
    want = []
    for product in buyers:
        ranked = sorted((-n, buyers[b], b) for (a, b), n in common.items() if a == product)[:4]
        want += [(product, i + 1, b, -n) for i, (n, _, b) in enumerate(ranked)]
    silver = silver_frame(spark, rows)
    for block in (3, 500):
        found = [tuple(r) for r in baskets.bought_together(silver, k=4, block=block).collect()]
        assert sorted(found) == sorted(want)
    assert baskets.bought_together(silver.limit(0)).count() == 0


def features_of(spark, vectors):
    """A feature table whose first features are given and whose others are 0."""
    rest = [0.0] * (len(FEATURE_NAMES) - len(vectors[0])) if vectors else []
    schema = "user_id bigint, " + ", ".join(f"{name} double" for name in FEATURE_NAMES)
    return spark.createDataFrame([(i, *v, *rest) for i, v in enumerate(vectors)], schema)


def test_segments_are_full_and_numbered_by_size(spark):
    groups = [(0.0, 0.0)] * 9 + [(50.0, float("nan"))] * 5 + [(0.0, 80.0)] * 3
    found = {r.user_id: r.segment for r in segments.behaviour_segments(features_of(spark, groups), k=3).collect()}
    assert [found[i] for i in range(17)] == [1] * 9 + [2] * 5 + [3] * 3
    fewer = segments.behaviour_segments(features_of(spark, groups), k=5).collect()
    assert {r.segment for r in fewer} == {1, 2, 3}
    six = segments.behaviour_segments(features_of(spark, [(float(i), 0.0) for i in range(6)]), k=5).collect()
    assert {r.segment for r in six} == {1, 2, 3, 4, 5}
    assert segments.behaviour_segments(features_of(spark, []), k=3).count() == 0
    with pytest.raises(ValueError):
        segments.behaviour_segments(features_of(spark, groups), k=1)


def spread(x, labels, k):
    return sum(((x[labels == s] - x[labels == s].mean(axis=0)) ** 2).sum() for s in range(1, k + 1))


def test_segments_are_tight_and_settled(spark, small_dir, tmp_path):
    table = queries.build_user_features(spark, small_dir)
    stored = jobs.behaviour_segments(table, str(tmp_path))
    rows = table.join(stored, "user_id").select("segment", *FEATURE_NAMES).toPandas()
    assert len(rows) == table.count()
    labels, x = rows.pop("segment").to_numpy(), np.nan_to_num(rows.to_numpy(dtype=float))
    scale = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(scale == 0, 1, scale)
    own = spread(x, labels, 5)
    rng, best = np.random.default_rng(1), own

    def nearest(centres):
        return ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1) + 1

    means = lambda of: np.array([x[of == s].mean(axis=0) if (of == s).any() else x[rng.integers(len(x))] for s in range(1, 6)])
    assert spread(x, nearest(means(labels)), 5) >= 0.999 * own
    for _ in range(100):
        centres = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(40):
            centres = means(nearest(centres))
        best = min(best, spread(x, nearest(centres), 5))
    assert own <= 1.1 * best
    profile = read_table(spark, str(tmp_path / "segment_profile")).orderBy("segment").collect()
    assert [r.users for r in profile] == sorted(np.bincount(labels)[1:], reverse=True)
    for row in profile:
        assert row.total_events == pytest.approx(rows.total_events[labels == row.segment].mean())
