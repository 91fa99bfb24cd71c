"""Segments of users who browse and buy alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.model import SEED, finite_or_zero, model_features, standardize_features

SEGMENTS = 5
# Fits from different starting centres, of which the tightest is kept.
STARTS = 10


def behaviour_segments(features: DataFrame, k: int = SEGMENTS, starts: int = STARTS, seed: int = SEED) -> DataFrame:
    """Group the users of a feature table into ``k`` segments by k-means over their scaled features.

    Returns ``user_id`` and ``segment``, numbered from 1 in falling order of
    users.  Missing and non-finite features count as 0.  Users with equal
    features share a segment, and with fewer than ``k`` different users there
    are as many segments as those.  An empty table gives no rows.

    A few users far from all others can trap k-means in a poor grouping, so it
    starts ``starts`` times.  Every fit reads the feature table again: pass a
    stored one.
    """
    if k < 2:
        raise ValueError("at least two segments are needed")
    names = model_features(features)
    cleaned = features.select("user_id", *[finite_or_zero(F.col(n)).alias(n) for n in names])
    scaling = standardize_features(cleaned, names).collect()  # one row per feature
    if scaling[0]["mean"] is None:
        return features.sparkSession.createDataFrame([], "user_id bigint, segment int")
    scaled = cleaned.select("user_id", array_to_vector(F.array(
        *[(F.col(r.feature) - F.lit(r["mean"])) / F.lit(r["scale"]) for r in scaling])).alias("features"))
    vectors = scaled.select("features")
    fits = [KMeans(k=k, seed=seed + i, initSteps=5, maxIter=200, tol=1e-6).fit(vectors) for i in range(starts)]
    # A fit that leaves a segment empty loses to one that fills it.
    best = min(fits, key=lambda fit: (fit.summary.clusterSizes.count(0) - len(fit.summary.clusterSizes), fit.summary.trainingCost))
    sizes = best.summary.clusterSizes
    by_size = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    number = F.array(*[F.lit(by_size.index(i) + 1) for i in range(len(sizes))])
    return best.transform(scaled).select("user_id", F.get(number, F.col("prediction")).alias("segment"))


def segment_profile(features: DataFrame, segments: DataFrame) -> DataFrame:
    """What sets the segments apart: the ``users`` of each and the mean of every feature."""
    names = model_features(features)
    return (
        features.join(segments, "user_id").groupBy("segment")
        .agg(F.count(F.lit(1)).alias("users"), *[F.avg(finite_or_zero(F.col(n))).alias(n) for n in names])
        .orderBy("segment")
    )
