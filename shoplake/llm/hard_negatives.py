"""Hard negatives for contrastive training, exact, by score bounds along a tree of anchors.

For two anchors a and p and any candidate c, the scores <a, c> and <p, c>
differ by at most |a - p| |c|.  So once candidates are scored against one
anchor, they have bounds for its neighbours.  Anchors are joined by a spanning
tree of short edges; going down the tree, only candidates whose bounds reach
into the window of scores that an anchor looks for are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

# Anchors searched for in one pass over all rows, and those joined by one tree.
PASS_ANCHORS = 32_768
TREE_ANCHORS = 1_024
# Candidates compared at once.
CANDIDATES = 8_192

_NO_ID = np.iinfo(np.int64).max


class Vectors(NamedTuple):
    """Rows with a vector of whole numbers, one row per id."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


class Tree(NamedTuple):
    """Anchors in an order in which parents come first; the root has itself as parent."""

    anchors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


class Search(NamedTuple):
    """What each anchor looks for: the ``best`` highest scores in each of its windows.

    Window w of anchor a goes from lows[a, w] to highs[a, w], both included.
    Candidates have the anchor's label if ``same_label``, else another one.
    """

    lows: np.ndarray
    highs: np.ndarray
    best: int
    same_label: bool


def whole_vectors(table: pa.Table | pa.RecordBatch, scale: int) -> Vectors:
    """Vectors as floor(scale * component); shorter ones are filled up with zeros.

    Of rows with equal ids the one with the smallest label and vector stays.
    """
    lists = table.column("vector")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.zeros((len(sizes), sizes.max(initial=0)))
    values[np.arange(values.shape[1]) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    ids, labels = (table.column(name).to_numpy() for name in ("id", "label"))
    order = np.argsort(ids, kind="stable")
    if len(ids) and (np.diff(ids[order]) == 0).any():
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], values[i].tolist())))
    order = order[np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0]
    return Vectors(ids[order], labels[order], values[order])


def spanning_tree(values: np.ndarray, anchors: np.ndarray) -> Tree:
    """The shortest spanning tree over some anchors' vectors, in depth-first order."""
    own = values[anchors]
    squares = (own * own).sum(axis=1)
    size = len(own)
    best, parent = np.full(size, np.inf), np.zeros(size, np.int64)
    left, children = np.ones(size, bool), [[] for _ in range(size)]
    node = 0
    for _ in range(size - 1):
        left[node] = False
        distance = squares + squares[node] - 2 * (own @ own[node])
        closer = left & (distance < best)
        best[closer], parent[closer] = distance[closer], node
        node = int(np.argmin(np.where(left, best, np.inf)))
        children[parent[node]].append(node)
    order, waiting = [], [0] * bool(size)
    while waiting:
        order.append(waiting.pop())
        waiting += children[order[-1]]
    order = np.array(order, np.int64)
    edges = np.sqrt(((own[order] - own[parent[order]]) ** 2).sum(axis=1))
    return Tree(anchors[order], anchors[parent[order]], edges)


class BestMatches:
    """The best candidates so far of every anchor and window."""

    def __init__(self, anchors: Vectors, trees: list[Tree], search: Search):
        self.anchors, self.trees, self.search = anchors, trees, search
        shape = (*search.lows.shape, search.best)
        self.scores, self.ids = np.full(shape, -np.inf), np.full(shape, _NO_ID)
        self.n_scored = 0

    def add(self, rows: Vectors) -> None:
        """Compare a block of candidates with all anchors."""
        width = min(rows.values.shape[1], self.anchors.values.shape[1])
        values = np.ascontiguousarray(rows.values[:, :width])
        # Rounding of the edges must not cut a bound short.
        norms = np.sqrt((values * values).sum(axis=1)) * (1 + 1e-9)
        for tree in self.trees:
            bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            users = dict(zip(*np.unique(tree.parents, return_counts=True), strict=True))
            for anchor, parent, edge in zip(tree.anchors.tolist(), tree.parents.tolist(), tree.edges.tolist(), strict=True):
                if parent in bounds:
                    reach = edge * norms + 1e-6
                    low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                else:
                    low, high = np.full(len(norms), -np.inf), np.full(len(norms), np.inf)
                users[parent] -= 1
                if not users[parent]:
                    bounds.pop(parent, None)
                self._match(anchor, rows, values, low, high)
                if users.get(anchor):
                    bounds[anchor] = low, high

    def _match(self, anchor: int, rows: Vectors, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        search = self.search
        least = np.maximum(search.lows[anchor], self.scores[anchor, :, -1])
        most = search.highs[anchor]
        open_ = np.flatnonzero(least <= most)
        if not len(open_):
            return
        wanted = (rows.labels == self.anchors.labels[anchor]) == search.same_label
        wanted &= rows.ids != self.anchors.ids[anchor]
        for window in open_[np.isinf(self.scores[anchor, open_, -1])].tolist():
            # Candidates that are sure to lie in the window show how good a match must be.
            sure = low[wanted & (low >= least[window]) & (high <= most[window])]
            if len(sure) >= search.best:
                least[window] = max(least[window], np.partition(sure, -search.best)[-search.best])
        near = np.flatnonzero(wanted & (high >= least[open_].min()) & (low <= most[open_].max()))
        if not len(near):
            return
        target = self.anchors.values[anchor, : values.shape[1]]
        scores = values[near] @ target if 3 * len(near) < len(values) else (values @ target)[near]
        low[near] = high[near] = scores
        self.n_scored += len(near)
        for window in open_.tolist():
            hits = near[inside := (scores >= least[window]) & (scores <= most[window])]
            if len(hits):
                found = np.concatenate([self.scores[anchor, window], scores[inside]])
                ids = np.concatenate([self.ids[anchor, window], rows.ids[hits]])
                order = np.lexsort((ids, -found))
                # A row repeated in another block stands next to itself.
                repeated = (ids[order[1:]] == ids[order[:-1]]) & (ids[order[1:]] != _NO_ID)
                first = order[np.append(True, ~repeated)][: search.best]
                self.scores[anchor, window], self.ids[anchor, window] = found[first], ids[first]

    def table(self) -> pa.RecordBatch:
        """One row per match: the anchor's id, the window's number, the candidate's id and the score."""
        anchor, window, place = np.nonzero(self.ids != _NO_ID)
        at = anchor, window, place
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors.ids[anchor]), pa.array(window), pa.array(self.ids[at]), pa.array(self.scores[at].astype(np.int64))],
            names=["anchor_id", "window", "id", "score"],
        )


def _find(rows: DataFrame, anchors: Vectors, trees: list[Tree], search: Search, scale: int) -> DataFrame:
    """The best matches of all anchors among all rows, with their rank in each window."""
    task = rows.sparkSession.sparkContext.broadcast((anchors, trees, search))  # at most PASS_ANCHORS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(*task.value)
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATES):
                best.add(whole_vectors(batch.slice(at, CANDIDATES), scale))
        yield best.table()

    found = rows.mapInArrow(compare, "anchor_id long, window long, id long, score long").distinct()
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.best)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    pass_anchors: int = PASS_ANCHORS,
) -> DataFrame:
    """For every anchor and positive, the closest rows of other labels that are not too close.

    Scores are inner products of the vectors floor(scale * component), exact up
    to 2^53; shorter vectors count as filled up with zeros.  An anchor's
    positives are the ``n_positives`` best rows of its label, itself left out.
    A negative of a positive scores from ``window[0]`` to ``window[1]`` percent
    of it, bounds included; the ``n_negatives`` best are returned, ties by the
    smaller id: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part.  Ids and labels must be integers, and ids unique;
    exact repeats of a row do no harm.  Every row is compared with every
    anchor, which are searched for in passes of about ``pass_anchors``; vectors
    are never shuffled.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null").where(~bad)
    chosen, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    passes = -(-chosen.count() // pass_anchors)
    found = None
    for number in range(max(passes, 1)):
        part = F.pmod(F.xxhash64("id"), F.lit(max(passes, 1))) == number
        anchors = whole_vectors(chosen.where(part).toArrow(), scale)
        # Anchors of one label lie closer together.
        by_label = np.lexsort((anchors.ids, anchors.labels))
        trees = [spanning_tree(anchors.values, by_label[at: at + TREE_ANCHORS]) for at in range(0, len(by_label), TREE_ANCHORS)]
        everything = np.full((len(anchors.ids), 1), np.inf)
        positives = _find(rows, anchors, trees, Search(-everything, everything, n_positives, True), scale).toArrow()

        place = np.searchsorted(anchors.ids, positives.column("anchor_id").to_numpy()), positives.column("rank").to_numpy() - 1
        ids = np.full((len(anchors.ids), n_positives), _NO_ID)
        scores = np.zeros(ids.shape, np.int64)
        ids[place], scores[place] = positives.column("id").to_numpy(), positives.column("score").to_numpy()
        known = ids != _NO_ID
        lows = np.where(known, -(-window[0] * scores // 100), np.inf)
        highs = np.where(known, window[1] * scores // 100, -np.inf)
        negatives = _find(rows, anchors, trees, Search(lows, highs, n_negatives, False), scale)

        pairs = positives.select(["anchor_id", "rank", "id", "score"]).rename_columns(["anchor_id", "_place", "positive_id", "positive_score"])
        pairs = rows.sparkSession.createDataFrame(pairs).withColumn("window", F.col("_place").cast("long") - 1).drop("_place")
        one = stored(negatives.join(pairs, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ), "hard-negatives")
        found = one if found is None else found.unionByName(one)
    return found
