"""Nearest neighbours by cosine, with one vantage-point tree per shard.

For vectors of length one, the largest cosine is the smallest Euclidean
distance, which obeys the triangle inequality.  A node of a tree has a vantage
point and splits the other points by their distance to it, at the median.  A
search leaves out a side that the inequality rules out: all of its points are
farther away than the neighbours found so far.  ``factor`` relaxes this: the
distance still allowed counts only ``factor`` times, so that 1 searches
exactly and less prunes more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annospark.llm.common import saved


# Equal vectors can get cosines that differ in the last bits; they still count as equal.
_DIGITS = 12


class VantagePointTree:
    """Tree over rows of unit vectors with their ids; leaves hold at most ``leaf`` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 128):
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        distance = _distance(self.vectors[rows], self.vectors[rows[:1]])[:, 0]
        order = np.argsort(distance[1:], kind="stable") + 1
        half = len(order) // 2
        near, far = order[:half], order[half:]
        # Bounds of both sides' distances from the vantage point.
        bounds = distance[near[0]], distance[near[-1]], distance[far[0]], distance[far[-1]]
        return rows[0], bounds, self._node(rows[near]), self._node(rows[far])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest rows of each query but itself (-1 and -inf, if there are fewer)."""
        best = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), -1)

        def look(rows: np.ndarray, active: np.ndarray) -> None:
            cosine = queries[active] @ self.vectors[rows].T
            cosine[ids[active][:, None] == self.ids[rows][None]] = -np.inf
            score = np.concatenate((best[active], cosine), axis=1)
            names = np.concatenate((found[active], np.broadcast_to(self.ids[rows], cosine.shape)), axis=1)
            order = np.lexsort((names, -np.round(score, _DIGITS)))[:, :k]
            best[active] = np.take_along_axis(score, order, 1)
            found[active] = np.where(np.isneginf(best[active]), -1, np.take_along_axis(names, order, 1))

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                look(node, active)
                return
            vantage, (near0, near1, far0, far1), near, far = node
            look(np.array([vantage]), active)
            distance = _distance(queries[active], self.vectors[[vantage]])[:, 0]
            inner = distance < (near1 + far0) / 2
            for first in (True, False):  # the side on which a query lies comes first
                for side, low, high, here in ((near, near0, near1, inner), (far, far0, far1, ~inner)):
                    reach = np.sqrt(np.maximum(0, 2 - 2 * best[active, -1])) * factor + 1e-6
                    gap = np.maximum(low - distance, distance - high)
                    if (at := (here == first) & (gap <= reach)).any():
                        visit(side, active[at])

        if len(self.ids) and len(ids):
            visit(self.root, np.arange(len(ids)))
        return found, best


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 0.8, shard_rows: int = 65_536,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the cosine in double precision; equal scores rank by smaller
    id.  A query does not find rows with its own id.  With fewer than ``k``
    other rows it gets them all.  Rows without an id, and vectors that are
    null, zero, or hold null or non-finite numbers, take no part; rows that
    repeat an id count once.  Only vectors of equal length are compared.

    Shards hold about ``shard_rows`` rows, or fewer as long as the session has
    cores without one.  Every query meets every shard: its rows are dealt to them, sorted behind the shard's own, and searched in
    blocks while they stream past the tree.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).dropDuplicates(["id"]))

    points = saved(usable(vectors), "nearest")
    rows = points.count()
    shards = max(1, math.ceil(rows / shard_rows), min(2 * queries.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / 4096)))
    own = points.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("kind", F.lit(0))
    asked = (usable(queries).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .withColumn("kind", F.lit(1)))
    dealt = (own.union(asked).withColumn("shard", F.size("v") * F.lit(shards) + F.col("part"))
             .select("shard", "kind", "id", "v")
             .repartition(shards, "shard").sortWithinPartitions("shard", "kind", "id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            which, kind = batch.column("shard").to_numpy(), batch.column("kind").to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(which) != 0) | (np.diff(kind) != 0)) + 1).tolist(), len(which)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if which[a] != shard:
                    shard, parts, tree = which[a], [], None
                ids = batch.column("id").to_numpy()[a:b]
                rows = batch.column("v").slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                rows = rows / np.abs(rows).max(axis=1, keepdims=True)
                rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                if kind[a] == 0:
                    parts.append((ids, rows))
                    continue
                if parts and tree is None:
                    tree = VantagePointTree(*(np.concatenate(x) for x in zip(*parts)))
                if tree is None:
                    continue
                for c in range(0, len(ids), 1024):
                    found, score = tree.search(ids[c:c + 1024], rows[c:c + 1024], k, factor)
                    there = found >= 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.broadcast_to(ids[c:c + 1024, None], found.shape)[there]), pa.array(found[there]),
                         pa.array(score[there])], ["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", _DIGITS)), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

