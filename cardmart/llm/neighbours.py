"""Nearest neighbours by collision counting.

Vectors are projected onto random orthogonal directions, and each direction keeps its
projections as one sorted array.  Around a query's own projection a window is opened in
every array.  A vector that lies in enough windows at once has probably a small distance.
As long as too few vectors do, all windows are widened, which is the same as hashing again
with wider buckets but needs no new index.  Vectors above the collision threshold are then
compared with the query exactly.

Largest inner products are searched as smallest distances: an extra component lifts
every vector to the length of the longest one, and is 0 for queries.

The index is cut into blocks of bounded size, each with its own sorted arrays, and
queries visit every block in groups.  A task so holds one block and one group of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbours per query.
NEAREST = 20

#: Directions, and the share of windows that a vector must lie in.
DIRECTIONS, THRESHOLD = 64, 0.62

#: Windows widen by this factor until so many vectors of a block, and such a share
#: of it, are above the threshold.
WIDEN, LEAST_VERIFIED, SHARE_VERIFIED = 1.2, 1_000, 0.2

#: Vectors of an index block (positions must fit 16 bits) and queries of a group.
BLOCK, QUERIES = 8_192, 4_096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: neither null, zero, nor with a null or
    non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def _directions(size: int, count: int) -> np.ndarray:
    random = np.random.default_rng(11)
    bases = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-count // size))]
    return np.concatenate(bases, axis=1)[:, :count]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


class SortedProjections:
    """The index of one block."""

    def __init__(self, vectors: np.ndarray, longest: float):
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self._axes = _directions(vectors.shape[1] + 1, DIRECTIONS)
        projected = (np.column_stack([vectors, lift]) @ self._axes).T
        order = projected.argsort(axis=1, kind="stable")
        self._sorted = np.take_along_axis(projected, order, axis=1)
        #: Where each vector stands in each sorted array.
        self._place = np.empty(order.shape, np.uint16)
        np.put_along_axis(self._place, order, np.arange(len(vectors), dtype=np.uint16)[None], axis=1)
        self._unit = longest / np.sqrt(vectors.shape[1] + 1)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Places of the vectors above the collision threshold."""
        count = self._place.shape[1]
        wanted = min(count, max(LEAST_VERIFIED, int(SHARE_VERIFIED * count)))
        centre, half = np.append(query, 0) @ self._axes, self._unit
        while True:
            first = [s.searchsorted(c - half) for s, c in zip(self._sorted, centre)]
            after = [s.searchsorted(c + half, "right") for s, c in zip(self._sorted, centre)]
            low, width = np.array(first, np.uint16), np.subtract(after, first)
            # Counted from the window's start, places before it wrap round to large numbers.
            inside = (self._place - low[:, None]) < width.astype(np.uint16)[:, None]
            found = np.flatnonzero(inside.sum(axis=0, dtype=np.uint8) >= THRESHOLD * DIRECTIONS)
            if len(found) >= wanted or width.min() == count:
                return found
            half *= WIDEN


def _search(nearest: int, longest: float):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if index.num_rows and queries.num_rows:
            vectors, ids = _matrix(index), index.column("vec_id").to_numpy()
            block = SortedProjections(vectors, longest)
            for query_id, query in zip(queries.column("vec_id").to_numpy(), _matrix(queries), strict=True):
                near = block.candidates(query)
                near = near[ids[near] != query_id]
                # Summed row by row, so that equal vectors get exactly equal scores.
                score = (vectors[near] * query).sum(axis=1)
                if len(near) > nearest:
                    good = score >= np.partition(score, -nearest)[-nearest]
                    near, score = near[good], score[good]
                best = np.lexsort((ids[near], -score))[:nearest]
                rows[0].append(np.full(len(best), query_id))
                rows[1].append(ids[near[best]])
                rows[2].append(score[best])
        return pa.table([np.concatenate(r) for r in rows], ["query_id", "vec_id", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` the vectors with the
    largest inner products, without those of the query's own id; ties go to the smaller id.

    Both have ``vec_id`` and ``embedding``.  Rows without an id or a usable vector take no
    part, and only vectors of equal length are compared.
    """
    def cleaned(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
            F.size("embedding").alias("_size"))

    index, asked = cleaned(vectors), cleaned(queries)
    count, longest = index.agg(F.count("*"), F.max(_norm(F.col("vector")))).first()
    blocks, groups = max(1, -(-count // BLOCK)), max(1, -(-asked.count() // QUERIES))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>"))))

    keys = ["_size", "_block", "_group"]
    found = (dealt(index, "_block", blocks, "_group", groups).groupBy(*keys)
             .cogroup(dealt(asked, "_group", groups, "_block", blocks).groupBy(*keys))
             .applyInArrow(_search(nearest, longest or 0.0), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
