"""Exact nearest vectors by tiled matrix products.

Vectors are dealt to shards and queries to blocks.  A task multiplies one block with one
shard, tile by tile, and keeps only each query's best rows of the shard.  These short lists
are then merged like a tree: those of ``MERGED`` shards at a time become one, until a single
list per query is left.

Components are whole numbers, so scores are exact and don't depend on how the work is cut.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Best vectors per query, and the steps per unit of a component.
BEST, STEPS = 5, 256

#: Vectors of a shard, queries of a block, queries multiplied at once, and lists merged at once.
SHARD, BLOCK, TILE, MERGED = 8_192, 4_096, 256, 64

#: Sums up to here are exact in double precision, in which matrices are multiplied fastest.
_EXACT = 2.0**53


def quantised(table: pa.Table, steps: int) -> np.ndarray:
    """A row per vector: components times ``steps``, rounded down, as whole doubles."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    largest = np.finfo(np.float64).max
    with np.errstate(over="ignore"):
        return np.clip(np.floor(flat * float(steps)), -largest, largest).reshape(table.num_rows, -1)


def products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors without any rounding.  Those beyond a long's range
    become its smallest or largest value."""
    if np.abs(queries).max() * np.abs(shard).max() * queries.shape[1] < _EXACT:
        return (queries @ shard.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    limits = np.iinfo(np.int64)
    return np.clip(whole(queries) @ whole(shard).T, int(limits.min), int(limits.max)).astype(np.int64)


def _search(best: int, steps: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def search(key: tuple, shard: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if shard.num_rows and queries.num_rows:
            ids, vectors = shard.column("vec_id").to_numpy(), quantised(shard, steps)
            asking, wanted = queries.column("vec_id").to_numpy(), quantised(queries, steps)
            most = min(best, len(ids))
            for start in range(0, len(asking), TILE):
                tile = products(wanted[start:start + TILE], vectors)
                own = asking[start:start + TILE, None] == ids
                tile[own] = np.iinfo(np.int64).min
                least = np.partition(tile, -most, axis=1)[:, -most]
                for row, query_id in enumerate(asking[start:start + TILE]):
                    near = np.flatnonzero((tile[row] >= least[row]) & ~own[row])
                    near = near[np.lexsort((ids[near], -tile[row, near]))[:best]]
                    found.append(np.stack([np.full(len(near), query_id), ids[near], tile[row, near]]))
        rows = np.concatenate(found, axis=1)
        return pa.table([*rows, np.full(rows.shape[1], key[1].as_py())], ["query_id", "vec_id", "score", "shard"])
    return search


def exact_top(vectors: DataFrame, queries: DataFrame, best: int = BEST, steps: int = STEPS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` the ``best`` vectors by inner product
    of the quantised components, without those of the query's own id; ties go to the smaller id.

    Both have ``vec_id`` and ``embedding``.  Rows take no part if their id or vector is null or a
    component is null, NaN or infinite; only vectors of equal length are compared.  Of query rows
    that share an id, the one with the smallest vector asks; as candidates all of them count."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def cleaned(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & finite).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))

    candidates, asking = cleaned(vectors), cleaned(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards, blocks = max(1, -(-candidates.count() // SHARD)), max(1, -(-asking.count() // BLOCK))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn("_size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>"))))

    keys = ["_size", "_shard", "_block"]
    lists = (dealt(candidates, "_shard", shards, "_block", blocks).groupBy(*keys)
             .cogroup(dealt(asking, "_block", blocks, "_shard", shards).groupBy(*keys))
             .applyInArrow(_search(best, steps), "query_id long, vec_id long, score long, shard long"))
    while True:
        shards = -(-shards // MERGED)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGED))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
