"""Exact-size uniform samples per stratum, without a window over a stratum.

Each row gets a uniform key ``u`` from a seeded 64-bit hash of its values;
the sample of a stratum is its ``k`` rows of smallest key, which makes every
subset of size ``k`` equally likely and the draw repeatable for a seed.
Finding the k-th smallest key of a stratum holding billions of rows must not
sort the stratum in one task, so:

1. rows with ``u`` below a per-stratum bound ``q`` (a little above ``k/n``)
   are kept as candidates; if a stratum has fewer than ``k`` candidates the
   bound is raised and the step repeated (rare);
2. candidates are counted per key bucket (``B`` equal slices of ``[0, q)``);
   a running count over the bucket counts finds the bucket holding the
   k-th key and how many rows are still needed from it;
3. rows of lower buckets are taken whole; rows of that one bucket (about
   ``k/B`` of them) are ordered to take exactly the rest.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_SPAN = 2 ** 53


@dataclass
class Sample:
    rows: DataFrame
    seed: int


def uniform_key(seed: int, columns: list[str]) -> Column:
    """A value in [0, 1) from a seeded hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(_HASH_SPAN)).cast("double") / float(_HASH_SPAN)


def default_sample_size(n: Column) -> Column:
    """min(n, max(200, ceil(1% of n)))."""
    return F.least(n, F.greatest(F.lit(200).cast("long"), F.ceil(n * 0.01).cast("long")))


def stratified_sample(df: DataFrame, stratum: str, seed: int | None = None,
                      size=default_sample_size, buckets: int = 65536) -> Sample:
    """Exactly ``size(n)`` distinct rows from each stratum of ``n`` rows
    (NULL is a stratum of its own).  Rows should be distinct; equal rows
    share a key.  Returns the rows and the seed used (random when None)."""
    seed = secrets.randbits(31) if seed is None else int(seed)
    cols = df.columns
    keyed = df.withColumn("_u", uniform_key(seed, cols))
    strata = (df.groupBy(F.col(stratum).alias("_s")).agg(F.count("*").alias("_n"))
              .withColumn("_k", size(F.col("_n"))))

    def on_stratum(left: DataFrame, right: DataFrame) -> Column:
        return left[stratum].eqNullSafe(right["_s"])

    slack = 8.0
    while True:
        bounds = strata.withColumn(
            "_q", F.least(F.lit(1.0), (F.col("_k") + slack * F.sqrt("_k") + 64) / F.col("_n")))
        cand = (keyed.join(bounds.select("_s", "_k", "_q"), on_stratum(keyed, bounds))
                .where(F.col("_u") < F.col("_q")))
        short = (cand.groupBy("_s", "_k", "_q").agg(F.count("*").alias("_c"))
                 .where((F.col("_c") < F.col("_k")) & (F.col("_q") < 1.0)).limit(1).collect())
        if not short:
            break
        slack *= 4

    cand = cand.withColumn(
        "_b", F.least(F.floor(F.col("_u") / F.col("_q") * buckets), F.lit(buckets - 1)))
    hist = cand.groupBy("_s", "_k", "_b").agg(F.count("*").alias("_c"))
    hist = hist.withColumn("_cum", F.sum("_c").over(
        Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    cut = (hist.where(F.col("_cum") >= F.col("_k"))
           .groupBy("_s").agg(F.min(F.struct("_b", "_cum", "_c", "_k")).alias("_x"))
           .select(F.col("_s").alias("_cs"), F.col("_x._b").alias("_cb"),
                   (F.col("_x._k") - (F.col("_x._cum") - F.col("_x._c"))).alias("_need")))
    marked = cand.join(cut, cand["_s"].eqNullSafe(cut["_cs"]))
    whole = marked.where(F.col("_b") < F.col("_cb"))
    edge = marked.where(F.col("_b") == F.col("_cb"))
    edge = (edge.withColumn("_r", F.row_number().over(
        Window.partitionBy("_s").orderBy("_u", *cols)))
            .where(F.col("_r") <= F.col("_need")))
    rows = reduce(DataFrame.unionByName, [whole.select(*cols), edge.select(*cols)])
    return Sample(rows, seed)
