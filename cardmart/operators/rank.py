"""Exact competition ranks within groups, without a window over a whole group.

rank(v) = 1 + the number of the group's rows with a value strictly above v.
A window partitioned by the group would sort a large group in one task.
Instead each group's values are cut into ``buckets`` ranges at approximate
quantiles (a mergeable sketch per group), and the rank is the sum of

* the rows of all higher ranges (a running sum over at most ``buckets``
  range totals per group), and
* the rows above the value within its own range (a window over one range,
  about 1/``buckets`` of the group).

The quantiles only decide how the work is divided; the ranks are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, group: str, value: str, buckets: int = 256,
                     rank_col: str = "rank", size_col: str = "group_rows") -> DataFrame:
    """``df`` with the rank of ``value`` (descending) within ``group``, ties
    sharing a rank and leaving gaps, and the number of rows in the group.
    Rows with a NULL value are left out; a NULL group is a group of its own."""
    counts = df.groupBy(group, value).agg(F.count("*").alias("_n"))
    probes = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(F.col(group).alias("_g")).agg(
        F.percentile_approx(value, probes, 10 * buckets).alias("_bounds"))
    cut = (counts.join(bounds, counts[group].eqNullSafe(bounds["_g"]))
           .withColumn("_b", F.size(F.filter("_bounds", lambda x: x > F.col(value))))
           .drop("_bounds", "_g"))
    per_bucket = cut.groupBy(group, "_b").agg(F.sum("_n").alias("_bn"))
    by_group = Window.partitionBy(group)
    offsets = per_bucket.select(
        F.col(group).alias("_g"), F.col("_b").alias("_ob"),
        F.coalesce(F.sum("_bn").over(by_group.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_above_bucket"),
        F.sum("_bn").over(by_group).alias(size_col))
    within = Window.partitionBy(group, "_b").orderBy(F.desc(value))
    ranks = (cut.join(offsets, cut[group].eqNullSafe(offsets["_g"])
                      & (cut["_b"] == offsets["_ob"]))
             .select(F.col(group).alias("_g"), F.col(value).alias("_v"), size_col,
                     (1 + F.col("_above_bucket")
                      + F.coalesce(F.sum("_n").over(within.rowsBetween(
                          Window.unboundedPreceding, -1)), F.lit(0))).cast("long").alias(rank_col)))
    return (df.join(ranks, df[group].eqNullSafe(ranks["_g"]) & (df[value] == ranks["_v"]))
            .drop("_g", "_v"))
