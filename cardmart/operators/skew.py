"""Joins whose output concentrates on a few keys.

Adaptive execution splits a join partition when its *input* is large, but a
many-to-many join can be small on input and still explode on one key: a busy
store's thousands of transactions times its hundreds of products land in a
single task.  ``fanout_join`` measures each key's output rows (left rows x
right rows), salts the keys whose output exceeds a task's fair share of the
total, and spreads each such key over several tasks: left rows pick a salt
from a hash of their own columns, right rows are copied once per salt.  The
result is the same as the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT, _PARTS = "_fanout_salt", "_fanout_parts"


def hot_keys(left: DataFrame, right: DataFrame, key: str, tasks: int) -> DataFrame:
    """(key, parts) of the keys whose join output exceeds ``total / tasks``
    rows, with the number of tasks to spread each over.  There are fewer than
    ``tasks`` such keys, since each holds more than that share of the output."""
    lc = left.groupBy(key).agg(F.count("*").alias("_l"))
    rc = right.groupBy(key).agg(F.count("*").alias("_r"))
    fan = lc.join(rc, key).select(key, (F.col("_l") * F.col("_r")).alias("_out"))
    shares = fan.crossJoin(F.broadcast(fan.agg(F.sum("_out").alias("_total"))))
    return (shares.withColumn(_PARTS, F.ceil(F.col("_out") * tasks / F.col("_total")))
            .where(F.col(_PARTS) > 1).select(key, _PARTS))


def fanout_join(left: DataFrame, right: DataFrame, key: str, salt_cols: list[str],
                tasks: int | None = None, keep_salt: bool = False) -> DataFrame:
    """Inner equi-join on ``key`` that spreads keys with a large output.

    ``salt_cols`` are left columns whose hash picks a left row's salt; they
    should vary within a hot key (a transaction id does).  With ``keep_salt``
    the salt stays as the column ``SALT``: grouping by it, ``key`` and others
    then needs no further shuffle.
    """
    spark = left.sparkSession
    tasks = tasks or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         spark.sparkContext.defaultParallelism)
    hot = F.broadcast(hot_keys(left, right, key, tasks))
    parts = F.coalesce(_PARTS, F.lit(1).cast("long"))
    salted = left.join(hot, key, "left").withColumn(
        SALT, F.pmod(F.xxhash64(*salt_cols), parts)).drop(_PARTS)
    copied = right.join(hot, key, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop(_PARTS)
    joined = salted.join(copied, [key, SALT])
    return joined if keep_salt else joined.drop(SALT)
