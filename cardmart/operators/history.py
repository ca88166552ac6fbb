"""Row history with validity intervals (slowly changing dimension, type 2).

A version is a distinct source row.  Each run compares the open versions
with the current source rows, column by column with NULL equal to NULL:
identical rows stay open untouched, open versions with no identical source
row are closed at the run time (a vanished key is closed with no extra row),
and source rows with no identical open version open at the run time.
Open versions and source rows are dealt out once by all compared columns, so no
key group is gathered in one task and each row is moved and sorted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def snapshot(history: DataFrame | None, source: DataFrame, run_ts: dt.datetime,
             compare_cols: list[str] | None = None, distinct_source: bool = False) -> DataFrame:
    """The history after one run at ``run_ts`` over the full current source.

    ``compare_cols`` (default: all source columns) decides what counts as a
    change; leaving out a load-time column keeps rows that were only
    reloaded.  Give the whole source, never a partial batch: every open
    version missing from it is closed.  ``distinct_source`` says that no source row
    repeats, so that the first run needs no search for copies.
    """
    ts = F.lit(run_ts).cast("timestamp")
    cols = compare_cols or source.columns
    opened = source.select("*", ts.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO))
    if history is None:
        return opened if distinct_source else opened.distinct()
    current = history.where(F.col(VALID_TO).isNull())
    closed = history.where(F.col(VALID_TO).isNotNull())
    rows = current.withColumn("_saved", F.lit(True)).unionByName(opened.withColumn("_saved", F.lit(False)))
    # Both windows read the same sorted rows: equal in the compared columns, and equal in all.
    alike = Window.partitionBy(*cols)
    equal = Window.partitionBy(*cols, *[c for c in source.columns if c not in cols]).orderBy("_saved")
    judged = (rows.withColumn("_copy", F.row_number().over(equal))
              .withColumn("_vanished", F.min("_saved").over(alike))
              .withColumn("_known", F.max("_saved").over(alike)))
    now = (judged.where(F.col("_saved") | (~F.col("_known") & (F.col("_copy") == 1)))
           .withColumn(VALID_TO, F.when(F.col("_vanished"), ts)))
    return closed.unionByName(now.select(*closed.columns))


def current_versions(history: DataFrame) -> DataFrame:
    """Versions valid now, without the closing column."""
    return history.where(F.col(VALID_TO).isNull()).drop(VALID_TO)


def status_transitions(history: DataFrame, run_ts: dt.datetime,
                       status: str = "status", key: str = "id") -> DataFrame:
    """(from, to) status pairs of keys that had a version closed and one
    opened at ``run_ts``, with the number of keys showing each pair."""
    ts = F.lit(run_ts).cast("timestamp")
    closed = (history.where(F.col(VALID_TO) == ts)
              .select(key, F.col(status).alias("from_status")))
    opened = (history.where(F.col(VALID_FROM) == ts)
              .select(key, F.col(status).alias("to_status")))
    return (closed.join(opened, key).distinct()
            .groupBy("from_status", "to_status").agg(F.count("*").alias("ids")))
