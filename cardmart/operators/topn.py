"""First rows of each group in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_group(df: DataFrame, keys: list[str], order: list[Column | str], n: int,
                      rank_col: str = "rn") -> DataFrame:
    """Rows numbered 1..n within each key group, by ``order`` (ties must be
    broken by the caller for a deterministic result).

    Written as ``row_number() <= n`` so that the optimizer inserts a partial
    group limit before the shuffle: every task sends at most ``n`` rows per
    group, so a group holding a large share of all rows stays cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
