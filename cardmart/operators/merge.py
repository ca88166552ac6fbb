"""Keyed merges of a batch into a table (upsert), for tables without MERGE.

A merge is a left-anti join of the target with the batch's keys followed by
a union with the batch: matched rows are replaced, new rows inserted, the
rest kept.  NULL keys never match, so target rows with a NULL key stay.
Replaying the same batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    pass


def merge_upsert(target: DataFrame, batch: DataFrame, keys: list[str], *,
                 add_new_columns: bool = True, unique_batch_keys: bool = False) -> DataFrame:
    """Replace target rows whose key occurs in the batch by the batch rows.

    ``add_new_columns``: columns only the batch has are added to the table,
    NULL in the rows kept from the target; otherwise they are dropped.  A
    target column the batch lacks is NULL in the batch rows.  No column is
    ever removed.  ``unique_batch_keys`` raises when a key repeats within
    the batch (one extra grouped pass over the batch).
    """
    if unique_batch_keys:
        dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"batch repeats key {dup[0].asDict()}")
    if not add_new_columns:
        batch = batch.select([c for c in batch.columns if c in target.columns])
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)
