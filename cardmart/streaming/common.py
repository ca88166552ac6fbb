"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmart.schemas import RAW_TRANSACTION

#: Size of the files that a micro-batch takes: enough to make its fixed cost and the reading of saved
#: tables small next to its work.  A larger file makes a batch of its own.
BATCH_BYTES = 1 << 30

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (such as seen rows) in RocksDB on local
    disk instead of executor memory; snapshots still go to the checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, ROCKSDB)


def transaction_stream(spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """Raw transaction rows from Parquet files arriving in a folder, so many bytes of them in a
    batch.  With None, a batch takes all files that are there."""
    reader = spark.readStream.schema(RAW_TRANSACTION).option("recursiveFileLookup", "true")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder).select(*RAW_TRANSACTION.fieldNames())


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def late_rows(query: StreamingQuery) -> int:
    """Rows that a query's latest batches dropped because they came behind the watermark."""
    return sum(operator["numRowsDroppedByWatermark"]
               for progress in query.recentProgress for operator in progress["stateOperators"])
