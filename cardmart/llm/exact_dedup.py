"""Exact deduplication as a stateful stream.

Documents are read as a stream of digests.  The state, kept on disk by RocksDB
and saved in the shared checkpoint folder, has one entry for each digest ever seen
and never expires: how often it came, the document that stays and the file that
holds it.  A digest seen more than once is a hit, and only for hits are whole
texts compared, byte by byte, so a digest that two texts share merges nothing.

Of equal texts the one with the largest doc_id stays.  A null text counts as
empty.  Rows that share a doc_id count one by one and get the same verdict.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.common import matching, new_folder, stored, without
from cardmart.streaming.common import ROCKSDB

#: State in RocksDB, without disk space set aside in advance for every partition.  Stores are
#: closed after each batch, so that executors don't hold their memory once the index is up to date.
_STATE = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
          "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
          "spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_index(prints: str, schema, index: str, checkpoint: str, spark) -> DataFrame:
    """Take in the digests that arrived in the folder ``prints`` since the last call
    with this ``checkpoint`` and return the whole index so far:
    (digest, keep_id, locator, group_size)."""
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        seen = (spark.readStream.schema(schema).parquet(prints).groupBy("digest")
                .agg(F.max(F.struct("doc_id", "locator")).alias("kept"), F.count("*").alias("group_size")))
        # A batch that is run again after a failure replaces its own folder.
        (seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{index}/batch={n}"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    batches = spark.read.schema(seen.schema.add("batch", "long")).parquet(index)
    latest = batches.groupBy("digest").agg(F.max(F.struct("batch", "group_size", "kept")).alias("_last"))
    return latest.select("digest", "_last.kept.doc_id", "_last.kept.locator", "_last.group_size").toDF(
        "digest", "keep_id", "locator", "group_size")


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", digest(F.col("text")))
    prints = new_folder(spark, "digests")
    rows = texts.select("doc_id", "digest", sha256(F.col("text")).alias("text_sha256"),
                        F.input_file_name().alias("locator"))
    rows.write.parquet(prints)
    rows = spark.read.schema(rows.schema).parquet(prints)
    index = stored(update_index(prints, rows.schema, new_folder(spark, "index"),
                                new_folder(spark, "state"), spark), "seen").drop("locator")

    hits = matching(texts, index.where("group_size > 1").select("digest"), ["digest"])
    classes = stored(hits.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "hits")
    shared = classes.groupBy("digest").agg(F.count("*").alias("_texts")).where("_texts > 1").select("digest")

    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
               "text_sha256"]
    if shared.isEmpty():
        return rows.join(index, "digest").select(*columns)
    apart = (texts.join(shared, "digest").join(classes, ["digest", "text"])
             .withColumn("text_sha256", sha256(F.col("text"))))
    return (rows.join(index, "digest").join(shared, "digest", "left_anti").select(*columns)
            .union(apart.select(*columns)))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.  Rows are told apart by doc_id
    and text, so that a text stays although its doc_id is also that of a copy."""
    named = docs.withColumn("_row", F.concat_ws(":", "doc_id", sha256(F.coalesce("text", F.lit("")))))
    copies = stored(exact_copies(docs).where("group_size > 1")
                    .select(F.concat_ws(":", "doc_id", "text_sha256").alias("_row"), "kept"), "copies")
    repeated = stored(copies.where("kept").groupBy("_row").count().where("count > 1").select("_row"), "repeated")
    single = without(named, copies.where("NOT kept").select("_row").union(repeated), "_row")
    if not repeated.isEmpty():
        single = single.unionByName(matching(named, repeated, ["_row"]).dropDuplicates(["_row"]))
    return single.drop("_row")
