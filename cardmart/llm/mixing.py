"""Mixing sources to target weights by systematic sampling.

Every document expects some number of copies, here the same for all documents
of a source: target words over present words.  The expected copies are summed up
along the source, one random offset is added, and a document is emitted once
for each whole number that the running sum crosses in it.  So the number of copies
is never off by one or more, nor is any stretch's total.  Documents are lined up by
size, which keeps the words taken close to the target as well.

A source may hold most of all documents, so the running sum is not taken in
one sorted run: documents fall into buckets by size and hash, the totals of the
buckets are summed up first, and each bucket then starts from its own total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.common import stored

#: Weights of the sources in name order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)

#: Words of the mix against words of all sources.
TOTAL_SHARE = 1.5

#: Copies of one document that the mix holds at most.
MOST_COPIES = 2.0

#: Rows that a bucket of equally sized documents has on average at most.
BUCKET_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Targets follow the weights until a source reaches ``most_copies`` times its
    size; what is over is shared again among the others.  That comes to one common level:
    each target is the smaller of its bound and level times weight.  Sources in order
    of bound over weight reach their bounds one after the other, so the
    level is found with running sums.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    bound = most_copies * F.col("source_size")
    listed = sizes.withColumn("_weight", weight).withColumn("_bound", bound)
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("_bound") / F.col("_weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("_bound").over(filled), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(
        F.sum("_weight").over(filled), F.lit(0.0))
    level = F.when(left / open_weight < F.col("_bound") / F.col("_weight"), left / open_weight)
    return (listed.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.when(F.col("_level").isNull(), F.col("_bound"))
                        .otherwise(F.least("_bound", F.col("_level") * F.col("_weight"))))
            .select("source", "source_size", "target"))


def systematic_copies(df: DataFrame, group: str, expected: str, size: str, seed: int = 7,
                      bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``df`` with ``copies``, how often systematic sampling emits each row.

    ``expected`` holds the row's expected copies, ``size`` puts rows in
    order within their ``group``.  Needs a column ``doc_id``; rows that are equal in every
    one of these are as good as each other and get their copies in any order.
    """
    group_key, salt = F.xxhash64(F.col(group).isNull(), group), F.xxhash64("doc_id", F.lit(seed))
    # Buckets of 1/8 of a doubling, cut further by hash where they hold many rows.
    binned = df.withColumns({"_group": group_key, "_bin": F.floor(8 * F.log2(1.0 + F.col(size)))})
    counts = binned.groupBy("_group", "_bin").agg(
        F.ceil(F.count("*") / bucket_rows).alias("_parts"))
    placed = binned.join(counts, ["_group", "_bin"]).withColumn("_part", F.pmod(salt, F.col("_parts")))
    bucket = ["_group", "_bin", "_part"]
    totals = placed.groupBy(*bucket).agg(F.sum(F.col(expected).cast("decimal(38,12)")).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_bin", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64("_group", F.lit(seed)), F.lit(1_000_000)) / 1e6
    starts = totals.select(*bucket, (F.coalesce(F.sum("_sum").over(before), F.lit(0))
                                     + offset.cast("decimal(7,6)")).alias("_start"))
    inside = Window.partitionBy(*bucket).orderBy(size, salt, "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    step = F.col(expected).cast("decimal(38,12)")
    end = F.col("_start") + F.col("_run")
    return (placed.join(starts, bucket).withColumn("_run", F.sum(step).over(inside))
            .withColumn("copies", (F.floor(end) - F.floor(end - step)).cast("long"))
            .drop(*bucket, "_parts", "_start", "_run"))


def mixed(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document.
    Without any words in a source its documents are taken no times."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    per_row = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sized.join(targets.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source")))
               .drop("_source").withColumn("_expected", per_row))
    return systematic_copies(planned, "source", "_expected", "size").drop("_expected")


def mix_plan(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): each document's words, those
    of its source, the source's target, and the words that the mix takes of the document."""
    return mixed(docs).select("doc_id", "size", "source_size", "target",
                              (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with every row as often as it is taken.  Rows
    that share a doc_id are each taken as often as the most taken of them."""
    copies = (mixed(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*docs.columns))
