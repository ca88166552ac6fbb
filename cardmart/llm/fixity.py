"""Fixity audits of web archives with Merkle trees.

An archive file holds records one behind the other.  Each record is hashed; the
records of a range of offsets make a leaf, and ranges of ranges make the levels above,
up to one root for each archive file.  Two replicas are the same if their roots
are.  Where roots differ, only the children of differing nodes are looked at, level by
level, and only records in differing leaves are compared one by one.

Ranges, not numbers of records, make the nodes: a lost record changes its own range
and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.common import stored

#: Bytes of an archive file, of a leaf's range, and child ranges of a node.
ARCHIVE_BYTES, LEAF_BYTES, CHILDREN = 64 << 20, 256 << 10, 16


def warc_record(url: Column, html: Column, record_id: Column) -> Column:
    """A WARC/1.1 resource record with this payload; nulls count as empty."""
    body = F.coalesce(html, F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
                    F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")


def archive_pages(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """(archive, offset, record_id, record): pages as WARC records, dealt by hash to
    archive files of about this size and lined up in each.  Rows that share a page_id,
    or have none, are records of their own."""
    records = pages.select(F.col("page_id").alias("record_id"),
                           warc_record(F.col("url"), F.col("html"), F.col("page_id")).alias("record"))
    # Pages without an id are told apart by content, else one archive would get them all.
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    archive = F.pmod(F.xxhash64("record_id", F.when(F.col("record_id").isNull(), F.col("record"))),
                     F.lit(max(1, -(-total // archive_bytes))))
    before = Window.partitionBy("archive").orderBy("record_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("archive", archive).select(
        "archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"),
        "record_id", "record")


def _hashed(records: DataFrame) -> DataFrame:
    """(archive, offset, record_id, size, digest), stored: all that an audit reads twice."""
    return stored(records.select("archive", "offset", "record_id", F.octet_length("record").alias("size"),
                                 F.unhex(F.sha2("record", 256)).alias("digest")), "hashed")


def _joined_digest(order: str, *parts: Column) -> Column:
    """Hash of a node's parts in order.  A node has few: its range is bounded."""
    rows = F.sort_array(F.collect_list(F.struct(order, F.concat(*parts).alias("part"))))
    whole = F.aggregate(rows, F.lit(b""), lambda all_, row: F.concat(all_, row["part"]))
    return F.unhex(F.sha2(whole, 256)).alias("digest")


def merkle_levels(hashed: DataFrame, levels: int, leaf_bytes: int = LEAF_BYTES) -> list[DataFrame]:
    """(archive, node, digest) of each level, leaves first."""
    place = F.concat(F.col("offset").cast("string"), F.lit(":"), F.col("size").cast("string"), F.lit(":")).cast("binary")
    nodes = [stored(hashed.groupBy("archive", F.floor(F.col("offset") / leaf_bytes).alias("node"))
                    .agg(_joined_digest("offset", place, F.col("digest"))), "leaves")]
    for _ in range(levels):
        lower = nodes[-1].withColumn("_child", F.col("node"))
        nodes.append(lower.groupBy("archive", F.floor(F.col("node") / CHILDREN).alias("node"))
                     .agg(_joined_digest("_child", F.col("_child").cast("string").cast("binary"), F.col("digest"))))
    return nodes


def audit(first: DataFrame, second: DataFrame, leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """(archive, offset, record_id, problem) of every record on which two replicas
    disagree: ``changed``, ``only in first`` or ``only in second``.  Both have the columns of
    ``archive_pages``; rows without an archive or offset can't be located and are left out."""
    replicas = [_hashed(r.where("archive IS NOT NULL AND offset IS NOT NULL")) for r in (first, second)]
    furthest = max(r.agg(F.max("offset")).first()[0] or 0 for r in replicas) // leaf_bytes
    levels = 0
    while furthest >= CHILDREN**levels:
        levels += 1
    trees = [merkle_levels(r, levels, leaf_bytes) for r in replicas]

    suspects = None
    for level in reversed(range(levels + 1)):
        sides = [tree[level] for tree in trees]
        if suspects is not None:
            above = suspects.withColumnRenamed("node", "_parent")
            sides = [s.withColumn("_parent", F.floor(F.col("node") / CHILDREN))
                     .join(above, ["archive", "_parent"], "left_semi").drop("_parent") for s in sides]
        one, other = sides[0], sides[1].withColumnRenamed("digest", "_other")
        suspects = (one.join(other, ["archive", "node"], "full")
                    .where(~F.col("digest").eqNullSafe(F.col("_other"))).select("archive", "node").checkpoint())

    def suspected(hashed: DataFrame, digest: str, record_id: str) -> DataFrame:
        return (hashed.withColumn("node", F.floor(F.col("offset") / leaf_bytes))
                .join(suspects, ["archive", "node"], "left_semi")
                .select("archive", "offset", F.col("digest").alias(digest), F.col("record_id").alias(record_id)))

    problem = (F.when(F.col("_b").isNull(), "only in first").when(F.col("_a").isNull(), "only in second")
               .otherwise("changed"))
    return (suspected(replicas[0], "_a", "_id").join(suspected(replicas[1], "_b", "_other_id"),
                                                     ["archive", "offset"], "full")
            .where(~F.col("_a").eqNullSafe(F.col("_b")))
            .select("archive", "offset", F.coalesce("_id", "_other_id").alias("record_id"), problem.alias("problem")))
