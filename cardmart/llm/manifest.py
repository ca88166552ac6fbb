"""A Merkle manifest of a dataset: one root hash vouches for every row, and any
single row can be checked against it with a short proof.

The rows of a group, in order, are the leaves of a tree in which up to ``CHILDREN``
consecutive nodes have one parent; the groups' top nodes are in turn the leaves of the
tree that ends in the root.  A node covers an interval of leaf ranks.  Its ancestors are
the nodes whose intervals contain its own, and its siblings are what its parent's
interval holds besides.

``LEVELS`` levels at a time are kept in one row, a family: a bounded number of nodes with
all nodes above them up to their common ancestor.  Families are joined to the family
above by containment, so a proof is put together from few joins whose sides shrink
quickly, and no group's rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.common import stored

#: Nodes with a common parent, and levels of a family.
CHILDREN, LEVELS = 3, 4
FAMILY = CHILDREN**LEVELS


def leaf_digest(*values: Column) -> Column:
    """Hash of a row's values, each written as its UTF-8 length, a colon and its text, or as
    ``-`` if null, so that different rows never give the same input."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (with ``_group`` and ``_leaf``) with ``_rank``, counted from 0 in each group, and
    the group's ``_height``, its levels above the leaves.

    Rows are sorted in ranges, and a rank is a row's place in its range plus the sizes of
    the group's earlier ranges."""
    keys = ["_group", *order, "_leaf"]
    place = F.monotonically_increasing_id()  # the partition, then 33 bits for the row in it
    # Stored first, as finding the ranges would compute all leaves a second time.
    lined = stored(stored(rows, "leaves").repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place), "lined")
    part = F.shiftright("_place", 33)
    ranges = lined.groupBy("_group", part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy("_group")
    before = F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    widths = F.array(*[F.lit(CHILDREN**k) for k in range(39)])
    height = F.size(F.filter(widths, lambda width: width < F.col("_total")))
    ranges = (ranges.withColumn("_before", F.coalesce(before, F.lit(0)))
              .withColumn("_total", F.sum("_rows").over(group))
              .select("_group", "_part", (F.col("_before") - F.col("_first")).alias("_shift"), height.alias("_height")))
    return (lined.withColumn("_part", part).join(ranges, ["_group", "_part"])
            .withColumn("_rank", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift"))


def _families(nodes: DataFrame, level: int, row: list[str]) -> DataFrame:
    """Nodes of ``level`` gathered into families: the leaf ranks [``_low``, ``_high``) that a family
    covers, its ``_members`` in order, and ``_digests`` of each of its levels, lowest first.

    ``nodes`` has ``_group``, ``_height``, ``_rank`` (the first leaf covered), ``_leaf`` and ``row``."""
    width = CHILDREN**level * FAMILY
    members = F.sort_array(F.collect_list(F.struct("_rank", "_leaf", *row)))

    def parents(children: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(children), F.lit(CHILDREN))
        return F.transform(firsts, lambda k: F.sha2(F.array_join(F.slice(children, k, CHILDREN), ""), 256))

    own_levels = F.filter(F.array(*[F.lit(level + k) for k in range(LEVELS)]), lambda k: k < F.col("_height"))
    lowest = F.array(F.transform("_members", lambda m: m["_leaf"]))
    return (nodes.groupBy("_group", "_height", F.floor(F.col("_rank") / width).alias("_family"))
            .agg(members.alias("_members"))
            .withColumn("_digests", F.aggregate(own_levels, lowest, lambda done, _: F.concat(
                done, F.array(parents(F.element_at(done, -1))))))
            .withColumn("_low", F.col("_family") * width).withColumn("_high", F.col("_low") + width).drop("_family"))


def _siblings(digests: Column, place: Column) -> Column:
    """For each level of a family, from the member at ``place`` upwards: what its parent's
    interval holds before and after its own, as joined digests."""
    def around(nodes: Column, level: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(CHILDREN), level)).cast("int")
        first = own - own % CHILDREN
        return F.struct(F.array_join(F.slice(nodes, first + 1, own - first), "").alias("before"),
                        F.array_join(F.slice(nodes, own + 2, first + CHILDREN - 1 - own), "").alias("after"))

    return F.transform(F.slice(digests, F.lit(1), F.size(digests) - 1), around)


def _with_ancestors(families: DataFrame, above: DataFrame, level: int) -> DataFrame:
    """``families`` whose tops are nodes of ``level``, with the ``_path`` from there to the group's top.

    They are looked for only in the bucket of ranks that a family above can cover."""
    bucket = F.floor(F.col("_low") / (CHILDREN**level * FAMILY)).alias("_bucket")
    upper = above.select("_group", bucket, F.col("_low").alias("_from"), F.col("_high").alias("_to"),
                         F.col("_digests").alias("_nodes"), F.col("_path").alias("_rest"))
    place = ((F.col("_low") - F.col("_from")) / CHILDREN**level).cast("int")
    return (families.select("*", bucket).join(upper, ["_group", "_bucket"]).where("_from <= _low AND _high <= _to")
            .select(*families.columns, F.concat(_siblings(F.col("_nodes"), place), "_rest").alias("_path")))


def _tree(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Of rows with ``_group`` and ``_leaf``: the tops (``_group``, ``_top``) of the groups' trees, and
    the rows with ``_path``, the siblings on the way from each row to its group's top."""
    kept = [c for c in rows.columns if c not in ("_group", "_leaf")]
    bands = [stored(_families(_ranked(rows, order), 0, kept), "families")]
    height = bands[0].agg(F.max("_height")).first()[0] or 0
    top = F.element_at(F.element_at("_digests", -1), 1)
    while len(bands) * LEVELS < height:
        tops = bands[-1].select("_group", "_height", F.col("_low").alias("_rank"), top.alias("_leaf"))
        bands.append(stored(_families(tops, len(bands) * LEVELS, []), "families"))

    none = F.array().cast("array<struct<before:string,after:string>>")
    reached = bands[-1].withColumn("_path", none)
    for band in reversed(range(len(bands) - 1)):
        reached = _with_ancestors(bands[band], reached, (band + 1) * LEVELS)
    proven = F.transform("_members", lambda row, place: F.struct(
        "_group", row["_leaf"].alias("_leaf"), *[row[c].alias(c) for c in kept],
        F.concat(_siblings(F.col("_digests"), place), "_path").alias("_path")))
    return bands[-1].select("_group", top.alias("_top")), reached.select(F.inline(proven))


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, the digest of its group, ``root``, that of the whole dataset, and
    ``path``, the digests that lead from its leaf to the root.

    ``rows`` has a digest ``leaf``.  In each group leaves are lined up by ``order`` (nulls first; of
    equal ones the smaller leaf first), groups by name (null first).  Equal rows have a place each.
    An empty table gives no rows."""
    # A null group comes first and stays apart from every name.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    subroots, proven = _tree(rows.withColumnsRenamed({"leaf": "_leaf"}).withColumn("_group", name), [order])
    root, groups = _tree(subroots.select(F.lit("").alias("_group"), F.col("_group").alias("_name"),
                                         F.col("_top").alias("_leaf")), ["_name"])
    groups = groups.select(F.col("_name").alias("_group"), F.col("_leaf").alias("subroot"), F.col("_path").alias("_rest"))
    return (proven.join(groups, "_group").crossJoin(F.broadcast(root.select(F.col("_top").alias("root"))))
            .select(*[F.col("_leaf").alias("leaf") if c == "leaf" else F.col(c) for c in rows.columns],
                    "subroot", "root", F.concat("_path", "_rest").alias("path")))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path; another root than the
    manifest's shows that the row has changed."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One hash for a path's siblings, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def document_leaf(text: Column) -> Column:
    """The leaf of a document with this text."""
    return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)


def document_manifest(documents: DataFrame) -> DataFrame:
    """(doc_id, source, leaf, subroot, root, path) of every document; sources are the groups."""
    return manifest(documents.select("doc_id", "source", document_leaf(F.col("text")).alias("leaf")), "source", "doc_id")


def verified(manifest_rows: DataFrame, leaves: DataFrame, key: str) -> DataFrame:
    """``leaves`` (``key`` and the ``leaf`` that a later copy's row has now) with ``folded_root`` and
    ``verified``, whether the row is still the one in the manifest."""
    known = manifest_rows.select(key, "root", "path")
    return (leaves.join(known, key).withColumn("folded_root", folded_root(F.col("leaf"), F.col("path")))
            .select(*leaves.columns, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
