"""Manifests against a tree built node by node."""

from hashlib import sha256

from pyspark.sql import functions as F

from cardmart.llm import manifest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The top digest, and each leaf's siblings as (before, after) by level."""
    nodes, paths = [(leaf, [k]) for k, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 3):
            family = nodes[first:first + 3]
            for place, (_, below) in enumerate(family):
                for k in below:
                    paths[k].append(("".join(d for d, _ in family[:place]), "".join(d for d, _ in family[place + 1:])))
            above.append((hashed(*[d for d, _ in family]), [k for _, ks in family for k in ks]))
        nodes = above
    return nodes[0][0], paths


def leaf(row):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def test_manifest_against_a_tree_built_by_hand(spark):
    sizes = {None: 5, "": 1, "B": 81, "a": 300, "é": 82, "日": 4}
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 1
            rows.append((doc_id * 7919 % 1009, source, None if doc_id % 7 else "en", doc_id, f"text\n{doc_id} é"))
    rows += [(None, "a", None, None, None), (None, "a", None, None, ""), rows[-1]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = manifest.document_manifest(docs.repartition(7)).collect()

    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in groups}
    trees = {s: tree([leaf(r) for r in members[s]]) for s in groups}
    root, upper = tree([trees[s][0] for s in groups])
    want = sorted((leaf(r), trees[s][0], root, tuple(trees[s][1][k] + upper[g]))
                  for g, s in enumerate(groups) for k, r in enumerate(members[s]))
    assert sorted((r.leaf, r.subroot, r.root, tuple((p.before, p.after) for p in r.path)) for r in got) == want


def test_changed_rows_are_told(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                   F.lit(1).alias("n_chars"), F.col("id").cast("string").alias("text"))
    known = manifest.document_manifest(docs)
    later = docs.select("doc_id", manifest.document_leaf(F.when(F.col("doc_id") == 77, "x").otherwise(F.col("text"))).alias("leaf"))
    told = manifest.verified(known, later, "doc_id")
    assert told.count() == 500 and [r.doc_id for r in told.where("NOT verified").collect()] == [77]


def test_few_rows(spark):
    one = spark.createDataFrame([(1, None, None, 1, None)], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest.document_manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest.document_manifest(one.limit(0)).count() == 0
