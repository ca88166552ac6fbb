"""Personal data, mixing, archive audits and neighbours, on made-up rows."""

import re

import numpy as np
from pyspark.sql import functions as F

from cardmart.llm import fixity, mixing, neighbours, personal_data

# Invented addresses and numbers, and published test numbers of cards and accounts.
PRIVATE = ["a@b-c.d_e@f.g a@b.c@d.e", "4111 1111 1111 1111, 4111-1111-1111-1112", "日本 x.y@z.de ☎ +49 (30) 1234-567",
           "1.2.3.4.5.6.7.8 256.1.1.1", "IBAN DE89 3704 0044 0532 0130 00", "ssn 123-45-6789 or 123-45-6789",
           "a@" * 3000, "a@b" + ".c" * 9000, "9" * 40000, None, "", "4 1 1 1 1 1 1 1 1 1 1 1-1-1-1-1"]


def test_personal_data(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(PRIVATE)], "doc_id long, text string, email int")
    got = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    for k, text in enumerate(PRIVATE):
        want = [f"email:{m.start()}:{m.end()}" for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text or "")] if k != 6 else []
        assert [s for s in got[k].spans.split(",") if s.startswith("email")] == want
    assert got[1].spans == "card:0:19" and got[2].spans.endswith("phone:14:31") and got[3].n_ip == 2
    assert got[4].spans == "iban:5:32" and got[5].spans.startswith("ssn:4:15") and got[9].spans == got[10].spans == ""
    assert got[11].spans == "card:0:31" and got[11].n_card == 1


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (k % 90), ["a", "b", "b", None][k % 4], 0) for k in range(4000)] + [(9999, None, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    plan = mixing.mix_plan(docs).toPandas()
    assert len(plan) == len(rows) and (plan.taken <= 2 * plan["size"]).all()
    by_source = plan.groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_source.target.sum() - 1.5 * plan["size"].sum()) < 1
    assert ((by_source.taken - by_source.target).abs() <= 90).all()
    assert mixing.mix(docs).count() == plan.copies.sum() and mixing.mix_plan(docs.limit(0)).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://made.up/").alias("url"),
                                     F.repeat(F.col("id").cast("string"), 300).alias("html"))
    pages = pages.union(spark.createDataFrame([(None, None, None), (7, "", "")], "page_id long, url string, html string"))
    one = fixity.archive_pages(pages, 1 << 19).persist()
    two = one.where("record_id <> 11 OR record_id IS NULL").withColumn(
        "record", F.when(F.col("record_id") == 500, F.lit(b"?")).otherwise(F.col("record")))
    found = fixity.audit(one, two).collect()
    assert sorted((r.record_id, r.problem) for r in found) == [(11, "only in first"), (500, "changed")]
    assert fixity.audit(one, one).count() == 0 and fixity.audit(one.limit(0), one.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(6000, 16)) * draw.uniform(0.5, 2, size=(6000, 1))
    vectors[50:90] = vectors[40]  # equal vectors: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(7001, None), (7002, [0.0] * 16), (7003, [float("nan")] * 16), (None, [1.0] * 16), (7004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 200 = 0")).toPandas()
    hits = 0
    for query_id, found in got.groupby("query_id"):
        score = (vectors * vectors[query_id]).sum(axis=1)
        score[query_id] = -np.inf
        best = np.lexsort((np.arange(len(score)), -score))[:20]
        hits += len(set(best) & set(found.vec_id))
        assert list(found.sort_values("rank")["rank"]) == list(range(1, 21))
    assert hits >= 0.9 * 20 * 30
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
