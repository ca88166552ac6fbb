"""Operators checked against brute-force answers on small built inputs."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardmart.operators.graph import connected_components
from cardmart.operators.sampling import stratified_sample
from cardmart.operators.skew import fanout_join
from cardmart.operators.topn import first_n_per_group
from cardmart.plans import facts
from cardmart.plans.analytics import pairs_by_set, product_pairs


def test_stratified_sample_sizes_and_seed(spark):
    data = ([("accepted", i) for i in range(30000)] + [("refused", i) for i in range(150)]
            + [(None, i) for i in range(500)])
    df = spark.createDataFrame(data, "status string, n long")
    sample = stratified_sample(df, "status", seed=42)
    counts = Counter(r.status for r in sample.rows.collect())
    assert counts == {"accepted": 300, "refused": 150, None: 200}
    def picked(rows):
        return sorted((r.status or "", r.n) for r in rows.collect())
    assert picked(stratified_sample(df, "status", seed=42).rows) == picked(sample.rows)
    assert picked(stratified_sample(df, "status", seed=43).rows) != picked(sample.rows)
    assert sample.rows.distinct().count() == sample.rows.count()


def test_fanout_join_equals_plain_join(spark):
    left = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)], "k long, t long")
    right = spark.createDataFrame([(1, p) for p in range(300)] + [(2, 0), (5, 1)], "k long, p long")
    salted = fanout_join(left, right, "k", ["t"], tasks=8)
    plain = left.join(right, "k")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_first_n_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(10)], "g long, i long")
    top = first_n_per_group(df, ["g"], [F.desc("i")], 2)
    assert sorted((r.g, r.i) for r in top.collect()) == [(g, i) for g in range(3) for i in (8, 9)]


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_link = {}
    for n, link in edges:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    nodes = list(range(1, 41))
    # A chain through cards, a star around one card, and isolated stores.
    edges = [(i, 1000 + i // 2) for i in range(1, 20)] + [(i, 5000) for i in range(25, 35)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "store long"),
                               spark.createDataFrame(edges, "store long, card long"),
                               "store", "card")
    assert {r.store: r.component for r in got.collect()} == _components(nodes, edges)


def test_product_pairs_match_brute_force(spark):
    baskets = {1: ["A", "B", "C"], 2: ["A", "B"], 3: ["C"], 4: ["B", "C", "C"]}
    rows = [(t, p, "accepted") for t, ps in baskets.items() for p in ps] + [(5, "A", "refused"),
                                                                          (5, "B", "refused")]
    df = spark.createDataFrame(rows, "transaction_id long, product_name string, "
                                     "transaction_last_status string")
    expected = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(set(items)), 2):
            expected[(a, b)] += 1
    got = {(r.name_a, r.name_b): r.transactions for r in product_pairs(df).collect()}
    assert got == dict(expected)


def test_competition_rank_matches_counting(spark):
    from cardmart.operators.rank import competition_rank
    import random
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 50 if g == "big" else 5))
            for g in ["big"] * 2000 + ["small"] * 7 + [None] * 5]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long")
    got = {r.id: (r.rank, r.group_rows) for r in competition_rank(df, "g", "v", buckets=16).collect()}
    for i, (g, v) in enumerate(rows):
        same = [w for h, w in rows if h == g]
        assert got[i] == (1 + sum(w > v for w in same), len(same))


def _pairs(baskets):
    expected = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(set(items)), 2):
            expected[(a, b)] += 1
    return dict(expected)


def test_product_pairs_with_repeated_sets(spark):
    baskets = {t: ["A", "B", "C", "D"] for t in range(1, 41)}
    baskets.update({t: ["B", "A"] for t in range(41, 50)})
    baskets.update({50: ["D"], 51: ["E", "A", "E"], 52: ["C", "D", "B", "A"]})
    rows = [(t, p, "accepted") for t, ps in baskets.items() for p in ps] + [(60, None, "accepted"),
                                                                          (60, "A", "accepted")]
    df = spark.createDataFrame(rows, "transaction_id long, product_name string, "
                                     "transaction_last_status string")
    got = {(r.name_a, r.name_b): r.transactions for r in product_pairs(df).collect()}
    assert got == _pairs(baskets)


def test_pairs_by_set_survive_colliding_signatures(spark):
    baskets = {1: ["A", "B"], 2: ["C", "D"], 3: ["A", "B"], 4: ["A", "C", "E"], 5: ["B", "D", "E"]}
    b = spark.createDataFrame([(t, p) for t, ps in baskets.items() for p in ps],
                              "transaction_id long, product_name string")
    # every set of one size gets the same signature, so different sets collide
    sigs = b.groupBy("transaction_id").count().selectExpr(
        "transaction_id", "0L as _s1", "0L as _s2", "count as _k")
    got = {(r.name_a, r.name_b): r.transactions for r in pairs_by_set(b, sigs).collect()}
    assert got == _pairs(baskets)


def test_a_busy_store_is_spread_over_tasks(spark):
    side = spark.range(2000).select(
        F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("store_id"), F.col("id").alias("transaction_id"),
        F.lit(1).alias("device_id"), F.lit(6).cast("decimal(38,0)").alias("source_amount"))
    products = side.select("store_id", F.lit(12).cast("decimal(38,0)").alias("product_total")).distinct()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = facts.fact_by_total(side.union(side), products)
        tasks = fact.where("store_id = 0").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in tasks) == 1000 and len(tasks) > 1
