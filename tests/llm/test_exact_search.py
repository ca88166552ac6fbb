"""Exact search against plain Python integers."""

import math
import random

from cardmart.llm.exact_search import exact_top


def test_top_against_all_products(spark, monkeypatch):
    monkeypatch.setattr("cardmart.llm.exact_search.SHARD", 3)  # 200 shards: lists are merged in two steps
    draw = random.Random(3)
    rows = [(k, [draw.uniform(-1, 1) for _ in range(8)]) for k in range(500)]
    rows += [(k, rows[0][1]) for k in range(500, 620)]  # equal vectors: ties go to the smaller id
    rows += [(700, [1e300] * 8), (701, [-1e17] * 8), (702, [3e5, 1e5] * 4)]
    odd = [(801, None), (802, [0.5, None] * 4), (803, [math.nan] * 8), (804, [-math.inf] * 8), (None, [0.5] * 8),
           (805, [9.0]), (806, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = exact_top(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()

    whole = {k: [math.floor(min(256 * x, 1.7976931348623157e308)) for x in v] for k, v in rows}
    want = []
    for query in range(0, 701, 50):
        if query in whole:
            scores = [(max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[query], v)))), k)
                      for k, v in whole.items() if k != query]
            best = sorted(scores, key=lambda s: (-s[0], s[1]))[:5]
            want += [(query, rank, k, score) for rank, (score, k) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want


def test_few_and_repeated_rows(spark):
    rows = [(50, [1.0]), (50, [2.0]), (3, [1.0]), (3, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in exact_top(vectors, vectors.where("vec_id % 50 = 0")).orderBy("rank").collect()]
    assert got == [(50, 1, 3, 65536), (50, 2, 3, 65536)]
    assert exact_top(vectors.limit(0), vectors.limit(0)).count() == 0
