import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import topk


@pytest.mark.parametrize("spread", [1, 30, 2000])
def test_matches_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 150)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(6)]) for i in range(900)]
    rows += [(1000, []), (1001, [0] * 6), (1002, [5] * 3), (1100, rows[0][1]), (1101, rows[0][1])]
    vectors = spark.createDataFrame([*rows, (None, [1] * 6), (1200, None)], "vec_id long, vector array<bigint>")
    got = {}
    for r in topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, 10).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    want = {
        i: sorted(((j, product(q, v)) for j, v in rows if j != i), key=lambda x: (-x[1], x[0]))[:10]
        for i, q in rows if i % 50 == 0
    }
    assert got == want


def test_few_rows_and_odd_components(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.0001]), (1, [1.0, 1.0]), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [inf, 1.0]), (5, None)]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>").where(topk.finite(F.col("v")))
    vectors = table.select("vec_id", topk.scaled(F.col("v")).alias("vector"))
    assert [tuple(r) for r in topk.top_k(vectors.where("vec_id = 0"), vectors, 10).collect()] == [(0, 1, 1, 512 * 1024 - 1024)]
    assert topk.top_k(vectors.limit(0), vectors.limit(0), 10).count() == 0


def test_repeated_queries_are_asked_once(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 0]), (1, [3, 0]), (2, [0, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    got = topk.top_k(vectors.where("vec_id = 0"), vectors, 10).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 2)]
