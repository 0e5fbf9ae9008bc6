"""Inputs that once broke a plan: far-off dates, empty tokens, methods without a baseline."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, models, requests, sketches


def test_a_line_of_year_one_does_not_disturb_anomalies(spark):
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    counts = {m: 2 + m % 3 for m in range(0, 3000, 2)} | {700: 40, 1441: 30, 2999: 1}
    times = [start + timedelta(minutes=m, seconds=k) for m, n in counts.items() for k in range(n)]
    reqs = spark.createDataFrame([(t,) for t in times], "event_time timestamp")
    early = spark.sql("select timestamp'0001-01-01 00:00:00' as event_time")

    def expected(with_early):
        for m, c in sorted(counts.items()):
            before = [counts.get(k, 0) for k in range(m - 60, m)]
            mean = sum(before) / 60
            std = (sum(b * b for b in before) / 60 - mean * mean) ** 0.5
            if (m >= 60 or with_early) and std > 0 and (c - mean) / std > 3:
                yield start + timedelta(minutes=m), c, round(mean, 9), round(std, 9)

    for frame, with_early in ((reqs, False), (reqs.union(early), True)):
        got = requests.traffic_anomalies(frame).withColumn("minute", F.unix_seconds("minute")).collect()
        rows = sorted((r.minute, r.requests, round(r.mean, 9), round(r["std"], 9)) for r in got)
        assert rows == [(int(m.timestamp()), *rest) for m, *rest in expected(with_early)]


def test_empty_tokens_are_counted_as_distinct(spark):
    words = spark.createDataFrame([("a", ""), ("b", ""), ("b", "x")], "path string, word string")
    got = {r.path: r.est for r in sketches.distinct_rollup(words, "path", "word").collect()}
    assert got == {"a": 1, "b": 2, None: 2}


def test_distinct_counts_of_many_groups_do_not_sort_rows(spark):
    rows = spark.range(60000).selectExpr("cast(id % 300 as string) as path", "cast(id % 7000 as string) as word")
    exact = {r.path: r.n for r in rows.groupBy("path").agg(F.count_distinct("word").alias("n")).collect()} | {None: 7000}
    counts = sketches.distinct_rollup(rows, "path", "word")
    got = {r.path: r.est for r in counts.collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_distinct_counts_of_small_groups_are_exact(spark):
    rows = spark.range(30000).selectExpr("cast(id % 2000 as string) as path", "cast(id as string) as word")
    assert {r.est for r in sketches.distinct_rollup(rows, "path", "word").where("path is not null").collect()} == {15}


def test_words_in_like_company_have_like_vectors(spark):
    lines = [f"the {w} sleeps on mats" for w in ("cat", "dog")] * 8 + ["buy gold rings at noon today"] * 8 + ["alone"] * 5
    table = spark.createDataFrame([(x,) for x in lines], "value string")
    v = {r.word: r.vector for r in models.word_vectors(table).collect()}
    product = lambda a, b: sum(x * y for x, y in zip(v[a], v[b], strict=True))
    assert product("cat", "dog") == pytest.approx(1) and product("cat", "gold") < 0.9
    assert set(v["alone"]) == {0.0}


def test_regression_with_many_methods_and_no_baseline(spark):
    rows = [(f"M{i % 700}", float(i), 0.5 * i % 7) for i in range(2100)]
    table = spark.createDataFrame(rows, "method string, bytes_num double, duration_num double")
    assert models.duration_regression(table).count() == 702
    assert {r.coefficient for r in models.duration_regression(table.limit(0)).collect()} == {0.0}


def test_ranks_that_do_not_settle_raise(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        graph.pagerank(edges, edges.select(F.col("src").alias("node")), max_iter=2)
