"""Models and graph: least squares and PageRank against numpy."""

import numpy as np

from quarry.operators import graph, models


def test_duration_regression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    methods = rng.choice(["GET", "POST", "get", "PUT"], 300)
    b = rng.integers(0, 50000, 300).astype(float)
    y = 0.01 + 0.003 * np.log1p(b) + (methods == "POST") * 0.05 + rng.normal(0, 0.001, 300)
    rows = [(m, float(bb), float(yy)) for m, bb, yy in zip(methods, b, y)]
    df = spark.createDataFrame(rows, "method string, bytes_num double, duration_num double")
    got = {r.feature: r.coefficient for r in models.duration_regression(df).collect()}
    others = sorted(set(methods) - {"GET"})
    X = np.column_stack([np.ones(300), np.log1p(b)] + [(methods == m).astype(float) for m in others])
    coef = np.linalg.lstsq(X, y, rcond=None)[0]
    want = dict(zip(["intercept", "log1p_bytes"] + [f"method={m}" for m in others], coef))
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "a", 1.0), ("b", "a", 3.0)]
    nodes = ["a", "b", "c", "d"]  # d is dangling and isolated
    e = spark.createDataFrame(edges, "src string, dst string, w double")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.rank for r in graph.pagerank(e, n).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    M = np.zeros((4, 4))
    out = {}
    for s, d, w in edges:
        M[idx[d], idx[s]] += w
        out[s] = out.get(s, 0) + w
    for s, tot in out.items():
        M[:, idx[s]] /= tot
    r = np.full(4, 0.25)
    for _ in range(500):
        dangling = sum(r[idx[x]] for x in nodes if x not in out)
        r = 0.15 / 4 + 0.85 * (M @ r + dangling / 4)
    assert abs(sum(got.values()) - 1) < 1e-8
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-8


def test_clusters_are_fitted_on_stored_profiles(spark):
    # Made-up requests of twelve clients.
    rows = [(f"10.0.0.{i % 12}", "GET", f"/p{i % (1 + i % 12)}", float(i), 0.1 * (i % 12), 60 * i) for i in range(240)]
    reqs = spark.createDataFrame(rows, "clientIP string, method string, request string, bytes_num double, duration_num double, s long")
    got = models.client_clusters(reqs.selectExpr("*", "request as req_path", "timestamp_seconds(s) as event_time"))
    assert {r.clientIP: r.requests for r in got.collect()} == {f"10.0.0.{i}": 20 for i in range(12)}
    assert got.inputFiles() and all("/client-profiles-" in f for f in got.inputFiles())


def test_word_vectors_sum_marks_of_neighbours(spark):
    lines = ["a b c a", "b", "c  a b"] * 2
    rows = models.word_vectors(spark.createDataFrame([(x,) for x in lines], "value string"), size=4, min_count=4, window=2)
    marks = {w: spark.range(1).selectExpr(f"xxhash64('{w}')").first()[0] for w in "abc"}
    want = {w: np.zeros(4) for w in "abc"}
    for words in map(str.split, lines):
        for i, w in enumerate(words):
            for near in words[max(0, i - 2) : i] + words[i + 1 : i + 3]:
                want[w][marks[near] % 4] += 1 - 2 * (marks[near] >> 62 & 1)
    got = {r.word: r.vector for r in rows.collect()}
    assert got.keys() == want.keys()
    for w, total in want.items():
        assert np.allclose(got[w], total / (np.linalg.norm(total) or 1))
    # pairs of neighbours are never rows
    assert "Generate" not in rows._jdf.queryExecution().optimizedPlan().toString()
