import random
import re

from quarry.llm import mixing


def plain_targets(sizes, weights, share, most):
    """Share by weight; hold what is above its limit and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    whole, held = share * sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in held]
        left = whole - sum(most * sizes[s] for s in held)
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in held}
        held |= over


def made_up_docs(n=3000):
    rng = random.Random(7)
    names = ["a", "b", "Z", "é", None, "c", "d"]
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 30, 200])), rng.choices(names, [60, 5, 5, 8, 9, 9, 4])[0], "x") for i in range(n)]
    return [*rows, (n, None, "a", "x"), (n + 1, "", "b", "x"), (None, "one two", "b", "x"), (0, "w", "a", "x"), (0, "w", "a", "x")]


def test_targets_are_met_and_reruns_agree(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"\S+", text or ""))
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
    for source, size in sizes.items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {size}
        assert all(abs(r.target - want[source]) < 1e-6 * (1 + want[source]) for r in mine)
        taken = sum(r.size * r.copies for r in mine)
        assert abs(taken - want[source]) <= 0.02 * want[source] + 5, source
        assert max(r.copies for r in mine) <= 2 and max(r.copies for r in mine) - min(r.copies for r in mine) <= 1
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(made_up_docs(300)[1:-2], "doc_id long, text string, source string, copies string")
    plan = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in plan.items() if v}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, "", "a")], docs.schema)
    assert [(r.target, r.copies) for r in mixing.mix(blank).collect()] == [(0.0, 0), (0.0, 0)]


def test_any_column_names_are_kept(spark):
    docs = spark.createDataFrame(
        [(i, f"some words {i}", "ab"[i % 2], i, 1, 2, 3) for i in range(60)],
        "doc_id long, text string, source string, _id long, _copies int, _copy int, row int",
    )
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    assert all(r.doc_id == r._id and tuple(r)[4:] == (1, 2, 3) for r in out.collect())
