"""Requests in flight, action impact and document search against plain Python."""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators import search, serving

START = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)
RNG = random.Random(12)


def made_up_requests(n=600):
    return [(START + timedelta(milliseconds=RNG.randrange(0, 9_000_000, 500)), RNG.choice(["0", ".5", "+2", "900.25", "4000", "-1"])) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(t, d, float(d)) for t, d in rows], "event_time timestamp, duration string, duration_num double")


def test_peaks_match_counting_at_every_start(spark):
    rows = made_up_requests()
    want = {}
    for t in sorted({t for t, _ in rows}):
        flying = sum(s == t or s < t < s + timedelta(seconds=float(Decimal(d))) for s, d in rows)
        hour = t.replace(minute=0, second=0, microsecond=0)
        best = want.setdefault(hour, [0, 0, None])
        best[0] += sum(s == t for s, _ in rows)
        if flying > best[1]:
            best[1:] = flying, t
    table = frame(spark, rows)
    got = serving.requests_in_flight(table).selectExpr("unix_micros(hour) h", "requests", "peak", "unix_micros(peak_at) at").collect()
    micros = lambda t: round(t.timestamp() * 10**6)
    assert sorted(map(tuple, got)) == sorted((micros(h), n, p, micros(t)) for h, (n, p, t) in want.items())
    assert serving.requests_in_flight(table.limit(0)).count() == 0


def test_impact_matches_counting_around_each_action(spark):
    rows = made_up_requests()
    actions = [(START + timedelta(seconds=RNG.randrange(0, 9000)), "h", m) for m in ("", " ", "restart", "x") * 5]
    actions += [actions[0], (START + timedelta(days=9), "h", "quiet"), (rows[0][0], "h", "exact")]
    table = spark.createDataFrame(actions, "arrived_at timestamp, host string, message string")
    span, want = timedelta(minutes=5), set()
    for t, host, message in actions:
        before = [float(d) for s, d in rows if t - span <= s < t]
        after = [float(d) for s, d in rows if t <= s < t + span]
        mean = lambda x: round(sum(x) / len(x), 6) if x else None
        want.add((round(t.timestamp()), host, message, len(before), len(after), mean(before), mean(after)))
    got = serving.action_impact(table, frame(spark, rows)).selectExpr("unix_seconds(arrived_at)", "host", "message", "requests_before", "requests_after", "round(mean_before, 6)", "round(mean_after, 6)")
    assert Counter(map(tuple, got.collect())) == Counter(want)


def slow_search(docs, queries):
    """The ten best documents of each query, by scoring every document."""
    split = lambda s: [w.lower() for w in re.findall(r"[^\W_]+", s or "")]
    texts = {d[2]: Counter(split(d[3]) + split(d[4])) for d in docs}
    average = sum(map(Counter.total, texts.values())) / len(docs)
    want = []
    for q in set(queries):
        scores = {}
        for w in set(split(q)):
            df = sum(w in t for t in texts.values())
            for i, tf in texts.items():
                if w in tf:
                    gain = math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * 2.2 * tf[w] / (tf[w] + 0.3 + 0.9 * tf.total() / average)
                    scores[i] = scores.get(i, 0) + gain
        best = sorted(((-round(s, 6), i) for i, s in scores.items()))[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(want)


DOCS = "_index string, _type string, _id string, title string, remark string"


def test_search_ranks_by_the_stated_score(spark):
    words = ["Alpha", "beta", "gamma7", "ÉTÉ", "delta,", "x-ray", "日本", "the"]
    docs = [("i", "t", str(k), " ".join(RNG.choices(words, k=RNG.randint(0, 9))), RNG.choice([None, "the beta", "the"])) for k in range(150)]
    table = spark.createDataFrame([*docs, docs[0]], DOCS)
    queries = ["alpha BETA beta", "", "été ray", "unknown", "the", "the", "The THE", "the unknown 日本"]
    got = search.bm25_search(table, spark.createDataFrame([(q,) for q in queries], "query string"), ["title", "remark"])
    assert sorted((r.query, r["rank"], r._id, r.score) for r in got.collect()) == slow_search(docs, queries)


def test_common_words_do_not_pair_queries_with_all_documents(spark):
    names = [f"n{k}" for k in range(40)]
    docs = [("i", "t", str(k), " ".join(["the", *RNG.choices(names, k=RNG.randint(1, 5))]), "the" * (k % 2)) for k in range(1500)]
    queries = [f"the {a} {b}" for a, b in zip(names, names[1:], strict=False)] + ["the"]
    table, asked = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(q,) for q in queries], "query string")
    got = search.bm25_search(table, asked, ["title", "remark"])
    assert sorted((r.query, r["rank"], r._id, r.score) for r in got.collect()) == slow_search(docs, queries)
    words = asked.select(F.split("query", " ").alias("words")).select("words", F.explode("words").alias("word"))
    postings = search._weighted(table, words, ["title", "remark"])
    blocks = postings.groupBy("word", "block").agg(F.count("*").alias("docs"), F.min("weight").alias("bottom"), F.max("weight").alias("top"))
    assert search._plan(words, blocks, 10).where("word = 'the' and leading").count() == 1
