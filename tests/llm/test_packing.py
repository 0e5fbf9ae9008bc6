import random
from collections import Counter
from math import ceil

from quarry.llm import packing


def made_up_docs():
    rng = random.Random(5)
    rows = []
    for i in range(2000):
        n = rng.choice([0, 3, 20, 60, 100, 250, 730])
        source = rng.choices(["hot", "b", "c", None], [70, 10, 10, 10])[0]
        rows.append((i, " ".join(f"{i}w{k}" for k in range(n)), source))
    rows += [(5000 + i, "copied text of six words here", "b") for i in range(40)]
    return rows + [(9000, None, "b"), (None, "no id", None), (9001, "twice", "c"), (9001, "twice", "c")]


def test_every_word_is_packed_once_within_capacity(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, bin_id int")
    got = packing.pack(docs, 100).collect()
    packed = Counter()
    bins = {}
    for r in got:
        packed[r.doc_id] += r.length
        bins.setdefault(r.bin_id, []).append(r)
    words = Counter()
    for i, text, _ in rows:
        words[i] += len((text or "").split())
    assert +packed == +words
    for pieces in bins.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 100
        assert sum((p.doc_id or 0) in range(5000, 5040) for p in pieces) <= 1
    assert len(bins) <= 1.1 * ceil(sum(words.values()) / 100)
    assert sorted(map(str, packing.pack(docs.repartition(5), 100).collect())) == sorted(map(str, got))


def test_tightest_compatible_bin_wins():
    # 7 and 6 open bins; 3 fits the first exactly, the next 3 may not join a copy or its source
    bins = packing.best_fit([7, 6, 3, 3], ["a", "b", "c", "d"], [1, 2, 3, 3], 10)
    assert [[p.doc for p in b] for b in bins] == [[0, 2], [1, 3]]
    bins = packing.best_fit([7, 6, 3], ["a", "b", "a"], [1, 2, 3], 10)
    assert [[p.doc for p in b] for b in bins] == [[0], [1, 2]]


def test_large_sources_are_spread_over_the_sequences():
    rng = random.Random(3)
    lengths = [rng.randint(20, 180) for _ in range(4000)]
    sources = rng.choices(["hot", *range(20)], [10, *[1] * 20], k=4000)
    bins = packing.best_fit(lengths, sources, list(range(4000)), 2048)
    least = ceil(sum(lengths) / 2048)
    for source, number in Counter(sources).items():
        assert max(sum(sources[p.doc] == source for p in b) for b in bins) <= ceil(number / least)


def test_sequences_hold_the_texts(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, text string, source string")
    got = packing.packed_sequences(docs, 100).collect()
    words = Counter(w for _, text, _ in made_up_docs() for w in (text or "").split())
    assert Counter(w for r in got for w in r.text.split()) == words
    assert all(len(r.text.split()) == r.n_words <= 100 for r in got)
    assert packing.packed_sequences(docs.limit(0), 100).count() == packing.pack(docs.limit(0), 100).count() == 0


def slow_best_fit(lengths, sources, clusters, capacity):
    """Looks at every bin for each document, the longest first."""
    bins = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [
            b for b in bins
            if sum(lengths[j] for j in b) + lengths[i] <= capacity and all(sources[j] != sources[i] and clusters[j] != clusters[i] for j in b)
        ]
        tightest = min(fits, key=lambda b: capacity - sum(lengths[j] for j in b), default=None)
        if tightest is None:
            bins.append([i])
        else:
            tightest.append(i)
    return bins


def test_matches_looking_at_every_bin():
    rng = random.Random(8)
    for _ in range(40):
        n = rng.randint(1, 60)
        lengths = [rng.randint(1, 99) for _ in range(n)]
        least = ceil(sum(lengths) / 100)
        sources = [i // least for i in range(n)]  # no source has more documents than there are bins to fill
        rng.shuffle(sources)
        clusters = [rng.randrange(n) for _ in range(n)]
        got = packing.best_fit(lengths, sources, clusters, 100)
        assert [sorted(p.doc for p in b) for b in got] == [sorted(b) for b in slow_best_fit(lengths, sources, clusters, 100)]


def test_near_duplicates_are_kept_apart(spark):
    rows = [(i, f"nearly equal text {i}", i % 4, str(i)) for i in range(40)] + [(99, "alone", None, "x"), (98, "alone", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family int, source string")
    bins = {}
    for r in packing.pack(docs, 100, cluster_col="family").collect():
        bins.setdefault(r.bin_id, []).append("alone" if r.doc_id > 90 else r.doc_id % 4)
    assert sum(map(len, bins.values())) == 42
    assert all(len(set(b)) == len(b) for b in bins.values())


def test_a_very_long_text_is_cut_in_one_reading(spark):
    text = "word " * 1_500_000
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    got = packing.packed_sequences(docs, 100).selectExpr("sum(n_words)", "count(*)", "max(length(text))").first()
    assert tuple(got) == (1_500_000, 15_000, 499)
