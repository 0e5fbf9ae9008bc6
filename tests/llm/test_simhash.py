import re

import pytest
import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components


def slow_fingerprint(text, k):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(prints, distance):
    """Smallest id reachable, by comparing all pairs."""
    parent = {i: i for i, _ in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= distance:
                lo, hi = sorted((find(i), find(j)))
                parent[hi] = lo
    return {i: find(i) for i, _ in prints}


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "a b", "a b c", "A B C a b c a b c", "É x y\x0bz w", "x " * 70000],
)
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text.encode(), 3) == slow_fingerprint(text, 3)


def test_groups_match_all_pairs_on_odd_rows(spark):
    base = "the quick brown fox jumps over the lazy dog and runs away from the big bad wolf " * 12
    rows = [(i, base + f"tail{i % 3}", i) for i in range(12)]
    rows += [(50, None, 0), (51, "", 0), (52, "word", 0), (53, "word", 0), (None, "word", 0), (60, base, 1), (60, base, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = simhash.near_duplicates(docs, 3, 2).collect()
    assert len(got) == len(rows)
    want = slow_components(sorted({(i, slow_fingerprint(t, 3)) for i, t, _ in rows if i is not None}), 2)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    kept = simhash.keep_one_per_group(docs, 3, 2)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(want.values())) and ids.count(None) == 1


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_crowded_blocks_lose_no_link(spark, distance):
    # values that share most of their bits, so every block is crowded
    import random

    rng = random.Random(distance)
    values = {0}
    while len(values) < 420:
        v = rng.choice(sorted(values)[-50:])
        for _ in range(rng.randint(1, 3)):
            v ^= 1 << rng.randrange(0, 62, 7)
        values.add(v ^ (1 << rng.randrange(63) if rng.random() < 0.3 else 0))
    prints = list(enumerate(sorted(values)))
    nodes = spark.createDataFrame(prints, "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(nodes, distance)).collect()}
    want = slow_components(prints, distance)
    assert {i: found.get(i, i) for i, _ in prints} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(5, 5), (None, 3), (900, 901)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}
