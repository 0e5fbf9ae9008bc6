import random
from collections import defaultdict
from hashlib import sha256

import pytest

from quarry.llm import prefix_trie


def slow_nodes(conversations):
    """Each node by its smallest member and depth, from sets of members for every beginning."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[n] for n in children[node])
    return {
        (min(m), len(node)): (
            min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
            sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def test_exit_is_where_a_path_leaves_the_trie():
    draw = random.Random(3)
    for _ in range(300):
        trie, held = prefix_trie.Trie(), set()
        for member in range(draw.randint(1, 12)):
            said = "r" + "".join(draw.choice("ab") for _ in range(draw.choice([0, 1, 3, 8, 20])))
            if member % 3 == 2:
                said = ("r" + "a" * 17 + said)[: draw.randint(1, 30)]
            keys = [said[:i] for i in range(1, len(said) + 1)]
            assert trie.exit(keys)[1] == sum(k in held for k in keys)
            trie.insert(keys, member, 0)
            held.update(keys)
        counted = {k: e for e in trie.edges() for k in e.keys[e.after : e.to]}
        assert set(counted) == held


@pytest.mark.parametrize("stretch", [2, 1024])
def test_nodes_match_brute_force_on_odd_rows(spark, stretch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", stretch > 2)
    draw = random.Random(stretch)
    shared = [("user", f"question {i}") for i in range(12)]  # turns made up for this test
    conversations = {}
    for c in range(60):
        own = [(draw.choice(["user", "assistant"]), draw.choice(["", "yes", "nö", "a longer answer"])) for _ in range(draw.randint(0, 4))]
        conversations[c * 7 - 20] = shared[: draw.choice([0, 1, 5, 12])] + own
    conversations[1000] = [("user", "")] * 90
    conversations |= {2000 + i: list(shared) for i in range(40)}
    rows = [(c, i if i else None, r or None, t or None, "extra") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_trie.shared_beginnings(turns, ids, stretch=stretch).collect()
    assert {(r.member, r.depth): tuple(r)[2:] for r in got} == slow_nodes(conversations)
    assert len(got) == len({(r.member, r.depth) for r in got})


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_beginnings(turns).collect() == []
