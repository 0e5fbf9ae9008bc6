from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def slow_tree(nodes):
    """Root of a list of digests, and for each of them all siblings on its way up."""
    siblings = [""] * len(nodes)
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i // 8 * 8
            siblings[leaf] += "".join(n for j, n in enumerate(nodes[start : start + 8], start) if j != i)
        at = [i // 8 for i in at]
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def test_addresses_fill_a_tree_and_keep_small_subtrees_together():
    for levels in range(1, 6):
        places = [merkle.address(levels, depth, np.arange(8**depth)) for depth in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(merkle.tree_size(levels)))
    # The 8 children of a node on the third level, which start a subtree each, and one such subtree as a whole.
    assert list(merkle.address(4, 1, np.arange(8))) == list(range(1, 9))
    below = np.concatenate([merkle.address(4, 2, np.array([5])), merkle.address(4, 3, np.arange(40, 48))])
    assert list(below) == list(range(9 + 5 * 9, 9 + 6 * 9))


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 513])
def test_paths_lead_to_the_root(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    root, siblings = slow_tree(nodes)
    tree = merkle.Subtree.build(bytes.fromhex("".join(nodes)), merkle.height(leaves))
    assert tree.level(0).hex() == root
    for node, path, want in zip(nodes, tree.paths(), siblings, strict=True):
        assert "".join(s.hex() for _, s in path) == want
        assert merkle.fold(bytes.fromhex(node), path).hex() == root


def test_audit_matches_a_plain_tree_on_odd_rows(spark):
    rows = [(i, "b", f"text {i}") for i in range(4200)] + [(i, None, None) for i in range(3)]
    rows += [(i, "é", "") for i in range(9)] + [(7, "z", "same"), (7, "z", "same"), (None, "z", "no id"), (1, "", "x")]
    table = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("tree", F.lit("clash"))
    recorded = merkle.row_digest(F.col("id"), F.col("lang"), F.col("text"))
    altered = F.when(F.col("id") % 5 == 4, recorded_of_altered()).when(F.col("id") == 4100, None).otherwise(recorded)
    frame = table.select("*", recorded.alias("digest"), altered.alias("claim"))
    got = merkle.audited(merkle.manifest(frame, "lang", "id", "digest", "claim")).collect()

    def leaf(values):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = own, *slow_tree([leaf(r) for r in own])
    root, tops = slow_tree([trees[lang][1] for lang in langs])
    want = []
    for lang, top in zip(langs, tops, strict=True):
        own, subroot, siblings = trees[lang]
        want += [(r[0], leaf(r), subroot, root, digest(s + top)) for r, s in zip(own, siblings, strict=True)]
    key = str
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    for r in got:
        sound = r.id is None or (r.id % 5 != 4 and r.id != 4100)
        assert r.verified == sound == (r.folded_root == root)
        assert (r.folded_root is None) == (r.id == 4100)


def recorded_of_altered():
    return merkle.row_digest(F.col("id"), F.col("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("!")))


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, lang string, digest binary, claim binary")
    assert merkle.audited(merkle.manifest(rows, "lang", "id", "digest", "claim")).collect() == []
