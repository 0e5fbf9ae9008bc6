"""Shared passages and differing key ranges against plain Python."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from quarry.operators.reconcile import differing_ranges


def slow_passages(files, length):
    words = {path: [w for line in re.split("[\r\n]", text) for w in line.split(" ") if w] for path, text in files.items()}
    holders = defaultdict(set)
    for path, found in words.items():
        for i in range(len(found) - length + 1):
            holders[tuple(found[i : i + length])].add(path)
    out = set()
    for path, found in words.items():
        inside = set()
        for i in range(len(found) - length + 1):
            if len(holders[tuple(found[i : i + length])]) > 1:
                inside.update(range(i, i + length))
        for first in (i for i in inside if i - 1 not in inside):
            last = next(i for i in range(first, len(found) + 1) if i not in inside)
            others = holders[tuple(found[first : first + length])] - {path}
            out.add((path, first + 1, last, min(others)))
    return out


def test_only_ranges_with_differences_are_found(spark):
    rows = [(i, str(i % 7), None) for i in range(0, 200_000, 3)]
    changed = {6: ("0", "x"), 90_000: (None, "6")}
    other = [(i, *changed.get(i, (a, b))) for i, a, b in rows if i != 150_000] + [(-5, "new", None), (300, "6", None)]
    schema = "id long, a string, b string"
    left, right = (spark.createDataFrame(r, schema) for r in (rows, other))
    found = lambda x, y: {r.range for r in differing_ranges(x, y, "id", ["id", "a", "b"]).collect()}
    assert found(left, left) == set()
    assert found(left, right) == {i >> 6 for i in (6, 90_000, 150_000, -5, 300)}
    # A value that moves from one column to another is a difference.
    moved = left.withColumns({"a": F.when(F.col("id") == 9, None).otherwise(F.col("a")), "b": F.when(F.col("id") == 9, F.col("a"))})
    assert found(left, moved) == {0}
    # A number that occurs twice is always looked at.
    assert found(left.union(left.where("id = 9")), left.union(left.where("id = 9"))) == {0}
