"""Find passages of benchmark items in documents.

Every ten consecutive words of an item are a window; a shorter item is one window
as a whole.  All windows form one Aho-Corasick automaton over numbered words, so a
text is read once however many windows there are.  Texts are compared in small
letters without punctuation and spacing; each passage found is reported where it
lies in the original text.

The automaton is held by every task, so its size is bounded: a benchmark of more
than ``MOST_WINDOWS`` windows is dealt into several automata, which the documents
pass one after the other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import staged

WINDOW = 10
# Windows of one automaton, counted once for each item that holds them: about 130 MB in a task.
MOST_WINDOWS = 50_000
# Of the numbers that stand for words in the automaton.
BASE = 32

# ASCII letters become small, digits and all bytes beyond ASCII stay, the rest separates words.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


def windows(text: bytes) -> set[bytes]:
    """The windows of an item, words joined by spaces; none for a text without words."""
    found = words(text)
    return {b" ".join(found[i : i + WINDOW]) for i in range(max(1, len(found) - WINDOW + 1))} if found else set()


class Passages:
    """Recognises the windows of some items in texts.

    The automaton reads each word as a number of a fixed count of digits, because
    a state is left the slower the more ways lead out of it.  Every place has its
    own digits, so a match begins and ends with a word.
    """

    def __init__(self, pairs: list[tuple[bytes, object]]):
        items = defaultdict(list)
        for window, item in pairs:
            items[window].append(item)
        distinct = dict.fromkeys(w for window in items for w in window.split(b" "))
        self.digits = 1
        while BASE**self.digits < len(distinct):
            self.digits += 1
        self.codes = {w: self._code(n) for n, w in enumerate(distinct)}
        self.automaton = ahocorasick.Automaton()
        for window, holders in items.items():
            key = "".join(self.codes[w] for w in window.split(b" "))
            self.automaton.add_word(key, (len(key) // self.digits, holders))
        self.automaton.make_automaton()

    def _code(self, number: int) -> str:
        return "".join(chr(ord("0") + place * BASE + number // BASE**place % BASE) for place in range(self.digits))

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, the word ranges of all occurrences (ends excluded), and the items they belong to."""
        found = words(text)
        ranges, items = [], set()
        if len(self.automaton):
            unknown = " " * self.digits
            for last, (length, holders) in self.automaton.iter("".join(map(self.codes.get, found, repeat(unknown)))):
                end = last // self.digits + 1
                ranges.append((end - length, end))
                items.update(holders)
        return len(found), ranges, items


def united(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ranges that neither touch nor overlap, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def located(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges with their place in the original text, in code points."""
    if not ranges:
        return []
    # Normalising keeps every byte in its place.
    inside = np.frombuffer(b" " + text.translate(_NORMAL) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [
        {"first_word": a, "next_word": b, "start": int(points[edges[2 * a]]), "end": int(points[edges[2 * b - 1]])}
        for a, b in ranges
    ]


def _window_table(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(window, item)``, each pair once."""
    kind = items.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([list(windows(t.as_py() or b"")) for t in batch.column(1)], pa.list_(pa.binary()))
            yield pa.record_batch([found.flatten(), batch.column(0).take(found.value_parent_indices())], ["window", "item"])

    rows = items.select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(run, f"window binary, item {kind}").distinct()


def overlaps(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    most_windows: int = MOST_WINDOWS,
) -> DataFrame:
    """``docs`` with an ``overlap`` column: ``n_words``, ``n_hit``, ``passages`` and ``items``.

    ``n_hit`` counts the words inside passages, ``passages`` gives their place in
    words and in code points, and ``items`` the ids of the items found, each
    once.  ``text_col`` names the text in both tables.  Null and empty texts have
    no words and match nothing.  Items without an id are found too, under a null id.
    Repeated rows are treated alike; a column ``overlap`` of ``docs`` is replaced.
    """
    kind = items.schema[id_col].dataType.simpleString()
    table = staged(_window_table(items, id_col, text_col), "benchmark-windows")
    parts = max(1, ceil(table.count() / most_windows))
    part = F.pmod(F.xxhash64("window", "item"), F.lit(parts))
    shape = (
        "struct<n_words: long, n_hit: long, "
        f"passages: array<struct<first_word: long, next_word: long, start: long, end: long>>, items: array<{kind}>>"
    )
    found = docs.withColumn("overlap", F.lit(None).cast(shape))
    for k in range(parts):
        passages = Passages([(bytes(r["window"]), r["item"]) for r in table.where(part == k).collect()])
        found = found.withColumn("overlap", _scan(passages, shape)(F.col(text_col).cast("binary"), "overlap"))
        if k + 1 < parts:
            found = staged(found, "overlaps")
    return found


def _scan(passages: Passages, shape: str):
    @F.arrow_udf(shape)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, earlier in zip(texts, before, strict=True):
            text, earlier = text.as_py() or b"", earlier.as_py() or {"passages": [], "items": []}
            n_words, ranges, items = passages.find(text)
            ranges = united(ranges + [(p["first_word"], p["next_word"]) for p in earlier["passages"]])
            out.append({
                "n_words": n_words,
                "n_hit": sum(end - first for first, end in ranges),
                "passages": located(text, ranges),
                "items": list(items.union(earlier["items"])),
            })
        return pa.array(out, before.type)

    return scan
