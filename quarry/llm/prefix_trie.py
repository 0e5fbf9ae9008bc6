"""The trie of conversation beginnings: who shares which first turns, and what caching them saves.

A node stands for a distinct sequence of first turns, the root for none.  Each
beginning is told by a hash of its turns with their places, so a conversation is
a list of hashes, and conversations are inserted in batches, many at a time in
different tasks.  Within a batch, turns that always follow each other form one
edge of a z-fast trie.  Its edges are found in a hash table by their handle: the
beginning whose length, of all on the edge, is divisible by the highest power of
two.  A search for the edge where a conversation leaves the trie tries such
lengths only, so it takes as many steps as the length has bits.  Afterwards edges
are expanded into nodes again, and the nodes of all batches are added up.

Conversations of any length are cut into stretches of 1,024 turns, inserted
each on its own, since a hash stands for everything before it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import staged

STRETCH = 1024
# Rows of one batch, which a task holds in memory.
BATCH_ROWS = 100_000

KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]


def fattest(after: int, to: int) -> int:
    """The number above ``after``, up to ``to``, that the highest power of two divides."""
    return to & (-1 << ((after ^ to).bit_length() - 1))


class Edge:
    """Beginnings of ``after`` + 1 to ``to`` turns that only occur together; ``keys`` are those of a conversation with them."""

    __slots__ = ("after", "count", "keys", "least", "parent", "row", "to")

    def __init__(self, after: int, to: int, keys: list, row: int, parent: Edge | None):
        self.after, self.to, self.keys, self.row, self.parent = after, to, keys, row, parent
        self.count, self.least = 0, None

    def add(self, count: int, least) -> None:
        self.count += count
        if self.least is None or (least is not None and least < self.least):
            self.least = least


class Trie:
    """A z-fast trie of stretches, each the keys of its beginnings from length 1 on."""

    def __init__(self):
        self.handles: dict[object, Edge] = {}
        self.heads: dict[object, Edge] = {}

    def _register(self, edge: Edge) -> None:
        self.handles[edge.keys[fattest(edge.after, edge.to) - 1]] = edge
        self.heads[edge.keys[edge.after]] = edge

    def exit(self, keys: list) -> tuple[Edge | None, int]:
        """The edge on which ``keys`` leave the trie, and how long a beginning the trie holds."""
        low, high, edge, shared = 0, len(keys), None, 0
        while low < high:
            length = fattest(low, high)
            found = self.handles.get(keys[length - 1])
            if found is None:
                high = length - 1
            else:
                edge, low = found, found.to
        if edge is not None:
            shared = self._shared(edge, keys)
        # The last edge is missed if its handle lies beyond the common beginning.
        if shared == (edge.to if edge else 0) and shared < len(keys) and keys[shared] in self.heads:
            edge = self.heads[keys[shared]]
            shared = self._shared(edge, keys)
        return edge, shared

    @staticmethod
    def _shared(edge: Edge, keys: list) -> int:
        return bisect_left(range(min(edge.to, len(keys))), True, lo=edge.after, key=lambda i: keys[i] != edge.keys[i])

    def insert(self, keys: list, member, row: int) -> None:
        """Add a stretch of conversation ``member`` whose first beginning is row ``row`` of the batch."""
        edge, shared = self.exit(keys)
        if edge is not None and shared < edge.to:
            del self.handles[edge.keys[fattest(edge.after, edge.to) - 1]]
            upper = Edge(edge.after, shared, edge.keys, edge.row, edge.parent)
            edge.after, edge.parent = shared, upper
            self._register(upper)
            self._register(edge)
            edge = upper
        if shared < len(keys):
            edge = Edge(shared, len(keys), keys, row, edge)
            self._register(edge)
        edge.add(1, member)

    def edges(self) -> list[Edge]:
        """All edges, counting the conversations that go on below them too; to be called once."""
        found = sorted(self.handles.values(), key=lambda e: -e.to)
        for edge in found:
            if edge.parent is not None:
                edge.parent.add(edge.count, edge.least)
        return found


def _whole_stretches(batches: Iterator[pa.RecordBatch], stretch: int) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of about ``BATCH_ROWS`` rows that hold whole stretches, and the rows where these begin."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BATCH_ROWS:
            table = pa.Table.from_batches(held)
            *starts, last = np.flatnonzero(table["depth"].to_numpy() % stretch == 0).tolist()
            yield table[:last], starts
            held = table[last:].to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.flatnonzero(table["depth"].to_numpy() % stretch == 0).tolist()


def _distinct_beginnings(batches: Iterator[pa.RecordBatch], stretch: int) -> Iterator[pa.RecordBatch]:
    """Each beginning of a batch once, with the number of conversations that have it and the smallest of them."""
    for table, starts in _whole_stretches(batches, stretch):
        if not starts:
            continue
        trie = Trie()
        members = table["member"].to_pylist()
        keys = list(zip(*(table[k].to_pylist() for k in KEY), strict=True))
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            trie.insert(keys[start:end], members[start], start)
        edges = trie.edges()
        rows = np.concatenate([np.arange(e.row + e.after, e.row + e.to) for e in edges])
        lengths = [e.to - e.after for e in edges]
        found = table.select([*KEY, *PARENT, "depth", "chars"]).take(pa.array(rows))
        found = found.append_column("n_convs", pa.array(np.repeat([e.count for e in edges], lengths), pa.int64()))
        least = pa.array([e.least for e in edges], table.schema.field("member").type)
        yield from found.append_column("member", least.take(pa.array(np.repeat(np.arange(len(edges)), lengths)))).to_batches()


_COMBINED = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


def _running(rows: DataFrame, order: list[Column], part: Column, totals: dict[str, tuple]) -> DataFrame:
    """``rows`` with running totals over each ``member``, in ``order``.

    ``totals`` gives a function and a column for each name.  A member's rows may lie in many
    parts (column ``part``, ascending or descending as given), so each part adds what the ones before it hold.
    """
    pieces = rows.groupBy("member", "part").agg(*(f(c).alias(n) for n, (f, c) in totals.items()))
    earlier = Window.partitionBy("member").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.select("member", "part", *(F.coalesce(f(n).over(earlier), F.lit(0)).alias(f"_{n}") for n, (f, _) in totals.items()))
    here = Window.partitionBy("member", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = (_COMBINED[f](F.col(f"_{n}"), f(c).over(here)).alias(n) for n, (f, c) in totals.items())
    return rows.join(before, ["member", "part"]).select(*rows.columns, *sums)


def _beginnings(turns: DataFrame, members: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(member, part, depth, chars, key, parent)``: every beginning of every conversation, the empty one included."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col)]
    spoken = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("member"), F.col(turn_col).alias("turn"), F.char_length(said[1]).cast("long").alias("chars"),
        F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
    )
    digests = staged(spoken, "turn-digests")
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    dealt = staged(digests.repartitionByRange("member", *order).withColumn("part", F.spark_partition_id()), "turns")
    part = F.col("part").asc()
    placed = staged(_running(dealt, order, part, {"depth": (F.sum, F.lit(1))}), "placed-turns")
    marks = placed.select("member", "part", "depth", "chars", *(F.xxhash64("depth", c).alias(c) for c in "ab"))
    keyed = _running(marks, [F.col("depth")], part, {f"key_{c}": (F.bit_xor, F.col(c)) for c in "ab"})
    steps = keyed.select("member", "part", "depth", "chars", *KEY, *(F.col(f"key_{c}").bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c in "ab"))
    everyone = digests.select("member") if members is None else members.where(F.col(id_col).isNotNull()).select(F.col(id_col)).union(digests.select("member"))
    nothing = (F.lit(0).cast("long").alias(c) for c in ("depth", "chars", *KEY))
    roots = everyone.distinct().toDF("member").select("member", F.lit(-1).alias("part"), *nothing, *(F.lit(None).cast("long").alias(c) for c in PARENT))
    return staged(steps.union(roots), "beginnings")


def _joined_ids(ends: DataFrame) -> DataFrame:
    """``(key, ends_digest)``: SHA-256 of each node's ids, ascending, joined by commas.

    Ids are joined within ranges first, so a node where very many conversations
    end is one row a range when its digest is taken, piece after piece.
    """
    ranges = ends.repartitionByRange(*KEY, "member").withColumn("part", F.spark_partition_id())
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda m: m.cast("string")), ",")
    pieces = ranges.groupBy(*KEY, "part").agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: tuple, digest) -> pa.RecordBatch:
            return pa.record_batch([pa.array([k], pa.int64()) for k in key] + [pa.array([digest.hexdigest()])], [*KEY, "ends_digest"])

        key = digest = None
        for batch in batches:
            done = []
            for *here, ids in zip(*(c.to_pylist() for c in batch.select([*KEY, "ids"]).columns), strict=True):
                if here == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append(row(key, digest))
                key, digest = here, sha256(ids.encode())
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if key is not None:
            yield row(key, digest)

    dealt = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "part")
    return dealt.mapInArrow(run, "key_a long, key_b long, ends_digest string")


def shared_beginnings(
    turns: DataFrame,
    members: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    stretch: int = STRETCH,
) -> DataFrame:
    """One row for each node of the trie of conversations.

    * ``member``: the smallest conversation that begins so; with ``depth``, the number of turns, it names the node
    * ``parent_member``: that of the node a turn shorter, null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, children, and childless nodes below (a childless node counts itself)
    * ``saved_chars``: characters that need not be read again if each node below and this one is read once
    * ``ends_digest``: SHA-256 of the ids that end here, ascending, joined by commas

    Turns are ordered by ``turn_col``, null first; equal places are ordered by a hash of what
    is said.  A null role or text counts as empty, repeated rows as further turns.  ``members`` may list
    conversations that have no turns; they end at the root.  Rows without an id are left out, and without any conversation there is no node.
    """
    steps = _beginnings(turns, members, id_col, turn_col, role_col, text_col)
    dealt = steps.repartition("member", F.floor(F.col("depth") / stretch)).sortWithinPartitions("member", "depth")
    kind = steps.schema["member"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in (*KEY, *PARENT, "depth", "chars", "n_convs"))
    distinct = partial(_distinct_beginnings, stretch=stretch)
    merged = dealt.mapInArrow(distinct, f"{longs}, member {kind}").groupBy(*KEY, *PARENT, "depth", "chars")
    found = staged(merged.agg(F.sum("n_convs").alias("n_convs"), F.min("member").alias("member")), "beginnings-found")

    children = found.where("depth > 0").groupBy(*(F.col(p).alias(k) for p, k in zip(PARENT, KEY, strict=True))).agg(F.count("*").alias("n_children"))
    nodes = staged(found.join(children, KEY, "left").fillna(0, ["n_children"]), "nodes")

    # Every node adds its share to all beginnings of the smallest conversation that has it.
    own = nodes.select(
        "member", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")
    )
    shares = steps.select("member", "part", "depth", *KEY).join(own, ["member", "depth"], "left").fillna(0, ["saved", "leaf"])
    below = _running(shares, [F.col("depth").desc()], F.col("part").desc(), {"saved_chars": (F.sum, F.col("saved")), "n_leaves": (F.sum, F.col("leaf"))})
    sums = below.groupBy(*KEY).agg(F.sum("saved_chars").alias("saved_chars"), F.sum("n_leaves").alias("n_leaves"))

    last = steps.groupBy("member").agg(F.max_by(F.struct(*KEY), "depth").alias("last")).select("member", "last.*")
    above = nodes.select(*(F.col(k).alias(p) for k, p in zip(KEY, PARENT, strict=True)), F.col("member").alias("parent_member"))
    whole = nodes.join(sums, KEY).join(_joined_ids(last), KEY, "left").join(above, PARENT, "left")
    return whole.select(
        "member", "depth", "parent_member", "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_digest", F.sha2(F.lit(""), 256)).alias("ends_digest"),
    )
