"""Merkle trees over the rows of a table, to prove that rows are unaltered.

Each row is a leaf, and up to eight neighbours on a level share a parent: the
SHA-256 digest of their digests as hexadecimal text.  Rows form one tree for each
value of a column, and the roots of these trees form one tree more, whose root
stands for the whole table.

A tree is cut into aligned subtrees of 4,096 leaves, each built by one task and
kept as one row; the subtrees' roots are the leaves of the next layer, and so on.
A subtree's digests are stored in van Emde Boas order: its upper half of levels
comes first, then each subtree below it, all split alike.  Digests that are
used together so lie together, whatever the size of a memory page.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranks import ranked
from quarry.session import staged

ARITY = 8
# Levels of a stored subtree above its leaves.
LEVELS = 4
LEAVES = ARITY**LEVELS

PATH = "array<struct<slot: int, siblings: binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def tree_size(levels: int) -> int:
    """Places of a full tree of so many levels."""
    return (ARITY**levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places, in a stored tree of ``levels`` levels, of the nodes numbered ``index`` at ``depth`` below its root."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    each = ARITY ** (depth - upper)
    start = tree_size(upper) + index // each * tree_size(levels - upper)
    return start + address(levels - upper, depth - upper, index % each)


def height(leaves: int) -> int:
    """Levels above the leaves, up to the first with a single node."""
    levels = 0
    while ARITY**levels < leaves:
        levels += 1
    return levels


def parent(digests: bytes) -> bytes:
    """Digest of the joined digests of a run of neighbours."""
    return sha256(digests.hex().encode()).digest()


class Subtree:
    """Digests of an aligned subtree, of 32 bytes each, in van Emde Boas order."""

    def __init__(self, leaves: int, levels: int, nodes: np.ndarray):
        self.leaves, self.levels, self.nodes = leaves, levels, nodes

    @classmethod
    def build(cls, digests: bytes, levels: int) -> Subtree:
        tree = cls(len(digests) // 32, levels, np.zeros((tree_size(levels + 1), 32), np.uint8))
        for depth in range(levels, -1, -1):
            tree.nodes[tree._places(depth)] = np.frombuffer(digests, np.uint8).reshape(-1, 32)
            digests = b"".join(parent(digests[i : i + ARITY * 32]) for i in range(0, len(digests), ARITY * 32))
        return tree

    def _places(self, depth: int) -> np.ndarray:
        count = -(-self.leaves // ARITY ** (self.levels - depth))
        return address(self.levels + 1, depth, np.arange(count))

    def level(self, depth: int) -> bytes:
        """All digests of one level, in order."""
        return self.nodes[self._places(depth)].tobytes()

    def paths(self) -> Iterator[list[tuple[int, bytes]]]:
        """For each leaf, its place among its siblings and their digests, level by level upwards."""
        rows = [self.level(depth) for depth in range(self.levels, 0, -1)]
        for leaf in range(self.leaves):
            path = []
            for row in rows:
                leaf, slot = divmod(leaf, ARITY)
                run = row[leaf * ARITY * 32 : (leaf + 1) * ARITY * 32]
                path.append((slot, run[: slot * 32] + run[slot * 32 + 32 :]))
            yield path


def fold(digest: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that a leaf's digest leads to with the siblings of its path."""
    for slot, siblings in path:
        digest = parent(siblings[: slot * 32] + digest + siblings[slot * 32 :])
    return digest


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Subtrees with their tree's root and their path to it, from ``(tree, at, of, digest, row)``: the
    leaf at place ``at`` of the ``of`` leaves of ``tree``, and what is to be kept of it."""
    tree, row = (nodes.schema[c].dataType.simpleString() for c in ("tree", "row"))

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("at").combine_chunks()
        of = group["of"][0].as_py()
        digests = b"".join(group["digest"].to_pylist())
        held = Subtree.build(digests, height(min(of, LEAVES)))
        rows = pa.ListArray.from_arrays(pa.array([0, len(group)], pa.int32()), group["row"].combine_chunks())
        return pa.table({
            "tree": group["tree"][:1], "block": group["block"][:1], "of": group["of"][:1],
            "nodes": pa.array([held.nodes.tobytes()]), "top": pa.array([held.level(0)]), "rows": rows,
        })

    shape = f"tree {tree}, block long, of long, nodes binary, top binary, rows array<{row}>"
    block = F.floor(F.col("at") / LEAVES).alias("block")
    blocks = staged(nodes.select("*", block).groupBy("tree", "block").applyInArrow(build, shape), "subtrees")
    if (blocks.agg(F.max("of")).first()[0] or 0) <= LEAVES:
        return blocks.select("*", F.col("top").alias("root"), F.array().cast(PATH).alias("path"))
    above = _leaves(_subtrees(blocks.select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("of") / LEAVES).alias("of"), F.col("top").alias("digest"),
        F.lit(None).cast("int").alias("row"),
    ))).select(F.col("tree").alias("_tree"), "at", "root", "path")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("at"))).drop("_tree", "at")


def _held(row: dict) -> Subtree:
    nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
    return Subtree(len(row["rows"]), height(min(row["of"], LEAVES)), nodes)


def _leaves(subtrees: DataFrame) -> DataFrame:
    """``(tree, at, root, path)`` for each leaf of each subtree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                above = [(p["slot"], p["siblings"]) for p in row["path"]]
                out = [
                    {"tree": row["tree"], "at": row["block"] * LEAVES + i, "root": row["root"],
                     "path": [{"slot": slot, "siblings": siblings} for slot, siblings in path + above]}
                    for i, path in enumerate(_held(row).paths())
                ]
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("tree", batch.schema.field("tree").type), ("at", pa.int64()), ("root", pa.binary()),
                    ("path", batch.schema.field("path").type),
                ]))

    tree = subtrees.schema["tree"].dataType.simpleString()
    return subtrees.mapInArrow(run, f"tree {tree}, at long, root binary, path {PATH}")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def manifest(rows: DataFrame, tree_col: str, id_col: str, digest_col: str, claim_col: str) -> DataFrame:
    """The trees of a table, one row for each subtree, ready to be written and audited later.

    ``digest_col`` holds the digest of each row as recorded and ``claim_col`` that
    of the row as it is found now.  Leaves ascend by id, null first, then by
    digest; each value of ``tree_col`` has its tree, also null, and their
    roots are ordered likewise.  Repeated rows are leaves of their own.  An empty
    table has no subtrees.  Other columns are ignored.
    """
    kept = F.struct(F.col(id_col).alias("id"), F.col(claim_col).alias("claim")).alias("row")
    leaves = staged(rows.select(F.col(tree_col).alias("tree"), F.col(digest_col).alias("digest"), kept), "leaves")
    sizes = leaves.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("of"))
    placed = ranked(leaves, [F.col("row.id").asc_nulls_first(), F.col("digest")], "tree")
    nodes = placed.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")))
    subtrees = _subtrees(nodes.select("tree", (F.col("rank") - 1).alias("at"), "of", "digest", "row"))

    tops = staged(ranked(subtrees.where("block = 0").select("tree", "root"), [F.col("tree").asc_nulls_first()]), "tree-roots")
    roots = tops.select(
        F.lit(0).alias("tree"), (F.col("rank") - 1).alias("at"), F.lit(tops.count()).cast("long").alias("of"),
        F.col("root").alias("digest"), F.lit(None).cast("int").alias("row"),
    )
    whole = _leaves(_subtrees(roots)).select("at", F.col("root").alias("table_root"), F.col("path").alias("tree_path"))
    joined = tops.select(F.col("tree").alias("_tree"), (F.col("rank") - 1).alias("at")).join(whole, "at").drop("at")
    return subtrees.join(joined, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")


def audited(subtrees: DataFrame) -> DataFrame:
    """``(id, leaf, tree_root, root, siblings_digest, folded_root, verified)`` for every row of a manifest.

    ``folded_root`` is what the row's claim leads to with the recorded siblings;
    the row is ``verified`` if that is the table's root.  A null claim, as of a
    row that is gone, leads to no root.  ``siblings_digest`` stands for the siblings themselves, from
    the leaf up.  Digests are lowercase hexadecimal.
    """
    names = ("leaf", "tree_root", "root", "siblings_digest", "folded_root")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(_rows(batch)):
                held = _held(row)
                above = [(p["slot"], p["siblings"]) for p in row["path"] + row["tree_path"]]
                higher = b"".join(siblings for _, siblings in above)
                leaves = held.level(held.levels)
                columns: list[list] = [[] for _ in names]
                for i, (path, kept) in enumerate(zip(held.paths(), row["rows"], strict=True)):
                    siblings = b"".join(s for _, s in path) + higher
                    folded = None if kept["claim"] is None else fold(kept["claim"], path + above).hex()
                    found = leaves[i * 32 : i * 32 + 32].hex(), row["root"].hex(), row["table_root"].hex(), parent(siblings).hex(), folded
                    for column, value in zip(columns, found, strict=True):
                        column.append(value)
                ids = batch.column("rows")[k].values.field("id")
                yield pa.record_batch([ids, *(pa.array(c, pa.string()) for c in columns)], ["id", *names])

    kind = subtrees.schema["rows"].dataType.elementType["id"].dataType.simpleString()
    found = subtrees.mapInArrow(run, f"id {kind}, {', '.join(f'{n} string' for n in names)}")
    return found.select("*", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
