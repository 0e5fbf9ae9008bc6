"""SimHash near-duplicate detection with pigeonhole blocks.

A text's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes.  Two fingerprints that differ in at most ``d`` bits agree on at least
one of ``d + 1`` blocks of bits, so candidates are found by joining on blocks
and confirmed by counting the differing bits.

A block value shared by very many fingerprints would make a quadratic number of
candidates.  Those fingerprints are linked through their bit neighbourhoods
instead: two fingerprints within ``d`` bits have a value between them that is
at most half of ``d`` flips from one and the rest from the other.  That costs a
fixed number of rows a fingerprint and finds exactly the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import staged

BITS = 64
SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text, as an unsigned 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : start + _CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = (2 * ones > total).astype(np.uint8)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(most: int) -> list[int]:
    """Every pattern of at most ``most`` set bits, fewest first."""
    return [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(BITS), n)]


def near_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``(node, fingerprint)`` rows within ``max_distance`` bits.

    Fingerprints must be distinct.  Pairs from sparse blocks are all listed;
    in crowded blocks some pairs are linked through a common neighbour that is
    itself within the distance of one another, so components are the same.
    """
    blocks = max_distance + 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [_signed((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    keyed = nodes.select(
        "node",
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("block", "value"),
    )
    flips = _flips((max_distance + 1) // 2)
    inner = len(_flips(max_distance // 2))
    # n fingerprints in a block make n / 2 pairs each; past this, the flips are fewer
    sizes = keyed.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["block", "value"])
    sparse = shared.where(F.col("n") <= 2 * len(flips))
    left, right = sparse.alias("l"), sparse.alias("r")
    pairs = (
        left.join(right, ["block", "value"])
        .where(F.col("l.fingerprint") < F.col("r.fingerprint"))
        .where(F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_distance)
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    )
    crowded = shared.where(F.col("n") > 2 * len(flips)).select("node", "fingerprint").distinct()
    between = crowded.select(
        "node", "fingerprint", F.posexplode(F.array(*(F.lit(f) for f in flips))).alias("order", "flip")
    ).select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), (F.col("order") < inner).alias("near"))
    # a value has no more neighbours than there are flips, so these lists are short
    stars = (
        between.groupBy("value")
        .agg(F.min(F.when(F.col("near"), F.col("node"))).alias("a"), F.collect_list("node").alias("all"))
        .where(F.col("a").isNotNull() & (F.size("all") > 1))
        .select("a", F.explode("all").alias("b"))
        .where("a != b")
    )
    return pairs.union(stars)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits, the row's own included.  Null and empty
    texts have fingerprint 0 and are linked like others.  A row with a null id
    keeps its fingerprint, links nothing and has a null component.  Repeated
    rows are returned as often as they occur.  Other columns are ignored.
    """
    prints = staged(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = prints.where(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("node"))
    found = connected_components(near_links(nodes, max_distance))
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    joined = prints.join(classes, "fingerprint", "left")
    component = F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    return joined.select(F.col("id").alias(id_col), "fingerprint", component)


def hex_fingerprint(column: str = "fingerprint"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows without an id stay.  Where several rows carry the id that stays,
    one of them stays.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, id_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    kept = docs.join(dropped, id_col, "left_anti")
    columns = docs.columns
    once = kept.join(repeated, id_col, "left_anti")
    several = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return once.select(*columns).unionByName(several.select(*columns))
