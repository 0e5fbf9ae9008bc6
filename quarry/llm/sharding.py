"""Deal documents into shards of nearly equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together.  A
sample that draws each record in proportion to its size gives quantiles of that
order as boundaries of ranges.  Ranges that turn out overfull are sampled again
and subdivided, also inside a large group of equal texts.  Exact sizes of the
ranges then place every record, and shards end where their share of the bytes
is reached.  A range is overfull by its bytes or by its records, so very many
tiny texts are subdivided too.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quarry.session import staged

# Sampled records for each range, and the most records that a range should hold.
DRAWS = 32
RANGE_ROWS = 500_000

Cuts = list[tuple[int, int]]


def _range_of(cuts: Cuts):
    @F.arrow_udf(IntegerType())
    def find(place: pa.Array, tie: pa.Array) -> pa.Array:
        keys = zip(place.to_pylist(), tie.to_pylist(), strict=True)
        return pa.array([bisect_right(cuts, key) for key in keys], pa.int32())

    return find("place", "tie")


def _ranges(rows: DataFrame, pieces: int) -> tuple[Cuts, list[tuple[int, int]]]:
    """Boundaries of about twice as many ranges as ``pieces``, and the exact bytes and rows of each range.

    No range has more than twice its fair share of bytes or of rows, unless records can't be told apart or one fills it.
    """
    cuts: Cuts = []
    n_bytes, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    load = F.col("size") * (pieces / max(1, n_bytes)) + F.lit(pieces / max(1, n_rows))
    while True:
        sizes = {
            r["range"]: r
            for r in rows.groupBy(_range_of(cuts).alias("range"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.sum(load).alias("load"), F.max(load).alias("largest"))
            .collect()
        }
        overfull = [k for k, r in sizes.items() if r["load"] > max(2, 1.5 * r["largest"])]
        drawn = defaultdict(list)
        if overfull:
            chance = F.pmod(F.xxhash64("tie", F.lit(len(cuts))), F.lit(1 << 30)) / float(1 << 30)
            sample = rows.withColumn("range", _range_of(cuts)).where(F.col("range").isin(overfull))
            for r in sample.where(chance < load * DRAWS).select("range", "place", "tie").collect():
                drawn[r["range"]].append((r["place"], r["tie"]))
        more = set()
        for k, keys in drawn.items():
            keys.sort()
            parts = ceil(sizes[k]["load"])
            more |= {keys[len(keys) * i // parts] for i in range(1, parts)}
        if not more - set(cuts):  # nothing is overfull, or only records that can't be told apart are left
            return cuts, [(sizes[k]["bytes"], sizes[k]["rows"]) if k in sizes else (0, 0) for k in range(len(cuts) + 1)]
        cuts = sorted(more | set(cuts))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none and its
    checksum is that of an empty text.  Shards count from 0 and slots from 0
    without gaps.  Rows that agree in id and text are kept side by side in any
    order.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("place"),
            F.xxhash64(F.col(id_col)).alias("tie"),
        ),
        "records",
    )
    spark = docs.sparkSession
    cuts, sizes = _ranges(rows, max(4 * shards, ceil(rows.count() / RANGE_ROWS)))
    offsets, at_byte, at_row = [], 0, 0
    for k, (n_bytes, n_rows) in enumerate(sizes):
        offsets.append((k, at_byte, at_row))
        at_byte, at_row = at_byte + n_bytes, at_row + n_rows
    before = spark.createDataFrame(offsets, "range int, at_byte long, at_row long")
    order = Window.partitionBy("range").orderBy("place", "tie")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("at_byte") + F.col("_sum")) - F.col("size")
    placed = staged(
        rows.withColumn("range", _range_of(cuts))
        .select("*", F.sum("size").over(upto).alias("_sum"), F.row_number().over(order).alias("_row"))
        .join(before, "range")
        .select(
            "id",
            "size",
            "text_crc32",
            F.least(F.floor(middle / (2.0 * max(1, at_byte)) * shards), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("at_row") + F.col("_row")).alias("row"),
        ),
        "placed",
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet below ``path``, a folder for each shard, in slot order; ids must be unique.

    Columns named shard and slot are replaced.
    """
    places = assign_shards(docs, shards, id_col).select(id_col, "shard", "slot")
    ordered = docs.drop("shard", "slot").join(places, id_col).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
