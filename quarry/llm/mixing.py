"""Mix sources to target weights by systematic sampling.

Each document is expected in the mix as often as its source's target asks.  The
expected copies are summed up along the source's documents, one offset is added
and a document is taken once for every whole number its stretch crosses, so
copies differ by at most one within a source and need no random draw each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranks import ranked
from quarry.session import staged

WORD = r"[^\x20\x09-\x0D]+"
# Offsets tried for each source; the one that brings its words nearest to the target is used.
OFFSETS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for ``(source, size)`` rows.

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times all sizes by them.  No target exceeds ``most`` times
    its source's size; what is over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.col("rank") - 1) % len(weights) + 1
    weighed = staged(
        ranked(totals, [F.col("source").asc_nulls_last()]).select(
            "source",
            "source_size",
            F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")).alias("weight"),
            (most * F.col("source_size")).alias("limit"),
        ),
        "sources",
    )
    whole = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None  # words for each unit of weight; it only rises as sources reach their limits
    while level != before:
        full = F.col("limit") < F.col("weight") * level
        held, free = weighed.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (whole - (held or 0)) / free if free else level)
    return weighed.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _copies(rate: Column, rank: Column, offset: Column) -> Column:
    """Whole numbers crossed between a document's start and end on the line of expected copies."""
    return F.floor(rate * rank + offset) - F.floor(rate * (rank - 1) + offset)


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``(id, source, size, source_size, target, copies)`` for every row of ``docs``.

    Sizes are words; null and empty texts have none.  A null source is a source
    of its own.  The order of documents is a hash of id and size, so a rerun
    gives the same copies.  Repeated rows count as documents; other columns are
    ignored.
    """
    sizes = staged(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "sizes",
    )
    targets = staged(source_targets(sizes, weights, share, most), "targets")
    placed = ranked(sizes.withColumn("place", F.xxhash64("id", "size")), [F.col("place"), F.col("id")], "source")
    known = targets.withColumnRenamed("source", "_source")
    rated = staged(
        placed.join(known, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source", "place")
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
        "rated",
    )
    # one random start for each source, then evenly spaced offsets
    start = F.pmod(F.xxhash64("source", F.lit("offset")), F.lit(10_007)) / (10_007.0 * OFFSETS)
    tries = [start + i / OFFSETS for i in range(OFFSETS)]
    taken = rated.groupBy("source", "target").agg(
        *(F.sum(_copies(F.col("rate"), F.col("rank"), t) * F.col("size")).alias(f"t{i}") for i, t in enumerate(tries))
    )
    nearest = F.array_min(
        F.array(*(F.struct(F.abs(F.col(f"t{i}") - F.col("target")), t.alias("offset")) for i, t in enumerate(tries)))
    )
    offsets = taken.select(F.col("source").alias("_source"), nearest["offset"].alias("offset"))
    return rated.join(offsets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        _copies(F.col("rate"), F.col("rank"), F.col("offset")).alias("copies"),
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Rows that share an id are taken equally often, all columns are kept, and
    rows without words are taken like others of their source.
    """
    plan = mix(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(plan.where("_copies > 0"), F.col("row")[id_col].eqNullSafe(F.col("_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("row.*")
