"""Where two copies of a table differ, found without moving the rows that are equal.

Rows are summed up by ranges of their number: how many there are, which numbers
they have, and two sums of row hashes.  Sums of neighbouring ranges add up to
those of a wider range.  Wide ranges are compared first, then the narrow ones
in those that differ; only rows in differing narrow ranges need be compared.
Tables stored by number are summed up before anything is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import staged

# Numbers of a narrow range, as a power of two: a bit for each fits in a long.
NARROW = 6
# Narrow ranges in a wide one, likewise.
WIDE = 10


def narrow_range(number: Column) -> Column:
    return F.shiftright(number.cast("bigint"), NARROW)


def _row_hash(seed: int, columns: list[str]) -> Column:
    # Hashing passes over nulls, so their places are hashed too.
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")


def _sums(rows: DataFrame, number: str, columns: list[str]) -> DataFrame:
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.col(number), F.lit(1 << NARROW)).cast("int"))
    return staged(rows.groupBy(narrow_range(F.col(number)).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("numbers"), *(F.sum(_row_hash(k, columns)).cast("decimal(38,0)").alias(f"sum_{k}") for k in (1, 2))
    ), "range-sums")


def _unequal(left: DataFrame, right: DataFrame) -> DataFrame:
    """``range`` of each row that isn't the same on both sides."""
    values = [c for c in left.columns if c != "range"]
    sides = left.select("range", F.struct(*values).alias("_l")).join(right.select("range", F.struct(*values).alias("_r")), "range", "full_outer")
    return sides.where(~F.col("_l").eqNullSafe(F.col("_r"))).select("range")


def differing_ranges(left: DataFrame, right: DataFrame, number: str, columns: list[str]) -> DataFrame:
    """``range`` of each narrow range whose rows differ in ``columns``, or in which a number occurs twice."""
    sums = [_sums(side, number, columns) for side in (left, right)]
    wide = F.shiftright("range", WIDE)
    totals = [
        s.groupBy(wide.alias("range")).agg(F.sum("n").alias("n"), *(F.sum(c).cast("decimal(38,0)").alias(c) for c in ("sum_1", "sum_2"))) for s in sums
    ]
    apart = _unequal(*totals).withColumnRenamed("range", "_wide")
    inside = [s.join(apart, wide == F.col("_wide"), "left_semi") for s in sums]
    repeated = [s.where(F.bit_count("numbers") < F.col("n")).select("range") for s in sums]
    return staged(_unequal(*inside).union(repeated[0]).union(repeated[1]).distinct(), "differing-ranges")


def split_by_ranges(rows: DataFrame, number: str, ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows within ``ranges``, and the others."""
    here = narrow_range(F.col(number)) == F.col("range")
    return rows.join(ranges, here, "left_semi"), rows.join(ranges, here, "left_anti")
