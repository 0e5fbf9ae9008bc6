"""Ranks in a distributed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import staged


def ranked(rows: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """``rows`` with ``rank``, counting from 1 in each ``group`` (null is one) or over all rows.

    Rows are dealt out by range, so a group of any size is shared by many
    tasks; each task ranks its own rows and adds what earlier ranges hold.
    """
    within = [] if group is None else [F.col(group)]
    by_group = [c.asc_nulls_last() for c in within]
    parts = staged(
        rows.repartitionByRange(*by_group, *order).withColumn("_part", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy(*within, "_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        F.col("_part").alias("_p"),
        *(c.alias("_g") for c in within),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.col("_part") == F.col("_p")
    if group is not None:
        same &= F.col(group).eqNullSafe(F.col("_g"))
    here = F.row_number().over(Window.partitionBy(*within, "_part").orderBy(*order))
    joined = parts.withColumn("_here", here).join(offsets, same)
    return joined.select(*rows.columns, (F.col("_before") + F.col("_here")).alias("rank"))
