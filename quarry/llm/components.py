"""Connected components of a link table, by alternating star contraction.

Every step is a grouped minimum and a join on (node, node) rows, so links stay
distributed and a component of any size is handled without gathering it.  The
number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import staged


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", F.col("least").alias("lo")))


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``.

    ``links`` has two comparable columns, the linked nodes; direction, repeats,
    self-links and links with a null end do not matter.  ``component`` is the
    smallest node reachable.  A node without links to others is not returned.
    """
    a, b = links.columns
    current = staged(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
        "links",
    )
    before = _signature(current)
    while before[0]:
        current = staged(_smaller_to_smallest(_larger_to_smallest(current).distinct()).distinct(), "links")
        after = _signature(current)
        if after == before:
            break
        before = after
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return leaves.union(current.select("lo", "lo").distinct())
