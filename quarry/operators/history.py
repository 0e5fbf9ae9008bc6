"""Type-2 history kept up to date poll by poll.

A history row is one version of a source row: id, valid_from, valid_to and the
payload.  A poll changes few of them: it closes the open rows of ids that
changed or vanished, and opens rows for ids that are new or changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import polls as P


def null_columns(poll_rows: DataFrame) -> list[str]:
    """Payload columns that are NULL in every row, as before the source had them."""
    counts = poll_rows.agg(*(F.count(c).alias(c) for c in P.payload_columns(poll_rows))).first().asDict()
    return [c for c, n in counts.items() if n == 0]


def opened(rows: DataFrame, minute: datetime) -> DataFrame:
    """History rows that begin at ``minute``."""
    at = F.lit(minute).cast("timestamp")
    payload = [c for c in rows.columns if c != "id"]
    return rows.select("id", at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), *payload)


def history_changes(
    history: DataFrame, previous: DataFrame, ignored: list[str], current: DataFrame, minute: datetime
) -> DataFrame:
    """The history rows that a poll closes or opens.

    ``previous`` and ``current`` hold one row an id; columns ``ignored`` were
    absent in the previous poll and make no difference.
    """
    same = F.lit(True)
    for c in current.columns:
        if c in previous.columns and c != "id" and c not in ignored:
            same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}"))
    pairs = current.alias("c").join(previous.alias("p"), "id", "full_outer").select(
        "id",
        F.col("c.id").isNotNull().alias("in_current"),
        F.col("p.id").isNotNull().alias("in_previous"),
        (F.col("c.id").isNotNull() & F.col("p.id").isNotNull() & same).alias("same"),
    )
    moved = pairs.where(~F.col("same"))
    closed = history.where(F.col("valid_to").isNull()).join(moved.where("in_previous"), "id", "left_semi")
    new = current.join(moved.where("in_current"), "id", "left_semi")
    return closed.withColumn("valid_to", F.lit(minute).cast("timestamp")).unionByName(
        opened(new, minute), allowMissingColumns=True
    )
