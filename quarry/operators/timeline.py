"""The logs of many files as one log in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.accesslog import event_time
from quarry.operators.ranks import ranked
from quarry.operators.requests import first_deliveries
from quarry.session import staged


def with_line_times(lines: DataFrame) -> DataFrame:
    """``path``, ``byte_offset``, ``message`` and ``event_time`` of each line.

    A line without a time, as of a stack trace, has that of the nearest line with
    one before it in its file, or else the first in the file.  Files are cut into
    ranges of lines, which hand on their last time, so a file of any size is
    shared by many tasks.
    """
    own = lines.select("path", "byte_offset", "message", event_time(F.col("message")).alias("own"))
    parts = staged(own.repartitionByRange("path", "byte_offset").withColumn("part", F.spark_partition_id()), "log-ranges")
    timed_at = F.when(F.col("own").isNotNull(), F.col("byte_offset"))
    ends = parts.groupBy("path", "part").agg(F.min_by("own", timed_at).alias("first"), F.max_by("own", timed_at).alias("last"))
    by_file = Window.partitionBy("path").orderBy("part")
    whole = by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = ends.select(
        "path", "part", F.last("last", ignorenulls=True).over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("first", ignorenulls=True).over(whole).alias("earliest"),
    )
    here = Window.partitionBy("path", "part").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, 0)
    filled = parts.withColumn("here", F.last("own", ignorenulls=True).over(here)).join(carried, ["path", "part"])
    return filled.select("path", "byte_offset", "message", F.coalesce("here", "before", "earliest").alias("event_time"))


def log_timeline(log: DataFrame) -> DataFrame:
    """All lines with their ``position`` in one log, by time, file and place in the file; lines of files without times come last."""
    order = [F.col("event_time").asc_nulls_last(), F.col("path"), F.col("byte_offset")]
    placed = ranked(with_line_times(first_deliveries(log)), order)
    return placed.select(F.col("rank").alias("position"), "event_time", "path", "byte_offset", "message")


def write_timeline(timeline: DataFrame, out: str) -> None:
    """Write the lines as text files that hold them in order when read by name."""
    timeline.repartitionByRange("position").sortWithinPartitions("position").select("message").write.text(out)
