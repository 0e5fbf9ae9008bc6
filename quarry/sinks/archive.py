"""Folder tables partitioned by column values, replacing only the partitions a
run writes (dynamic partition overwrite).  Spark stages each run's files and
moves whole partitions at job commit, so a failed run leaves the previous
partitions as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitions(
    df: DataFrame, out_dir: str, partition_cols: list[str], spread_by: list[str] | None = None
) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    Rows are range-partitioned on the partition columns followed by
    ``spread_by`` (a unique key), so one very large partition value is split
    across several tasks and files instead of landing in one task.
    """
    order = [*partition_cols, *(spread_by or [])]
    (
        df.repartitionByRange(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(out_dir)
    )
