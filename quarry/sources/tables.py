"""Load the Parquet tables a job works on from a folder of ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns are pruned by the plan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
