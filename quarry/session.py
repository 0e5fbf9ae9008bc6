"""Session-level helpers: the shared scratch folder and staged tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """A folder that the driver and every executor share.

    That is the folder the cluster names in ``spark.checkpoint.dir``; where
    the setting is absent, a folder below the session's warehouse, which is
    shared too.  A machine-local temporary folder is never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the scratch root."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to shared scratch and read back.

    Cuts the lineage: what follows is computed once, and a lost executor
    costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
