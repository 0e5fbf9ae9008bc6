"""JSON Lines export: one object per row, NULL fields kept, microsecond times
and exact decimals, any Unicode text escaped per JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**JSON_OPTIONS).json(out_dir)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with a known schema (decimals stay exact)."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
