"""Word counts as unescaped ``(word,count)`` text lines.

Nothing is escaped, so a word may hold commas or parentheses; reading back
splits at the *last* comma, which is always the separator because counts are
digits only.  Lines cannot hold line breaks since tokens come from lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def format_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")")).alias("value")
    )


def write_word_counts(counts: DataFrame, out_dir: str) -> None:
    """Write part files plus a ``_SUCCESS`` marker; fail if ``out_dir`` exists."""
    format_counts(counts).write.mode("errorifexists").text(out_dir)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    lines = spark.read.text(out_dir)
    v = F.col("value")
    cut = F.length(v) - F.locate(",", F.reverse(v)) + 1
    return lines.select(
        F.substr(v, F.lit(2), cut - 2).alias("word"),
        F.substr(v, cut + 1, F.length(v) - cut - 1).cast("bigint").alias("cnt"),
    )
