"""File-level corpus profiles: summary counts, per-file stats, invalid UTF-8.

These work on the file table (``path``, ``content``) so they can see what the
line reader hides: compression, byte-order marks, line-end kinds and invalid
bytes.  Per-file figures use array higher-order functions on each row, so no
shuffle is needed until the final one-row summary.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.functions import text as T
from quarry.operators import words as W
from quarry.sources.text import file_lines, list_text_tree, read_text_tree, readable_files

_UTF8_BOM = bytearray(b"\xef\xbb\xbf")


def _line_tokens(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("bigint"), lambda acc, l: acc + T.token_count(l))


def _line_empty_tokens(lines: Column) -> Column:
    return F.aggregate(
        lines,
        F.lit(0).cast("bigint"),
        lambda acc, l: acc + F.coalesce(F.size(F.filter(T.split_words(l), lambda w: w == "")), F.lit(0)),
    )


def corpus_summary(files: DataFrame) -> DataFrame:
    """One row: files read, lines, tokens, empty tokens, distinct words and
    files skipped for their name."""
    per_file = readable_files(files).select(T.split_lines(F.col("text")).alias("lines"))
    per_file = per_file.select(
        F.size("lines").cast("bigint").alias("n_lines"),
        _line_tokens(F.col("lines")).alias("n_tokens"),
        _line_empty_tokens(F.col("lines")).alias("n_empty"),
    )
    distinct_words = W.words(file_lines(files)).select(F.count_distinct("word")).scalar()
    skipped = files.where(T.is_hidden_name(F.col("path"))).select(F.count(F.lit(1))).scalar()
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("bigint").alias("empty_tokens"),
    ).select(
        "files",
        "lines",
        "tokens",
        "empty_tokens",
        distinct_words.alias("distinct_words"),
        skipped.alias("skipped_files"),
    )


def selected_files(spark: SparkSession, *roots: str, base: str | None = None) -> DataFrame:
    """``path``, ``lines`` and ``tokens`` of every file under the ``roots``,
    each file once and empty ones with zeros (see ``read_text_tree``)."""
    counts = read_text_tree(spark, *roots, base=base).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(T.token_count(F.col("value"))).cast("bigint").alias("tokens")
    )
    listed = list_text_tree(spark, *roots, base=base)
    return listed.join(counts, "path", "left").fillna(0, ["lines", "tokens"])


def text_file_stats(files: DataFrame) -> DataFrame:
    """Per readable file: gzip, bom, line_ending, lines, tokens, invalid and
    the longest line in code points."""
    kept = files.where(~T.is_hidden_name(F.col("path")))
    data = kept.select(
        "path",
        T.is_gzip_name(F.col("path")).alias("gzip"),
        T.file_bytes(F.col("path"), F.col("content")).alias("data"),
    )
    decoded = data.select(
        "path",
        "gzip",
        (F.substring("data", 1, 3) == F.lit(_UTF8_BOM)).alias("bom"),
        (~F.is_valid_utf8(F.col("data").cast("string"))).alias("invalid"),
        T.drop_bom(T.decode_utf8(F.col("data"))).alias("text"),
    )
    counted = decoded.select(
        "path",
        "gzip",
        "bom",
        "invalid",
        F.regexp_count("text", F.lit("\r\n")).alias("crlf"),
        F.regexp_count("text", F.lit("\r(?!\n)")).alias("cr"),
        F.regexp_count("text", F.lit("(?<!\r)\n")).alias("lf"),
        T.split_lines(F.col("text")).alias("lines"),
    )
    kinds = (
        (F.col("crlf") > 0).cast("int") + (F.col("cr") > 0).cast("int") + (F.col("lf") > 0).cast("int")
    )
    ending = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(F.col("crlf") > 0, "CRLF")
        .when(F.col("cr") > 0, "CR")
        .otherwise("LF")
    )
    return counted.select(
        "path",
        "gzip",
        F.coalesce(F.col("bom"), F.lit(False)).alias("bom"),
        ending.alias("line_ending"),
        F.size("lines").cast("bigint").alias("lines"),
        _line_tokens(F.col("lines")).alias("tokens"),
        "invalid",
        F.coalesce(F.array_max(F.transform("lines", lambda l: F.char_length(l))), F.lit(0))
        .cast("bigint")
        .alias("max_line_chars"),
    )


_LINE_BREAK = re.compile(rb"\r\n|\r|\n")
_BAD_LINE = ArrayType(
    StructType([StructField("line_no", LongType()), StructField("value", StringType())])
)


def _invalid_lines(data: bytes | None) -> list[tuple[int, str]]:
    if not data:
        return []
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    parts = _LINE_BREAK.split(data)
    if data.endswith((b"\n", b"\r")):
        parts = parts[:-1]
    out = []
    for no, raw in enumerate(parts, 1):
        try:
            raw.decode("utf-8")
        except UnicodeDecodeError:
            out.append((no, raw.decode("utf-8", "replace")))
    return out


@pandas_udf(_BAD_LINE)
def _invalid_line_list(data: pd.Series) -> pd.Series:
    return data.map(_invalid_lines)


def invalid_utf8_lines(files: DataFrame) -> DataFrame:
    """Lines holding invalid UTF-8: ``path``, ``line_no``, ``value`` (repaired).

    Only files that fail the JVM validity check reach the Python worker, which
    re-splits their raw bytes so each line can be judged on its own bytes.
    """
    kept = files.where(~T.is_hidden_name(F.col("path")))
    data = kept.select("path", T.file_bytes(F.col("path"), F.col("content")).alias("data"))
    bad_files = data.where(~F.is_valid_utf8(F.col("data").cast("string")))
    return bad_files.select("path", F.explode(_invalid_line_list(F.col("data"))).alias("l")).select(
        "path", "l.line_no", "l.value"
    )
