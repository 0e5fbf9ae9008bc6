"""Word statistics over text lines.

Input frames hold one row per line (``path``, optionally ``line_no``,
``value``).  Tokens come from ``functions.text.split_words``; every count is a
hash aggregation with a map-side partial step, so a Zipf-heavy word is combined
inside each task before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.session import staged


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``path``, ``line_no``, ``pos`` (1-based), ``token``."""
    return lines.select(
        "path", "line_no", F.posexplode(T.split_words(F.col("value"))).alias("p", "token")
    ).select("path", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "token")


def words(lines: DataFrame) -> DataFrame:
    """Just the token column, for counts that ignore positions."""
    return lines.select(F.explode(T.split_words(F.col("value"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """``word``, ``cnt``: occurrences of every distinct token."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_per_file(lines: DataFrame) -> DataFrame:
    """``path``, ``word``, ``cnt`` for every file and distinct token in it."""
    per = lines.select("path", F.explode(T.split_words(F.col("value"))).alias("word"))
    return per.groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, count descending then word ascending
    (binary, i.e. UTF-8 byte order), ranked from 1."""
    order = [F.col("cnt").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "cnt"
    )


def folded_word_counts(lines: DataFrame) -> DataFrame:
    """Counts of case-, accent-form- and edge-punctuation-folded words."""
    folded = lines.select(F.explode(T.fold_words(F.col("value"))).alias("word"))
    return folded.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def document_frequency(lines: DataFrame) -> DataFrame:
    """``word``, ``files`` (files holding it), ``cnt`` for non-empty tokens."""
    per_file = word_counts_per_file(lines).where(F.col("word") != "")
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt")
    )


def tfidf_top_terms(lines: DataFrame, per_file_limit: int = 10) -> DataFrame:
    """Each file's most distinctive words by tf * ln(N / df).

    tf is the word's share of the file's non-empty tokens, df the number of
    files holding it and N the number of files with any non-empty token.  The
    counts are stored once; a word in very many files is then an ordinary join
    key, which adaptive execution can split.
    """
    per_file = staged(word_counts_per_file(lines).where(F.col("word") != ""), "file-words")
    holders = staged(per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "holders")
    totals = staged(per_file.groupBy("path").agg(F.sum("cnt").alias("total")), "file-totals")
    n_files = totals.count()
    score = F.col("cnt") / F.col("total") * F.ln(F.lit(n_files) / F.col("df"))
    scored = per_file.join(holders, "word").join(totals, "path").select("path", "word", score.alias("score"))
    best = Window.partitionBy("path").orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= per_file_limit).select("path", "rank", "word", "score")


def bigram_counts(lines: DataFrame) -> DataFrame:
    """``first_word``, ``second_word``, ``cnt`` over adjacent tokens of a line."""
    toks = T.split_words(F.col("value"))
    n = F.size(toks)
    pairs = F.when(
        n > 1, F.arrays_zip(F.slice(toks, 1, n - 1).alias("a"), F.slice(toks, 2, n - 1).alias("b"))
    )
    exploded = lines.select(F.explode(pairs).alias("pr"))
    return exploded.groupBy(
        F.col("pr.a").alias("first_word"), F.col("pr.b").alias("second_word")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def inverted_index(lines: DataFrame) -> DataFrame:
    """``word``, ``paths`` (sorted distinct files holding it), ``cnt``."""
    per_file = word_counts_per_file(lines).where(F.col("word") != "")
    return per_file.groupBy("word").agg(
        F.array_sort(F.collect_list("path")).alias("paths"), F.sum("cnt").alias("cnt")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts occurring at least twice: ``value``, ``occurrences``, ``files``.
    Empty and white-space-only lines are ignored."""
    content = lines.where(~F.col("value").rlike(r"\A(?U)\s*\z"))
    grouped = content.groupBy("value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("files")
    )
    return grouped.where(F.col("occurrences") >= 2)


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """``length`` in code points and ``tokens`` having it."""
    return (
        words(lines)
        .groupBy(F.char_length("word").cast("int").alias("length"))
        .agg(F.count(F.lit(1)).alias("tokens"))
    )


def partition_profile(lines: DataFrame) -> DataFrame:
    """Rows per partition of the scanned lines and of the word-count result.

    ``stage`` is 'input' or 'result'; partitions that hold no row are absent.
    The layout is whatever the planner (and adaptive execution) chose.
    """
    before = lines.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("stage", F.lit("input"))
    after = word_counts(lines).groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("stage", F.lit("result"))
    return before.unionByName(after).select("stage", "partition", "rows")
