"""Corpus queries over the ``text_files`` table (one row per file: path,
modified, content).  Lines are decoded from each file's bytes exactly as the
folder reader decodes files on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words
from quarry.operators import corpus, models, sketches
from quarry.operators import words as W
from quarry.sources.tables import load
from quarry.sources.text import file_lines


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "text_files").select("path", "content")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_lines(_files(spark, tables_dir))


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokens(_lines(spark, tables_dir))


def corpus_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_counts(_lines(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_counts_per_file(_lines(spark, tables_dir))


def word_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.folded_word_counts(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return W.top_words(W.word_counts(_lines(spark, tables_dir)), n)


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_summary(_files(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.document_frequency(_lines(spark, tables_dir))


def tfidf_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tfidf_top_terms(_lines(spark, tables_dir))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.bigram_counts(_lines(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.inverted_index(_lines(spark, tables_dir))


def text_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.text_file_stats(_files(spark, tables_dir))


def invalid_utf8_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.invalid_utf8_lines(_files(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.repeated_lines(_lines(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_length_histogram(_lines(spark, tables_dir))


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.partition_profile(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = _lines(spark, tables_dir).select("path", F.explode(split_words(F.col("value"))).alias("word"))
    return sketches.distinct_rollup(toks, "path", "word")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = W.words(_lines(spark, tables_dir))
    return sketches.heavy_hitters(toks, "word", 0.001).select("word", "est")


def word_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.word_vectors(_lines(spark, tables_dir))

