"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (session, documents, folder of
the source tables) and returns documents for the next one; the last returns the
training sequences.  ``run`` writes what each stage returns as Parquet to shared
scratch and reads it back, so a later failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import mixing, packing, pii, quality, simhash
from quarry.session import staged

SEQUENCE_WORDS = 2048


def keep_sound_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null and empty texts are rejected; repeated rows are judged alike.
    """
    judged = quality.judged(docs.select(F.struct("*").alias("row")), "row.text", "row.lang")
    return judged.where("quality.kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Of repeated rows one stays.  Texts without words are duplicates of each other; rows without an id stay.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; null texts stay null, and every row stays."""
    clean = docs.withColumn("text", pii.masked("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A null source is a source of its own; rows that share an id are taken equally often.
    """
    return mixing.mixed(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences.

    Null and empty texts take no place; copies of a text lie in different sequences.
    """
    return packing.packed_sequences(docs, SEQUENCE_WORDS)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
