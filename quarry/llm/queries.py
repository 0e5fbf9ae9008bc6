"""Named queries: each applies one operator to a whole table of a folder.

Every function takes a session and a folder of ``<name>.parquet`` tables and
returns the operator's findings by integer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, mixing, ngram_lm, packing, pii, quality, sharding, simhash, topk, toxicity, url_filter
from quarry.llm.url_filter import Rule
from quarry.session import staged

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _remainder(divisor: int):
    """An id's hash class, which holds back rows from training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, two differing bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents: counts by kind, all spans, and a digest of the conclusive ones."""
    found = pii.personal_data(_table(spark, tables_dir, "documents"))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    conclusive = F.filter("spans", lambda s: s["kind"].isin(*pii.CONCLUSIVE))
    return found.select(
        "doc_id",
        *map(number, pii.CONCLUSIVE),
        F.sha2(pii.joined_spans(conclusive), 256).alias("base_sha256"),
        pii.joined_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of the documents and which of them to keep."""
    found = _table(spark, tables_dir, "documents").select("doc_id", "lang", quality.measures(F.col("text")).alias("measures"))
    measured = staged(found, "measures")
    references = quality.fit_references(measured.select("lang", "measures"))
    return measured.select("doc_id", quality.verdicts(F.col("measures"), F.col("lang"), references).alias("quality")).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of sources weighing 3, 1, 2 takes each document, at half as many words again."""
    plan = mixing.mix(_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in 16 shards of nearly equal bytes."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2,048 words, near duplicates apart."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2).select("doc_id", "component_id")
    return packing.pack(docs.join(groups, "doc_id"), capacity=2048, cluster_col="component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    table = _table(spark, tables_dir, "embeddings").where(topk.finite(F.col("embedding")))
    vectors = table.select("vec_id", topk.scaled(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, held_out = _table(spark, tables_dir, "documents"), _remainder(3) == 1
    labelled = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.fit(labelled, docs).score(docs)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a bigram model of six sevenths of them."""
    scores = ngram_lm.language_scores(_table(spark, tables_dir, "documents"), training=_remainder(7) != 2)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow or block by their address."""
    return url_filter.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the documents: words hit, and which items they come from."""
    found = decontaminate.overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("overlap.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )
