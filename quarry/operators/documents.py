"""Keyed document tables: the newest event replaces a document whole.

A document address is (``_index``, ``_type``, ``_id``).  Upserting a batch
keeps, for every address, the row with the greatest ordering key among the
existing documents and the batch; the existing table is ordered before every
batch row.  This is one aggregation keyed by address: a hot address is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = ["_index", "_type", "_id"]


def latest_per_address(rows: DataFrame, order: Column | list[Column]) -> DataFrame:
    """Keep, per address, the row with the greatest ``order`` (struct order)."""
    order_cols = order if isinstance(order, list) else [order]
    payload = [c for c in rows.columns if c not in ADDRESS]
    keyed = rows.select(*ADDRESS, F.struct(*order_cols).alias("_o"), F.struct(*payload).alias("_p"))
    best = keyed.groupBy(*ADDRESS).agg(F.max_by("_p", "_o").alias("_p"))
    return best.select(*ADDRESS, *[F.col(f"_p.{c}").alias(c) for c in payload])


def upsert(existing: DataFrame | None, batch: DataFrame, batch_order: Column | None = None) -> DataFrame:
    """New table state: ``batch`` rows replace existing documents whole.

    Columns are matched by name (new nullable columns are added, NULL for
    older documents).  Within the batch, ``batch_order`` decides which row of
    an address wins; ties fall back to a hash of the row so the choice is
    deterministic.
    """
    order = batch_order if batch_order is not None else F.lit(0)
    payload = [c for c in batch.columns if c not in ADDRESS]
    ranked_batch = batch.select(
        "*", F.lit(1).alias("_gen"), order.alias("_bo"), F.xxhash64(*payload).alias("_h")
    ) if payload else batch.select("*", F.lit(1).alias("_gen"), order.alias("_bo"), F.lit(0).alias("_h"))
    if existing is None:
        merged = ranked_batch
    else:
        merged = existing.select("*", F.lit(0).alias("_gen")).unionByName(ranked_batch, allowMissingColumns=True)
    latest = latest_per_address(merged, [F.col("_gen"), F.col("_bo"), F.col("_h")])
    return latest.drop("_gen", "_bo", "_h")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per address from a table where equal addresses are copies."""
    payload = [c for c in docs.columns if c not in ADDRESS]
    return docs.groupBy(*ADDRESS).agg(F.min(F.struct(*payload)).alias("_p")).select(
        *ADDRESS, *[F.col(f"_p.{c}").alias(c) for c in payload]
    )


def index_stats(docs: DataFrame) -> DataFrame:
    return docs.groupBy("_index", "_type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("id").alias("with_id"),
        F.count(F.when(F.col("_id").contains("%{"), 1)).alias("literal_keys"),
        F.min("indexed_at").alias("oldest"),
        F.max("indexed_at").alias("newest"),
    )
