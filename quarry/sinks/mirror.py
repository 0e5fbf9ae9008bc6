"""A document table kept as an exact mirror of a polled source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.documents import ADDRESS
from quarry.operators.polls import PAYLOAD
from quarry.operators.reconcile import differing_ranges, split_by_ranges
from quarry.sinks.store import KeyedTable

VALUES = ["id", *PAYLOAD]


class DocumentMirror:
    """Documents of one index and type follow the source: rows that are new or changed
    are written, documents whose row is gone are marked as deleted, all others stay unwritten.
    Documents under other names are kept as they are."""

    def __init__(self, spark: SparkSession, root: str, index: str, doc_type: str):
        self.table = KeyedTable(spark, root, ADDRESS)
        self.index, self.doc_type = index, doc_type

    def initialize(self, docs: DataFrame) -> None:
        """Start from existing documents, which have all of ``VALUES`` and ``indexed_at``."""
        self.table.write(docs.dropDuplicates(ADDRESS).select(*ADDRESS, *VALUES, "indexed_at", F.lit(False).alias("deleted")), 0)

    def current(self) -> DataFrame:
        return self.table.read().where("not deleted").drop("deleted")

    def apply(self, poll: DataFrame, minute: datetime, batch_id: int) -> bool:
        """Follow one poll, all rows of the source with ``polled_at``; a poll applied before changes nothing.

        If a poll holds an id twice, its latest row counts, then the one with the smaller title.
        """
        if self.table.has(batch_id + 1):
            return False
        mine = self.current().where((F.col("_index") == self.index) & (F.col("_type") == self.doc_type))
        mine = mine.withColumn("number", F.col("_id").try_cast("bigint"))
        named = F.coalesce(F.col("number").cast("string") == F.col("_id"), F.lit(False))
        held, misnamed = mine.where(named), mine.where(~named)
        rows = poll.withColumn("number", F.col("id"))

        ranges = differing_ranges(held, rows, "number", VALUES)
        near = split_by_ranges(rows, "number", ranges)[0]
        latest = F.struct(-F.unix_micros("polled_at"), F.col("title").isNull(), "title", F.xxhash64(*VALUES))
        standing = near.groupBy("number").agg(F.min_by(F.struct(*VALUES), latest).alias("new"))
        before = split_by_ranges(held, "number", ranges)[0].select("number", F.struct(*VALUES).alias("old"))
        changed = standing.join(before, "number", "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))
        ids = changed.select(F.col("number").cast("string").alias("_id"), "new").union(
            misnamed.select("_id", F.lit(None).cast(changed.schema["new"].dataType))
        )
        written = ids.select(
            F.lit(self.index).alias("_index"), F.lit(self.doc_type).alias("_type"), "_id", *(F.col("new")[c].alias(c) for c in VALUES),
            F.lit(minute).cast("timestamp").alias("indexed_at"), F.col("new").isNull().alias("deleted"),
        )
        return self.table.write(written, batch_id + 1)
