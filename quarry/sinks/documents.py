"""Document tables on files: keyed upserts and append-only collections.

``DocumentStore`` keeps a keyed table (address ``_index``, ``_type``, ``_id``)
as the winners of each batch: batch N is written as version N + 1, so replaying
it is a no-op, a failed write leaves the state readable, and no batch rewrites
documents that it does not change.

``append_documents`` adds rows as new documents with a fresh ``_id`` each; it
never rewrites existing files, and readers merge schemas so later appends may
add nullable columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import documents as D
from quarry.sinks.store import KeyedTable, VersionedTable


class DocumentStore:
    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, D.ADDRESS)

    def initialize(self, docs: DataFrame) -> None:
        """Seed version 0 with existing documents (copies collapsed)."""
        self.table.write(D.distinct_documents(docs), 0)

    def current(self) -> DataFrame | None:
        return self.table.read()

    def upsert(
        self, batch: DataFrame, batch_id: int, order: Column | None = None, drop: list[str] | None = None
    ) -> bool:
        """Store the winners of ``batch`` (already addressed) as version
        ``batch_id + 1``; ``order`` picks the winner per address, ``drop`` names
        helper columns to leave out of the stored documents."""
        if self.table.has(batch_id + 1):
            return False
        return self.table.write(D.upsert(None, batch, order).drop(*(drop or [])), batch_id + 1)


class IncrementalSync:
    """Sends rows whose update time passed a stored high-water mark."""

    def __init__(self, spark: SparkSession, root: str, store: DocumentStore):
        self.spark = spark
        self.store = store
        self.marks = VersionedTable(spark, f"{root}/mark")

    def apply(self, poll: DataFrame, batch_id: int, address: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert what is newer than the mark that earlier batches left, then move the mark."""
        before = self.marks.latest_before(batch_id + 1)
        mark = None if before is None else self.marks.read(before).first()["mark"]
        sent = poll if mark is None else poll.where(F.col("updated_at") > F.lit(mark))
        self.store.upsert(address(sent), batch_id)
        seen = poll.select(F.greatest(F.max("updated_at"), F.lit(mark).cast("timestamp_ntz")).alias("mark"))
        self.marks.write(seen, batch_id + 1)


def append_documents(docs: DataFrame, root: str, index: str) -> None:
    """Append every row as a new document with a unique ``_id``."""
    out = docs.select(F.lit(index).alias("_index"), F.expr("uuid()").alias("_id"), "*")
    out.write.mode("append").parquet(root)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(root)
