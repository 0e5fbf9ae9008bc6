"""A stored type-2 history that polls are applied to, each once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import history as H
from quarry.operators import polls as P
from quarry.sinks.store import KeyedTable, VersionedTable


class HistoryStore:
    """History rows keyed by id and start, with the last poll beside them.

    Versions are the polls' minutes.  The last poll is written after all else,
    so a poll that failed midway is completed by applying it again, and one
    that is not newer than the last changes nothing, also after a restart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = KeyedTable(spark, f"{root}/history", ["id", "valid_from"])
        self.absent = VersionedTable(spark, f"{root}/absent_columns")
        self.last = VersionedTable(spark, f"{root}/last_poll")

    def apply(self, poll_rows: DataFrame, minute: datetime) -> bool:
        """Merge one poll (its raw rows, ``polled_at`` included); returns whether it was new."""
        version = int(minute.replace(tzinfo=minute.tzinfo or timezone.utc).timestamp()) // 60
        before = self.last.latest()
        if before is not None and before >= version:
            return False
        current = P.versions(poll_rows).drop("poll_minute")
        if before is None:
            changes = H.opened(current, minute)
        else:
            ignored = [r["name"] for r in self.absent.read(before).collect()]
            changes = H.history_changes(self.rows.read(), self.last.read(before), ignored, current, minute)
        self.rows.write(changes, version)
        self.absent.write(self.spark.createDataFrame([(c,) for c in H.null_columns(poll_rows)], "name string"), version)
        return self.last.write(current, version)

    def read(self) -> DataFrame | None:
        return self.rows.read()
