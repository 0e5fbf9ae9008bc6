"""Word counts of a text folder, kept up to date by reading only changed files.

Each refresh that finds a change writes one run below the table's folder:

* ``files``: every file of the folder with its size, modification time and the
  run that counted it;
* ``counts``: words per file, for the files read in this run;
* ``totals``: the words of the whole folder.

New totals are the old ones, plus the counts of files just read, less the
stored counts of files that were deleted or replaced.  A run counts once its
name is stored, so a failed refresh leaves the last totals as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.words import word_counts_per_file
from quarry.sinks.store import VersionedTable
from quarry.sources.text import read_text_files, text_file_states

FILES = "uri string, path string, size bigint, modified timestamp, run string"
COUNTS = "path string, word string, cnt bigint, run string"


class CorpusCounts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs = VersionedTable(spark, f"{self.root}/runs", keep=None)

    def _stored(self, part: str, schema: str) -> DataFrame:
        """``part`` of the last run, without rows before the first."""
        last = self.runs.read()
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}/run={last.first()['run']}")

    def totals(self) -> DataFrame:
        """``word``, ``cnt`` after the last refresh."""
        return self._stored("totals", "word string, cnt bigint")

    def refresh(self, folder: str) -> int:
        """Count what changed below ``folder`` since the last run; the number of files read.

        A file has changed if its size or modification time has.
        """
        run = f"run-{uuid.uuid4().hex}"
        before, now = self._stored("files", FILES), text_file_states(self.spark, folder)
        same = ["path", "size", "modified"]
        files = now.join(before.select(*same, "run"), same, "left").select(
            "uri", *same, F.coalesce("run", F.lit(run)).alias("run")
        )
        files.write.parquet(f"{self.root}/files/run={run}")
        files = self.spark.read.schema(FILES).parquet(f"{self.root}/files/run={run}")
        stale = before.join(files, ["path", "run"], "left_anti").select("path", "run")
        # file names only, as Spark's reader takes them
        changed = [row.uri for row in files.where(F.col("run") == run).select("uri").toLocalIterator()]
        if not changed and stale.isEmpty():
            return 0

        counts = f"{self.root}/counts"
        word_counts_per_file(read_text_files(self.spark, changed, folder)).write.parquet(f"{counts}/run={run}")
        stored = self.spark.read.schema(COUNTS).option("basePath", counts).parquet(counts)
        changes = [
            self.totals(),
            stored.where(F.col("run") == run).select("word", "cnt"),
            stored.join(stale, ["path", "run"], "left_semi").select("word", (-F.col("cnt")).alias("cnt")),
        ]
        totals = changes[0].union(changes[1]).union(changes[2]).groupBy("word").agg(F.sum("cnt").alias("cnt"))
        totals.where("cnt > 0").write.parquet(f"{self.root}/totals/run={run}")
        self.runs.write(self.spark.createDataFrame([(run,)], "run string"), (self.runs.latest() or 0) + 1)
        return len(changed)
