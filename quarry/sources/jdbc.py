"""SQL statement scans through Spark's JDBC source.

``read_statement`` runs a statement once (one connection) and returns its
rows with lower-cased column names.  ``read_statement_paged`` first asks the
database for the key's bounds and the row count, then reads
``max(1, ceil(rows / page_size))`` key ranges in parallel.  Spark's range
partitioning sends keys below the first stride (and NULL keys) to the first
range and keys above the last to the last, so no row is lost or repeated
whatever the gaps in the key; a page larger than the table gives one range.
Each range uses its own connection, so ranges do not share one database
snapshot.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, user: str | None, password: str | None, driver: str | None,
            fetchsize: int):
    r = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetchsize))
    if user is not None:
        r = r.option("user", user)
    if password is not None:
        r = r.option("password", password)
    if driver is not None:
        r = r.option("driver", driver)
    return r


def lower_case(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def read_statement(
    spark: SparkSession, url: str, statement: str, user: str | None = None, password: str | None = None,
    driver: str | None = None, fetchsize: int = 10_000,
) -> DataFrame:
    """Rows of ``statement`` as the database returns them."""
    return lower_case(_reader(spark, url, user, password, driver, fetchsize).option("query", statement).load())


def range_count(rows: int, page_size: int) -> int:
    """Number of parallel key ranges for ``rows`` rows: one per page, at least one."""
    return max(1, math.ceil(rows / page_size)) if rows > 0 else 1


def key_bounds(
    spark: SparkSession, url: str, statement: str, key: str, user: str | None = None, password: str | None = None,
    driver: str | None = None,
) -> tuple[object, object, int]:
    """(min key, max key, row count) of the statement, computed by the database."""
    probe = f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM ({statement}) q"
    row = _reader(spark, url, user, password, driver, 1).option("query", probe).load().first()
    return row[0], row[1], int(row[2])


def read_statement_paged(
    spark: SparkSession, url: str, statement: str, key: str, page_size: int = 100_000, user: str | None = None,
    password: str | None = None, driver: str | None = None, fetchsize: int = 10_000,
) -> DataFrame:
    """Rows of ``statement`` read in parallel ranges of the numeric or time ``key``."""
    lo, hi, rows = key_bounds(spark, url, statement, key, user, password, driver)
    reader = _reader(spark, url, user, password, driver, fetchsize).option("dbtable", f"({statement}) q")
    if rows == 0 or lo is None:
        return lower_case(reader.load())
    parts = range_count(rows, page_size)
    upper = hi + 1 if isinstance(hi, int) else hi
    return lower_case(
        reader.option("partitionColumn", key)
        .option("lowerBound", str(lo))
        .option("upperBound", str(upper))
        .option("numPartitions", str(parts))
        .load()
    )


def snapshot_reader(
    url: str, statement: str, key: str | None = None, page_size: int = 100_000, **conn: str
) -> Callable[[SparkSession, datetime], DataFrame]:
    """A poll function for the recurring snapshot and table-sync jobs: every
    call re-runs the whole statement (paged when ``key`` is given)."""

    def read(spark: SparkSession, minute: datetime) -> DataFrame:
        if key is None:
            return read_statement(spark, url, statement, **conn)
        return read_statement_paged(spark, url, statement, key, page_size, **conn)

    return read
