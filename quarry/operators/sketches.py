"""Approximate aggregates with stated error bounds.

* distinct counts: HyperLogLog++ registers kept per group and merged by Spark
  (``approx_count_distinct``), with a grand-total row from the same rollup;
* percentiles: Greenwald-Khanna summaries (``percentile_approx``), mergeable
  across partitions, rank error 1/accuracy;
* heavy hitters: a Misra-Gries summary of at most ``k`` counters per
  partition, built over Arrow batches, then merged by summing counters.  Each
  partition's total decrement bounds how far its counters undercount, so the
  merged counter plus all decrements is an overestimate with a known bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from quarry.session import staged

DISTINCT_ERROR = 0.01  # relative standard error


def distinct_rollup(df: DataFrame, group: str, item: str, count_rows: bool = False) -> DataFrame:
    """Estimated distinct ``item`` per ``group`` plus a grand-total row whose
    ``group`` is NULL (``group`` must hold no NULL itself)."""
    # registers have a fixed size, so each task merges any number of groups before the shuffle without sorting its rows
    # two items may share a register, which shows in small groups, but hardly under two hashes
    hashed = (F.col(item), F.concat(F.lit("="), F.col(item)))
    aggs = [F.greatest(*(F.approx_count_distinct(x, DISTINCT_ERROR) for x in hashed)).alias("est")]
    if count_rows:
        aggs.insert(0, F.count(F.lit(1)).alias("requests"))
    return df.rollup(group).agg(*aggs)


def approx_percentiles(df: DataFrame, key: str, value: str, pcts=(50, 95, 99), accuracy: int = 1000) -> DataFrame:
    """Per ``key``: exact count and approximate nearest-rank percentiles with
    rank error at most n / ``accuracy``."""
    q = F.percentile_approx(value, [p / 100 for p in pcts], accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return agg.select(key, "requests", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(pcts)])


_SUMMARY = StructType(
    [
        StructField("item", StringType()),
        StructField("count", LongType()),
        StructField("is_total", BooleanType()),
        StructField("decrement", LongType()),
        StructField("n", LongType()),
    ]
)


def _misra_gries(k: int, column: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        decrement = 0
        n = 0
        for batch in batches:
            values = batch[column]
            n += len(values)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters[counters > cut] - cut
                decrement += cut
        rows = pd.DataFrame(
            {"item": counters.index.astype(object), "count": counters.values.astype("int64"),
             "is_total": False, "decrement": 0, "n": 0}
        )
        total = pd.DataFrame({"item": [None], "count": [0], "is_total": [True], "decrement": [decrement], "n": [n]})
        yield pd.concat([rows, total], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float) -> DataFrame:
    """Items whose count may reach ``support`` of all rows, with estimates.

    Guarantees, with N rows and exact counts c: every item with
    c >= support * N is reported, none with c < support * N / 2 is, and each
    estimate lies in [c, c + support * N / 4].  Memory per partition is
    ``k = ceil(4 / support)`` counters plus one Arrow batch.
    """
    k = math.ceil(4 / support)
    items = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    summaries = staged(items.mapInPandas(_misra_gries(k, column), _SUMMARY), "summaries")
    slack, n_rows = summaries.agg(F.coalesce(F.sum("decrement"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    merged = summaries.where(~F.col("is_total")).groupBy(F.col("item").alias(column)).agg(
        (F.sum("count") + slack).cast("bigint").alias("est")
    )
    return merged.where(F.col("est") >= 0.75 * support * n_rows)
