"""Response times kept as one small summary per path and hour.

A summary is a KLL quantile sketch with the number of requests in it.  Summaries
merge, so percentiles over any span of hours come from them alone, and log
lines can be deleted once they are summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.requests import timed
from quarry.sinks.store import KeyedTable

# Up to so many requests, percentiles are exact; beyond, ranks are off by about 0.45% at most in 99 of 100 cases.
SKETCH_SIZE = 1000


class HourlyLatency:
    """The stored summaries.  Requests may come in any order, but each in one batch only."""

    def __init__(self, spark: SparkSession, root: str):
        merged = {"requests": "sum", "durations": "kll_merge_agg_double"}
        self.table = KeyedTable(spark, root, ["path", "hour"], merged)

    def add(self, reqs: DataFrame, batch_id: int) -> bool:
        """Sum up a batch of requests; a batch that is stored already changes nothing."""
        hours = timed(reqs).where("duration_num is not null").groupBy(F.col("req_path").alias("path"), F.date_trunc("hour", "event_time").alias("hour"))
        summaries = hours.agg(F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_double("duration_num", SKETCH_SIZE).alias("durations"))
        return self.table.write(summaries, batch_id)

    def percentiles(self, hours: int = 24, pcts: tuple[int, ...] = (50, 95, 99)) -> DataFrame | None:
        """For each hour in which a path has requests, its percentiles over the last ``hours``, that one included."""
        stored = self.table.read()
        if stored is None:
            return None
        span = Window.partitionBy("path").orderBy(F.floor(F.unix_seconds("hour") / 3600)).rangeBetween(1 - hours, 0)
        merged = stored.select(
            "path", "hour", F.sum("requests").over(span).alias("requests"), F.kll_merge_agg_double("durations").over(span).alias("durations")
        )
        quantiles = (F.kll_sketch_get_quantile_double("durations", F.lit(p / 100)).alias(f"p{p}") for p in pcts)
        return merged.select("path", "hour", "requests", *quantiles)
