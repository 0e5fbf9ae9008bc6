"""How busy the web servers are: requests in flight, and traffic around operator actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.requests import timed

SECOND_US, MINUTE_US, HOUR_US = 10**6, 60 * 10**6, 3600 * 10**6
MICROS = "decimal(38,12)"  # exact times: durations may be finer than a microsecond


def requests_in_flight(reqs: DataFrame) -> DataFrame:
    """Per hour with requests: their number, the most in flight at any start,
    and the first start with that many.

    A request is in flight from its start, included, to its end, excluded; at
    its own start it always is.  Starts and ends are summed per instant, then
    along each minute, and what earlier minutes leave open is added.
    """
    start = F.unix_micros("event_time").cast(MICROS)
    lasts = F.coalesce(F.expr("try_cast(duration as decimal(24,12))"), F.lit(10**11).cast("decimal(24,12)"))
    spans = timed(reqs).select(start.alias("start"), (start + lasts * F.lit(10**6)).cast(MICROS).alias("end"))
    ends_later = F.col("end") > F.col("start")

    def mark(at, starts, ended, gone):
        return F.struct(at.alias("at"), starts.alias("starts"), ended.alias("ended"), gone.alias("gone"))

    one, none = F.lit(1), F.lit(0)
    marks = F.array(
        mark(F.col("start"), one, none, none),
        mark(F.greatest("start", "end"), none, F.when(ends_later, one).otherwise(none), F.when(ends_later, none).otherwise(one)),
    )
    instants = spans.select(F.inline(marks)).groupBy("at").agg(*(F.sum(c).alias(c) for c in ("starts", "ended", "gone")))
    left = F.col("starts") - F.col("ended") - F.col("gone")
    timeline = instants.select("*", left.alias("left"), F.floor(F.col("at") / MINUTE_US).cast("bigint").alias("minute"))
    earlier = lambda w: F.coalesce(F.sum("left").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = timeline.groupBy("minute").agg(F.sum("left").alias("left"))
    open_before = minutes.select("minute", earlier(Window.orderBy("minute")).alias("open"))  # one row a minute
    here = timeline.select("*", earlier(Window.partitionBy("minute").orderBy("at")).alias("before")).join(open_before, "minute")
    busy = here.where("starts > 0").withColumn("flying", F.expr("open + before + starts - ended"))
    return busy.groupBy(F.floor(F.col("minute") / 60).alias("hour")).agg(
        F.sum("starts").alias("requests"),
        F.max("flying").alias("peak"),
        F.min_by("at", F.struct(-F.col("flying"), "at")).alias("at"),
    ).select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"),
        "requests",
        "peak",
        F.timestamp_micros(F.col("at").cast("bigint")).alias("peak_at"),
    )


def action_impact(actions: DataFrame, reqs: DataFrame, minutes: int = 5) -> DataFrame:
    """Requests and their mean duration in the ``minutes`` before and after each
    distinct row of ``actions`` (arrived_at, host, message).

    Requests are summed per second, and an action meets the seconds of three
    slots as long as the span: its own and the two beside it.  Only in the seconds
    where a side begins or ends are requests told apart by their exact time.
    """
    span = minutes * MINUTE_US
    at = F.unix_micros("event_time")
    totals = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    instants = timed(reqs).groupBy(at.alias("at")).agg(F.count(F.lit(1)).alias("n"), F.sum("duration_num").alias("total"))
    instants = instants.withColumn("second", F.floor(F.col("at") / SECOND_US))
    seconds = instants.groupBy("second").agg(*totals).withColumn("slot", F.floor(F.col("second") * SECOND_US / span))

    keys = ["arrived_at", "host", "message"]
    arrived = F.unix_micros("arrived_at")
    edges = F.array(*(F.floor((arrived + shift) / SECOND_US) for shift in (-span, 0, span)))
    asked = actions.select(*keys).distinct().select("*", arrived.alias("arrived"), edges.alias("edges"))
    slot = F.floor(F.col("arrived") / span)
    whole = asked.withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1))).join(seconds, "slot")
    whole = whole.where(~F.array_contains("edges", F.col("second"))).withColumn("at", F.col("second") * SECOND_US)
    partly = asked.withColumn("second", F.explode(F.array_distinct("edges"))).join(instants, "second")

    columns = [*keys, "arrived", "at", "n", "total"]
    none = asked.select(*keys, "arrived", *(F.lit(None).alias(c) for c in ("at", "n", "total")))
    met = whole.select(*columns).unionByName(partly.select(*columns)).unionByName(none)
    gap = F.col("at") - F.col("arrived")
    sides = {"before": (gap >= -span) & (gap < 0), "after": (gap >= 0) & (gap < span)}
    sums = met.groupBy(*keys).agg(
        *(F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(f"requests_{name}") for name, side in sides.items()),
        *(F.sum(F.when(side, F.col("total"))).alias(f"total_{name}") for name, side in sides.items()),
    )
    means = [F.try_divide(f"total_{name}", f"requests_{name}").alias(f"mean_{name}") for name in sides]
    return sums.select(*keys, "requests_before", "requests_after", *means)
