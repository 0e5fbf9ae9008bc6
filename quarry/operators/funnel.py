"""How far clients get along a series of steps, each within a time after the last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.requests import ONE_MINUTE_US, timed
from quarry.session import staged

CLIENT = "clientIP"


def _next_later(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each of ``values``, its next one that isn't null at a later time of the same client.

    Values are looked up within a client's minute first and else among the first
    ones of its later minutes, so a client of any size is shared by many tasks.
    """
    marked = rows.select("*", *(v.alias(f"_{n}") for n, v in values.items()))
    here = Window.partitionBy(CLIENT, "minute").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    within = marked.select("*", *(F.last(f"_{n}", ignorenulls=True).over(here).alias(f"_{n}_within") for n in values))
    # Each value begins with its own time, so the least is the first.
    firsts = marked.groupBy(CLIENT, "minute").agg(*(F.min(f"_{n}").alias(f"_{n}") for n in values))
    after = Window.partitionBy(CLIENT).orderBy(F.col("minute").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(CLIENT, "minute", *(F.last(f"_{n}", ignorenulls=True).over(after).alias(f"_{n}_later") for n in values))
    found = within.join(later, [CLIENT, "minute"])
    return found.select(*rows.columns, *(F.coalesce(f"_{n}_within", f"_{n}_later").alias(n) for n in values))


def followed_steps(reqs: DataFrame, steps: dict[str, Column], minutes: int = 30) -> DataFrame:
    """One row for each request of the first step: when each further step was first reached.

    A step is reached by a request of the same client that comes later than one
    of the step before, by at most ``minutes``; that one has to be reached
    likewise, but need not be the first of its step.  Requests may serve several
    others, and several steps.  ``<step>_at`` is null where a step is not reached.
    """
    names = list(steps)
    at = F.unix_micros("event_time")
    rows = timed(reqs).select(
        "path", "byte_offset", CLIENT, at.alias("at"), F.floor(at / ONE_MINUTE_US).alias("minute"),
        F.explode(F.array_compact(F.array(*(F.when(c, k) for k, c in enumerate(steps.values()))))).alias("step"),
    )
    # Every look for a next step reads these rows twice, so they are stored: few requests belong to a step.
    rows = staged(rows, "step-requests")
    # From the last step back: ends[k] is when step k is first reached from a request.
    ends = {k: F.when(F.col("step") == k, F.col("at")) for k in range(len(names))}
    rows = rows.select("*", *(end.alias(f"end_{k}") for k, end in ends.items()))
    for step in range(len(names) - 2, -1, -1):
        reached = {
            f"next_{k}": F.when((F.col("step") == step + 1) & F.col(f"end_{k}").isNotNull(), F.struct("at", F.col(f"end_{k}").alias("end")))
            for k in range(step + 1, len(names))
        }
        rows = _next_later(rows.where(F.col("step") <= step + 1), reached)
        for k in range(step + 1, len(names)):
            soon = F.col(f"next_{k}.at") - F.col("at") <= minutes * ONE_MINUTE_US
            rows = rows.withColumn(f"end_{k}", F.when(F.col("step") == step, F.when(soon, F.col(f"next_{k}.end"))).otherwise(F.col(f"end_{k}")))
        rows = rows.drop(*reached)
    return rows.where("step = 0").select(
        "path", "byte_offset", CLIENT, *(F.timestamp_micros(f"end_{k}").alias(f"{name}_at") for k, name in enumerate(names))
    )
