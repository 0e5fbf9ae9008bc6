"""Comparing full snapshots of a polled source table.

A poll is the set of rows whose ``polled_at`` falls in one minute
(``poll_minute``).  Where a poll returns an id twice, the row with the smaller
title stands for it (NULL titles last, remaining ties broken by the other
columns), which gives one *version* per (poll, id).

Consecutive polls are paired by joining the versions with themselves shifted
by one poll number: one shuffle keyed by (id, poll number) covers inserts,
deletes, updates, status moves and version runs.  Per-poll facts (number,
minute, which columns are entirely NULL) live in a small table with one row
per poll, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.reconcile import differing_ranges, split_by_ranges

PAYLOAD = ["type", "form_no", "title", "status", "amount", "owner", "created_at", "updated_at", "remark", "priority"]


def with_poll_minute(raw: DataFrame) -> DataFrame:
    return raw.withColumn("poll_minute", F.date_trunc("minute", "polled_at"))


def payload_columns(df: DataFrame) -> list[str]:
    return [c for c in PAYLOAD if c in df.columns]


def versions(raw: DataFrame) -> DataFrame:
    """One row per (poll_minute, id): the standing row of that id in the poll."""
    cols = payload_columns(raw)
    rest = [c for c in cols if c != "title"]
    # Smallest title first (NULL titles last), then the other columns.
    pick = F.min(
        F.struct(F.col("title").isNull().alias("_tn"), F.col("title"), *[F.col(c) for c in rest])
    ).alias("v")
    grouped = with_poll_minute(raw).groupBy("poll_minute", "id").agg(pick)
    return grouped.select("poll_minute", "id", *[F.col(f"v.{c}").alias(c) for c in cols])


def poll_info(raw: DataFrame) -> DataFrame:
    """One row per poll: poll_no (1 = earliest), poll_minute and, per payload
    column, whether it is NULL in every row of the poll."""
    cols = payload_columns(raw)
    per_poll = with_poll_minute(raw).groupBy("poll_minute").agg(
        *[(F.count(c) == 0).alias(f"null_{c}") for c in cols]
    )
    return per_poll.withColumn("poll_no", F.row_number().over(Window.orderBy("poll_minute")))


def numbered_versions(raw: DataFrame) -> DataFrame:
    info = poll_info(raw).select("poll_minute", "poll_no")
    return versions(raw).join(info, "poll_minute")


def same_version(cur: str, prev: str, cols: list[str], prev_null_flags: str) -> Column:
    """Null-safe equality of all payload columns, skipping columns that were
    NULL throughout the earlier poll."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(f"{prev_null_flags}.null_{c}") | F.col(f"{cur}.{c}").eqNullSafe(F.col(f"{prev}.{c}")))
    return cond


def consecutive_pairs(raw: DataFrame) -> DataFrame:
    """Each id in each pair of consecutive polls (poll_no >= 2): columns
    ``poll_no``, ``poll_minute``, ``id``, ``cur`` and ``prev`` (structs, NULL
    when absent) and ``same`` (versions equal under the comparison rule).

    One window per id over its versions (at most one row per poll) finds the
    previous poll's version with ``lag`` and, where the next version is not in
    the next poll, emits the id's disappearance there; no self-join.
    """
    cols = payload_columns(raw)
    info = poll_info(raw)
    last_no = info.select(F.max("poll_no")).scalar()
    v = numbered_versions(raw).select("id", "poll_no", F.struct(*cols).alias("ver"))
    w = Window.partitionBy("id").orderBy("poll_no")
    prev_no = F.lag("poll_no").over(w)
    next_no = F.lead("poll_no").over(w)
    marked = v.select(
        "id",
        "poll_no",
        "ver",
        F.when(prev_no == F.col("poll_no") - 1, F.lag("ver").over(w)).alias("before"),
        ((next_no.isNull() | (next_no != F.col("poll_no") + 1)) & (F.col("poll_no") < last_no)).alias("gone_next"),
    )
    present = F.struct(F.col("poll_no").alias("poll_no"), F.col("ver").alias("cur"), F.col("before").alias("prev"))
    vanished = F.struct(
        (F.col("poll_no") + 1).alias("poll_no"), F.lit(None).cast(v.schema["ver"].dataType).alias("cur"),
        F.col("ver").alias("prev"),
    )
    rows = marked.select(
        "id",
        F.explode(F.array(present, F.when(F.col("gone_next"), vanished))).alias("r"),
    ).where(F.col("r").isNotNull() & (F.col("r.poll_no") >= 2))
    pairs = rows.select("id", F.col("r.poll_no").alias("poll_no"), F.col("r.cur").alias("cur"), F.col("r.prev").alias("prev"))
    flags = info.select(
        (F.col("poll_no") + 1).alias("poll_no"), F.struct(*[f"null_{c}" for c in cols]).alias("pf")
    )
    minutes = info.select("poll_no", "poll_minute")
    joined = pairs.join(flags, "poll_no").join(minutes, "poll_no")
    same = F.when(
        F.col("cur").isNotNull() & F.col("prev").isNotNull(), same_version("cur", "prev", cols, "pf")
    ).otherwise(F.lit(False))
    return joined.select("poll_no", "poll_minute", "id", "cur", "prev", same.alias("same"))


def change_capture(raw: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(raw)
    change = (
        F.when(F.col("prev").isNull(), "insert")
        .when(F.col("cur").isNull(), "delete")
        .when(~F.col("same"), "update")
    )
    return pairs.select("poll_minute", "id", change.alias("change")).where(F.col("change").isNotNull())


def status_transitions(raw: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(raw).where(F.col("cur").isNotNull() & F.col("prev").isNotNull())
    moved = pairs.where(~F.col("cur.status").eqNullSafe(F.col("prev.status")))
    return moved.groupBy(F.col("prev.status").alias("from_status"), F.col("cur.status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def record_history(raw: DataFrame) -> DataFrame:
    """Type-2 history: one row per maximal run of equal versions of an id."""
    cols = payload_columns(raw)
    info = poll_info(raw).select("poll_no", "poll_minute")
    last_no = info.select(F.max("poll_no")).scalar()
    v = numbered_versions(raw)
    pairs = consecutive_pairs(raw).where(F.col("cur").isNotNull()).select("id", "poll_no", "same")
    flagged = v.join(pairs, ["id", "poll_no"], "left").withColumn(
        "starts", F.when(F.coalesce("same", F.lit(False)), 0).otherwise(1)
    )
    w = Window.partitionBy("id").orderBy("poll_no").rowsBetween(Window.unboundedPreceding, 0)
    runs = flagged.withColumn("run", F.sum("starts").over(w))
    grouped = runs.groupBy("id", "run").agg(
        F.min("poll_minute").alias("valid_from"),
        F.max("poll_no").alias("last_no"),
        F.min_by(F.struct(*cols), "poll_no").alias("v"),
    )
    ends = info.select((F.col("poll_no") - 1).alias("last_no"), F.col("poll_minute").alias("valid_to"))
    hist = grouped.join(ends, "last_no", "left")
    return hist.select(
        "id", "valid_from",
        F.when(F.col("last_no") < last_no, F.col("valid_to")).alias("valid_to"),
        *[F.col(f"v.{c}").alias(c) for c in cols],
    )


def _last_minute(raw: DataFrame, as_of: str | None = None) -> Column:
    """Scalar: the latest poll minute (not after ``as_of``), read from the
    ``polled_at`` column alone."""
    minutes = with_poll_minute(raw.select("polled_at"))
    if as_of is not None:
        minutes = minutes.where(F.col("poll_minute") <= F.to_timestamp(F.lit(as_of)))
    return minutes.select(F.max("poll_minute")).scalar()


def snapshot_as_of(raw: DataFrame, as_of: str) -> DataFrame:
    chosen = _last_minute(raw, as_of)
    picked = raw.where(F.date_trunc("minute", "polled_at") == chosen)
    return versions(picked)


def latest_poll(raw: DataFrame) -> DataFrame:
    return versions(raw.where(F.date_trunc("minute", "polled_at") == _last_minute(raw)))


def deleted_records(raw: DataFrame) -> DataFrame:
    v = versions(raw)
    last = _last_minute(raw)
    per_id = v.groupBy("id").agg(
        F.max("poll_minute").alias("last_seen"),
        F.max_by("status", "poll_minute").alias("last_status"),
        F.count(F.lit(1)).cast("int").alias("polls_seen"),
    )
    return per_id.where(F.col("last_seen") < last)


def amount_by_status(raw: DataFrame) -> DataFrame:
    cur = latest_poll(raw)
    return cur.groupBy("status").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("without_amount"),
        F.sum("amount").cast("decimal(22,2)").alias("amount_total"),
    )


def normalize_owner(owner: Column) -> Column:
    trimmed = F.lower(F.regexp_replace(owner, r"^(?U)\s+|(?U)\s+$", ""))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def owner_workload(raw: DataFrame) -> DataFrame:
    cur = latest_poll(raw)
    return cur.groupBy(normalize_owner(F.col("owner")).alias("owner")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("status").isin("OPEN", "PENDING"), 1)).alias("open_items"),
    )


def key_conflicts(raw: DataFrame) -> DataFrame:
    """Per poll, ids returned more than once, with their distinct titles."""
    grouped = with_poll_minute(raw).groupBy("poll_minute", "id").agg(
        F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_set("title")).alias("titles")
    )
    return grouped.where(F.col("row_count") > 1)


def conflicting_rows(raw: DataFrame) -> DataFrame:
    """The raw rows behind ``key_conflicts``, for a quarantine table."""
    w = Window.partitionBy("poll_minute", "id")
    counted = with_poll_minute(raw).withColumn("_n", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_n") > 1).drop("_n")


def sync_reconcile(raw: DataFrame, docs: DataFrame, index: str = "records-v2") -> DataFrame:
    """State of each id between the document table and the latest poll.

    Ranges of ids that are equal on both sides are told by their sums; only the
    rows of the others are paired.
    """
    compared = ["id", "type", "form_no", "title", "status", "amount", "owner", "created_at", "updated_at", "remark"]
    rows = raw.where(F.date_trunc("minute", "polled_at") == _last_minute(raw))
    held = docs.where((F.col("_index") == index) & F.col("id").isNotNull())
    ranges = differing_ranges(held, rows, "id", compared)
    unequal, equal = split_by_ranges(rows, "id", ranges)
    cur = versions(unequal).select(F.struct(*compared).alias("p"), "id")
    d = split_by_ranges(held, "id", ranges)[0].select("id", F.struct(*compared).alias("d"))
    # An id held by several documents is 'same' when any of them matches.
    d = d.groupBy("id").agg(F.collect_set("d").alias("ds"))
    joined = cur.join(d, "id", "full_outer")
    state = (
        F.when(F.col("ds").isNull(), "missing")
        .when(F.col("p").isNull(), "orphan")
        .when(F.exists("ds", lambda x: x.eqNullSafe(F.col("p"))), "same")
        .otherwise("stale")
    )
    return joined.select("id", state.alias("state")).union(equal.select("id", F.lit("same")))


def snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Per kept snapshot: its rows, distinct ids and the minutes missed since
    the one before (NULL for the first)."""
    sizes = snapshots.groupBy("poll_minute").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("id_count")
    )
    before = F.lag("poll_minute").over(Window.orderBy("poll_minute"))  # one row a snapshot
    gap = (F.unix_seconds("poll_minute") - F.unix_seconds(before)) / 60 - 1
    return sizes.select("poll_minute", "row_count", "id_count", gap.cast("bigint").alias("missed"))
