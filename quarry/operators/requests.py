"""Access-log analytics over structured requests.

The log arrives as deliveries (``path``, ``byte_offset``, ``host``,
``received_at``, ``message``); a line can be delivered more than once.
``first_deliveries`` collapses them with one aggregation keyed by file
position (partial aggregation combines exact repeats before the shuffle), and
``requests`` structures the survivors.  Every report below is then one more
aggregation, keyed by what it reports on.

Per-client orderings (sessions, transitions) never sort a whole client in one
task: a client's requests are first folded per event minute, which bounds the
rows any one client contributes to a window by the minutes it was active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import accesslog as L

ONE_MINUTE_US = 60 * 1_000_000


def first_deliveries(log: DataFrame) -> DataFrame:
    """One row per (path, byte_offset): the earliest delivery (smallest
    received_at, then smallest message) plus delivery statistics."""
    grouped = log.groupBy("path", "byte_offset").agg(
        F.min(F.struct("received_at", "message", "host")).alias("first"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return grouped.select(
        "path",
        "byte_offset",
        F.col("first.host").alias("host"),
        F.col("first.message").alias("message"),
        F.col("first.received_at").alias("first_received"),
        "last_received",
        "deliveries",
    )


def with_captures(lines: DataFrame, message: str = "message") -> DataFrame:
    """Add the five capture columns (NULL for an unmatched line).

    The captures come out of a generator (``inline`` of a one-element array),
    which keeps the optimizer from copying the pattern match into filters or
    other consumers: the line is matched exactly once.
    """
    return lines.select("*", F.inline(F.array(L.parse_access_log(F.col(message)))))


def requests(log: DataFrame) -> DataFrame:
    """Distinct matched lines with numeric and derived fields.

    Columns: path, byte_offset, host, message, first_received, clientIP,
    method, request, bytes, duration (text), bytes_num, duration_num (DOUBLE),
    event_time (TIMESTAMP or NULL) and req_path (request before '?').
    """
    parsed = with_captures(first_deliveries(log).drop("last_received", "deliveries"))
    matched = parsed.where(F.col("clientIP").isNotNull())
    return matched.select(
        "*",
        L.as_number(F.col("bytes")).alias("bytes_num"),
        L.as_number(F.col("duration")).alias("duration_num"),
        L.event_time(F.col("message")).alias("event_time"),
        L.request_path(F.col("request")).alias("req_path"),
    )


def timed(reqs: DataFrame) -> DataFrame:
    """Requests that carry an event time."""
    return reqs.where(F.col("event_time").isNotNull())


def _top(counts: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def by_method(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy("method").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes_num").alias("bytes_total")
    )


def top_clients(reqs: DataFrame, n: int = 20) -> DataFrame:
    counts = reqs.groupBy("clientIP").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes_num").alias("bytes_total")
    )
    return _top(counts, "clientIP", "requests", n).select("rank", "clientIP", "requests", "bytes_total")


def top_paths(reqs: DataFrame, n: int = 20) -> DataFrame:
    counts = reqs.groupBy(F.col("req_path").alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("clientIP").alias("clients")
    )
    return _top(counts, "path", "requests", n).select("rank", "path", "requests", "clients")


def traffic_by_client(reqs: DataFrame) -> DataFrame:
    return reqs.groupBy("clientIP").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes_num").alias("bytes_total"),
        F.avg("duration_num").alias("mean_duration"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def per_minute(reqs: DataFrame) -> DataFrame:
    return timed(reqs).groupBy(minute_of(F.col("event_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("clientIP").alias("clients"),
        F.sum("bytes_num").alias("bytes_total"),
    )


def sliding_windows(reqs: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    win = F.window("event_time", length, slide)
    return timed(reqs).groupBy(win.alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("clientIP").alias("clients")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "clients"
    )


def client_sessions(reqs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per client: a gap of more than ``gap_minutes`` starts a new one.

    Requests fold first into (client, minute) fragments; no gap inside a minute
    can exceed the threshold, so sessions are runs of fragments and the window
    that finds them sees at most one row per active minute of a client.
    """
    frags = timed(reqs).groupBy("clientIP", minute_of(F.col("event_time")).alias("minute")).agg(
        F.min("event_time").alias("first_t"),
        F.max("event_time").alias("last_t"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes_num").alias("bytes_total"),
    )
    w = Window.partitionBy("clientIP").orderBy("minute")
    gap = F.unix_micros(F.col("first_t")) - F.unix_micros(F.lag("last_t").over(w))
    starts = frags.withColumn(
        "new", F.when(gap.isNull() | (gap > gap_minutes * ONE_MINUTE_US), 1).otherwise(0)
    )
    numbered = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("clientIP", "session").agg(
        F.min("first_t").alias("session_start"),
        F.max("last_t").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("bytes_total").alias("bytes_total"),
    ).drop("session")


def nearest_rank_percentiles(reqs: DataFrame, key: str, value: str, pcts=(50, 95, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``key``.

    Values are first counted per (key, value); the running count over a key's
    distinct values locates rank ceil(p * n / 100).  A hot key costs one row
    per distinct value, not per request.
    """
    counts = reqs.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy(value)
    cum = counts.select(
        key,
        value,
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(Window.partitionBy(key)).alias("n"),
    )
    aggs = [F.max("n").alias("requests")]
    for p in pcts:
        k = F.greatest(F.ceil(F.col("n") * p / 100), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= k, F.col(value))).alias(f"p{p}"))
    aggs.append(F.max(value).alias("max_value"))
    return cum.groupBy(key).agg(*aggs)


def latency_percentiles(reqs: DataFrame) -> DataFrame:
    pct = nearest_rank_percentiles(reqs.select(F.col("req_path").alias("path"), "duration_num"), "path", "duration_num")
    return pct.select("path", "requests", "p50", "p95", "p99", F.col("max_value").alias("max_duration"))


def path_prefix_rollup(reqs: DataFrame) -> DataFrame:
    """Request counts for '/', '/a' and '/a/b' prefixes of each request path."""
    segs = F.filter(F.split(F.col("req_path"), "/"), lambda s: s != "")
    n = F.size(segs)
    prefixes = F.array(
        F.struct(F.lit("/").alias("prefix"), F.lit(0).alias("depth")),
        F.when(n >= 1, F.struct(F.concat(F.lit("/"), F.get(segs, 0)).alias("prefix"), F.lit(1).alias("depth"))),
        F.when(
            n >= 2,
            F.struct(
                F.concat(F.lit("/"), F.get(segs, 0), F.lit("/"), F.get(segs, 1)).alias("prefix"),
                F.lit(2).alias("depth"),
            ),
        ),
    )
    exploded = reqs.select(F.explode(F.filter(prefixes, lambda p: p.isNotNull())).alias("p"), "bytes_num")
    return exploded.groupBy(F.col("p.prefix").alias("prefix"), F.col("p.depth").cast("int").alias("depth")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes_num").alias("bytes_total")
    )


def query_param_keys(reqs: DataFrame) -> DataFrame:
    """Per query parameter name: requests using it and its distinct values."""

    def named(piece):
        eq = F.instr(piece, "=")
        return F.struct(
            F.when(eq > 0, F.substring_index(piece, "=", 1)).otherwise(piece).alias("name"),
            F.when(eq > 0, F.substr(piece, eq + 1)).alias("value"),
        )

    pairs = F.transform(F.split(L.request_query(F.col("request")), "&", -1), named)
    pieces = reqs.select(pairs.alias("pairs")).select(F.col("pairs.name").alias("names"), F.posexplode("pairs").alias("pos", "pair"))
    # a request counts where it has the name first
    first = F.array_position("names", F.col("pair.name")) == F.col("pos") + 1
    return pieces.where("pair.name != ''").groupBy(F.col("pair.name").alias("name")).agg(
        F.count_if(first).alias("requests"), F.count_distinct("pair.value").alias("distinct_values")
    )


def slow_requests(reqs: DataFrame, threshold_seconds: float = 1.0) -> DataFrame:
    return reqs.where(F.col("duration_num") >= threshold_seconds).select(
        "path",
        "byte_offset",
        "host",
        "clientIP",
        "method",
        "request",
        F.col("duration_num").alias("duration"),
        "event_time",
    )


def parse_failure_rate(log: DataFrame) -> DataFrame:
    lines = with_captures(first_deliveries(log))
    hourly = lines.groupBy("host", F.date_trunc("hour", "first_received").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("clientIP").isNull(), 1)).alias("unmatched"),
    )
    return hourly.withColumn("rate", F.col("unmatched") / F.col("lines"))


def late_lines(log: DataFrame, minutes: int = 10) -> DataFrame:
    lines = first_deliveries(log).withColumn("event_time", L.event_time(F.col("message")))
    delay_us = F.unix_micros("first_received") - F.unix_micros("event_time")
    late = lines.where(F.col("event_time").isNotNull() & (delay_us > minutes * ONE_MINUTE_US))
    return late.select(
        "path", "byte_offset", "host", "event_time", "first_received",
        (delay_us / 1_000_000.0).alias("delay_seconds"),
    )


def file_positions(log: DataFrame) -> DataFrame:
    """Per file: lines read, last line offset, next byte position to read.

    ``host`` is the host most lines of the file name (smallest on ties), so a
    stray mislabelled delivery does not decide it."""
    lines = first_deliveries(log)
    per_file = lines.groupBy("path").agg(
        F.mode("host", deterministic=True).alias("host"),
        F.count(F.lit(1)).alias("lines"),
        F.max("byte_offset").alias("last_offset"),
        F.max_by(F.octet_length("message"), "byte_offset").alias("last_len"),
        F.max("last_received").alias("last_received"),
    )
    return per_file.select(
        "path", "host", "lines", "last_offset",
        (F.col("last_offset") + F.col("last_len") + 1).cast("bigint").alias("next_position"),
        "last_received",
    )


def request_bursts(reqs: DataFrame, threshold: int = 50) -> DataFrame:
    per = timed(reqs).groupBy("clientIP", minute_of(F.col("event_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("req_path").alias("paths")
    )
    return per.where(F.col("requests") >= threshold)


def traffic_anomalies(reqs: DataFrame, lookback: int = 60, z_limit: float = 3.0, block: int = 1440) -> DataFrame:
    """Minutes whose count is more than ``z_limit`` population standard
    deviations above the mean of the ``lookback`` minutes before them.

    Only minutes with requests are rows; the others count as zeros through
    the window's fixed length.  Blocks of ``block`` minutes are evaluated in
    parallel, and each also receives the last ``lookback`` minutes before it.
    """
    counts = timed(reqs).groupBy(minute_of(F.col("event_time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    idx = F.floor(F.unix_micros("minute") / ONE_MINUTE_US)
    own = counts.select("minute", "requests", idx.alias("idx"), F.lit(True).alias("own")).withColumn(
        "blk", F.floor(F.col("idx") / block)
    )
    context = own.where(F.pmod("idx", F.lit(block)) >= block - lookback).withColumns(
        {"blk": F.col("blk") + 1, "own": F.lit(False)}
    )
    w = Window.partitionBy("blk").orderBy("idx").rangeBetween(-lookback, -1)
    c = F.col("requests").cast("decimal(19,0)")
    sums = own.unionByName(context).select(
        "*", F.coalesce(F.sum(c).over(w), F.lit(0)).alias("s"), F.coalesce(F.sum(c * c).over(w), F.lit(0)).alias("q")
    )
    first = counts.select(F.min(idx)).scalar()
    spread = (lookback * F.col("q") - F.col("s") * F.col("s")).cast("double")
    scored = sums.where(F.col("own") & (F.col("idx") - first >= lookback) & (spread > 0)).select(
        "minute", "requests", (F.col("s").cast("double") / lookback).alias("mean"), (F.sqrt(spread) / lookback).alias("std")
    )
    return scored.withColumn("z", (F.col("requests") - F.col("mean")) / F.col("std")).where(F.col("z") > z_limit)


def sample_lines(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible uniform sample of distinct lines.

    A line's fate is a hash of its file position and the seed, so it does not
    depend on partitioning, and sampling happens before the dedupe shuffle.
    """
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), "path", "byte_offset"), F.lit(scale)) / F.lit(float(scale))
    kept = log.where(u < fraction)
    return first_deliveries(kept).select("path", "byte_offset", "host", "message")


def transitions(reqs: DataFrame) -> DataFrame:
    """Weighted edges path -> next path over each client's requests in
    event-time order (ties by path, byte_offset of the line).

    Edges inside one (client, minute) bucket come from a window over that
    bucket; edges between buckets link a bucket's last request to the first
    request of the client's next active bucket.
    """
    t = timed(reqs).select(
        "clientIP", minute_of(F.col("event_time")).alias("minute"), "event_time", "path", "byte_offset",
        F.col("req_path").alias("node"),
    )
    order = ["event_time", "path", "byte_offset"]
    wb = Window.partitionBy("clientIP", "minute").orderBy(*order)
    inner = t.select(F.col("node").alias("src"), F.lead("node").over(wb).alias("dst")).where(
        F.col("dst").isNotNull()
    )
    key = F.struct(*order)
    buckets = t.groupBy("clientIP", "minute").agg(
        F.min_by("node", key).alias("first_node"), F.max_by("node", key).alias("last_node")
    )
    wc = Window.partitionBy("clientIP").orderBy("minute")
    across = buckets.select(
        F.col("last_node").alias("src"), F.lead("first_node").over(wc).alias("dst")
    ).where(F.col("dst").isNotNull())
    edges = inner.unionByName(across)
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
