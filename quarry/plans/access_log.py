"""Access-log queries over the ``log_lines`` table (one row per delivery)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import accesslog as L
from quarry.functions.ipaddr import address_bits, address_family, address_text
from quarry.operators import funnel, graph, models, networks, serving, sketches, templates
from quarry.operators import requests as R
from quarry.session import fresh_dir, staged
from quarry.sinks.latency import HourlyLatency
from quarry.sources.tables import load


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "log_lines")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.requests(_log(spark, tables_dir))


def log_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its five captures (NULL when unmatched)."""
    log = _log(spark, tables_dir).select("path", "byte_offset", "received_at", "message")
    return R.with_captures(log)


def log_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries the pattern cannot structure: they stay in the ingested
    table, tagged, and are read from there."""
    log = _log(spark, tables_dir).select("path", "byte_offset", "host", "received_at", "message")
    ingested = staged(R.with_captures(log).withColumn("tags", L.failure_tags(F.col("clientIP"))), "ingested")
    return ingested.where(F.array_contains("tags", L.PARSE_FAILURE_TAG)).select(*log.columns, "tags")


def requests_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak number of requests served at once, per hour."""
    return serving.requests_in_flight(R.requests(_log(spark, tables_dir)))


def console_action_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic in the five minutes before and after each operator action."""
    return serving.action_impact(load(spark, tables_dir, "console_lines"), R.requests(_log(spark, tables_dir)))


def log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.first_deliveries(_log(spark, tables_dir)).select(
        "path", "byte_offset", "host", "message",
        F.col("first_received"), "last_received", "deliveries",
    )


def requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.by_method(_requests(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_clients(_requests(spark, tables_dir))


def top_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_paths(_requests(spark, tables_dir))


def traffic_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.traffic_by_client(_requests(spark, tables_dir))


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.per_minute(_requests(spark, tables_dir))


def requests_sliding_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sliding_windows(_requests(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.client_sessions(_requests(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latency_percentiles(_requests(spark, tables_dir))


def requests_by_path_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.path_prefix_rollup(_requests(spark, tables_dir))


def query_param_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.query_param_keys(_requests(spark, tables_dir))


def slow_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.slow_requests(_requests(spark, tables_dir))


def parse_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_failure_rate(_log(spark, tables_dir))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_lines(_log(spark, tables_dir))


def log_file_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.file_positions(_log(spark, tables_dir))


def request_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.request_bursts(_requests(spark, tables_dir))


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.traffic_anomalies(_requests(spark, tables_dir))


def sample_log_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return R.sample_lines(_log(spark, tables_dir), fraction, seed)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = _requests(spark, tables_dir).select(F.col("req_path").alias("path"), "duration_num")
    return sketches.approx_percentiles(reqs, "path", "duration_num")


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = R.timed(_requests(spark, tables_dir)).select(
        F.date_trunc("hour", "event_time").alias("hour"), "clientIP"
    )
    return sketches.distinct_rollup(timed, "hour", "clientIP", count_rows=True)


def approx_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_requests(spark, tables_dir).select("clientIP"), "clientIP", 0.01)


def client_address_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per client address, however it is spelled; each spelling is read once."""
    spellings = _requests(spark, tables_dir).groupBy("clientIP").agg(F.count(F.lit(1)).alias("requests"))
    clients = spellings.select(address_bits(F.col("clientIP")).alias("bits"), "requests").groupBy("bits").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("spellings")
    )
    return clients.select(address_text(F.col("bits")).alias("client"), address_family(F.col("bits")).alias("family"), "requests", "spellings")


def heavy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of any size with at least 1% of all requests outside the heavy networks in them."""
    return networks.heavy_networks(_requests(spark, tables_dir))


def order_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each login was followed by a look at the cart, and that by an order, 30 minutes apart at most."""
    below = lambda root: (F.col("req_path") == root) | F.startswith("req_path", F.lit(root + "/"))
    steps = {"login": F.col("req_path") == "/login", "cart": below("/cart"), "order": below("/api/v1/orders")}
    return funnel.followed_steps(_requests(spark, tables_dir), steps)


def latency_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of each path's response times over the 24 hours up to each hour, from stored hourly summaries."""
    summaries = HourlyLatency(spark, fresh_dir(spark, "hourly-latency"))
    summaries.add(_requests(spark, tables_dir), 0)
    return summaries.percentiles(24)


def duration_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.duration_regression(_requests(spark, tables_dir))


def request_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = _requests(spark, tables_dir)
    edges = R.transitions(reqs)
    nodes = R.timed(reqs).select(F.col("req_path").alias("node")).distinct()
    return graph.pagerank(edges, nodes).select(F.col("node").alias("path"), "rank")


def client_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.client_clusters(_requests(spark, tables_dir))


def log_template_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return templates.mine_templates(R.first_deliveries(_log(spark, tables_dir)))


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines, structured, with the event date used to partition them."""
    lines = R.with_captures(R.first_deliveries(_log(spark, tables_dir)))
    when = F.coalesce(L.event_time(F.col("message")), F.col("first_received"))
    return lines.select(
        "host",
        F.date_from_unix_date(F.floor(F.unix_micros(when) / 86_400_000_000).cast("int")).alias("event_date"),
        "path", "byte_offset", "message", *L.FIELDS,
    )


# --- Reference SQL (DuckDB dialect) -------------------------------------
# Each constant states what one query returns, written independently of the
# DataFrame code: RE2 has no lookbehind, so the address guard consumes the
# character before the address instead (same leftmost match).

def _re2_access_log() -> str:
    v6 = L.expand("%{IPV6}")[0]
    v4 = L.expand("%{IPV4}")[0]
    rest = L.expand("%{WORD:method} %{URIPATHPARAM:request} %{NUMBER:bytes} %{NUMBER:duration}")[0]
    return f"(?:(?:^|[^0-9A-Fa-f:])({v6})|(?:^|[^0-9])({v4})) {rest}".replace("'", "''")


_CAPTURES_SQL = f"""
  regexp_extract(message, '{_re2_access_log()}', ['v6', 'v4', 'method', 'request', 'bytes', 'duration']) AS c"""

_FIELDS_SQL = """
  nullif(coalesce(nullif(c.v6, ''), c.v4), '') AS clientIP, nullif(c.method, '') AS method,
  nullif(c.request, '') AS request, nullif(c.bytes, '') AS bytes, nullif(c.duration, '') AS duration"""

_EVENT_TIME_SQL = r"""timezone('UTC', try_strptime(nullif(regexp_extract(message,
    '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})Z ', 1), ''), '%Y-%m-%dT%H:%M:%S.%g'))"""

# Distinct lines (earliest delivery), structured; then matched requests.
REQUESTS_CTE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, byte_offset ORDER BY received_at, message) AS rn,
         count(*) OVER (PARTITION BY path, byte_offset) AS deliveries,
         max(received_at) OVER (PARTITION BY path, byte_offset) AS last_received
  FROM log_lines),
firsts AS (SELECT path, byte_offset, host, message, received_at AS first_received, last_received, deliveries
           FROM ranked WHERE rn = 1),
parsed AS (SELECT *, {_CAPTURES_SQL} FROM firsts),
lines AS (SELECT path, byte_offset, host, message, first_received, last_received, deliveries, {_FIELDS_SQL},
                 {_EVENT_TIME_SQL} AS event_time
          FROM parsed),
reqs AS (SELECT *, try_cast(bytes AS DOUBLE) AS bytes_num, try_cast(duration AS DOUBLE) AS duration_num,
                split_part(request, '?', 1) AS req_path
         FROM lines WHERE clientIP IS NOT NULL),
timed AS (SELECT * FROM reqs WHERE event_time IS NOT NULL)
"""

LOG_EXTRACT_SQL = f"""
WITH parsed AS (SELECT path, byte_offset, received_at, message, {_CAPTURES_SQL} FROM log_lines)
SELECT path, byte_offset, received_at, message, {_FIELDS_SQL} FROM parsed
"""

LOG_UNMATCHED_SQL = f"""
WITH parsed AS (SELECT path, byte_offset, host, received_at, message, {_CAPTURES_SQL} FROM log_lines)
SELECT path, byte_offset, host, received_at, message, ['_grokparsefailure'] AS tags
FROM parsed WHERE c.v6 = '' AND c.v4 = ''
"""

LOG_DEDUPE_SQL = REQUESTS_CTE_SQL + """
SELECT path, byte_offset, host, message, first_received, last_received, deliveries FROM lines
"""

REQUESTS_BY_METHOD_SQL = REQUESTS_CTE_SQL + """
SELECT method, count(*) AS requests, sum(bytes_num) AS bytes_total FROM reqs GROUP BY method
"""

TOP_CLIENTS_SQL = REQUESTS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, clientIP) AS INTEGER) AS rank, clientIP, requests, bytes_total
FROM (SELECT clientIP, count(*) AS requests, sum(bytes_num) AS bytes_total FROM reqs GROUP BY clientIP) t
ORDER BY rank LIMIT 20
"""

TOP_REQUESTS_SQL = REQUESTS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests, clients
FROM (SELECT req_path AS path, count(*) AS requests, count(DISTINCT clientIP) AS clients FROM reqs GROUP BY req_path) t
ORDER BY rank LIMIT 20
"""

TRAFFIC_BY_CLIENT_SQL = REQUESTS_CTE_SQL + """
SELECT clientIP, count(*) AS requests, sum(bytes_num) AS bytes_total, avg(duration_num) AS mean_duration,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM reqs GROUP BY clientIP
"""

REQUESTS_PER_MINUTE_SQL = REQUESTS_CTE_SQL + """
SELECT date_trunc('minute', event_time) AS minute, count(*) AS requests, count(DISTINCT clientIP) AS clients,
       sum(bytes_num) AS bytes_total
FROM timed GROUP BY 1
"""

REQUESTS_SLIDING_WINDOW_SQL = REQUESTS_CTE_SQL + """
SELECT date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE AS window_start,
       date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE + INTERVAL 5 MINUTE AS window_end,
       count(*) AS requests, count(DISTINCT clientIP) AS clients
FROM timed, range(0, 5) AS r(k) GROUP BY 1, 2
"""

CLIENT_SESSIONS_SQL = REQUESTS_CTE_SQL + """
, gaps AS (
  SELECT clientIP, event_time, bytes_num,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM timed WINDOW w AS (PARTITION BY clientIP ORDER BY event_time)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY clientIP ORDER BY event_time, new DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps)
SELECT clientIP, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       sum(bytes_num) AS bytes_total
FROM numbered GROUP BY clientIP, session
"""

LATENCY_PERCENTILES_SQL = REQUESTS_CTE_SQL + """
, ranked_d AS (
  SELECT req_path AS path, duration_num,
         row_number() OVER (PARTITION BY req_path ORDER BY duration_num) AS k,
         count(*) OVER (PARTITION BY req_path) AS n
  FROM reqs)
SELECT path, max(n) AS requests,
       max(CASE WHEN k = greatest(ceil(n * 50 / 100), 1) THEN duration_num END) AS p50,
       max(CASE WHEN k = greatest(ceil(n * 95 / 100), 1) THEN duration_num END) AS p95,
       max(CASE WHEN k = greatest(ceil(n * 99 / 100), 1) THEN duration_num END) AS p99,
       max(duration_num) AS max_duration
FROM ranked_d GROUP BY path
"""

REQUESTS_BY_PATH_PREFIX_SQL = REQUESTS_CTE_SQL + """
, segs AS (SELECT bytes_num, list_filter(string_split(req_path, '/'), lambda x: x <> '') AS s FROM reqs)
SELECT prefix, depth, count(*) AS requests, sum(bytes_num) AS bytes_total FROM (
  SELECT '/' AS prefix, 0 AS depth, bytes_num FROM segs
  UNION ALL SELECT '/' || s[1], 1, bytes_num FROM segs WHERE len(s) >= 1
  UNION ALL SELECT '/' || s[1] || '/' || s[2], 2, bytes_num FROM segs WHERE len(s) >= 2) t
GROUP BY prefix, depth
"""

QUERY_PARAM_KEYS_SQL = REQUESTS_CTE_SQL + """
, pieces AS (
  SELECT path, byte_offset,
         unnest(string_split(CASE WHEN strpos(request, '?') > 0 THEN substr(request, strpos(request, '?') + 1) END, '&')) AS piece
  FROM reqs),
named AS (
  SELECT path, byte_offset,
         CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS name,
         CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS value
  FROM pieces)
SELECT name, count(DISTINCT (path, byte_offset)) AS requests, count(DISTINCT value) AS distinct_values
FROM named WHERE name <> '' GROUP BY name
"""

SLOW_REQUESTS_SQL = REQUESTS_CTE_SQL + """
SELECT path, byte_offset, host, clientIP, method, request, duration_num AS duration, event_time
FROM reqs WHERE duration_num >= 1.0
"""

PARSE_FAILURE_RATE_SQL = REQUESTS_CTE_SQL + """
SELECT host, date_trunc('hour', first_received) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE clientIP IS NULL) AS unmatched,
       count(*) FILTER (WHERE clientIP IS NULL) / count(*) AS rate
FROM lines GROUP BY 1, 2
"""

LATE_LOG_LINES_SQL = REQUESTS_CTE_SQL + """
SELECT path, byte_offset, host, event_time, first_received,
       (epoch_us(first_received) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM lines WHERE event_time IS NOT NULL AND first_received - event_time > INTERVAL 10 MINUTE
"""

LOG_FILE_POSITIONS_SQL = REQUESTS_CTE_SQL + """
, hosts AS (SELECT path, host, row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, host) AS hr
            FROM lines GROUP BY path, host)
SELECT path, any_value(h.host) AS host, count(*) AS lines, max(byte_offset) AS last_offset,
       max(byte_offset) + arg_max(strlen(message), byte_offset) + 1 AS next_position,
       max(last_received) AS last_received
FROM lines JOIN (SELECT path, host FROM hosts WHERE hr = 1) h USING (path) GROUP BY path
"""

REQUEST_BURSTS_SQL = REQUESTS_CTE_SQL + """
SELECT clientIP, date_trunc('minute', event_time) AS minute, count(*) AS requests, count(DISTINCT req_path) AS paths
FROM timed GROUP BY 1, 2 HAVING count(*) >= 50
"""

TRAFFIC_ANOMALIES_SQL = REQUESTS_CTE_SQL + """
, counts AS (SELECT date_trunc('minute', event_time) AS minute, count(*) AS c FROM timed GROUP BY 1),
series AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM counts),
filled AS (SELECT s.minute, coalesce(c.c, 0) AS c, row_number() OVER (ORDER BY s.minute) - 1 AS idx
           FROM series s LEFT JOIN counts c USING (minute)),
stats AS (SELECT minute, c, idx, avg(c) OVER w AS mean, stddev_pop(c) OVER w AS std
          FROM filled WINDOW w AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute, c AS requests, mean, std, (c - mean) / std AS z
FROM stats WHERE idx >= 60 AND std > 0 AND (c - mean) / std > 3
"""

LOG_PARTITIONED_ARCHIVE_SQL = REQUESTS_CTE_SQL + """
SELECT host, CAST(coalesce(event_time, first_received) AS DATE) AS event_date, path, byte_offset, message,
       clientIP, method, request, bytes, duration
FROM lines
"""

ORDER_FUNNEL_SQL = REQUESTS_CTE_SQL + """
, carts AS (SELECT * FROM timed WHERE req_path = '/cart' OR starts_with(req_path, '/cart/')),
orders_ AS (SELECT * FROM timed WHERE req_path = '/api/v1/orders' OR starts_with(req_path, '/api/v1/orders/'))
SELECT l.path, l.byte_offset, l.clientIP, l.event_time AS login_at, min(c.event_time) AS cart_at, min(o.event_time) AS order_at
FROM (SELECT * FROM timed WHERE req_path = '/login') l
LEFT JOIN carts c ON c.clientIP = l.clientIP AND c.event_time > l.event_time AND c.event_time <= l.event_time + INTERVAL 30 MINUTE
LEFT JOIN orders_ o ON o.clientIP = c.clientIP AND o.event_time > c.event_time AND o.event_time <= c.event_time + INTERVAL 30 MINUTE
GROUP BY ALL
"""

LOG_TIMELINE_SQL = REQUESTS_CTE_SQL + """
, filled AS (
  SELECT path, byte_offset, message, coalesce(
    last_value(event_time IGNORE NULLS) OVER (PARTITION BY path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING),
    first_value(event_time IGNORE NULLS) OVER (PARTITION BY path ORDER BY byte_offset
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS event_time
  FROM lines)
SELECT row_number() OVER (ORDER BY event_time NULLS LAST, path, byte_offset) AS position, event_time, path, byte_offset, message
FROM filled
"""

# Log files as written: distinct lines in byte_offset order, each ended by LF.
LOG_FILE_LINES_SQL = """
WITH firsts AS (
  SELECT path, byte_offset, message FROM (
    SELECT *, row_number() OVER (PARTITION BY path, byte_offset ORDER BY received_at, message) AS rn
    FROM log_lines) t WHERE rn = 1)
SELECT path, CAST(coalesce(sum(strlen(message) + 1) OVER (PARTITION BY path ORDER BY byte_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS byte_offset, message
FROM firsts
"""
