"""Sync queries over the polled source table (``record_polls``), the console
line feed (``console_lines``) and the keyed document table (``index_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import documents as D
from quarry.operators import events as E
from quarry.operators import polls as P
from quarry.operators.search import bm25_search
from quarry.sources.tables import load

DEFAULT_AS_OF = "2026-03-06T09:04:30Z"


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "record_polls")


def _console(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "console_lines")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "index_docs")


def source_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    polled = E.label_source(_polls(spark, tables_dir), "jdbc").select(
        F.lit("record_polls").alias("source"), "id", F.lit(None).cast("string").alias("message"), "type"
    )
    typed = E.label_source(_console(spark, tables_dir), "stdin").select(
        F.lit("console_lines").alias("source"), F.lit(None).cast("bigint").alias("id"), "message", "type"
    )
    return polled.unionByName(typed)


def merge_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.merge_sources(_polls(spark, tables_dir), _console(spark, tables_dir))


def document_key(
    spark: SparkSession, tables_dir: str, index: str = "test-1-11", doc_type: str = "form",
    template: str = "%{id}", on_missing: str = "literal",
) -> DataFrame:
    merged = E.merge_sources(
        _polls(spark, tables_dir).select(F.lit("record_polls").alias("source"), "id"),
        _console(spark, tables_dir).select(F.lit("console_lines").alias("source"), "message"),
    )
    keyed = E.address(merged, index, doc_type, template, on_missing)
    return keyed.select("source", "id", "_index", "_type", "_id")


def poll_documents(versions: DataFrame, index: str, doc_type: str) -> DataFrame:
    """Poll versions as documents addressed by ``_id = id`` as decimal text."""
    return versions.select(
        F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"), F.col("id").cast("string").alias("_id"),
        "id", *P.payload_columns(versions), *[c for c in ("poll_minute", "poll_no") if c in versions.columns],
    )


def document_upsert(spark: SparkSession, tables_dir: str, index: str = "records-v2", doc_type: str = "record") -> DataFrame:
    """The document table after applying every poll; the latest poll wins."""
    existing = D.distinct_documents(_docs(spark, tables_dir).drop("indexed_at"))
    batch = poll_documents(P.versions(_polls(spark, tables_dir)), index, doc_type)
    return D.upsert(existing, batch, batch_order=F.col("poll_minute")).drop("poll_minute")


def incremental_sync(spark: SparkSession, tables_dir: str, index: str = "records-v2", doc_type: str = "record") -> DataFrame:
    """Apply only rows whose updated_at passed the running high-water mark.

    The mark after poll p is the largest updated_at of polls 1..p; a row of
    poll p > 1 is sent when its updated_at exceeds the mark after poll p-1.
    The whole sequence reduces to one running maximum over per-poll maxima.
    """
    raw = _polls(spark, tables_dir)
    info = P.poll_info(raw).select("poll_minute", "poll_no")
    per_poll = P.with_poll_minute(raw).groupBy("poll_minute").agg(F.max("updated_at").alias("m"))
    marks = per_poll.join(info, "poll_minute").select(
        (F.col("poll_no") + 1).alias("poll_no"),
        F.max("m").over(Window.orderBy("poll_no").rowsBetween(Window.unboundedPreceding, 0)).alias("mark"),
    )
    v = P.numbered_versions(raw).join(marks, "poll_no", "left")
    sent = v.where((F.col("poll_no") == 1) | (F.col("updated_at") > F.col("mark")))
    batch = poll_documents(sent.drop("poll_minute"), index, doc_type)
    existing = D.distinct_documents(_docs(spark, tables_dir).drop("indexed_at"))
    return D.upsert(existing, batch, batch_order=F.col("poll_no")).drop("poll_no")


def change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.change_capture(_polls(spark, tables_dir))


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.record_history(_polls(spark, tables_dir))


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return P.snapshot_as_of(_polls(spark, tables_dir), as_of)


def deleted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.deleted_records(_polls(spark, tables_dir))


def sync_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sync_reconcile(_polls(spark, tables_dir), _docs(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.status_transitions(_polls(spark, tables_dir))


def amount_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.amount_by_status(_polls(spark, tables_dir))


def poll_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_conflicts(_polls(spark, tables_dir))


def record_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant documents for each line typed into the console."""
    queries = load(spark, tables_dir, "console_lines").select(F.col("message").alias("query"))
    return bm25_search(load(spark, tables_dir, "index_docs"), queries, ["title", "remark"])


def index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.index_stats(_docs(spark, tables_dir))


def owner_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.owner_workload(_polls(spark, tables_dir))


# --- Reference SQL (DuckDB dialect) -------------------------------------

_PAYLOAD = ["type", "form_no", "title", "status", "amount", "owner", "created_at", "updated_at", "remark", "priority"]
_TIEBREAK = ", ".join(f"{c} NULLS FIRST" for c in _PAYLOAD if c != "title")


def _same(cur: str, prev: str, flags: str) -> str:
    return " AND ".join(f"({flags}.n_{c} OR {cur}.{c} IS NOT DISTINCT FROM {prev}.{c})" for c in _PAYLOAD)


# Poll versions (one standing row per poll and id), poll numbers and the
# columns that are NULL throughout each poll.
POLL_VERSIONS_CTE_SQL = f"""
WITH polls AS (SELECT date_trunc('minute', polled_at) AS poll_minute, * EXCLUDE (polled_at) FROM record_polls),
ver AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_minute, id ORDER BY title IS NULL, title, {_TIEBREAK}) AS rn
  FROM polls) t WHERE rn = 1),
info AS (SELECT poll_minute, row_number() OVER (ORDER BY poll_minute) AS poll_no,
                {", ".join(f"count({c}) = 0 AS n_{c}" for c in _PAYLOAD)}
         FROM polls GROUP BY poll_minute),
v AS (SELECT ver.*, info.poll_no FROM ver JOIN info USING (poll_minute)),
last_poll AS (SELECT * FROM ver WHERE poll_minute = (SELECT max(poll_minute) FROM ver)),
pairs AS (
  SELECT coalesce(c.id, p.id) AS id, coalesce(c.poll_no, p.poll_no + 1) AS poll_no,
         c.id IS NOT NULL AS has_c, p.id IS NOT NULL AS has_p, c.status AS c_status, p.status AS p_status,
         {_same("c", "p", "f")} AS same
  FROM v c FULL OUTER JOIN v p ON c.id = p.id AND c.poll_no = p.poll_no + 1
  JOIN info f ON f.poll_no = coalesce(c.poll_no, p.poll_no + 1) - 1)
"""

CHANGE_CAPTURE_SQL = POLL_VERSIONS_CTE_SQL + """
SELECT i.poll_minute, id, CASE WHEN NOT has_p THEN 'insert' WHEN NOT has_c THEN 'delete' ELSE 'update' END AS change
FROM pairs JOIN info i USING (poll_no)
WHERE NOT (has_c AND has_p AND same)
"""

STATUS_TRANSITIONS_SQL = POLL_VERSIONS_CTE_SQL + """
SELECT p_status AS from_status, c_status AS to_status, count(*) AS transitions
FROM pairs JOIN info USING (poll_no)
WHERE has_c AND has_p AND c_status IS DISTINCT FROM p_status
GROUP BY 1, 2
"""

RECORD_HISTORY_SQL = POLL_VERSIONS_CTE_SQL + f"""
, flagged AS (
  SELECT v.*, CASE WHEN pr.id IS NOT NULL AND {_same("v", "pr", "f")} THEN 0 ELSE 1 END AS starts
  FROM v LEFT JOIN v pr ON pr.id = v.id AND pr.poll_no = v.poll_no - 1
  LEFT JOIN info f ON f.poll_no = v.poll_no - 1),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY poll_no ROWS UNBOUNDED PRECEDING) AS run FROM flagged),
grp AS (SELECT id, run, min(poll_no) AS first_no, max(poll_no) AS last_no FROM runs GROUP BY id, run)
SELECT g.id, fi.poll_minute AS valid_from, nx.poll_minute AS valid_to,
       {", ".join(f"r.{c}" for c in _PAYLOAD)}
FROM grp g JOIN runs r ON r.id = g.id AND r.poll_no = g.first_no
JOIN info fi ON fi.poll_no = g.first_no
LEFT JOIN info nx ON nx.poll_no = g.last_no + 1
"""

SNAPSHOT_AS_OF_SQL = POLL_VERSIONS_CTE_SQL + f"""
SELECT * FROM ver WHERE poll_minute = (
  SELECT max(poll_minute) FROM ver WHERE poll_minute <= TIMESTAMPTZ '{DEFAULT_AS_OF.replace("T", " ").replace("Z", "+00")}')
"""

DELETED_RECORDS_SQL = POLL_VERSIONS_CTE_SQL + """
SELECT id, max(poll_minute) AS last_seen, arg_max_null(status, poll_minute) AS last_status, CAST(count(*) AS INTEGER) AS polls_seen
FROM ver GROUP BY id HAVING max(poll_minute) < (SELECT max(poll_minute) FROM ver)
"""

AMOUNT_BY_STATUS_SQL = POLL_VERSIONS_CTE_SQL + """
SELECT status, count(*) AS records, count(*) FILTER (WHERE amount IS NULL) AS without_amount,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS amount_total
FROM last_poll GROUP BY status
"""

_WS = r"[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

OWNER_WORKLOAD_SQL = POLL_VERSIONS_CTE_SQL + f"""
SELECT nullif(lower(regexp_replace(owner, '^{_WS}+|{_WS}+$', '', 'g')), '') AS owner, count(*) AS items,
       count(*) FILTER (WHERE status IN ('OPEN', 'PENDING')) AS open_items
FROM last_poll GROUP BY 1
"""

POLL_KEY_CONFLICTS_SQL = """
SELECT date_trunc('minute', polled_at) AS poll_minute, id, count(*) AS row_count,
       list_sort(list_distinct(coalesce(list(title) FILTER (WHERE title IS NOT NULL), []))) AS titles
FROM record_polls GROUP BY 1, 2 HAVING count(*) > 1
"""

SYNC_RECONCILE_SQL = POLL_VERSIONS_CTE_SQL + """
, docs AS (SELECT * FROM index_docs WHERE _index = 'records-v2' AND id IS NOT NULL),
ids AS (SELECT id FROM last_poll UNION SELECT id FROM docs)
SELECT ids.id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM docs d WHERE d.id = ids.id) THEN 'missing'
       WHEN NOT EXISTS (SELECT 1 FROM last_poll c WHERE c.id = ids.id) THEN 'orphan'
       WHEN EXISTS (SELECT 1 FROM docs d JOIN last_poll c ON c.id = d.id WHERE d.id = ids.id
                    AND c.type IS NOT DISTINCT FROM d.type AND c.form_no IS NOT DISTINCT FROM d.form_no
                    AND c.title IS NOT DISTINCT FROM d.title AND c.status IS NOT DISTINCT FROM d.status
                    AND c.amount IS NOT DISTINCT FROM d.amount AND c.owner IS NOT DISTINCT FROM d.owner
                    AND c.created_at IS NOT DISTINCT FROM d.created_at AND c.updated_at IS NOT DISTINCT FROM d.updated_at
                    AND c.remark IS NOT DISTINCT FROM d.remark) THEN 'same'
       ELSE 'stale' END AS state
FROM ids
"""

INDEX_STATS_SQL = """
SELECT _index, _type, count(*) AS documents, count(id) AS with_id,
       count(*) FILTER (WHERE strpos(_id, '%{') > 0) AS literal_keys, min(indexed_at) AS oldest, max(indexed_at) AS newest
FROM index_docs GROUP BY 1, 2
"""

SOURCE_LABEL_SQL = """
SELECT 'record_polls' AS source, id, CAST(NULL AS VARCHAR) AS message, coalesce(type, 'jdbc') AS type FROM record_polls
UNION ALL
SELECT 'console_lines', CAST(NULL AS BIGINT), message, 'stdin' FROM console_lines
"""

MERGE_INPUTS_SQL = """
SELECT polled_at, id, type, form_no, title, status, amount, owner, created_at, updated_at, remark, priority,
       CAST(NULL AS TIMESTAMPTZ) AS arrived_at, CAST(NULL AS VARCHAR) AS host, CAST(NULL AS VARCHAR) AS message
FROM record_polls
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, arrived_at, host, message
FROM console_lines
"""

DOCUMENT_KEY_SQL = """
SELECT 'record_polls' AS source, id, 'test-1-11' AS _index, 'form' AS _type, coalesce(CAST(id AS VARCHAR), '%{id}') AS _id
FROM record_polls
UNION ALL
SELECT 'console_lines', NULL, 'test-1-11', 'form', '%{id}' FROM console_lines
"""

_DOC_COLS = "id, type, form_no, title, status, amount, owner, created_at, updated_at, remark"

# Existing documents not replaced, plus the latest sent version of every id.
_UPSERT_TAIL_SQL = f"""
, latest AS (SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY poll_no DESC) AS r FROM sent) t WHERE r = 1),
new_docs AS (SELECT 'records-v2' AS _index, 'record' AS _type, CAST(id AS VARCHAR) AS _id, {_DOC_COLS}, priority
             FROM latest),
old AS (SELECT DISTINCT _index, _type, _id, {_DOC_COLS} FROM index_docs)
SELECT * FROM new_docs
UNION ALL
SELECT o.*, CAST(NULL AS INTEGER) AS priority FROM old o
WHERE NOT EXISTS (SELECT 1 FROM new_docs n WHERE n._index = o._index AND n._type = o._type AND n._id = o._id)
"""

DOCUMENT_UPSERT_SQL = POLL_VERSIONS_CTE_SQL + ", sent AS (SELECT * FROM v)" + _UPSERT_TAIL_SQL

INCREMENTAL_SYNC_SQL = POLL_VERSIONS_CTE_SQL + """
, pmax AS (SELECT i.poll_no, max(p.updated_at) AS m FROM polls p JOIN info i USING (poll_minute) GROUP BY i.poll_no),
marks AS (SELECT poll_no + 1 AS poll_no, max(m) OVER (ORDER BY poll_no ROWS UNBOUNDED PRECEDING) AS mark FROM pmax),
sent AS (SELECT v.* FROM v LEFT JOIN marks USING (poll_no) WHERE v.poll_no = 1 OR v.updated_at > marks.mark)
""" + _UPSERT_TAIL_SQL

TABLE_SYNC_SQL = POLL_VERSIONS_CTE_SQL + f"""
, latest AS (SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY poll_no DESC) AS r FROM v) t WHERE r = 1),
new_docs AS (SELECT 'records-v2' AS _index, 'record' AS _type, CAST(id AS VARCHAR) AS _id,
                    id, coalesce(type, 'jdbc') AS type, form_no, title, status, amount, owner, created_at, updated_at,
                    remark, priority, CAST(NULL AS VARCHAR) AS message
             FROM latest
             UNION ALL
             SELECT 'records-v2', 'record', '%{{id}}', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
                    arg_max(message, arrived_at)
             FROM console_lines HAVING count(*) > 0),
old AS (SELECT DISTINCT _index, _type, _id, {_DOC_COLS} FROM index_docs)
SELECT * FROM new_docs
UNION ALL
SELECT o.*, CAST(NULL AS INTEGER) AS priority, CAST(NULL AS VARCHAR) AS message FROM old o
WHERE NOT EXISTS (SELECT 1 FROM new_docs n WHERE n._index = o._index AND n._type = o._type AND n._id = o._id)
"""

SNAPSHOT_POLL_SQL = """
SELECT date_trunc('minute', polled_at) AS poll_minute, * EXCLUDE (polled_at) FROM record_polls
"""

JSON_LINES_EXPORT_SQL = "SELECT * FROM record_polls"

LINE_FEED_SQL = "SELECT arrived_at, host, message, 'stdin' AS type FROM console_lines"

# The documents count as a poll before the first; each id's last change dates its document.
INDEX_MIRROR_SQL = """
WITH minutes AS (SELECT m, row_number() OVER (ORDER BY m) AS k FROM (SELECT DISTINCT date_trunc('minute', polled_at) AS m FROM record_polls)),
ranked AS (SELECT *, date_trunc('minute', polled_at) AS m,
             row_number() OVER (PARTITION BY date_trunc('minute', polled_at), id ORDER BY polled_at DESC, title) AS rn FROM record_polls),
docs AS (SELECT DISTINCT * FROM index_docs),
versions AS (
  SELECT k, CAST(id AS VARCHAR) AS _id, m AS since,
         row(id, type, form_no, title, status, amount, owner, created_at, updated_at, remark, priority) AS v
  FROM ranked JOIN minutes USING (m) WHERE rn = 1
  UNION ALL
  SELECT 0, _id, indexed_at, row(id, type, form_no, title, status, amount, owner, created_at, updated_at, remark, CAST(NULL AS INT))
  FROM docs WHERE _index = 'records-v2' AND _type = 'record'),
marked AS (SELECT *, lag(k) OVER w = k - 1 AND v IS NOT DISTINCT FROM lag(v) OVER w AS same FROM versions WINDOW w AS (PARTITION BY _id ORDER BY k)),
dated AS (SELECT _id, max(k) AS k, max(since) FILTER (WHERE same IS NOT TRUE AND k > 0) AS changed, max(since) FILTER (WHERE k = 0) AS indexed FROM marked GROUP BY _id)
SELECT 'records-v2' AS _index, 'record' AS _type, _id, p.id, p.type, p.form_no, p.title, p.status, p.amount, p.owner, p.created_at,
       p.updated_at, p.remark, p.priority, coalesce(d.changed, d.indexed) AS indexed_at
FROM dated d JOIN minutes USING (k) JOIN ranked p ON p.m = minutes.m AND CAST(p.id AS VARCHAR) = _id AND rn = 1
WHERE k = (SELECT max(k) FROM minutes)
UNION ALL
SELECT _index, _type, _id, id, type, form_no, title, status, amount, owner, created_at, updated_at, remark, NULL, indexed_at
FROM docs WHERE NOT (_index = 'records-v2' AND _type = 'record')
"""
