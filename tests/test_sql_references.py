"""Table-only queries against the reference SQL kept beside them, run by
DuckDB over the same Parquet tables."""

import pytest

from quarry.operators import timeline
from quarry.plans import access_log as A
from quarry.plans import records as R
from quarry.sources.tables import load
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


def log_timeline(spark, tables_dir):
    return timeline.log_timeline(load(spark, tables_dir, "log_lines"))


CASES = [
    (A.log_extract, A.LOG_EXTRACT_SQL),
    (A.log_unmatched, A.LOG_UNMATCHED_SQL),
    (A.log_dedupe, A.LOG_DEDUPE_SQL),
    (A.requests_by_method, A.REQUESTS_BY_METHOD_SQL),
    (A.top_clients, A.TOP_CLIENTS_SQL),
    (A.top_requests, A.TOP_REQUESTS_SQL),
    (A.traffic_by_client, A.TRAFFIC_BY_CLIENT_SQL),
    (A.requests_per_minute, A.REQUESTS_PER_MINUTE_SQL),
    (A.requests_sliding_window, A.REQUESTS_SLIDING_WINDOW_SQL),
    (A.client_sessions, A.CLIENT_SESSIONS_SQL),
    (A.latency_percentiles, A.LATENCY_PERCENTILES_SQL),
    (A.requests_by_path_prefix, A.REQUESTS_BY_PATH_PREFIX_SQL),
    (A.query_param_keys, A.QUERY_PARAM_KEYS_SQL),
    (A.slow_requests, A.SLOW_REQUESTS_SQL),
    (A.parse_failure_rate, A.PARSE_FAILURE_RATE_SQL),
    (A.late_log_lines, A.LATE_LOG_LINES_SQL),
    (A.log_file_positions, A.LOG_FILE_POSITIONS_SQL),
    (A.request_bursts, A.REQUEST_BURSTS_SQL),
    (A.traffic_anomalies, A.TRAFFIC_ANOMALIES_SQL),
    (A.archive_rows, A.LOG_PARTITIONED_ARCHIVE_SQL),
    (A.order_funnel, A.ORDER_FUNNEL_SQL),
    (log_timeline, A.LOG_TIMELINE_SQL),
    (R.change_capture, R.CHANGE_CAPTURE_SQL),
    (R.status_transitions, R.STATUS_TRANSITIONS_SQL),
    (R.record_history, R.RECORD_HISTORY_SQL),
    (R.snapshot_as_of, R.SNAPSHOT_AS_OF_SQL),
    (R.deleted_records, R.DELETED_RECORDS_SQL),
    (R.amount_by_status, R.AMOUNT_BY_STATUS_SQL),
    (R.owner_workload, R.OWNER_WORKLOAD_SQL),
    (R.poll_key_conflicts, R.POLL_KEY_CONFLICTS_SQL),
    (R.sync_reconcile, R.SYNC_RECONCILE_SQL),
    (R.index_stats, R.INDEX_STATS_SQL),
    (R.source_label, R.SOURCE_LABEL_SQL),
    (R.merge_inputs, R.MERGE_INPUTS_SQL),
    (R.document_key, R.DOCUMENT_KEY_SQL),
    (R.document_upsert, R.DOCUMENT_UPSERT_SQL),
    (R.incremental_sync, R.INCREMENTAL_SYNC_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    d, con = tables
    got = rows_of_spark(query(spark, d))
    want = rows_of_duck(con, sql)
    assert got == want, diff(got, want)
