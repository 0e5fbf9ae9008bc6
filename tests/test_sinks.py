"""Sinks: lossless round trips, refusal to overwrite and idempotent replays."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.operators import documents as D
from quarry.sinks.documents import DocumentStore, IncrementalSync, append_documents, read_documents
from quarry.sinks.history import HistoryStore
from quarry.sinks.jsonl import read_json_lines, write_json_lines
from tests.conftest import data_dir
from quarry.sinks.text import read_word_counts, write_word_counts


def test_text_sink_round_trip(spark, workdir):
    # Made-up words holding the separator characters.
    counts = spark.createDataFrame(
        [("a,", 2), ("(x)", 1), ("", 5), ("t\tab", 3), ("�", 1), ("a,b,", 7)], "word string, cnt bigint"
    )
    out = f"{workdir}/out"
    write_word_counts(counts, out)
    assert os.path.exists(f"{out}/_SUCCESS")
    assert sorted(read_word_counts(spark, out).collect()) == sorted(counts.collect())
    with pytest.raises(Exception):
        write_word_counts(counts, out)


def test_json_lines_keep_nulls_micros_and_decimals(spark, workdir):
    # A made-up row with NULL, decimal, microsecond and escaped-text values.
    df = spark.sql(
        "SELECT CAST(1 AS BIGINT) AS id, CAST(NULL AS STRING) AS s, CAST('12345678.91' AS DECIMAL(12,2)) AS amount, "
        "TIMESTAMP'2026-03-06 09:00:00.123456' AS t, TIMESTAMP_NTZ'2026-03-06 09:00:00.000001' AS n, "
        "'é \"q\" \\u2028 数据' AS txt"
    )
    write_json_lines(df, f"{workdir}/j")
    text = "".join(open(os.path.join(f"{workdir}/j", p)).read() for p in os.listdir(f"{workdir}/j") if p.endswith(".json"))
    assert '"s":null' in text and "12345678.91" in text and ".123456" in text
    assert read_json_lines(spark, f"{workdir}/j", df.schema).collect() == df.collect()


def test_upsert_latest_wins_and_nulls_overwrite(spark, workdir):
    cols = "_index string, _type string, _id string, id bigint, v string"
    old = spark.createDataFrame([("i", "t", "1", 1, "old"), ("i", "t", "2", 2, "keep")], cols)
    batch = spark.createDataFrame(
        [("i", "t", "1", 1, None, 2), ("i", "t", "1", 1, "older", 1), ("i", "t", "3", 3, "new", 1)],
        cols + ", o int",
    )
    state = D.upsert(old, batch, F.col("o")).drop("o")
    assert sorted(state.collect()) == sorted(
        spark.createDataFrame([("i", "t", "1", 1, None), ("i", "t", "2", 2, "keep"), ("i", "t", "3", 3, "new")], cols).collect()
    )


def test_document_store_replay_is_noop(spark, workdir):
    cols = "_index string, _type string, _id string, v string"
    store = DocumentStore(spark, f"{workdir}/docs")
    store.initialize(spark.createDataFrame([("i", "t", "1", "a"), ("i", "t", "1", "a")], cols))
    b0 = spark.createDataFrame([("i", "t", "1", "b")], cols)
    assert store.upsert(b0, 0)
    first = sorted(store.current().collect())
    assert not store.upsert(spark.createDataFrame([("i", "t", "1", "c")], cols), 0)
    assert sorted(store.current().collect()) == first == [("i", "t", "1", "b")]


def test_append_documents_unique_ids_and_new_columns(spark, workdir):
    root = f"{workdir}/app"
    lines = spark.createDataFrame([("h", ""), ("h", "  "), ("h", "x"), ("h", "x")], "host string, message string")
    append_documents(lines, root, "console")
    append_documents(lines.withColumn("extra", F.lit(1)), root, "console")
    back = read_documents(spark, root)
    assert back.count() == 8 and back.select("_id").distinct().count() == 8
    assert "extra" in back.columns


def test_incremental_sync_continues_from_its_mark(spark, workdir):
    t = lambda day: datetime(2026, 3, day)
    address = lambda rows: rows.selectExpr("'i' as _index", "'t' as _type", "string(id) as _id", "v")
    store = DocumentStore(spark, f"{workdir}/docs")
    polls = [[(1, "a", t(1)), (2, "b", t(2))], [(1, "changed, same time", t(1)), (2, "c", t(3))]]
    for batch_id in (0, 1, 1):
        rows = spark.createDataFrame(polls[batch_id], "id int, v string, updated_at timestamp_ntz")
        IncrementalSync(spark, workdir, store).apply(rows, batch_id, address)
    assert {r._id: r.v for r in store.current().collect()} == {"1": "a", "2": "c"}


def test_history_ignores_a_poll_applied_before(spark, workdir):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/record_polls.parquet")
    minutes = [r.m for r in table.select(F.date_trunc("minute", "polled_at").alias("m")).distinct().orderBy("m").collect()]
    for minute in minutes[:3]:
        rows = table.where(F.date_trunc("minute", "polled_at") == F.lit(minute))
        assert HistoryStore(spark, workdir).apply(rows, minute)
        assert not HistoryStore(spark, workdir).apply(rows, minute)
    got = HistoryStore(spark, workdir).read()
    assert got.groupBy("id").agg(F.sum(F.col("valid_to").isNull().cast("int")).alias("n")).where("n > 1").count() == 0
    assert got.where(F.col("valid_to").isNull()).count() == table.where(F.date_trunc("minute", "polled_at") == F.lit(minutes[2])).select("id").distinct().count()
