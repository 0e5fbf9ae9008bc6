import random
import zlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import sharding


def made_up_docs():
    rng = random.Random(3)
    rows = [(i, "x" * rng.choice([0, 10, 100, 3000]) + str(i)) for i in range(4000)]
    rows += [(10_000 + i, "the same text " * 40) for i in range(2500)]
    return rows + [(20_000, None), (20_001, ""), (None, "no id"), (20_002, "é"), (20_002, "é")]


@pytest.mark.parametrize("shards", [1, 16])
def test_shards_have_equal_bytes_and_whole_slots(spark, shards):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(docs, shards).collect()
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    total = sum(r["size"] for r in got)
    for s in range(shards):
        mine = [r for r in got if r.shard == s]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / shards) <= 3010
    # each text lies in neighbouring shards only, and nearly all lie in one
    spread = {}
    for r in got:
        spread.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(s) > 1 for s in spread.values()) <= shards


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", 5)], "doc_id long, text string, shard int")
    assert [(r.slot, r["size"]) for r in sharding.assign_shards(docs, 16).collect()] == [(0, 2)]
    assert sharding.assign_shards(docs.limit(0), 16).count() == 0


def test_written_shards_hold_every_row_in_order(spark, workdir):
    docs = spark.createDataFrame([(i, f"text {i}" * (i % 9), i) for i in range(500)], "doc_id long, text string, slot int")
    sharding.write_shards(docs, f"{workdir}/shards", 4)
    back = spark.read.parquet(f"{workdir}/shards")
    assert {r.doc_id: r.text for r in back.collect()} == {r.doc_id: r.text for r in docs.collect()}
    assert back.select("shard").distinct().count() == 4


def test_places_match_dealing_out_in_order(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, text string")
    text = F.coalesce("text", F.lit("")).cast("binary")
    keys = docs.select(F.xxhash64(text), F.xxhash64("doc_id"), "doc_id", F.octet_length(text) + 1).collect()
    total, before, want, filled = sum(r[3] for r in keys), 0, [], {}
    for _, _, doc_id, size in sorted(keys, key=lambda r: r[:2]):
        shard = int((2 * before + size) / (2 * total) * 16)
        want.append((doc_id or -1, shard, filled.setdefault(shard, 0)))
        filled[shard] += 1
        before += size
    got = sharding.assign_shards(docs, 16).collect()
    assert sorted((r.doc_id or -1, r.shard, r.slot) for r in got) == sorted(want)


def test_ranges_are_bounded_by_rows_too(spark):
    rows = [(i, 1, i % 5 if i < 9000 else 7 * i, i) for i in range(12_000)] + [(20_000, 40_000, 3, 3)]
    table = spark.createDataFrame(rows, "id long, size long, place long, tie long")
    cuts, sizes = sharding._ranges(table, 20)
    assert sum(n for _, n in sizes) == 12_001
    assert max(n for _, n in sizes) <= 2 * 12_001 / 20
