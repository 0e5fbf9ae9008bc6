"""Streams of deliveries that come late, twice and in any order; all lines are made up."""

import random
from datetime import datetime, timedelta

import numpy as np

from quarry.streaming import deliveries

START = datetime(2026, 3, 2)
SCHEMA = "path string, byte_offset bigint, received_at timestamp, message string"


def replay(spark, workdir, batches, start):
    """Run a stream job over batches of rows, stopping it after the first half of them."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        if i in (len(batches) // 2, len(batches) - 1):
            source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{workdir}/in")
            start(source).awaitTermination()


def lines(draw, path, n):
    at = 0
    for i in range(n):
        message = f"2026-03-02T10:00:0{i % 10}.000Z 10.0.0.{i % 3} GET /e/{'x' * draw.randint(0, 9)} {i} 0.1 é"
        yield path, at, message
        at += len(message.encode()) + 1


def test_gaps_match_a_bitmap_of_bytes(spark, workdir):
    draw = random.Random(5)
    sent = [line for name in ("/a", "/b", "/c") for line in lines(draw, name, 120) if draw.random() < 0.8]
    sent += draw.choices(sent, k=60) + [("/a", 17, "overlaps others"), ("/d", 0, "")]
    draw.shuffle(sent)
    rows = [(path, at, START + timedelta(seconds=i), message) for i, (path, at, message) in enumerate(sent)]
    batches = [rows[i : i + 90] for i in range(0, len(rows), 90)]
    replay(spark, workdir, batches, lambda s: deliveries.start_delivery_watch(spark, s, f"{workdir}/t", f"{workdir}/c"))
    want = set()
    for path in "/a", "/b", "/c", "/d":
        own = [(at, at + len(m.encode()) + 1, when) for p, at, when, m in rows if p == path]
        covered = {b for lo, hi, _ in own for b in range(lo, hi)}
        missing = [b for b in range(max(covered)) if b not in covered]
        for first in (b for b in missing if b - 1 not in missing):
            after = next(b for b in range(first, max(covered) + 1) if b in covered)
            want.add((path, first, after, min(when for lo, _, when in own if lo >= after)))
    assert len(want) > 20
    assert sorted(map(tuple, deliveries.read_gaps(spark, f"{workdir}/t").collect())) == sorted(want)


def test_offsets_survive_packing():
    offsets = np.unique(np.random.default_rng(1).integers(0, 1 << 50, 1000))
    assert (deliveries.unpacked(deliveries.packed(offsets)) == offsets).all()
    dense = np.arange(0, 1 << 20, 90)
    assert len(deliveries.packed(dense)) < 2 * len(dense)
