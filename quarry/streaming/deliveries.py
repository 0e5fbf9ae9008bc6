"""What a stream of delivered log lines has brought so far, file by file.

Deliveries have a ``path``, the line's ``byte_offset`` in that file, the ``message``
without its line feed, and ``received_at``.  They may come again, late and in
any order.

``without_repeats`` passes each line once.  It keeps the offsets of a mebibyte of
a file together, packed to a byte or two for each line, so state is one
row a mebibyte, and a large file is shared by many tasks.

``start_delivery_watch`` keeps a table of the bytes that never arrived.  Its
state is the covered ranges of each file: as few as the file has gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sinks.store import KeyedTable

BLOCK_BYTES = 1 << 20


def packed(offsets: np.ndarray) -> bytes:
    """Ascending offsets as compressed distances."""
    return zlib.compress(np.diff(offsets, prepend=0).astype("<i8").tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), "<i8"))


def without_repeats(deliveries: DataFrame) -> DataFrame:
    """The first delivery of each line of a stream; within a batch the earliest, then the smaller message."""
    columns = deliveries.columns

    def first_ones(_key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = unpacked(state.get[0]) if state.exists else np.array([], np.int64)
        lines = pd.concat(frames).sort_values(["received_at", "message"]).drop_duplicates("byte_offset")
        new = lines[~lines["byte_offset"].isin(seen)]
        if len(new):
            state.update((packed(np.union1d(seen, new["byte_offset"])),))
        yield new[columns]

    blocks = deliveries.withColumn("_block", F.floor(F.col("byte_offset") / BLOCK_BYTES))
    return blocks.groupBy("path", "_block").applyInPandasWithState(
        first_ones, deliveries.schema, "offsets binary", "append", "NoTimeout"
    )


def united(first: np.ndarray, end: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same bytes as ranges that neither touch nor overlap, in order, each with its smallest ``at``."""
    order = np.argsort(first, kind="stable")
    first, end, at = first[order], np.maximum.accumulate(end[order]), at[order]
    starts = np.flatnonzero(np.concatenate(([True], first[1:] > end[:-1])))
    return first[starts], end[np.append(starts[1:], len(end)) - 1], np.minimum.reduceat(at, starts)


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each file that a batch covers, so that few rows are shuffled."""
    for batch in batches:
        frame = batch.to_pandas()
        for path, rows in frame.groupby("path"):
            ranges = united(*(rows[c].to_numpy() for c in ("first", "end", "at")))
            yield pa.record_batch([pa.repeat(pa.scalar(path, pa.string()), len(ranges[0])), *ranges], ["path", "first", "end", "at"])


def _gaps(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The gaps that are left in a file with what a batch brought."""
    known = [np.array(x, np.int64) for x in state.get] if state.exists else [np.array([], np.int64)] * 3
    new = pd.concat(frames)
    first, end, at = united(*(np.concatenate([k, new[c].to_numpy()]) for k, c in zip(known, ("first", "end", "at"), strict=True)))
    state.update((first.tolist(), end.tolist(), at.tolist()))
    # The earliest delivery from each range on; the range before the first one begins and ends with byte 0.
    noticed = np.minimum.accumulate(at[::-1])[::-1]
    before = np.concatenate(([0], end[:-1]))
    left = first > before
    yield pd.DataFrame({
        "path": [key[0]], "first_byte": [before[left]], "next_byte": [first[left]], "noticed": [noticed[left]],
    })


def start_delivery_watch(
    spark: SparkSession, source: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the gaps of every file current; ``read_gaps`` returns them."""
    size = F.octet_length("message") + 1
    lines = source.select("path", F.col("byte_offset").alias("first"), (F.col("byte_offset") + size).alias("end"), F.unix_micros("received_at").alias("at"))
    longs = "first bigint, end bigint, at bigint"
    gaps = lines.mapInArrow(_covered, f"path string, {longs}").groupBy("path").applyInPandasWithState(
        _gaps,
        "path string, first_byte array<bigint>, next_byte array<bigint>, noticed array<bigint>",
        "first array<bigint>, end array<bigint>, at array<bigint>",
        "update",
        "NoTimeout",
    )
    table = KeyedTable(spark, table_root, ["path"])

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id + 1)

    writer = gaps.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_gaps(spark: SparkSession, table_root: str) -> DataFrame:
    """``(path, first_byte, next_byte, noticed_at)`` for each run of bytes that no delivery covered.

    ``next_byte`` is the first byte after the gap, ``noticed_at`` when a line from there on first arrived.
    """
    gaps = KeyedTable(spark, table_root, ["path"]).read()
    each = gaps.select("path", F.inline(F.arrays_zip("first_byte", "next_byte", "noticed")))
    return each.select("path", "first_byte", "next_byte", F.timestamp_micros("noticed").alias("noticed_at"))
