"""Streaming jobs on small made-up inputs: exactly once across restarts."""

import json
import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F
from quarry.streaming.logtail import LogTailStreamReader, fair_share


def _append(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as fh:
        fh.write(data)


def test_a_log_renamed_after_planning_is_still_read(workdir):
    reader = LogTailStreamReader({"path": f"{workdir}/logs"})
    _append(f"{workdir}/logs/a.log", b"planned\n")
    batch = reader.partitions({"files": {}}, reader.latestOffset())
    os.rename(f"{workdir}/logs/a.log", f"{workdir}/logs/a.log.1")
    _append(f"{workdir}/logs/a.log", b"another line\n")
    assert [r["message"] for part in batch for rows in reader.read(part) for r in rows.to_pylist()] == ["planned"]


def test_short_ranges_are_read_together(workdir):
    # Made-up log lines.
    for i in range(100):
        _append(f"{workdir}/logs/{i:02d}.log", b"line\n")
    batch = LogTailStreamReader({"path": f"{workdir}/logs"})
    (part,) = batch.partitions({"files": {}}, batch.latestOffset())
    assert sum(rows.num_rows for rows in batch.read(part)) == 100


def test_small_files_leave_their_share_to_large_ones():
    assert fair_share([5, 100, 100], 65) == 30
    assert fair_share([5, 7], 65) == 7
    assert fair_share([5, 5, 5], 2) == 1
    assert fair_share([], 2) == 1
