"""Streaming source for log files that grow in place.

Spark's file source treats a file as immutable: bytes appended after it was
read are never seen.  This source keeps, as its offset, the size of every file
under a root, which the driver learns by listing them.  A line belongs to the
byte range that holds its line feed, so a half-written last line is held back
until its end arrives, in whichever batch that is.  Ranges larger than
``maxBytesPerPartition`` are split and read in parallel; short ones are read together.

On a local or mounted root a file is known by its file number, which a rename
keeps.  So a log that rotation renamed is read on from where it was left, also
if the rename falls between planning and reading a batch, and its successor is
read from the start.  ``path`` is the live name: the file's name without what
``rotatedSuffix`` matches at its end.  Other filesystems give no such number;
there a file is known by its path, and renamed logs have to leave the root.

A stream starts at the beginning of all files, or with ``startPosition`` "end"
at their current end.  ``positions``, a JSON object of paths and bytes, says
where to continue in files that were read before.  Files that appear later are
read from their beginning.

``maxBytesPerBatch`` limits how far one batch goes.  Files with unread bytes share
it evenly, so a large one does not hold up the others.  The reader is not told where a
stopped stream left off, so it notes what it planned in the file ``planned``;
without that note a batch may be larger, but never misses or repeats a line.

A file that became shorter than its recorded size was truncated or replaced and
is read again from the start.  Names starting with '.' or '_' are skipped.
Files elsewhere are opened through ``pyarrow.fs``, so the root may be any
filesystem URI that executors can reach.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [StructField("path", StringType()), StructField("byte_offset", LongType()), StructField("message", StringType())]
)
_BACK = 1 << 16
_READ_BLOCK = 1 << 23
_LEAST_PARTITION = 1 << 20
# A number or a date after the live name, as in app.log.1 and app.log-20260302.
ROTATED_SUFFIX = r"\.\d+|-\d{8}"


def _filesystem(root: str):
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    return filesystem, base.rstrip("/")


def _local_files(base: str) -> dict[str, list[int]]:
    """Size and file number of every file below ``base``, by path."""
    found = {}
    for folder, _, names in os.walk(base):
        for name in names:
            path = os.path.join(folder, name)
            try:
                stat = os.stat(path)
            except FileNotFoundError:  # renamed or deleted since its folder was listed
                continue
            found[path[len(base):]] = [stat.st_size, stat.st_ino]
    return found


def _numbers(files: dict[str, list[int]]) -> dict[str, int]:
    return {path: number for path, (_, number) in files.items()}


def _open(filesystem, path: str, number: int):
    """The file planned as ``path``, wherever a rename has put it in its folder."""
    if not number:
        return filesystem.open_input_file(path)
    folder = os.path.dirname(path)
    for candidate in (path, *(entry.path for entry in os.scandir(folder) if entry.inode() == number)):
        try:
            handle = open(candidate, "rb")
        except FileNotFoundError:
            continue
        if os.fstat(handle.fileno()).st_ino == number:
            return pa.PythonFile(handle, mode="r")
        handle.close()
    raise FileNotFoundError(f"{path} was deleted before it was read to its end")


def _line_start(handle, at: int) -> int:
    """Start of the line that holds the byte before ``at``, or ``at`` if that ends a line."""
    while at > 0:
        lo = max(0, at - _BACK)
        found = handle.read_at(at - lo, lo).rfind(b"\n")
        if found >= 0:
            return lo + found + 1
        at = lo
    return 0


def fair_share(sizes: list[int], budget: int) -> int:
    """The most that each may take, at least 1, so that all together take about ``budget``."""
    for k, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - k) > budget:
            return max(1, budget // (len(sizes) - k))
        budget -= size
    return max(sizes, default=1)


@dataclass
class ByteRange:
    path: str
    number: int  # 0 where the filesystem has no file numbers
    live: str
    lo: int  # lines whose line feed lies in [lo, hi) belong to this range
    hi: int


@dataclass
class ByteRanges(InputPartition):
    ranges: list[ByteRange]


def packed(ranges: Iterable[ByteRange], least: int) -> list[ByteRanges]:
    """Neighbouring ranges together, so that each partition but the last has ``least`` bytes."""
    partitions, room = [], 0
    for part in ranges:
        if room <= 0:
            partitions.append(ByteRanges([]))
            room = least
        partitions[-1].ranges.append(part)
        room -= part.hi - part.lo
    return partitions


class LogTailStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.max_bytes = int(options.get("maxBytesPerPartition", 64 << 20))
        self.from_end = options.get("startPosition", "beginning") == "end"
        self.positions = json.loads(options.get("positions", "{}"))
        self.max_batch = int(options.get("maxBytesPerBatch", 0))
        self.note = options.get("planned")
        self.planned: dict[str, list[int]] | None = None
        self.rotated = re.compile(f"(?:{options.get('rotatedSuffix', ROTATED_SUFFIX)})\\Z")

    def _files(self) -> dict[str, list[int]]:
        """Size and file number of every followed file, by path below the root."""
        from pyarrow import fs

        filesystem, base = _filesystem(self.root)
        if isinstance(filesystem, fs.LocalFileSystem):
            files, again = _local_files(base), _local_files(base)
            while _numbers(files) != _numbers(again):  # a rename during the listing can hide a file
                files, again = again, _local_files(base)
        else:
            listed = filesystem.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
            files = {x.path[len(base):]: [x.size, 0] for x in listed if x.type == fs.FileType.File}
        return {rel: f for rel, f in files.items() if not any(part[:1] in (".", "_") for part in rel.split("/") if part)}

    def _live(self, rel: str) -> str:
        folder, _, name = rel.rpartition("/")
        return f"{folder}/{self.rotated.sub('', name) or name}"

    def initialOffset(self) -> dict:
        files = self._files()
        read_before = {rel: [at, files.get(rel, [0, 0])[1]] for rel, at in self.positions.items()}
        return {"files": (files if self.from_end else {}) | read_before}

    def latestOffset(self) -> dict:
        files = self._files()
        if self.max_batch:
            start = self._planned_before()
            unread = {rel: range(lo, stop) for rel, lo, stop in self._unread(start, files)}
            share = fair_share([len(r) for r in unread.values()], self.max_batch)
            files |= {rel: [r[:share].stop, files[rel][1]] for rel, r in unread.items()}
            if files != start:
                self._note(files)
        # the mark makes the first batch differ from the start, so the start is recorded even without new lines
        return {"files": files, "followed": True}

    def _planned_before(self) -> dict[str, list[int]]:
        if self.planned is None and self.note:
            filesystem, path = _filesystem(self.note)
            if filesystem.get_file_info(path).size:
                with filesystem.open_input_file(path) as file:
                    self.planned = json.loads(file.read())
        return self.initialOffset()["files"] if self.planned is None else self.planned

    def _note(self, files: dict[str, list[int]]) -> None:
        self.planned = files
        if self.note:
            filesystem, path = _filesystem(self.note)
            filesystem.create_dir(path.rpartition("/")[0], recursive=True)
            with filesystem.open_output_stream(path) as file:
                file.write(json.dumps(files).encode())

    def _left_at(self, rel: str, number: int, start: dict[str, list[int]], by_number: dict[int, str]) -> int:
        """How far the file at ``rel`` was read before."""
        size, known = start.get(rel, (0, None))
        if known in (0, number):
            return size
        before, live = by_number.get(number), self._live(rel)
        # the number of a deleted file is given again, so only a log renamed within its live name counts
        return start[before][0] if before and rel != live and self._live(before) == live else 0

    def _unread(self, start: dict[str, list[int]], end: dict[str, list[int]]) -> Iterator[tuple[str, int, int]]:
        """Each file's bytes from ``start`` to ``end``."""
        by_number = {number: rel for rel, (_, number) in start.items() if number}
        for rel, (stop, number) in sorted(end.items()):
            lo = self._left_at(rel, number, start, by_number)
            yield rel, lo if lo <= stop else 0, stop  # shorter if truncated or replaced since the last batch

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        _, base = _filesystem(self.root)
        ranges = (
            ByteRange(base + rel, end["files"][rel][1], self._live(rel), at, min(stop, at + self.max_bytes))
            for rel, lo, stop in self._unread(start["files"], end["files"])
            for at in range(lo, stop, self.max_bytes)
        )
        return packed(ranges, min(self.max_bytes, _LEAST_PARTITION))

    def read(self, partition: ByteRanges) -> Iterator[pa.RecordBatch]:
        for part in partition.ranges:
            yield from self._read_range(part)

    def _read_range(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _filesystem(self.root)
        with _open(filesystem, partition.path, partition.number) as handle:
            start = _line_start(handle, partition.lo)
            rest = handle.read_at(partition.lo - start, start)
            for at in range(partition.lo, partition.hi, _READ_BLOCK):
                *lines, rest = (rest + handle.read_at(min(_READ_BLOCK, partition.hi - at), at)).split(b"\n")
                offsets = []
                for line in lines:
                    offsets.append(start)
                    start += len(line) + 1
                texts = pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())
                columns = [pa.repeat(pa.scalar(partition.live, pa.string()), len(lines)), pa.array(offsets, pa.int64()), texts]
                yield pa.record_batch(columns, ["path", "byte_offset", "message"])

    def commit(self, end: dict) -> None:
        pass


class LogTailDataSource(DataSource):
    """``spark.readStream.format("logtail").option("path", root).load()``"""

    @classmethod
    def name(cls) -> str:
        return "logtail"

    def schema(self) -> StructType:
        return SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return LogTailStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(LogTailDataSource)
