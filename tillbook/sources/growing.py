"""A streaming source that tails script files while they are being written.

Spark's file source reads each file only once. Here an offset records the size of every file, so a
micro-batch consists of the bytes appended between two listings. A line belongs to the byte range
that contains its line feed. Ranges can therefore be split at any position, across batches and
tasks, and the driver never has to open a file.

Files must be append-only. A fully consumed file may be archived, which keeps the offsets small.
Files are read through PyArrow, from a shared mount, HDFS or an object store.
"""

import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tillbook.sources.files import glob_paths

# Estimated cost of opening a file, in bytes, used when packing byte ranges into partitions.
FILE_OPEN_COST_BYTES = 32 << 10

# Small files are combined into one Arrow batch until it reaches this many lines.
LINES_PER_BATCH = 8192

_FILE_NAME_PATTERN = re.compile(r"(0|-?[1-9][0-9]*)\.txt")
_LINE_FEED = b"\n"
_INITIAL_LOOKBACK_BYTES = 256

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def follow_script_files(
    spark: SparkSession, folder: str, task_bytes: int = 16 << 20
) -> DataFrame:
    """Stream the newline-terminated lines of the ``<script_id>.txt`` files in ``folder``.

    Each row has a ``script_id``, the line's starting ``byte_offset``, and its ``line_text`` without the trailing LF or
    CRLF; invalid UTF-8 is replaced with U+FFFD. File names starting with '.' or '_' are ignored. The stream
    fails on any other unexpected name, or if a file is truncated. Each task reads about ``task_bytes``.
    """
    paths = glob_paths(spark, folder)
    if len(paths) != 1:
        raise FileNotFoundError(folder)
    # Use a unique name: Spark rejects one registered by another session if that session is the active one.
    source_cls = type(
        f"{ScriptTailDataSource.name()}_{uuid.uuid4().hex}", (ScriptTailDataSource,), {}
    )
    spark.dataSource.register(source_cls)
    return (
        spark.readStream.format(source_cls.name())
        .options(folder=paths[0], task_bytes=task_bytes)
        .load()
    )


class ScriptTailDataSource(DataSource):
    """Data source for ``follow_script_files``. Requires the ``folder`` and ``task_bytes`` options."""

    def schema(self) -> str:
        return "script_id bigint, byte_offset bigint, line_text string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ScriptStreamReader(
            self.options["folder"], int(self.options["task_bytes"])
        )


@dataclass
class _ByteRangePartition(InputPartition):
    """The byte ranges read by one task, as (script ID, inclusive start, exclusive end) tuples."""

    ranges: list[tuple[str, int, int]]


class _ScriptStreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, task_bytes: int):
        self.folder, self.task_bytes = folder, task_bytes

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        file_system, path = self._locate()
        sizes = {}
        for file in file_system.get_file_info(FileSelector(path)):
            if name_match := _FILE_NAME_PATTERN.fullmatch(file.base_name):
                sizes[name_match[1]] = file.size
            elif not file.base_name.startswith((".", "_")):
                raise ValueError(f"Not named <script_id>.txt: {file.path}")
        return dict(sorted(sizes.items()))

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_ByteRangePartition]:
        partition_ranges, partition_bytes = [[]], 0
        for script_id, size in end.items():
            if size < start.get(script_id, 0):
                raise ValueError(
                    f"{self.folder}/{script_id}.txt has shrunk from {start[script_id]} to {size} bytes."
                )
            for range_start in range(start.get(script_id, 0), size, self.task_bytes):
                if partition_bytes >= self.task_bytes:
                    partition_ranges.append([])
                    partition_bytes = 0
                length = min(self.task_bytes, size - range_start)
                partition_ranges[-1].append(
                    (script_id, range_start, range_start + length)
                )
                partition_bytes += length + FILE_OPEN_COST_BYTES
        return list(map(_ByteRangePartition, partition_ranges))

    def read(self, partition: _ByteRangePartition) -> Iterator[pa.RecordBatch]:
        script_ids, offsets, lines = [], [], []
        for script_id, start, content in self._contents(partition):
            line_ends = np.flatnonzero(
                np.frombuffer(content, np.uint8) == ord(_LINE_FEED)
            )
            script_ids += [script_id] * len(line_ends)
            offsets += [start, *(start + 1 + line_ends[:-1]).tolist()]
            lines += (
                content.decode(errors="replace").replace("\r\n", "\n").split("\n")[:-1]
            )
            if len(lines) >= LINES_PER_BATCH:
                yield pa.record_batch(
                    {
                        "script_id": script_ids,
                        "byte_offset": offsets,
                        "line_text": lines,
                    }
                )
                script_ids, offsets, lines = [], [], []
        if lines:
            yield pa.record_batch(
                {"script_id": script_ids, "byte_offset": offsets, "line_text": lines}
            )

    def _contents(
        self, partition: _ByteRangePartition
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield (script ID, offset, bytes) for each range with a line feed, extended back to its first line's start."""
        file_system, path = self._locate()
        for script_id, start, end in partition.ranges:
            with file_system.open_input_file(f"{path}/{script_id}.txt") as file:
                chunk = file.read_at(end - start, start)
                if len(chunk) < end - start:
                    raise ValueError(
                        f"{self.folder}/{script_id}.txt has shrunk below {end} bytes."
                    )
                if _LINE_FEED not in chunk:
                    continue
                partial_line = _read_partial_line(file, start)
            yield int(script_id), start - len(partial_line), partial_line + chunk

    def _locate(self) -> tuple[FileSystem, str]:
        scheme, _, path = self.folder.partition(":")
        if scheme == "file":
            return LocalFileSystem(), path
        return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else self.folder)


def _read_partial_line(file: pa.NativeFile, end: int) -> bytes:
    """Return the bytes between the preceding line feed and ``end``, using an exponentially growing lookback."""
    lookback = _INITIAL_LOOKBACK_BYTES
    while True:
        _, line_feed, tail = file.read_at(
            min(lookback, end), max(0, end - lookback)
        ).rpartition(_LINE_FEED)
        if line_feed or lookback >= end:
            return tail
        lookback *= 8
