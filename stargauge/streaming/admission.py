"""Ingest a source's files in a deterministic order: by modification time, then by path.

Spark's file source does not break ties on modification time, so the result of an order-dependent query would depend
on the batch size. Here Spark streams only the file listing, with no rate limit. The listing is split into batches,
and each is recorded in a write-ahead log before it is processed, so a restart replays exactly the same files.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stargauge.sources.files import Folder
from stargauge.sources.store import Table
from stargauge.sources.tables import SCHEMAS, table_glob_pattern, with_delivery_metadata
from stargauge.streaming.runner import start_query

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class FileStreamSource:
    """A source of existing and new Parquet files at a path. A batch is at most ``batch_bytes``, or a single file."""

    spark: SparkSession
    path: str
    schema: str
    batch_bytes: int = 16 << 30

    @classmethod
    def of_table(
        cls, spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 16 << 30
    ) -> FileStreamSource:
        """Create a source for the named table in ``data_dir``."""
        return cls(
            spark, table_glob_pattern(data_dir, name), SCHEMAS[name], batch_bytes
        )

    def listing(self) -> DataFrame:
        """Stream each file's ``path, modificationTime, length`` without opening the files."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .load(self.path)
            .drop("content")
        )

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files and add the ``delivery`` metadata column."""
        escaped_paths = [_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path) for path in paths]
        return with_delivery_metadata(
            self.spark.read.schema(self.schema).parquet(*escaped_paths)
        )


@dataclass(frozen=True)
class _FileBatch:
    """The files in the range ``[start, stop)`` of a sorted listing."""

    batch_id: int
    listing_id: int
    start: int
    stop: int


def start_ordered_query(
    source: FileStreamSource,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query like :func:`~stargauge.streaming.runner.start_query`, batching files in ``delivery`` order.

    Ordering is guaranteed among the files present when the source is listed. A file that arrives later is processed
    later, regardless of its modification time. ``batch_bytes`` may change between runs, even partway through a backlog.
    """
    batch_log = Folder(source.spark, f"{table.path}/_admitted")

    def process_listing(listing_df: DataFrame, listing_id: int) -> None:
        # Safe to collect: the driver has just listed these files. A name that looks like a glob can cause duplicates.
        files = sorted(
            set(
                listing_df.selectExpr(
                    "unix_micros(modificationTime)", "path", "length"
                ).collect()
            )
        )
        for batch in _batches(batch_log, listing_id, files, source.batch_bytes):
            process_batch(
                source.read([file.path for file in files[batch.start : batch.stop]]),
                batch.batch_id,
            )

    return start_query(source.listing(), table, process_listing, every)


def _batches(
    batch_log: Folder, listing_id: int, files: Sequence[Row], batch_bytes: int
) -> Iterator[_FileBatch]:
    """Replay a listing's last logged batch, which may be incomplete, then log and yield its remaining batches."""
    last_entry = batch_log.last_name("*.json")
    batch = (
        _FileBatch(**json.loads(batch_log.read_text(last_entry)))
        if last_entry
        else _FileBatch(-1, -1, 0, 0)
    )
    if batch.listing_id > listing_id:
        raise RuntimeError(
            f"{batch_log.path} is ahead of the stream, whose saved progress must have been lost."
        )
    start = 0
    if batch.listing_id == listing_id:
        yield batch
        start = batch.stop
    while start < len(files):
        stop, n_bytes = start + 1, files[start].length
        while stop < len(files) and n_bytes + files[stop].length <= batch_bytes:
            stop, n_bytes = stop + 1, n_bytes + files[stop].length
        batch = _FileBatch(batch.batch_id + 1, listing_id, start, stop)
        batch_log.publish_text(f"{batch.batch_id:08d}.json", json.dumps(asdict(batch)))
        yield batch
        start = stop
