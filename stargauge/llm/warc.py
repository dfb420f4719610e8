"""Read and write deduplicated WARC archives, storing each payload once and its duplicates as revisit records.

A capture is a row of ``page_id, url, date, http_head, payload``. To merge and deduplicate existing archives::

    write_archives(deduplicate(read_captures(spark, "crawl-1", "crawl-2")), "merged")
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.llm.arrays import Batches, split_batches_by_bytes, chunk_by_size
from stargauge.llm.files import open_file, published_file
from stargauge.llm.frames import limit_arrow_batch_size, salted_join
from stargauge.llm.side_tables import attach_in_place
from stargauge.llm.warc_format import decode_record, encode_record, iter_gzip_members
from stargauge.operators.lookup import Lookup
from stargauge.operators.materialize import spool
from stargauge.sources.files import Folder

CAPTURE_SCHEMA = (
    "page_id BIGINT, url STRING, date STRING, http_head BINARY, payload BINARY"
)
HEADER_SCHEMA = (
    "page_id BIGINT, url STRING, date STRING, http_head BINARY, record_type STRING, record_id STRING,"
    " refers_to_id STRING, payload_digest STRING, payload_bytes BIGINT, archive STRING, offset BIGINT"
)

_HTTP_HEAD_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n"
)
_PAYLOAD_BYTES_PER_BATCH = 8 << 20
_HEADERS_PER_BATCH = 4096


def capture_pages(pages: DataFrame, captured_at: datetime | None = None) -> DataFrame:
    """Convert ``page_id, url, html`` rows to captures timestamped ``captured_at`` (default: now).

    Null html becomes an empty payload. Invalid UTF-8 bytes are preserved in payloads and replaced with U+FFFD in URLs.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.lit(date).alias("date"),
        _http_head("text/html; charset=utf-8", payload).alias("http_head"),
        payload.alias("payload"),
    )


def deduplicate(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Deduplicate payloads, returning one record with new headers per capture for :func:`write_archives`.

    Among captures sharing a payload of at least ``min_bytes``, the one with the largest ``page_id`` (ties broken by
    date, then url; nulls sort lowest) becomes the response and the rest become revisits. Only headers are aggregated
    to select it. Exact duplicates of that row also become responses. Null payloads are treated as empty, and extra
    columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    records = captures.select(
        F.struct("page_id", "date", "url").alias("own"),
        F.coalesce("http_head", _http_head("application/octet-stream", payload)).alias(
            "http_head"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    originals = (
        records.where(F.length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(F.max("own").alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )
    is_revisit = F.col("original") != F.col("own")
    return attach_in_place(records, Lookup.computed(originals, "sha1")).select(
        "own.*",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("own").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("refers_to_id"),
        F.when(is_revisit, F.col("original.url")).alias("refers_to_url"),
        F.when(is_revisit, F.col("original.date")).alias("refers_to_date"),
        _base32("sha1").alias("payload_digest"),
        "http_head",
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str, compression_level: int = 1) -> int:
    """Write each partition as one ``.warc.gz`` into a new or empty folder, and return the number of records.

    A retried task overwrites its own file. ``_SUCCESS`` is written last. Control characters and spaces in URLs are
    percent-encoded. A very large payload needs several times its size in memory. Empty input produces no archives.
    """
    folder = Folder(records.sparkSession, path)
    uri = folder.create_empty()

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in split_batches_by_bytes(
                batches, "payload", _PAYLOAD_BYTES_PER_BATCH
            )
        )
        first_row, n_records = next(rows, None), 0
        if first_row:
            with published_file(
                f"{uri}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as archive:
                for record in chain([first_row], rows):
                    archive.write(encode_record(record, compression_level))
                    n_records += 1
        yield pa.record_batch({"n_records": [n_records]})

    n_written = (
        limit_arrow_batch_size(records)
        .mapInArrow(write_partition, "n_records BIGINT")
        .agg(F.sum("n_records"))
        .first()[0]
    )
    folder.publish_text("_SUCCESS", "")
    return n_written or 0


def read_headers(spark: SparkSession, *paths: str) -> DataFrame:
    """Read response and revisit headers, without payloads, from all ``.warc.gz`` files under ``paths``.

    Files are streamed record by record. A corrupt record or a payload digest mismatch raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(HEADER_SCHEMA))

    def iter_headers(archive: str) -> Iterator[dict]:
        with open_file(archive) as stream:
            for offset, member in iter_gzip_members(stream):
                if record := decode_record(member):
                    yield record | {
                        "payload": None,
                        "archive": archive,
                        "offset": offset,
                    }

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        archives = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        for headers in batched(
            chain.from_iterable(map(iter_headers, archives)), _HEADERS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(headers), schema)

    files = spark.read.load(
        list(paths), "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_partition, HEADER_SCHEMA)


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Join each revisit to its response on ``refers_to_id``, or on the payload digest if that ID is null.

    ``payload_bytes``, ``archive`` and ``offset`` then describe the stored payload, and ``refers_to`` is the
    response's ``page_id``. Unmatched revisits are kept, with nulls in those four columns.
    """
    headers = spool(headers)
    responses = headers.where("record_type = 'response'")
    location_cols = ("payload_bytes", "archive", "offset")
    originals = (
        responses.withColumn(
            "name", F.explode(F.array_compact(F.array("record_id", "payload_digest")))
        )
        .groupBy("name")
        .agg(
            F.max(F.struct("page_id", "payload_digest", *location_cols)).alias(
                "original"
            )
        )
    )
    revisits = headers.where("record_type = 'revisit'").withColumn(
        "name", F.coalesce("refers_to_id", "payload_digest")
    )
    resolved = salted_join(revisits, originals, ["name"]).withColumns(
        {name: F.col(f"original.{name}") for name in location_cols}
        | {"payload_digest": F.coalesce("original.payload_digest", "payload_digest")}
        | {"refers_to": F.col("original.page_id")}
    )
    return responses.unionByName(
        resolved.drop("name", "original"), allowMissingColumns=True
    )


def read_captures(spark: SparkSession, *paths: str) -> DataFrame:
    """Read archive records as captures with full payloads. A revisit with no matching response raises an error."""
    schema = to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA))

    def load_payloads(headers: list[dict]) -> Iterator[dict]:
        for archive, archive_headers in groupby(headers, itemgetter("archive")):
            if archive is None:
                raise ValueError(
                    f"No response was found for the revisit {next(archive_headers)['record_id']}."
                )
            with open_file(archive) as stream:
                for offset, offset_headers in groupby(
                    archive_headers, itemgetter("offset")
                ):
                    payload = decode_record(next(iter_gzip_members(stream, offset))[1])[
                        "payload"
                    ]
                    yield from (
                        header | {"payload": payload} for header in offset_headers
                    )

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                batch["payload_bytes"].fill_null(0).to_numpy(), _PAYLOAD_BYTES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(
                    list(load_payloads(batch[row_slice].to_pylist())), schema
                )

    sorted_headers = resolve_revisits(read_headers(spark, *paths)).sortWithinPartitions(
        "archive", "offset"
    )
    return sorted_headers.mapInArrow(read_partition, CAPTURE_SCHEMA)


def _http_head(content_type: str, payload: Column) -> Column:
    return F.format_string(
        _HTTP_HEAD_TEMPLATE, F.lit(content_type), F.length(payload)
    ).cast("binary")


def _record_id(capture_col: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response before either is written."""
    hex_digest = F.md5(F.concat(F.to_json(capture_col), "sha1"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32. Each group of 10 hex digits maps to 8 characters."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
