"""Line-level deduplication across documents, backed by an incrementally built index.

The index is an LSM-style set of sorted runs: tables of line hashes and document counts, bucketed and sorted by hash.
Each new batch is sort-merge anti-joined against the runs to filter out lines already known to be common, and the rest
is written as a level-0 run. When a level is full, its runs are compacted into one run at the next level. A batch
therefore joins against only a logarithmic number of runs, and bucketing avoids shuffling them.

A line's key is the line with leading and trailing ASCII whitespace stripped and ASCII letters lowercased. Keys are
compared by a 128-bit hash.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stargauge.llm.arrays import Batches, split_batches_by_bytes, to_utf8_bytes
from stargauge.llm.frames import (
    DOCUMENT_KEY,
    limit_arrow_batch_size,
    salted_join,
    text_hash,
    text_or_empty,
)
from stargauge.llm.side_tables import attach_in_place
from stargauge.operators.lookup import Lookup
from stargauge.operators.materialize import spool
from stargauge.session import shared_dir, shuffle_partitions
from stargauge.sources.files import Folder
from stargauge.sources.tables import create_local_dataframe

_RUN_SCHEMA = "line_hash BINARY, n_documents BIGINT"
_TEXT_BYTES_PER_BATCH = 4 << 20


class LineIndex:
    """An index of document counts per line, stored as sorted runs in a directory.

    The directory may be new or contain an index built with the same settings. Concurrent writers are not supported.
    A line is common once its key, of at least ``min_length`` code points, has been seen in ``min_documents`` documents.
    Each level holds fewer than ``fan_in`` runs. Compacted runs are removed from the manifest but remain on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        min_length: int = 1,
        fan_in: int = 4,
    ):
        if fan_in < 2 or min_documents < 1:
            raise ValueError("fan_in must be at least 2, and min_documents at least 1.")
        self.spark = spark
        self.min_documents = min_documents
        self.min_length = min_length
        self.fan_in = fan_in
        self._folder = Folder(spark, path)
        settings = [min_documents, min_length]
        latest_manifest = self._folder.last_name("_runs-*")
        initial_state = {
            "settings": settings,
            "buckets": shuffle_partitions(spark),
            "batches": [],
            "levels": [],
        }
        self._state = (
            json.loads(self._folder.read_text(latest_manifest))
            if latest_manifest
            else initial_state
        )
        if self._state["settings"] != settings:
            raise ValueError(
                f"{path} was built with min_documents and min_length of {self._state['settings']}."
            )

    @property
    def levels(self) -> list[list[str]]:
        """The directory names of the active runs, grouped by level."""
        return [list(runs) for runs in self._state["levels"]]

    def lines_of(self, docs: DataFrame) -> DataFrame:
        """Materialize each document's distinct line keys as ``doc_id, text_hash, line_hash, positions``."""
        min_length = self.min_length

        def hash_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
                doc_keys = [
                    _positions_by_key(text, min_length)
                    for text in to_utf8_bytes(batch["text"])
                ]
                row_indices = pa.array(
                    [row for row, keys in enumerate(doc_keys) for _ in keys], pa.int32()
                )
                hashes = pa.array(
                    [xxh3_128_digest(key) for keys in doc_keys for key in keys],
                    pa.binary(),
                )
                positions = pa.array(
                    [indices for keys in doc_keys for indices in keys.values()],
                    pa.list_(pa.int32()),
                )
                doc_rows = batch.drop_columns("text").take(row_indices)
                yield doc_rows.append_column("line_hash", hashes).append_column(
                    "positions", positions
                )

        texts = limit_arrow_batch_size(
            docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
        )
        return spool(
            texts.mapInArrow(
                hash_lines,
                "doc_id BIGINT, text_hash BIGINT, line_hash BINARY, positions ARRAY<INT>",
            )
        )

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Add a batch of :meth:`lines_of` output to the index. The update is atomic and idempotent per ``batch_id``."""
        if batch_id in self._state["batches"]:
            return
        # Partial aggregation runs before the shuffle, so a hot key contributes only one row per task.
        counts = lines.groupBy("line_hash").agg(F.count("*").alias("n_documents"))
        for run_name in chain(*self.levels):
            common_lines = self._read([run_name]).where(
                F.col("n_documents") >= self.min_documents
            )
            counts = counts.join(common_lines.hint("merge"), "line_hash", "left_anti")

        levels, run = self.levels, self._write_run(counts)
        for runs in levels:
            runs.append(run)
            if len(runs) < self.fan_in:
                break
            run = self._write_run(self._merged(runs))
            runs.clear()
        else:
            levels.append([run])
        state = self._state | {
            "batches": [*self._state["batches"], batch_id],
            "levels": levels,
        }
        self._folder.publish_text(
            f"_runs-{len(state['batches']):08d}.json", json.dumps(state)
        )
        self._state = state

    def clean(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Remove lines currently indexed as common, returning ``doc_id, text, n_lines, n_dropped`` for each row.

        Pass ``lines`` to reuse precomputed :meth:`lines_of` output for these documents.
        """
        lines = self.lines_of(docs) if lines is None else lines
        counts = self._merged(list(chain(*self.levels)))
        common_lines = counts.where(F.col("n_documents") >= self.min_documents).select(
            "line_hash"
        )
        dropped_positions = (
            salted_join(lines, common_lines, ["line_hash"], "left_semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.flatten(F.collect_set("positions")).alias("dropped"))
        )
        texts = docs.select(F.col("doc_id").cast("long"), text_hash(), text_or_empty())
        annotated_docs = attach_in_place(
            texts, Lookup.computed(dropped_positions, *DOCUMENT_KEY)
        )
        retained_lines = F.expr(
            "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
        )
        return annotated_docs.withColumn("lines", F.split("text", "\n")).select(
            "doc_id",
            F.when(F.isnull("dropped"), F.col("text"))
            .otherwise(F.array_join(retained_lines, "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    def _merged(self, runs: list[str]) -> DataFrame:
        return (
            self._read(runs)
            .groupBy("line_hash")
            .agg(F.sum("n_documents").alias("n_documents"))
        )

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return create_local_dataframe(self.spark, [], _RUN_SCHEMA)
        # Read all runs in a single bucketed scan. In Spark 4.1, a union of bucketed scans gives incorrect aggregates.
        with self._as_table("{" + ",".join(runs) + "}") as table:
            return self.spark.table(table)

    def _write_run(self, counts: DataFrame) -> str:
        run_name = f"run-{uuid.uuid4().hex}"
        with self._as_table(run_name) as table:
            counts.repartition(self._state["buckets"], "line_hash").write.insertInto(
                table
            )
        return run_name

    @contextmanager
    def _as_table(self, pattern: str) -> Iterator[str]:
        """Temporarily register runs as an external table, since Spark reads bucket metadata only from the catalog."""
        table = f"line_runs_{uuid.uuid4().hex}"
        location = f"{self._folder.uri}/{pattern}".replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    batches: int = 3,
    fan_in: int = 2,
) -> DataFrame:
    """Remove common lines, returning ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_dropped`` per row.

    Texts are split on line feeds. A line is removed everywhere if its key has at least ``min_length`` code points and
    occurs in at least ``min_documents`` documents. All documents are added to a temporary :class:`LineIndex` in
    ``batches`` batches before any is cleaned, so the result does not depend on the batching.

    A null or empty text counts as one empty line. Every row counts as a document, including duplicates and rows with
    a null id. A very long text needs a few times its size in memory, plus about 300 bytes per distinct line. Extra
    columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark,
        Folder(spark, shared_dir(spark)).new_scratch_folder(),
        min_documents,
        min_length,
        fan_in,
    )
    lines = index.lines_of(docs)
    for batch_id in range(batches):
        index.add(
            lines.where(F.pmod(F.hash(*DOCUMENT_KEY), F.lit(batches)) == batch_id),
            str(batch_id),
        )
    return index.clean(docs, lines)


def _positions_by_key(text: bytes, min_length: int) -> dict[bytes, list[int]]:
    positions = defaultdict(list)
    for position, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        # A UTF-8 code point is at most four bytes, so most keys pass the length check without decoding.
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            positions[key].append(position)
    return positions
