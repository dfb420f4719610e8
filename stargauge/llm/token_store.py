"""Store token ids in raw binary shards, with a minimal perfect hash index from document ids to their locations.

A store directory contains:

- ``shard-N.bin``: raw little-endian token ids, in ascending order of ``doc_id`` within and across shards;
- ``index-N.bin``: one :mod:`perfect hash table <stargauge.llm.perfect_hash>` per key partition;
- ``catalogue``: a Parquet table of document locations, from which the index is built;
- ``manifest.json``: the token id dtype and the token and partition counts. It is written last.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm import perfect_hash
from stargauge.llm.arrays import (
    Batches,
    coalesce_batches,
    group_offsets,
    split_batches_by_bytes,
    lengths_to_offsets,
    chunk_by_size,
    to_utf8_bytes,
)
from stargauge.llm.files import open_file, published_file
from stargauge.llm.frames import (
    broadcast_model,
    limit_arrow_batch_size,
    text_hash,
    valid_text,
)
from stargauge.llm.word_encoder import CachedWordEncoder
from stargauge.session import shuffle_partitions
from stargauge.sources.files import Folder

_LOCATION_SCHEMA = "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT"
_CATALOGUE_SCHEMA = f"{_LOCATION_SCHEMA}, is_repeat BOOLEAN"
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 20
_KEYS_PER_PARTITION = 1_000_000
# Index partitions are assigned to tasks by hash, so each task needs several for the load to be balanced.
_PARTITIONS_PER_TASK = 4


@dataclass(frozen=True)
class TokenFiles:
    """A token store reader that does not need Spark. Training jobs can use ``TokenFiles.open(path)[doc_id]``."""

    uri: str
    id_type: str
    shard_tokens: list[int]
    n_parts: int
    empty_parts: list[int]
    # Shards whose first doc_id equals the last doc_id of the previous shard.
    continuing_shards: list[int]

    @classmethod
    def open(cls, uri: str) -> TokenFiles:
        """Open a fully written store by reading its manifest."""
        with open_file(f"{uri}/manifest.json") as manifest:
            return cls(**json.loads(manifest.read()) | {"uri": uri})

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """Look up a document's token ids in constant time."""
        for locations in self.locate(
            [pa.record_batch({"doc_id": pa.array([doc_id], pa.int64())})]
        ):
            if len(locations):
                return self._payloads(locations)[0]
        raise KeyError(doc_id)

    def locate(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Look up the location of each ``doc_id``, skipping ids that are not in the index."""
        for batch in coalesce_batches(batches, _KEYS_PER_PARTITION):
            keys = batch["doc_id"].to_numpy()
            partition_ids = perfect_hash.assign_partitions(keys, self.n_parts)
            for partition_id in np.setdiff1d(partition_ids, self.empty_parts).tolist():
                lookup_keys = keys[partition_ids == partition_id]
                with open_file(_index_path(self.uri, partition_id)) as index:
                    is_found, slots = perfect_hash.look_up(index, lookup_keys)
                columns = [
                    lookup_keys[is_found],
                    slots["shard"],
                    slots["offset"],
                    slots["n_tokens"].astype(np.int64),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens"]
                )

    def read(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Read the documents at the given locations, which should be sorted by shard and offset."""
        shard_starts = lengths_to_offsets(self.shard_tokens)
        for batch in batches:
            for rows in chunk_by_size(batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH):
                locations = batch[rows]
                start = (
                    shard_starts[locations["shard"].to_numpy()]
                    + locations["offset"].to_numpy()
                )
                ids = pa.array(
                    [ids.astype("<u4").tobytes() for ids in self._payloads(locations)],
                    pa.binary(),
                )
                columns = [locations["doc_id"], start, locations["n_tokens"], ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _payloads(self, locations: pa.RecordBatch) -> list[np.ndarray]:
        itemsize = np.dtype(self.id_type).itemsize
        payloads = []
        shard, offset, n_tokens = (
            locations[name].to_numpy() for name in ("shard", "offset", "n_tokens")
        )
        end = offset + n_tokens
        for first, last in pairwise(group_offsets(locations, ["shard"])):
            with open_file(_shard_path(self.uri, shard[first])) as file:
                # Coalesce contiguous documents into a single read.
                gaps = (
                    first
                    + 1
                    + np.flatnonzero(offset[first + 1 : last] != end[first : last - 1])
                )
                for low, high in pairwise([first, *gaps, last]):
                    data = file.read_at(
                        (end[high - 1] - offset[low]) * itemsize, offset[low] * itemsize
                    )
                    ids = np.frombuffer(data, self.id_type, end[high - 1] - offset[low])
                    payloads += np.split(ids, offset[low + 1 : high] - offset[low])
        return payloads


class TokenStore:
    """A Spark token store reader that returns DataFrames of ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's global token offset. ``ids`` is binary: little-endian unsigned 32-bit integers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.files = TokenFiles.open(Folder(spark, path).uri)
        self.catalogue = spark.read.schema(_CATALOGUE_SCHEMA).parquet(
            f"{self.files.uri}/catalogue"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return one document per distinct ``doc_id`` in ``keys``. Null and unknown ids are skipped."""
        return self._read(
            self._locate(keys.select(F.col("doc_id").cast("long")).dropna().distinct())
        )

    def fetch_all(self) -> DataFrame:
        """Return all documents, located through the index or, for null and duplicate ids, through the catalogue."""
        is_continuation = (F.col("offset") == 0) & F.col("shard").isin(
            self.files.continuing_shards
        )
        is_indexed = _starts_run() & ~is_continuation
        indexed = self._locate(self.catalogue.where(is_indexed).select("doc_id"))
        return self._read(
            indexed.union(self.catalogue.where(~is_indexed).drop("is_repeat"))
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        partitioned = keys.withColumn(
            "part", _index_partition_id(self.files.n_parts)
        ).repartition("part")
        return partitioned.sortWithinPartitions("part").mapInArrow(
            self.files.locate, _LOCATION_SCHEMA
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        # Location rows are tiny compared with their payloads, so Spark must not coalesce their partitions.
        offset_bucket = F.expr(f"offset DIV {_TOKENS_PER_BATCH // 32}")
        partitioned = locations.repartition(
            max(1, len(self.files.shard_tokens)), "shard", offset_bucket
        )
        sorted_locations = partitioned.sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            self.files.read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> TokenStore:
    """Tokenize each text without truncation, append ``end_id``, and write the store to a new or empty directory.

    Token ids take two bytes if the vocabulary fits, otherwise four. Null text is treated as empty and produces only
    ``end_id``. Rows with a duplicate ``doc_id`` are all stored, ordered by text hash, and the index points to the first.
    Rows with a null ``doc_id`` come last and are not indexed. Invalid UTF-8 is replaced with U+FFFD. A very long text
    needs about fifteen times its size in memory, and more if it is a single word. Extra columns are ignored, and empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = CachedWordEncoder(tokenizer_path)
    folder = Folder(spark, path)
    uri = folder.create_empty()
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    _write_shards(docs, uri, encoder, np.array([end_id], id_type)).write.parquet(
        f"{uri}/catalogue"
    )
    catalogue = spark.read.schema(_CATALOGUE_SCHEMA).parquet(f"{uri}/catalogue")

    totals = [F.sum("n_tokens").alias("n_tokens"), F.count("doc_id").alias("n_keys")]
    shards = catalogue.groupBy("shard").agg(
        *totals, F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shards = sorted(shards.collect())
    continuing_shards = [
        shard.shard
        for previous, shard in pairwise(shards)
        if shard.first == previous.last
    ]
    sizes = {shard.shard: shard.n_tokens for shard in shards}

    n_keys = sum(shard.n_keys for shard in shards)
    n_partitions = max(
        math.ceil(n_keys / _KEYS_PER_PARTITION),
        _PARTITIONS_PER_TASK * shuffle_partitions(spark),
    )
    empty_partitions = _write_index(catalogue.where(_starts_run()), uri, n_partitions)
    shard_tokens = [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]
    manifest = asdict(
        TokenFiles(
            uri,
            id_type,
            shard_tokens,
            n_partitions,
            empty_partitions,
            continuing_shards,
        )
    )
    folder.publish_text("manifest.json", json.dumps(manifest))
    return TokenStore(spark, path)


def _write_shards(
    docs: DataFrame, uri: str, encoder: CachedWordEncoder, end_token: np.ndarray
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return the document locations. A retried task writes the same bytes."""
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        shard, tokens_written, last_id = TaskContext.get().partitionId(), 0, None
        with published_file(_shard_path(uri, shard)) as file:
            for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
                encoded, doc_ids = (
                    broadcast_encoder.value.encode(to_utf8_bytes(batch["text"])),
                    batch["doc_id"].to_pylist(),
                )
                file.write(
                    np.concatenate(
                        [chunk for ids in encoded for chunk in (ids, end_token)],
                        dtype=end_token.dtype,
                    )
                )
                offsets = tokens_written + lengths_to_offsets(
                    [len(ids) + 1 for ids in encoded]
                )
                is_duplicate = [
                    previous == current
                    for previous, current in pairwise([last_id, *doc_ids])
                ]
                columns = [
                    batch["doc_id"],
                    np.full(len(batch), shard, np.int32),
                    offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [*columns, is_duplicate],
                    ["doc_id", "shard", "offset", "n_tokens", "is_repeat"],
                )
                tokens_written, last_id = offsets[-1], doc_ids[-1]

    # Partitioning on text_hash and origin as well lets a skewed doc_id, and even identical rows, span several shards.
    rows = docs.select(
        F.col("doc_id").cast("long"),
        text_hash(),
        F.spark_partition_id().alias("origin"),
        "text",
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_rows = rows.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    return limit_arrow_batch_size(
        sorted_rows.select("doc_id", valid_text())
    ).mapInArrow(write_shard, _CATALOGUE_SCHEMA)


def _write_index(locations: DataFrame, uri: str, n_partitions: int) -> list[int]:
    """Write a perfect hash table for each non-empty key partition and return the ids of the empty partitions."""

    def write_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("shard")
        keys, first_indices = np.unique(
            partition["doc_id"].to_numpy(), return_index=True
        )
        values = {
            name: partition[name].to_numpy()[first_indices]
            for name in ("shard", "offset", "n_tokens")
        }
        with published_file(_index_path(uri, partition["part"][0].as_py())) as index:
            perfect_hash.write_table(index, keys, **values)
        return partition.select(["part"])[:1]

    written = (
        locations.withColumn("part", _index_partition_id(n_partitions))
        .groupBy("part")
        .applyInArrow(write_partition, "part INT")
    )
    return sorted(set(range(n_partitions)) - {row.part for row in written.collect()})


def _index_partition_id(n_partitions: int) -> Column:
    return F.arrow_udf(
        lambda keys: pa.array(
            perfect_hash.assign_partitions(keys.to_numpy(), n_partitions)
        ),
        "int",
    )("doc_id")


def _starts_run() -> Column:
    return F.col("doc_id").isNotNull() & ~F.col("is_repeat")


def _shard_path(uri: str, shard: int) -> str:
    return f"{uri}/shard-{shard:06d}.bin"


def _index_path(uri: str, partition_id: int) -> str:
    return f"{uri}/index-{partition_id:06d}.bin"
