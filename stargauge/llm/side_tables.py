"""Map-side joins for rows that are too large to shuffle or whose order must be preserved.

A row's :data:`LOCATION_KEY` consists of ``_shelf``, the shard of the table that contains it, and ``_address``, its id
within that shard. Only location keys and join keys are shuffled to compute each row's values. The values are written
to one partition directory per shard, and loaded by the task that scans that shard's rows.
"""

from __future__ import annotations

from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stargauge.llm.arrays import group_offsets
from stargauge.llm.files import read_parquet_files
from stargauge.llm.frames import pack_columns, salted_join
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import spool
from stargauge.operators.ordering import SLICE, running_totals
from stargauge.session import shared_dir, task_rows
from stargauge.sources.files import Folder

LOCATION_KEY = ("_shelf", "_address")


class SideTable:
    """Parquet-backed lookup table partitioned by shard. ``entries`` must be unique on :data:`LOCATION_KEY`."""

    def __init__(self, entries: DataFrame):
        spark = entries.sparkSession
        self.schema = entries.drop(*LOCATION_KEY).schema.toNullable()
        self._open = (None, None, None)
        self._folder = Folder(
            spark, Folder(spark, shared_dir(spark)).new_scratch_folder()
        ).uri
        partitioned = entries.withColumnRenamed("_shelf", "shelf").repartition("shelf")
        partitioned.write.mode("append").parquet(self._folder, partitionBy="shelf")

    def attached_to(self, keyed_rows: DataFrame) -> DataFrame:
        """Replace each row's location key with its stored values. Only the key columns leave the JVM."""

        def fetch_values(shard_ids: pa.Array, addresses: pa.Array) -> pa.Array:
            return (
                self.values_at(pa.record_batch([shard_ids, addresses], LOCATION_KEY))
                .to_struct_array()
                .combine_chunks()
            )

        enriched = keyed_rows.withColumn(
            "_values", F.arrow_udf(fetch_values, self.schema)(*LOCATION_KEY)
        )
        return enriched.select("*", "_values.*").drop("_values", *LOCATION_KEY)

    def values_at(self, locations: pa.RecordBatch) -> pa.Table:
        """Look up ``locations`` within a task, returning nulls for missing keys. Caches one shard at a time."""
        tables = [to_arrow_schema(self.schema).empty_table()]
        for start, stop in (
            pairwise(group_offsets(locations, ["_shelf"])) if len(locations) else ()
        ):
            addresses, values = self._shelf(locations["_shelf"][start].as_py())
            row_indices = addresses.get_indexer(
                locations["_address"][start:stop].to_numpy(zero_copy_only=False)
            )
            tables.append(values.take(pa.array(row_indices, mask=row_indices < 0)))
        return pa.concat_tables(tables)

    def _shelf(self, shard_id: int) -> tuple[pd.Index, pa.Table]:
        if self._open[0] != shard_id:
            schema = to_arrow_schema(self.schema).append(
                pa.field("_address", pa.string())
            )
            tables = [
                table.select(schema.names).cast(schema)
                for table in read_parquet_files(f"{self._folder}/shelf={shard_id}")
            ]
            entries = pa.concat_tables([schema.empty_table(), *tables]).combine_chunks()
            self._open = (
                shard_id,
                pd.Index(entries["_address"].to_numpy(), object),
                entries.drop_columns("_address"),
            )
        return self._open[1:]


class LateMaterializedRows:
    """Documents selected via a narrow projection (``notes``: derived columns and location key), then fetched in full."""

    def __init__(self, docs: DataFrame, *columns: Column | str):
        hashes = F.xxhash64("text"), F.xxhash64(
            F.struct(docs.drop("text")["*"]).cast("string")
        )
        # Fall back to content hashes as the location key for rows that are not file-backed.
        rows = docs.select(
            *columns,
            pack_columns(docs),
            hashes[0].alias("_shelf"),
            F.hex(hashes[1]).alias("_address"),
        )
        file_rows = _with_file_locations(rows, F.xxhash64(*LOCATION_KEY))
        self._is_in_files = file_rows is not None
        rows = rows if file_rows is None else file_rows
        self.notes = rows.drop("row")
        self._whole = rows.select(*LOCATION_KEY, "row")

    def attached_to(
        self, selection: DataFrame, materialized_projection: DataFrame
    ) -> DataFrame:
        """Replace each location key in ``selection`` with the full ``row``. A document may be selected a few times.

        Parquet-backed documents are not shuffled and keep their order. Other sources use a shuffle join, as does any
        input with duplicate location keys (e.g. after ``explode``), which is first deduplicated to one row per key.
        """
        has_duplicate_keys = (
            not materialized_projection.groupBy(*LOCATION_KEY)
            .count()
            .where("count > 1")
            .isEmpty()
        )
        if self._is_in_files and not has_duplicate_keys:
            references = selection.groupBy(*LOCATION_KEY).agg(
                F.collect_list(F.struct(*selection.drop(*LOCATION_KEY).columns)).alias(
                    "uses"
                )
            )
            return (
                SideTable(references)
                .attached_to(self._whole)
                .select(F.inline("uses"), "row")
            )
        full_rows = (
            self._whole.dropDuplicates(list(LOCATION_KEY))
            if has_duplicate_keys
            else self._whole
        )
        return salted_join(spool(selection), full_rows, LOCATION_KEY, "inner").drop(
            *LOCATION_KEY
        )


def attach_in_place(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Join ``lookup`` like :func:`~stargauge.operators.lookup.attach`, without shuffling Parquet-backed rows.

    A lookup table too large to broadcast instead costs one extra scan of ``rows``, to map join keys to locations.
    """
    keyed_rows = (
        None
        if lookup.fits_broadcast
        else _with_file_locations(rows, F.xxhash64(*lookup.keys))
    )
    if keyed_rows is None:
        return attach(rows, lookup)
    value_cols = lookup.frame.drop(*lookup.keys).columns
    key_locations = spool(keyed_rows.select(*LOCATION_KEY, *lookup.keys).distinct())
    matched = attach(
        key_locations, lookup.select(*value_cols, F.lit(True).alias("_matched"))
    ).where("_matched")
    return SideTable(matched.select(*LOCATION_KEY, *value_cols)).attached_to(keyed_rows)


def number_duplicates(
    rows: DataFrame, row_hash: Column
) -> tuple[DataFrame, SideTable | None]:
    """Return ``rows`` with location keys and a side table of ``copies_before``, or ``(rows, None)`` if all are unique.

    Duplicates share a ``row_hash``, and hot keys are counted within their source partitions. Row order must be stable
    across reads, as it is for a materialized table. A duplicate that changes position is treated as a first occurrence.
    """
    position_cols = {
        "_identity": row_hash,
        "_shelf": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_rows = rows.withColumns(position_cols)
    address = F.concat_ws(":", "_place", "_identity").alias("_address")
    positions = spool(indexed_rows.select(*position_cols, F.col("_shelf").alias(SLICE)))
    if positions.groupBy("_identity").count().where("count > 1").isEmpty():
        return rows, None
    duplicates = running_totals(
        positions, ["_identity"], ["_place"], {"copies": F.lit(1)}
    ).where("copies_before > 0")
    side_table = SideTable(duplicates.select("_shelf", address, "copies_before"))
    return indexed_rows.select("*", address).drop("_identity", "_place"), side_table


def _with_file_locations(rows: DataFrame, row_hash: Column) -> DataFrame | None:
    """Add location keys that are independent of Spark's input splits, or return None if not Parquet-backed."""
    try:
        metadata = rows.metadataColumn("_metadata")
        shard_id = F.xxhash64(
            metadata["file_path"],
            F.floor(metadata["row_index"] / task_rows(rows.sparkSession)),
        )
        return rows.withColumns(
            {
                "_shelf": shard_id,
                "_address": F.concat_ws(":", metadata["row_index"], row_hash),
            }
        )
    except AnalysisException:
        return None
