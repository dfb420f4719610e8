"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place deletes the old data before the new data is durable. Instead, every write
goes to a new subdirectory, and a small numbered commit file then lists the subdirectories that make up the table.
If a job fails mid-write, the previous commit remains current. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.operators.joins import null_safe_join
from stargauge.operators.lookup import Lookup, semi_join
from stargauge.session import run_concurrently
from stargauge.sources.files import Folder


@dataclass(frozen=True)
class Commit:
    """One version of a table. The ``n_upserted`` rows in ``upserts`` override the ``n_rows`` in ``base`` by key."""

    version: int
    schema: dict
    base: list[str]
    n_rows: int
    properties: dict[str, Any]
    upserts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    n_upserted: int = 0


class Table:
    """A versioned table that supports a single writer and any number of concurrent readers.

    Extra keyword arguments to the write methods must be JSON-serializable. They are committed with the data and
    exposed as :attr:`properties`. ``folders_by`` is a SQL expression to partition the files by. If every task has
    rows for every partition, set ``gather`` to rebalance the rows by partition before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folders_by: str | None = None,
        gather: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._folders_by = folders_by
        self._gather = gather

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def properties(self) -> dict[str, Any]:
        """The properties of the latest commit, or an empty dict if there is no commit."""
        commit = self._latest()
        return commit.properties if commit else {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def read(self) -> DataFrame:
        """Read the latest version. Later writes do not affect the returned DataFrame."""
        return self._rows_of(self._required())

    def read_folders(self, partition_values: Sequence[str]) -> DataFrame:
        """Scan only the given partitions of an append-only table. Values must not contain special characters."""
        return self._rows_of(
            self._within(self._unkeyed(self._required()), partition_values)
        )

    def read_as_stream(self) -> DataFrame:
        """Read a table that was written once as a stream that emits all rows in its first micro-batch."""
        commit = self._unkeyed(self._required())
        (data_dir,) = commit.base
        return self.spark.readStream.schema(StructType.fromJson(commit.schema)).parquet(
            f"{self.path}/{data_dir}"
        )

    def matching(self, keys: Lookup) -> DataFrame:
        """Read the rows of a keyed table that match ``keys``, filtering before any shuffle.

        If ``folders_by`` is set, it must be derivable from the keys and is used for partition pruning.
        """
        commit = self._required()
        if self._folders_by:
            partitions_df = keys.frame.select(
                F.expr(self._folders_by).cast("string")
            ).distinct()
            commit = self._within(
                commit, [value for (value,) in partitions_df.collect()]
            )
        return self._rows_of(commit, lambda df: semi_join(df, keys, skewed=False))

    def snapshot(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the latest data and properties, both from the same commit."""
        commit = self._required()
        return self._rows_of(commit), commit.properties

    def count(self) -> int:
        """Return the row count, scanning the table only if it has uncompacted upserts."""
        commit = self._required()
        return self._rows_of(commit).count() if commit.upserts else commit.n_rows

    def replace(self, df: DataFrame, **properties: Any) -> Table:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        latest = self._latest()
        version = latest.version + 1 if latest else 1
        data_dir, n_rows = self._write(df, version)
        return self._commit(
            Commit(version, df.schema.jsonValue(), [data_dir], n_rows, properties)
        )

    def append(self, df: DataFrame, **properties: Any) -> Table:
        """Append ``df`` to the table."""
        latest = self._latest()
        if latest is None:
            return self.replace(df, **properties)
        data_dir, n_rows = self._write(
            self._conformed(df, self._unkeyed(latest)), latest.version + 1
        )
        base_dirs = [*latest.base, data_dir]
        return self._commit(
            Commit(
                latest.version + 1,
                latest.schema,
                base_dirs,
                latest.n_rows + n_rows,
                properties,
            )
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], **properties: Any) -> Table:
        """Insert rows, replacing existing rows with the same key. ``df`` must be unique on ``keys``.

        Only ``df`` is written, so the cost scales with the size of the change rather than the size of the table.
        The table is compacted once upserted rows outnumber base rows, which at most triples the amortized cost.
        """
        latest = self._latest()
        if latest is None:
            return self.replace(df, **properties)
        if latest.upserts and latest.keys != list(keys):
            raise ValueError(
                f"{self.path} is keyed by {latest.keys}, not by {list(keys)}."
            )
        data_dir, n_rows = self._write(self._conformed(df, latest), latest.version + 1)
        upsert_fields = (
            [*latest.upserts, data_dir],
            list(keys),
            latest.n_upserted + n_rows,
        )
        commit = Commit(
            latest.version + 1,
            latest.schema,
            latest.base,
            latest.n_rows,
            properties,
            *upsert_fields,
        )
        if commit.n_upserted > commit.n_rows:
            return self.replace(self._rows_of(commit), **properties)
        return self._commit(commit)

    def superseded(self) -> list[str]:
        """List the paths used only by earlier versions or failed writes, for a retention job to delete."""
        commit = self._required()
        active_dirs = {*commit.base, *commit.upserts}
        data_dirs = [
            name
            for name in self._folder.names("v*-*")
            if int(name[1:9]) <= commit.version
        ]
        old_commits = [
            name
            for name in self._folder.names("_commit-*")
            if name < _commit_file_name(commit.version)
        ]
        return [
            f"{self.path}/{name}"
            for name in [*data_dirs, *old_commits]
            if name not in active_dirs
        ]

    def _latest(self) -> Commit | None:
        name = self._folder.last_name("_commit-*")
        return Commit(**json.loads(self._folder.read_text(name))) if name else None

    def _required(self) -> Commit:
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return commit

    def _unkeyed(self, commit: Commit) -> Commit:
        if commit.upserts:
            raise ValueError(
                f"{self.path} is keyed by {commit.keys}; use upsert and read."
            )
        return commit

    def _within(self, commit: Commit, partition_values: Sequence[str]) -> Commit:
        def list_partition_dirs(data_dirs: list[str]) -> list[str]:
            pattern = (
                "{"
                + ",".join(data_dirs)
                + "}/part={"
                + ",".join(partition_values)
                + "}"
            )
            return self._folder.names(pattern) if data_dirs and partition_values else []

        return replace(
            commit,
            base=list_partition_dirs(commit.base),
            upserts=list_partition_dirs(commit.upserts),
        )

    def _conformed(self, df: DataFrame, commit: Commit) -> DataFrame:
        table_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(commit.schema)
        }
        if dict(df.dtypes) != table_dtypes:
            raise ValueError(
                f"{self.path} has the columns {table_dtypes}, not {dict(df.dtypes)}."
            )
        return df.select(*table_dtypes)

    def _write(self, df: DataFrame, version: int) -> tuple[str, int]:
        data_dir = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        if self._folders_by:
            # The source columns stay in the files, so filters on them can skip other partitions via Parquet statistics.
            df = df.withColumn("part", F.expr(self._folders_by))
        if self._gather:
            df = df.hint("rebalance", "part")
        observed_df = df.observe(observation, F.count("*").alias("n"))
        observed_df.write.parquet(
            f"{self.path}/{data_dir}", partitionBy="part" if self._folders_by else None
        )
        return data_dir, observation.get["n"]

    def _commit(self, commit: Commit) -> Table:
        self._folder.publish_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        return self

    def _rows_of(
        self,
        commit: Commit,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)

        def scan(*data_dirs: str) -> DataFrame:
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            return reader.parquet(
                *[f"{self.path}/{data_dir}" for data_dir in data_dirs]
            )

        base_df = prefilter(scan(*commit.base))
        if not commit.upserts:
            return base_df
        # Directory names start with the version, so file paths sort in write order.
        upserts_df = prefilter(
            scan(*commit.upserts).withColumn("_file", F.col("_metadata.file_path"))
        )
        unchanged_df = null_safe_join(
            base_df, upserts_df.select(*commit.keys), commit.keys, "left_anti"
        )
        if len(commit.upserts) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*commit.keys).orderBy(F.desc("_file"))
            )
            upserts_df = upserts_df.withColumn("_age", recency_rank).where("_age = 1")
        return unchanged_df.select(*schema.names).union(
            upserts_df.select(*schema.names)
        )


def store_tables(
    tables: Mapping[str, DataFrame], output_dir: str, **properties: Any
) -> dict[str, Table]:
    """Overwrite one table per entry under ``output_dir``, running the writes concurrently."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> Table:
        return Table(spark, f"{output_dir}/{name}").replace(tables[name], **properties)

    return dict(zip(tables, run_concurrently(spark, write_table, tables)))


def _commit_file_name(version: int) -> str:
    return f"_commit-{version:08d}.json"
