"""Pre-partitioned rows for iterative model fits that repeatedly join them to changing tables.

The rows are partitioned into blocks by one key, with hot keys salted, and stored as a bucketed table with one bucket
per block. Small lookups are broadcast. Large ones are shuffled using a stored *routing table*, which maps each key to
the blocks that contain it. Each iteration therefore shuffles at most one lookup entry per key and block, and never the
rows themselves. Most routes belong to a few high-fanout keys, so as many of those as fit are broadcast instead.

A lookup on the partition key needs no shuffle. It is aggregated within each block and stays *co-located* with the
rows, in the same sort order, so the join is a streaming merge.
"""

from __future__ import annotations

import copy
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargauge.functions.numeric import array_literal
from stargauge.operators.joins import join_within, null_safe_join
from stargauge.operators.lookup import Lookup, attach, size_in_bytes
from stargauge.operators.materialize import materialize, materialize_with
from stargauge.operators.skew import SALT, find_salting
from stargauge.session import (
    broadcast_bytes,
    bind_to_session,
    clone_session,
    shared_dir,
    shuffle_partitions,
    task_rows,
)
from stargauge.sources.files import Folder

BLOCK = "_block"

# A block is sorted by this hash of its key, which unlike the key is never null.
_BUCKET = "_place"
_LOCATION_COLUMNS = (_BUCKET, BLOCK)
# Flags one entry per key, to deduplicate hot keys that span several blocks.
_IS_FIRST = "_is_first"
# The partial sums of a hot key within one block.
_SALT = "_piece"
_KEY_HASH = "_key_hash"
# The number of blocks that contain a routed key.
_FANOUT = "_spread"
_BUCKET_SETTINGS = {
    # Otherwise Spark shuffles both sides of a join unless they are partitioned by all the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # In Spark 4.1 a union of bucketed scans that claims to keep their partitioning gives wrong aggregates.
    "spark.sql.unionOutputPartitioning": "false",
    # Read one whole block per task, so Spark reuses its sort order instead of sorting or hashing it.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # A Bloom filter of the high-fanout keys would shuffle more than it saves.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}
# With this many candidate IDs per bucket, the probability of leaving a bucket without an ID is negligible.
_TRIES_PER_BUCKET = 32
# Rows are narrow and mostly streamed, so a block may have this many times the session's rows per task.
_BLOCK_SIZE = 20


@dataclass(frozen=True)
class ColocatedTable(Lookup):
    """A lookup on the partition key of ``blocks``. ``placed`` holds its entries, co-located with the matching rows."""

    blocks: BlockedRows
    placed: DataFrame

    @classmethod
    def of(
        cls, blocks: BlockedRows, colocated_df: DataFrame, n_bytes: int
    ) -> ColocatedTable:
        """Build a table from co-located entries. As in other lookups, its ``frame`` has one row per key."""
        return cls(
            colocated_df.where(_IS_FIRST).drop(*_LOCATION_COLUMNS, _IS_FIRST),
            (blocks.key,),
            n_bytes,
            blocks,
            colocated_df,
        )

    def select(self, *values: Column | str) -> ColocatedTable:
        """Select or rename value columns, preserving co-location."""
        return self.of(
            self.blocks,
            self.placed.select(*_LOCATION_COLUMNS, _IS_FIRST, *self.keys, *values),
            self.n_bytes,
        )

    def beside(self, *others: ColocatedTable) -> ColocatedTable:
        """Left-join other tables co-located with these blocks, or with the blocks they were regrouped from."""
        return self.blocks._keep(reduce(_join_colocated, others, self.placed))


@dataclass(frozen=True)
class _BlockRouting:
    """A key-to-block routing table, with key counts by fanout and the largest fraction of keys in any one block."""

    frame: DataFrame
    keys_by_spread: Mapping[int, int]
    largest_share: float

    def spread_exceeded_by(self, fraction: float) -> int:
        """Return the smallest fanout exceeded by at most the given ``fraction`` of keys."""
        remaining = fraction * sum(self.keys_by_spread.values())
        for fanout in sorted(self.keys_by_spread, reverse=True):
            remaining -= self.keys_by_spread[fanout]
            if remaining < 0:
                return fanout
        return 0


class BlockedRows:
    """Rows clustered by ``key`` into blocks of bounded size, with the same number of blocks per core.

    The rows are first counted and checked for hot keys. The values of ``small``, a broadcastable lookup, are stored
    with them. It is joined after the shuffle to keep its columns out of the shuffled data.
    """

    def __init__(self, df: DataFrame, key: str, small: Lookup | None = None):
        spark = df.sparkSession
        self.spark = spark
        self.key = key
        self._routes = {}
        self._in_buckets = clone_session(spark, _BUCKET_SETTINGS)
        # Checkpointing an adaptive plan loses its partitioning and sort order.
        self._unadapted = clone_session(
            self._in_buckets, {"spark.sql.adaptive.enabled": "false"}
        )
        self._n_pools = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        blocks_per_pool = math.ceil(
            df.count() / (_BLOCK_SIZE * task_rows(spark) * self._n_pools)
        )
        self._n_blocks = self._n_pools * max(blocks_per_pool, 1)
        self._salting = find_salting(df, [key], self._n_blocks)

        block_id = balanced_block_id(spark, F.xxhash64(key, SALT), self._n_blocks)
        partitioned_df = (
            self._salting.salted(df)
            .withColumn(BLOCK, block_id)
            .drop(SALT)
            .repartition(self._n_blocks, BLOCK)
        )
        if small is not None:
            partitioned_df = attach(partitioned_df, small)
        self._stored = self._store(partitioned_df.withColumn(_BUCKET, F.hash(key)))

    @property
    def rows(self) -> DataFrame:
        """The stored rows without the internal location columns."""
        return self._stored.drop(*_LOCATION_COLUMNS)

    def attach(self, *lookups: Lookup) -> DataFrame:
        """Left-join lookups like :func:`~stargauge.operators.lookup.attach`, but without shuffling the rows."""
        return self.located(*lookups).drop(*_LOCATION_COLUMNS)

    def located(self, *lookups: Lookup) -> DataFrame:
        """Like :meth:`attach`, but keep the location columns required by :meth:`add_up` and :meth:`regrouped`."""
        # Join co-located tables first, as other joins may change the sort order.
        df = reduce(
            _join_colocated,
            filter(self._houses, lookups),
            bind_to_session(self._stored, self._in_buckets),
        )
        for lookup in lookups:
            if self._houses(lookup):
                continue
            if lookup.fits_broadcast or not set(lookup.keys) <= set(
                self._stored.columns
            ):
                df = attach(df, lookup)
            else:
                df = self._join_large(df, lookup)
        return df

    def to_sum_by(self, keys: Sequence[str], *lookups: Lookup) -> DataFrame:
        """Join the lookups and prepare the rows for aggregation by ``keys``.

        Unless grouping by the partition key, every task shuffles a partial sum for each group it sees. The blocks are
        therefore coalesced to one task per core, unless a task would then hold the routed entries of all its blocks.
        """
        df = self.located(*lookups)
        is_routed = not all(
            self._houses(lookup) or lookup.fits_broadcast for lookup in lookups
        )
        if list(keys) == [self.key] or is_routed or self._n_blocks == self._n_pools:
            return df
        return df.coalesce(self._n_pools)

    def add_up(
        self,
        located: DataFrame,
        values: Mapping[str, Column],
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> ColocatedTable:
        """Sum ``values`` per key. ``finalize`` may transform the sum columns but must preserve all others."""
        sums_df = located.groupBy(*_LOCATION_COLUMNS, self.key).agg(
            *[F.sum(value).alias(name) for name, value in values.items()]
        )
        sums_df = sums_df.withColumn(_IS_FIRST, F.lit(True))
        if not self._salting:
            return self._keep(finalize(sums_df))
        partials = self._keep(
            finalize(
                sums_df.withColumn(
                    _SALT, F.when(self._salting.pieces > 1, F.struct(*values))
                )
            )
        )
        value_columns = partials.frame.drop(self.key, _SALT).columns
        totals = [F.sum(f"{_SALT}.{name}").alias(name) for name in values]
        hot_df = (
            partials.placed.where(F.isnotnull(_SALT))
            .groupBy(self.key)
            .agg(F.min(BLOCK).alias("_first"), *totals)
        )
        # There are fewer than two hot keys per block, so their totals can be broadcast back to their blocks.
        hot_df = materialize(
            finalize(hot_df).select(
                self.key, "_first", F.struct(*value_columns).alias("_whole")
            )
        )
        merged_df = null_safe_join(
            partials.placed, F.broadcast(hot_df), [self.key], "left"
        ).select(
            *_LOCATION_COLUMNS,
            self.key,
            (F.coalesce("_first", BLOCK) == F.col(BLOCK)).alias(_IS_FIRST),
            *[F.coalesce(f"_whole.{name}", name).alias(name) for name in value_columns],
        )
        return ColocatedTable.of(self, merged_df, partials.n_bytes)

    def regrouped(
        self, located: DataFrame, group_column: str, *aggregates: Column
    ) -> BlockedRows:
        """Aggregate by the partition key and ``group_column``, keeping the block layout. Only hot keys are shuffled."""
        keys = (_BUCKET, self.key, group_column)
        is_hot = self._salting.pieces > 1
        grouped_df = (
            located.where(~is_hot)
            .sortWithinPartitions(*keys, BLOCK)
            .groupBy(*keys, BLOCK)
            .agg(*aggregates)
        )
        if self._salting:
            hot_df = (
                located.where(is_hot)
                .groupBy(*keys)
                .agg(F.min(BLOCK).alias(BLOCK), *aggregates)
            )
            grouped_df = grouped_df.union(hot_df.repartition(self._n_blocks, BLOCK))
        regrouped = copy.copy(self)
        regrouped._stored, regrouped._routes = self._store(grouped_df), {}
        return regrouped

    def extended(self, lookup: Lookup) -> BlockedRows:
        """Return a copy that also stores the lookup's value columns, without shuffling the rows."""
        extended = copy.copy(self)
        extended._stored = self._store(self.located(lookup))
        extended._routes = dict(self._routes)
        return extended

    def _store(self, located: DataFrame) -> DataFrame:
        return bind_to_session(
            _materialize_bucketed(
                located, BLOCK, self._n_blocks, *_LOCATION_COLUMNS, self.key
            ),
            self.spark,
        )

    def _keep(self, colocated_df: DataFrame) -> ColocatedTable:
        """Materialize co-located entries and estimate their size in the same pass."""
        sorted_df = bind_to_session(colocated_df, self._unadapted).sortWithinPartitions(
            *_LOCATION_COLUMNS
        )
        materialized_df, metrics = materialize_with(
            sorted_df,
            n_bytes=size_in_bytes(
                colocated_df.drop(*_LOCATION_COLUMNS, _IS_FIRST, _SALT)
            ),
        )
        return ColocatedTable.of(
            self, bind_to_session(materialized_df, self.spark), metrics["n_bytes"]
        )

    def _houses(self, lookup: Lookup) -> bool:
        return isinstance(lookup, ColocatedTable) and lookup.blocks is self

    def _join_large(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        """Join a large lookup by broadcasting the highest-fanout keys that fit and routing the rest to their blocks."""
        routes = self._routes_of(lookup.keys)
        broadcast_limit = broadcast_bytes(lookup.frame.sparkSession)
        lookup_df = self._by_key_hash(lookup.frame, lookup.keys).hint("merge")
        # A shuffle hash join avoids sorting the rows but cannot spill, so each block's build side must be small.
        strategy = (
            "shuffle_hash"
            if lookup.n_bytes * routes.largest_share <= broadcast_limit
            else "merge"
        )

        def join_via_routes(routes_df: DataFrame) -> DataFrame:
            entries_df = join_within(
                _KEY_HASH, routes_df, lookup_df, lookup.keys, "inner"
            ).drop(_KEY_HASH, _FANOUT)
            routed_df = entries_df.repartition(self._n_blocks, BLOCK).hint(strategy)
            return join_within(BLOCK, df, routed_df, lookup.keys, "left")

        max_routed_fanout = routes.spread_exceeded_by(
            broadcast_limit / max(lookup.n_bytes, 1)
        )
        if max_routed_fanout >= max(routes.keys_by_spread, default=0):
            return join_via_routes(routes.frame)
        is_high_fanout = F.col(_FANOUT) > max_routed_fanout
        aliases = {
            name: f"_common_{name}" for name in lookup.frame.drop(*lookup.keys).columns
        }
        entries_df = lookup_df.join(
            routes.frame.where(is_high_fanout), _KEY_HASH, "left_semi"
        ).drop(_KEY_HASH)
        broadcast_lookup = Lookup.computed(
            entries_df.withColumnsRenamed(aliases), *lookup.keys
        )
        # Entries for high-fanout keys can be larger than average, so recheck the size.
        if not broadcast_lookup.fits_broadcast:
            return join_via_routes(routes.frame)
        joined_df = attach(
            join_via_routes(routes.frame.where(~is_high_fanout)), broadcast_lookup
        )
        coalesced_columns = {
            name: F.coalesce(f"`{name}`", f"`{alias}`")
            for name, alias in aliases.items()
        }
        return joined_df.withColumns(coalesced_columns).drop(*aliases.values())

    def _routes_of(self, keys: tuple[str, ...]) -> _BlockRouting:
        if keys not in self._routes:
            block_keys_df = (
                bind_to_session(self._stored, self._in_buckets)
                .select(BLOCK, *keys)
                .distinct()
            )
            block_keys_df = self._by_key_hash(block_keys_df, keys)
            block_keys_df = block_keys_df.withColumn(
                _FANOUT, F.count("*").over(Window.partitionBy(_KEY_HASH))
            )
            routes_df = _materialize_bucketed(
                block_keys_df, _KEY_HASH, self._n_blocks, _KEY_HASH
            )
            max_block_keys = (
                routes_df.groupBy(BLOCK).count().agg(F.max("count")).first()[0]
            )
            keys_by_fanout = {
                fanout: n // fanout
                for fanout, n in routes_df.groupBy(_FANOUT).count().collect()
            }
            self._routes[keys] = _BlockRouting(
                routes_df,
                keys_by_fanout,
                (
                    max_block_keys / sum(keys_by_fanout.values())
                    if max_block_keys
                    else 0.0
                ),
            )
        return self._routes[keys]

    def _by_key_hash(self, table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Co-partition a table with the routes. The hash does not compress, so it is added after the shuffle."""
        # The hash depends on the data type, so cast both sides of the join to the same type.
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(self._stored.schema[key].dataType) for key in keys]
        )
        return (
            bind_to_session(table, self._in_buckets)
            .repartition(self._n_blocks, key_hash)
            .withColumn(_KEY_HASH, key_hash)
        )


def _join_colocated(located: DataFrame, table: ColocatedTable) -> DataFrame:
    """Sort-merge join on location. Keys only resolve hash collisions; using ``<=>`` would make Spark sort by them."""
    (key,) = table.keys
    aliases = {name: f"_right_{name}" for name in (*_LOCATION_COLUMNS, key)}
    same_key = f"coalesce(`{key}` = `{aliases[key]}`, `{key}` IS NULL AND `{aliases[key]}` IS NULL)"
    condition = " AND ".join(
        [*(f"{name} = {aliases[name]}" for name in _LOCATION_COLUMNS), same_key]
    )
    entries_df = table.placed.drop(_IS_FIRST).withColumnsRenamed(aliases).hint("merge")
    return located.join(entries_df, F.expr(condition), "left").drop(*aliases.values())


def balanced_block_id(
    spark: SparkSession, partition_expr: Column, n_blocks: int
) -> Column:
    """Map ``partition_expr`` to ascending block IDs that hash to distinct buckets. Consecutive IDs would cause skew."""
    candidates_df = spark.range(_TRIES_PER_BUCKET * n_blocks, numPartitions=1)
    ids_by_bucket = (
        candidates_df.groupBy(F.pmod(F.hash("id"), F.lit(n_blocks)))
        .agg(F.min("id"))
        .collect()
    )
    return array_literal(sorted(block_id for _, block_id in ids_by_bucket), "bigint")[
        F.pmod(partition_expr, F.lit(len(ids_by_bucket)))
    ]


def _materialize_bucketed(
    df: DataFrame, bucket_column: str, n_buckets: int, *sort_columns: str
) -> DataFrame:
    """Like :func:`~stargauge.operators.materialize.spool`, but write a bucketed table so Spark knows its partitioning.

    Spark reads bucketing metadata only from its catalog, so the scratch folder is briefly registered as an external
    table. The input should be partitioned by ``bucket_column``, or every task writes a file for every bucket.
    """
    spark = df.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    path = Folder(spark, Folder(spark, shared_dir(spark)).new_scratch_folder()).uri
    # A full block has too many IDs for Parquet dictionary encoding, and zstd compresses them far better than Snappy.
    writer = (
        df.write.option("compression", "zstd")
        .bucketBy(n_buckets, bucket_column)
        .sortBy(*sort_columns)
    )
    writer.saveAsTable(table_name, "parquet", path=f"{path}/rows")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
