"""Tile pairwise comparisons within buckets so that large buckets do not cause task skew.

A large bucket is split into blocks, each pair of blocks forms a tile, and the tiles are distributed across the cluster.
An *active* member is compared with every other member of its bucket in exactly one tile. *Passive* members are never
compared with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import group_offsets

TILE_KEY = ("low_block", "high_block")

_MAX_BLOCK_ROWS = 1024


def blocks_needed(n_members: Column, block_rows: int) -> Column:
    """Return the number of blocks to split ``n_members`` rows into.

    Each row is replicated once per block, so blocks in very large buckets grow beyond ``block_rows``, up to a limit.
    """
    max_blocks = n_members / block_rows
    min_blocks = n_members / max(block_rows, _MAX_BLOCK_ROWS)
    return F.ceil(
        F.greatest(F.least(max_blocks, 2 * F.sqrt(max_blocks)), min_blocks)
    ).cast("int")


def with_tiles(entries: DataFrame, is_passive: Column) -> DataFrame:
    """Assign each entry (a ``node`` in a bucket) to a ``block`` and replicate it for each tile of that block.

    ``entries`` must include the bucket's block counts in the ``active_blocks`` and ``passive_blocks`` columns.
    """
    active = F.col("active_blocks")
    passive = F.col("passive_blocks")
    node_hash = F.hash("node")
    n_paired_blocks = F.when(is_passive, active).otherwise(active + passive)
    return (
        entries.withColumn(
            "block",
            F.when(is_passive, active + F.pmod(node_hash, passive)).otherwise(
                F.pmod(node_hash, active)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("other", "active_blocks", "passive_blocks")
    )


def partition_by_tile(entries: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Repartition and sort entries so that each tile is contiguous, with its lower block first.

    The sort is a total order, so a retried task selects the same spanning edges as the original attempt.
    """
    return entries.repartition(*bucket_cols, *TILE_KEY).sortWithinPartitions(
        *bucket_cols, *TILE_KEY, "block", "node"
    )


def comparison_ranges(
    tiles: pa.RecordBatch, bucket_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the rows to compare each row with. The batch must contain complete tiles."""
    tile_offsets = group_offsets(tiles, [*bucket_cols, *TILE_KEY])
    block_offsets = group_offsets(tiles, [*bucket_cols, *TILE_KEY, "block"])
    tile_end, block_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (tile_offsets, block_offsets)
    )
    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    start = np.where(is_diagonal, np.arange(len(tiles)) + 1, block_end)
    return start, tile_end - start
