"""SimHash near-duplicate detection, using a range join on the popcounts of fingerprint segments.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are their popcounts.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Two-bit segments keep the bound tight; wider ones concentrate all points
near the centre.

A grid over all 32 axes would have too many neighbouring cells, so the axes are assigned round-robin to groups. Points
within distance ``d`` differ in at most ``d`` groups, so they share a cell in the grid that omits those groups. For
every such grid, the join filters candidate pairs within each cell by the Manhattan bound, then checks their exact
Hamming distance. There are no false negatives. A large corpus needs hundreds of grids, so they are processed in
fixed-size batches.

Many near duplicates of one text create a hot cell. To handle this skew, points are first compared within small blocks,
which connects nearly all of them. Only points outside the largest component are then compared with the whole cell.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stargauge.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    chunk_by_size,
    concat_ranges,
    to_utf8_bytes,
    align_batches_to_groups,
)
from stargauge.llm.components import (
    EDGE_SCHEMA,
    component_roots,
    spanning_stars,
    with_components,
)
from stargauge.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_by_group,
    salted_join,
    text_hash,
)
from stargauge.llm.side_tables import attach_in_place
from stargauge.llm.tiles import (
    TILE_KEY,
    blocks_needed,
    partition_by_tile,
    comparison_ranges,
    with_tiles,
)
from stargauge.operators.lookup import Lookup, attach, semi_join
from stargauge.operators.materialize import spool
from stargauge.session import shuffle_partitions, with_settings

HASH_SEED = 42

_SEGMENTS = 32
_LOW_BITS = int("01" * _SEGMENTS, 2)
# Probability that two random segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8
# Approximate cost, in comparisons, of shuffling a point to one more grid.
_COMPARISONS_PER_SHUFFLED_POINT = 50
# Approximate block size for the first comparison pass over a hot cell.
_FIRST_BLOCK_ROWS = 256
# Cell sizes are estimated by sampling. A cell at the hot threshold contributes about this many samples.
_SAMPLES_PER_HOT_CELL = 64
# Make Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TEXT_BYTES_PER_BATCH = 4 << 20
_PAIRS_PER_BATCH = 500_000
# Matches a chunk of text that ends on a word boundary and whose word count fits in 16 bits.
_CHUNK_PATTERN = re.compile(rb".{1,100000}\S*", re.DOTALL)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``node``, the :func:`simhash` of the full text, for each document."""

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            fingerprints = [
                simhash(text, shingle_words) for text in to_utf8_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
    return limit_arrow_batch_size(texts).mapInArrow(
        fingerprint_batches, "doc_id BIGINT, text_hash BIGINT, node BIGINT"
    )


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one point bitmask per grid. Larger inputs get more and finer grids, which affects cost but not recall."""
    if not 0 <= max_distance <= _SEGMENTS - 2:
        raise ValueError(f"max_distance must be from 0 to {_SEGMENTS - 2}.")

    def estimate_cost(n_groups: int) -> float:
        expected_cell_size = n_points * _EQUAL_COUNT_PROBABILITY ** (
            _SEGMENTS * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_POINT + expected_cell_size / 2
        )

    n_groups = min(range(max_distance + 2, _SEGMENTS + 1), key=estimate_cost)
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, _SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(
    nodes: DataFrame, max_distance: int, block_rows: int, grids_at_once: int = 16
) -> DataFrame:
    """Return edges with the same connected components as all pairs of distinct ``node`` values within ``max_distance``.

    Cells estimated from a sample to exceed ``block_rows`` points are treated as hot. Sampling only affects how work is
    partitioned; every point is still processed. Tasks emit spanning stars instead of all matching pairs.

    Each batch of ``grids_at_once`` grids materializes its edges and deletes its shuffle files before the next starts.
    Executor disk usage per fingerprint is thus independent of corpus size, and a lost executor costs at most one batch.
    """
    mask_batches, nodes = batched(
        grid_masks(nodes.count(), max_distance), grids_at_once
    ), with_settings(nodes, _SHUFFLE_CLEANUP_CONF)
    edge_dfs = [
        spool(_links_in_grids(nodes, masks, max_distance, block_rows))
        for masks in mask_batches
    ]
    return reduce(lambda acc, df: acc.unionByName(df), edge_dfs)


def hot_cell_tiles(hot_entries: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that compare each ``node`` with its whole ``cell``, unless it has the cell's most common ``root``."""
    component_sizes = hot_entries.groupBy("cell", "root").agg(F.count("*").alias("n"))
    cell_stats = component_sizes.groupBy("cell").agg(
        F.max(F.struct("n", "root"))["root"].alias("main_root"),
        blocks_needed(F.sum("n") - F.max("n"), block_rows).alias("active_blocks"),
        blocks_needed(F.max("n"), block_rows).alias("passive_blocks"),
    )
    multi_component_entries = salted_join(
        hot_entries, cell_stats.where("active_blocks > 0"), ["cell"], "inner"
    )
    return with_tiles(multi_component_entries, F.col("root") == F.col("main_root"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, fingerprint, component_id, root, text_hash`` for each input row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in a document's connected component, and ``root`` is the smallest fingerprint.
    Fingerprints are deduplicated before the join.

    Null text is treated as empty. Rows with duplicate or null ids are matched on their own texts, and a component with
    only null ids has a null ``component_id``. Very long texts are fingerprinted in chunks, with little extra memory.
    Extra columns are ignored, and empty input returns no rows.
    """
    fingerprints = spool(compute_fingerprints(docs, shingle_words))
    nodes = spool(fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    components = with_components(
        nodes, link_fingerprints(nodes, max_distance, block_rows)
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return salted_join(fingerprints, components, ["node"]).select(
        "doc_id", fingerprint_hex, "component_id", "root", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id per component, preserving all columns. Exact duplicates collapse to one row."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    return deduplicate_by_group(
        docs,
        clusters.withColumn("kept", F.expr("doc_id <=> component_id")),
        ["root"],
        attach_in_place,
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles chunk by chunk, to avoid holding the full word list of a very long text in memory."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*[words[start:] for start in range(shingle_words)])
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if words and is_short:
        yield [b" ".join(words)]


def _links_in_grids(
    nodes: DataFrame, masks: Sequence[int], max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges that preserve the connectivity of all matching pairs sharing a cell in any of the given grids."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        partitioned = partition_by_tile(
            tiles.select("node", "point", "cell", "block", *TILE_KEY), ["cell"]
        )
        return partitioned.mapInArrow(
            partial(_link_within_tiles, max_distance), EDGE_SCHEMA
        )

    entries = _grid_entries(nodes, masks)
    sample_interval = max(block_rows // _SAMPLES_PER_HOT_CELL, 1)
    sample = entries.where(F.pmod(F.xxhash64("node"), F.lit(sample_interval)) == 0)
    hot_cell_sizes = (
        sample.groupBy("cell")
        .agg((F.count("*") * sample_interval).alias("count"))
        .where(F.col("count") > block_rows)
    )
    n_blocks = (
        F.ceil(F.col("count") / min(block_rows, _FIRST_BLOCK_ROWS))
        .cast("int")
        .alias("blocks")
    )
    hot_cells = Lookup.computed(hot_cell_sizes.select("cell", n_blocks), "cell")
    # Include the cell in the hash so that a point shares its block with different points in each grid.
    block_id = F.pmod(F.hash("node", "cell"), F.coalesce("blocks", F.lit(1)))
    edges = find_edges(
        attach(entries, hot_cells).withColumns(
            dict.fromkeys(["block", *TILE_KEY], block_id)
        )
    )
    if hot_cells.frame.isEmpty():
        return edges

    roots = component_roots(edges)
    hot_entries = (
        semi_join(entries, hot_cells)
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    star_edges = roots.where("root < node").withColumnRenamed("root", "parent")
    return star_edges.unionByName(
        find_edges(hot_cell_tiles(spool(hot_entries), block_rows))
    )


def _grid_entries(nodes: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Explode each ``node`` into one row per grid, with its ``point`` and its ``cell`` in that grid."""
    low = f"(node & {_LOW_BITS})"
    high = f"(shiftrightunsigned(node, 1) & {_LOW_BITS})"
    # Encode popcounts 0, 1 and 2 as 00, 01 and 11, so Manhattan distance equals the Hamming distance of the encodings.
    point = F.expr(f"({low} | {high}) | shiftleft({low} & {high}, 1)").alias("point")
    mask_array = F.array(*[F.lit(mask).cast("long") for mask in masks])
    cell = F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask"))).alias("cell")
    # Repartition for parallelism: fingerprints fit in a few input splits but fan out across all grids.
    repartitioned = nodes.select("node").repartition(
        shuffle_partitions(nodes.sparkSession), "node"
    )
    return repartitioned.select(
        "node", point, F.explode(mask_array).alias("mask")
    ).select("node", "point", cell)


def _link_within_tiles(max_distance: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for tiles in align_batches_to_groups(batches, ["cell", *TILE_KEY]):
        nodes = tiles["node"].to_numpy().view(np.uint64)
        points = tiles["point"].to_numpy().view(np.uint64)
        starts, counts = comparison_ranges(tiles, ["cell"])
        for rows in chunk_by_size(counts, _PAIRS_PER_BATCH):
            left = np.repeat(np.arange(rows.start, rows.stop), counts[rows])
            right = concat_ranges(starts[rows], counts[rows])
            is_candidate = (
                np.bitwise_count(points[left] ^ points[right]) <= max_distance
            )
            left = nodes[left[is_candidate]]
            right = nodes[right[is_candidate]]
            is_match = np.bitwise_count(left ^ right) <= max_distance
            star_edges = spanning_stars(
                left[is_match].view(np.int64), right[is_match].view(np.int64)
            )
            yield pa.record_batch(list(star_edges), ["node", "parent"])
