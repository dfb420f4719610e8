import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stargauge.llm.arrays import chunk_by_size, align_batches_to_groups
from stargauge.llm.components import (
    EDGE_SCHEMA,
    component_roots,
    dense_spanning_stars,
    spanning_stars,
)
from stargauge.llm.frames import salted_join
from stargauge.llm.tiles import TILE_KEY, blocks_needed, comparison_ranges, with_tiles
from stargauge.sources.tables import create_local_dataframe
from tests.llm.corpora import to_multiset, find_connected_components


def test_spanning_stars_link_each_node_to_component_minimum():
    edges = np.random.default_rng(0).integers(0, 200, (150, 2))
    edge_set = {frozenset(edge) for edge in edges.tolist()}
    components = find_connected_components(200, lambda i, j: {i, j} in edge_set)
    expected = {
        node: min(component)
        for node, component in enumerate(components)
        if node != min(component)
    }
    assert dict(zip(*spanning_stars(*edges.T))) == expected


@pytest.mark.parametrize("density", [0, 0.01, 0.03, 0.9])
def test_adjacency_matrix_and_edge_list_give_same_spanning_stars(density):
    rng = np.random.default_rng(1)
    left = rng.permutation(150)[:60]
    right = rng.permutation(150)[:70]
    adjacency = rng.random((60, 70)) < density
    left_indices, right_indices = np.nonzero(adjacency)
    assert np.array_equal(
        dense_spanning_stars(left, right, adjacency),
        spanning_stars(left[left_indices], right[right_indices]),
    )


def test_finds_long_chain_and_large_star_components_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(-500, 500), 1000)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (9000, leaf) for leaf in range(5000, 8000)
    ]
    roots_df = component_roots(create_local_dataframe(session, edges, EDGE_SCHEMA))
    assert to_multiset(roots_df) == to_multiset(
        [(node, -500) for node in chain]
        + [(node, 5000) for node in [*range(5000, 8000), 9000]]
    )


@pytest.mark.parametrize("n_passive", [0, 100])
def test_each_pair_with_an_active_node_is_compared_in_exactly_one_bounded_tile(
    spark, n_passive
):
    entries_df = spark.range(130).selectExpr(
        "id AS node", "if(id < 120, 0, id % 3 + 1) AS bucket"
    )
    is_passive = F.col("node") < n_passive
    block_counts_df = entries_df.groupBy("bucket").agg(
        blocks_needed(F.count_if(~is_passive), 4).alias("active_blocks"),
        blocks_needed(F.count_if(is_passive), 4).alias("passive_blocks"),
    )
    tiled_df = with_tiles(entries_df.join(block_counts_df, "bucket"), is_passive)
    tile_batch = (
        tiled_df.orderBy("bucket", *TILE_KEY, "block")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    nodes = tile_batch["node"].to_pylist()
    buckets = dict(entries_df.collect())
    compared_pairs = [
        sorted((node, other))
        for node, start, count in zip(nodes, *comparison_ranges(tile_batch, ["bucket"]))
        for other in nodes[start : start + count]
    ]
    assert to_multiset(compared_pairs) == to_multiset(
        (a, b)
        for b in buckets
        for a in range(b)
        if buckets[a] == buckets[b] and b >= n_passive
    )
    assert max(to_multiset(tiled_df.select("bucket", *TILE_KEY)).values()) <= 40


def test_salted_join_spreads_hot_key_across_partitions(strained_spark):
    skewed_df = strained_spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )
    joined_df = salted_join(
        skewed_df,
        strained_spark.range(60_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
    )
    partition_sizes = to_multiset(
        joined_df.where("value = -key").select(F.spark_partition_id())
    ).values()
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


def test_rechunks_batches_by_size_and_by_group():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    ] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ] == [[1, 1, 1, 2], [3, 3]]
