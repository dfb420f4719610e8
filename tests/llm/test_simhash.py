import random
from itertools import accumulate, combinations
from operator import xor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stargauge.llm import jobs
from stargauge.llm.components import with_components
from stargauge.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    grid_masks,
    link_fingerprints,
    simhash,
    hot_cell_tiles,
)
from stargauge.sources.tables import create_local_dataframe
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    find_connected_components,
    create_documents_df,
    make_edge_case_documents,
    make_random_text,
    min_non_null,
)


def corpus():
    rng = random.Random(2)
    words = make_random_text(rng, 600).split()
    edited_rows = []
    for i in range(40):
        words[rng.randrange(600)] = "edit"
        edited_rows.append((5000 - i, " ".join(words), "web"))
    return [*make_edge_case_documents(), *edited_rows]


def test_components_match_all_pairs_reference(any_spark, tmp_path):
    rows = corpus()
    fingerprints, components = plain.near_copies(rows)
    assert (
        max(len({fingerprints[i] for i in component}) for component in components) > 5
    )
    expected = [
        (row[0], f"{fingerprint:016x}", min_non_null(rows[i][0] for i in component))
        for row, fingerprint, component in zip(rows, fingerprints, components)
    ]
    result_df = find_near_duplicates(create_documents_df(any_spark, rows), block_rows=3)
    assert to_multiset(
        result_df.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(expected)
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text", "source"]),
        tmp_path / "documents.parquet",
    )
    assert to_multiset(
        jobs.simhash_duplicates(any_spark, str(tmp_path))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "max_distance, block_rows", [(0, 1024), (3, 1024), (4, 16), (7, 64)]
)
def test_range_join_components_match_brute_force(spark, max_distance, block_rows):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(150)]]
    boundary_cases = [
        flip_random_bits(centre, max_distance + i % 2)
        for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(2, 6)) for _ in range(250)
    ]
    same_popcounts = [int("01" * 32, 2), int("10" * 32, 2)]
    fingerprints = sorted({*centres, *boundary_cases, *dense_cluster, *same_popcounts})
    signed_rows = [
        (value - (value >> 63 << 64), i) for i, value in enumerate(fingerprints)
    ]
    nodes_df = create_local_dataframe(
        spark, signed_rows, "node BIGINT, first_id BIGINT"
    )

    result_df = with_components(
        nodes_df, link_fingerprints(nodes_df, max_distance, block_rows)
    )
    components = find_connected_components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance,
    )
    assert to_multiset(result_df.select("first_id", "component_id")) == to_multiset(
        enumerate(map(min, components))
    )


@pytest.mark.parametrize("block_rows", [8, 128], ids=["counted", "sampled"])
def test_finds_all_edges_in_sparsely_connected_hot_cell(spark, block_rows):
    rng = random.Random(3)
    # Every segment has one bit set, so these share a cell in every grid. Flipping two segments hits the distance limit.
    base_fingerprints = [
        int("01" + "".join(rng.choices(["01", "10"], k=31)), 2) for _ in range(120)
    ]
    fingerprints = [
        *base_fingerprints,
        *[value ^ 0b1111 << 2 * rng.randrange(30) for value in base_fingerprints],
    ]
    nodes_df = create_local_dataframe(
        spark,
        [(value, i) for i, value in enumerate(fingerprints)],
        "node BIGINT, first_id BIGINT",
    )
    result_df = with_components(nodes_df, link_fingerprints(nodes_df, 4, block_rows))
    assert to_multiset(result_df.select("first_id", "component_id")) == to_multiset(
        (i, i % 120) for i in range(240)
    )


def test_chain_stays_connected_across_grid_batches(spark):
    # Each mask flips one bit in four of the six axis groups, so an edge's endpoints share a cell in only one grid.
    flip_masks = [
        sum(1 << 2 * (group + i % 5 * 6) for group in axis_groups)
        for i, axis_groups in enumerate(combinations(range(6), 4))
    ]
    chain = list(accumulate(flip_masks, xor, initial=0))
    nodes_df = create_local_dataframe(
        spark,
        [(value, i) for i, value in enumerate([*chain, -1])],
        "node BIGINT, first_id BIGINT",
    )
    assert (
        len(grid_masks(nodes_df.count(), 4)) == len(flip_masks) == len(set(chain)) - 1
    )
    result_df = with_components(
        nodes_df, link_fingerprints(nodes_df, 4, 1024, grids_at_once=4)
    )
    assert to_multiset(result_df.select("first_id", "component_id")) == to_multiset(
        [*[(i, 0) for i in range(16)], (16, 16)]
    )


def test_dominant_component_in_hot_cell_is_compared_only_with_other_components(spark):
    hot_cells_df = spark.range(4000).selectExpr(
        "id AS node", "id DIV 2000 AS cell", "least(id, 5) AS root"
    )
    tiles_df = hot_cell_tiles(hot_cells_df, block_rows=10)
    assert to_multiset(
        tiles_df.where("root = 5").select("node", "low_block")
    ) == to_multiset((node, 0) for node in range(5, 2000))
    assert to_multiset(
        tiles_df.where("block = 0").select("node").distinct()
    ) == to_multiset([node] for node in range(5))


@pytest.mark.parametrize("n_points", [0, 10**7, 10**10])
def test_any_four_segments_are_masked_out_by_some_grid(n_points):
    masks = grid_masks(n_points, 4)
    for segments in combinations(range(32), 4):
        changed_bits = sum(0b11 << 2 * segment for segment in segments)
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize(
    "length, gap, n_words",
    [(1, 1, 120_001), (99_999, 1, 3), (70_000, 3, 9), (2, 150_000, 5)],
)
def test_simhash_matches_reference_on_long_text(length, gap, n_words):
    text = (" " * gap).join(
        letter * length for letter in random.Random(4).choices("aBcDe", k=n_words)
    )
    assert simhash(text.encode(), 4) % 2**64 == plain.fingerprint(text)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    assert (
        simhash(" Äb\tC ".encode(), 4)
        == spark.range(1).select(F.xxhash64(F.lit("Äb c"))).first()[0]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    rows = corpus()
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    components = set(map(frozenset, plain.near_copies(rows)[1]))
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [min_non_null(rows[i][0] for i in component)] for component in components
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
