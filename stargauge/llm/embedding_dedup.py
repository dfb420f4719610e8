"""Near-duplicate embedding detection using :mod:`LSH buckets <stargauge.llm.centred_buckets>` and cosine similarity.

Identical vectors are collapsed into one node. Bucket sizes are computed from ids alone, so a vector is shuffled only
to buckets with other members. Tasks emit per-node link counts and spanning stars rather than the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructField, StructType

from stargauge.llm.arrays import (
    Batches,
    as_matrix,
    group_offsets,
    matrix_to_list_array,
    chunk_by_size,
    align_batches_to_groups,
)
from stargauge.llm.centred_buckets import (
    BUCKET_KEY,
    COMPONENTS_PER_BATCH,
    DIRECTION_SCALE,
    bucket_entries,
)
from stargauge.llm.components import dense_spanning_stars, with_components
from stargauge.llm.cross_polytope import CrossPolytopeLSH
from stargauge.llm.frames import salted_join
from stargauge.llm.tiles import (
    TILE_KEY,
    blocks_needed,
    partition_by_tile,
    comparison_ranges,
    with_tiles,
)
from stargauge.operators.materialize import spool

_DEDUP_KEY = ("hash_high", "hash_low")
# A bucket that needs more block comparisons than the square of this value is rehashed instead of tiled.
_HOT_BUCKET_BLOCKS = 4
_BUCKETS_PER_BATCH = 256


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
    block_rows: int = 64,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``embeddings`` (``vec_id, embedding``).

    Two vectors are linked if one probes a home bucket of the other and their double-precision cosine similarity is
    at least ``threshold``. If ``within`` is set, only vectors with equal, non-null values in that column are compared.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected component,
    and the row with that id is ``kept``. Cost is roughly linear in the row count, except for dense clusters whose
    members are nearly all within twice the maximum link distance of each other. Those are compared pairwise, in tiles.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Vectors of
    different lengths are not linked to each other. Duplicate rows are linked and get the same result. A null id is
    used as the component id only if the component has no other. Extra columns are ignored, and empty input returns
    no rows.
    """
    label = F.col(within) if within else F.lit(0)
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    # Key exact duplicates by a 128-bit hash so results can be joined back without shuffling the vectors again.
    # Include the array size because the hash skips null elements.
    hash_inputs = label, F.array_size("embedding"), "embedding"
    dedup_key = [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in _DEDUP_KEY
    ]
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    valid_vectors = embeddings.where(is_valid).select(
        vec_id, *dedup_key, label.alias("label"), "embedding"
    )
    distinct = valid_vectors.groupBy(*_DEDUP_KEY, "label").agg(
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    nodes = spool(
        with_directions(distinct.withColumn("node", F.monotonically_increasing_id()))
    )

    tiles = candidate_tiles(
        nodes,
        bucket_entries(nodes, threshold, lsh, _HOT_BUCKET_BLOCKS * block_rows),
        block_rows,
    )
    matches = spool(
        tiles.mapInArrow(
            partial(_verify_tiles, threshold),
            "node BIGINT, parent BIGINT, links BIGINT",
        )
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = nodes.select("node", "first_id", "copies", *_DEDUP_KEY).join(
        link_counts, "node", "left"
    )
    components = with_components(
        node_stats, matches.where("parent < node").drop("links")
    )
    components = components.selectExpr(
        *_DEDUP_KEY, "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    return (
        salted_join(embeddings.select(vec_id, *dedup_key), components, _DEDUP_KEY)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def with_directions(vectors: DataFrame) -> DataFrame:
    """Add the LSH inputs for each valid ``embedding``: its ``width`` and ``direction`` (quantized unit vector)."""

    def add_directions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["width"]).to_pylist():
                same_width = batch.filter(pc.equal(batch["width"], width))
                for rows in chunk_by_size(
                    np.full(len(same_width), width), COMPONENTS_PER_BATCH
                ):
                    scaled = _rescale_vectors(
                        as_matrix(same_width["embedding"][rows], width)
                    )
                    directions = np.rint(
                        DIRECTION_SCALE
                        * scaled
                        / np.linalg.norm(scaled, axis=1, keepdims=True)
                    )
                    yield same_width[rows].append_column(
                        "direction", matrix_to_list_array(directions.astype(np.int16))
                    )

    df = vectors.withColumn("width", F.size("embedding"))
    return df.mapInArrow(
        add_directions,
        StructType([*df.schema, StructField("direction", ArrayType(ShortType()))]),
    )


def candidate_tiles(nodes: DataFrame, entries: DataFrame, block_rows: int) -> DataFrame:
    """Join bucket entries to their vectors and partition the result by tile.

    The ``haunts`` column lists the codes of all the vector's buckets, with the lowest bit set for home buckets.
    """
    n_probes = F.when(F.col("n") > block_rows, F.col("n") - F.col("homes")).otherwise(0)
    row_counts = {"active_blocks": F.col("homes"), "passive_blocks": n_probes}
    sized = entries.withColumns(
        {name: blocks_needed(n_rows, block_rows) for name, n_rows in row_counts.items()}
    )
    # In a large bucket, probe entries get separate blocks, which need not be compared with each other.
    tiled = with_tiles(sized, F.expr("NOT is_home AND passive_blocks > 0")).drop(
        "n", "homes"
    )
    codes = entries.groupBy("node").agg(
        F.expr("collect_list(code + int(is_home)) AS haunts")
    )
    return partition_by_tile(
        tiled.join(
            nodes.select("node", "copies", "embedding").join(codes, "node"), "node"
        ),
        BUCKET_KEY,
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale to doubles of about unit magnitude so squares cannot overflow. Power-of-two scaling preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _verify_tiles(threshold: float, batches: Batches) -> Iterator[pa.RecordBatch]:
    """For each linked node in a tile, yield its count of linked rows and the smallest node reachable in that tile."""
    for tiles in align_batches_to_groups(batches, [*BUCKET_KEY, *TILE_KEY]):
        node, copies, code, width = (
            tiles[name].to_numpy() for name in ("node", "copies", "code", "width")
        )
        is_home = tiles["is_home"].to_numpy(zero_copy_only=False)
        embedding = tiles["embedding"]
        first_candidate, n_candidates = comparison_ranges(tiles, BUCKET_KEY)
        link_counts = np.zeros(len(tiles), np.int64)
        parent = node.copy()

        for start, stop in pairwise(group_offsets(tiles, [*BUCKET_KEY, *TILE_KEY])):
            left = start + np.flatnonzero(n_candidates[start:stop])
            right = np.arange(first_candidate[start], stop)
            is_linked = (right >= first_candidate[left, None]) & (
                is_home[left, None] | is_home[right]
            )
            vectors = _rescale_vectors(as_matrix(embedding[start:stop], width[start]))
            is_linked &= (
                _cosine_similarities(vectors[left - start], vectors[right - start])
                >= threshold
            )
            if is_linked.any():
                _deduplicate_links(
                    is_linked,
                    left - start,
                    right - start,
                    tiles["haunts"][start:stop],
                    code[start],
                )
            if not is_linked.any():
                continue
            link_counts[left] += np.einsum("ij,j->i", is_linked, copies[right])
            link_counts[right] += np.einsum("ij,i->j", is_linked, copies[left])
            leaves, centres = dense_spanning_stars(node[left], node[right], is_linked)
            node_order = start + np.argsort(node[start:stop])
            parent[node_order[np.searchsorted(node[node_order], leaves)]] = centres
        yield pa.record_batch(
            {"node": node, "parent": parent, "links": link_counts}
        ).filter(link_counts > 0)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.vecdot(left, left), np.vecdot(right, right)))
    )


def _deduplicate_links(
    is_linked: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bucket_codes: pa.ListArray,
    code: int,
) -> None:
    """Clear pairs that are also compared in a bucket with a lower code, so each link counts once without a shuffle."""
    flat_codes = bucket_codes.flatten().to_numpy()
    row_indices = pc.list_parent_indices(bucket_codes).to_numpy()
    flat_codes, row_indices = (
        flat_codes[flat_codes < code],
        row_indices[flat_codes < code],
    )
    _, bucket_indices, n_members = np.unique(
        flat_codes >> 1, return_inverse=True, return_counts=True
    )
    shared_buckets = np.flatnonzero(
        (n_members > 1) & (np.bincount(bucket_indices, flat_codes & 1) > 0)
    )
    for start in range(0, len(shared_buckets), _BUCKETS_PER_BATCH):
        buckets = shared_buckets[start : start + _BUCKETS_PER_BATCH]
        in_batch = np.isin(bucket_indices, buckets)
        is_member, is_home = np.zeros((2, len(bucket_codes), len(buckets)), np.float32)
        cells = row_indices[in_batch], np.searchsorted(
            buckets, bucket_indices[in_batch]
        )
        is_member[cells], is_home[cells] = 1, flat_codes[in_batch] & 1
        is_linked &= (
            np.hstack([is_member, is_home])[left]
            @ np.hstack([is_home, is_member])[right].T
            == 0
        )
