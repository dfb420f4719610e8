"""Connected components of a near-duplicate graph, where a single component may contain most nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import Batches, coalesce_batches
from stargauge.llm.frames import salted_join
from stargauge.operators.materialize import spool

EDGE_SCHEMA = "node BIGINT, parent BIGINT"

_EDGES_PER_BATCH = 1_000_000


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning star forest, linking each non-root node to the smallest node in its component."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, root = (
        inverse[: len(left)],
        inverse[len(left) :],
        np.arange(len(nodes)),
    )
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def dense_spanning_stars(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`spanning_stars` for an adjacency matrix with row nodes ``left`` and column nodes ``right``.

    One edge per row and column connects nearly all of a dense cluster, so only the few remaining edges between
    components are enumerated.
    """
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, root = (
        inverse[: len(left)],
        inverse[len(left) :],
        np.arange(len(nodes)),
    )
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    leaves, centres = spanning_stars(
        np.concatenate([left[row_mask], right[column_mask]]),
        np.concatenate(
            [
                right[adjacency.argmax(axis=1)[row_mask]],
                left[adjacency.argmax(axis=0)[column_mask]],
            ]
        ),
    )
    root[leaves] = centres
    src, dst = np.nonzero(adjacency & (root[left, None] != root[right]))
    if len(src):
        leaves, centres = spanning_stars(
            np.concatenate([leaves, left[src]]), np.concatenate([centres, right[dst]])
        )
    return nodes[leaves], nodes[centres]


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the smallest node in its connected component.

    Each edge points from a ``node`` to a smaller ``parent``. Every iteration merges each node's parents and then jumps
    to grandparents, as in the star operations of Kiveris et al. (2014), so long chains shrink geometrically. To avoid
    skew, a parent's children are never gathered in one task: they are aggregated before the shuffle, or salted.
    """
    while True:
        edges = spool(
            edges.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        candidates = edges.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        roots = spool(
            candidates.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
        )
        if roots.where("root != rival").isEmpty():
            return roots.drop("rival")
        parent_roots = roots.select(F.col("node").alias("parent"), "root")
        edges = salted_join(edges, parent_roots, ["parent"]).select(
            "node", F.col("root").alias("parent")
        )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and its ``component_id``, the smallest ``first_id`` in its connected component."""
    rooted = spool(
        nodes.join(component_roots(edges), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    return salted_join(
        rooted,
        rooted.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        star_edges = spanning_stars(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch(list(star_edges), ["node", "parent"])
