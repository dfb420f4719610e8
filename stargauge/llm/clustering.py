"""Exact k-means over integer vectors, using :mod:`VA-file approximations <stargauge.llm.va_file>` for assignment.

Each vector is stored with its approximation. An iteration scans the approximations to find each vector's candidate
centroids, and computes exact distances from the full vector only when there are several. Means use map-side
aggregation, so an iteration shuffles at most one sum per task, centroid and dimension.

All arithmetic is on integers, so the result does not depend on partitioning or on the number of bits.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import as_matrix, list_array, lengths_to_offsets
from stargauge.llm.frames import broadcast_model
from stargauge.llm.va_file import CandidateFilter, Grid
from stargauge.operators.materialize import spool
from stargauge.sources.tables import create_local_dataframe

_ASSIGNED_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT, n_candidates INT"


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` and each vector's assignment: ``vec_id, cluster, distance, n_candidates``.

    ``distance`` is the squared distance, or null on int64 overflow. ``n_candidates`` is 1 when the approximation alone
    determined the cluster.
    """

    centroids: np.ndarray
    assigned: DataFrame

    def report(self) -> DataFrame:
        """Return the assignments with ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` added.

        Inertia is the sum of squared distances, or null on int64 overflow. The digest is computed from the centroid's
        components as comma-separated decimal integers.
        """
        distance = F.expr(f"coalesce(cast(distance AS DECIMAL(38, 0)), {2**63})")
        sums = self.assigned.groupBy("cluster").agg(F.sum(distance)).collect()
        inertia = _int64_or_none(sum(int(total) for _, total in sums))
        digests = [
            sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids.tolist()
        ]
        cluster_stats = create_local_dataframe(
            self.assigned.sparkSession,
            [
                (cluster, _int64_or_none(int(total)), inertia, digests[cluster])
                for cluster, total in sums
            ],
            "cluster INT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING",
        )
        return self.assigned.join(F.broadcast(cluster_stats), "cluster").select(
            "vec_id",
            "cluster",
            "distance",
            "cluster_inertia",
            "inertia",
            "centroid_sha256",
            "n_candidates",
        )


def quantize_embeddings(embeddings: DataFrame, width: int, scale: float) -> DataFrame:
    """Return ``vec_id, vector`` for embeddings with ``width`` finite components, quantized as ``floor(scale * x)``.

    Components are clipped to plus or minus :func:`max_component_magnitude`, so that distances fit in 38 digits.
    """
    is_valid = (F.array_size("embedding") == width) & F.forall(
        "embedding", lambda x: F.abs(x) < float("inf")
    )
    limit = F.lit(float(max_component_magnitude(width)))
    vector = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))),
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def max_component_magnitude(width: int) -> int:
    """Return the maximum magnitude of a quantized component: a power of two, above 10 ** 17 for 64 dimensions."""
    return 1 << min(58, (124 - width.bit_length()) // 2)


def cluster_embeddings(
    embeddings: DataFrame,
    width: int,
    k: int = 16,
    rounds: int = 3,
    scale: float = 64,
    bits: int = 6,
    seed: int = 1,
    start: np.ndarray | None = None,
) -> ClusteringResult:
    """Cluster ``embeddings`` (``vec_id, embedding``) with Lloyd's algorithm, after :func:`quantize_embeddings`.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each
    iteration assigns every vector to the nearest centroid, breaking ties by lowest cluster id, and updates each
    centroid to the floored mean of its vectors. Empty clusters keep their centroid. Iteration stops after ``rounds``,
    or earlier if no centroid changes, and is followed by a final assignment pass.

    Pass the centroids of an earlier clustering as ``start`` to warm-start from it or, with ``rounds=0``, to assign new
    vectors to its clusters.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate rows
    each count, and may initialize several centroids. A null id is hashed as an empty string. With fewer than ``k``
    vectors there is one centroid per vector. Extra columns are ignored, and empty input returns no rows. Only a few
    numbers per centroid component are broadcast or collected, regardless of the number of vectors.
    """
    if min(width, k) < 1 or rounds < 0:
        raise ValueError("width and k must be positive, and rounds not negative.")
    if start is not None and (
        start.dtype != np.int64 or start.shape[1:] != (width,) or not len(start)
    ):
        raise ValueError(
            f"start must have at least one row, of {width} 64-bit integers."
        )
    vectors = spool(quantize_embeddings(embeddings, width, scale))
    centroids = (
        _sample_initial_centroids(vectors, k, seed).reshape(-1, width)
        if start is None
        else start
    )
    if vectors.isEmpty():
        return ClusteringResult(
            centroids,
            create_local_dataframe(embeddings.sparkSession, [], _ASSIGNED_SCHEMA),
        )

    grid = _fit_grid(vectors, centroids, bits)
    indexed = spool(vectors.withColumn("cells", _approximate_vector(grid)))
    for _ in range(rounds):
        prev_centroids = centroids
        centroids = _update_centroids(
            _assign_clusters(indexed, grid, centroids), centroids
        )
        if np.array_equal(prev_centroids, centroids):
            break
    assigned = _assign_clusters(indexed, grid, centroids)
    distance = (
        _squared_distance(grid, centroids, F.col("cluster"))
        .try_cast("long")
        .alias("distance")
    )
    return ClusteringResult(
        centroids, spool(assigned.select("vec_id", "cluster", distance, "n_candidates"))
    )


def _sample_initial_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    key = F.sha2(
        F.concat(
            F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))
        ),
        256,
    )
    return np.array(
        [
            row.vector
            for row in vectors.withColumn("lot", key).orderBy("lot", "vector").take(k)
        ],
        np.int64,
    )


def _fit_grid(vectors: DataFrame, centroids: np.ndarray, bits: int) -> Grid:
    """Fit a grid that covers both the vectors and the centroids, so that its extent bounds every distance."""
    components = vectors.select(F.posexplode("vector").alias("dimension", "x")).groupBy(
        "dimension"
    )
    _, *stats = zip(
        *sorted(
            components.agg(
                F.min("x"), F.max("x"), F.avg("x"), F.stddev_pop("x")
            ).collect()
        )
    )
    minimum, maximum, mean, stddev = map(np.array, stats)
    extremes = np.vstack([minimum, maximum, centroids])
    return Grid.fit(extremes.min(axis=0), extremes.max(axis=0), mean, stddev, bits)


def _approximate_vector(grid: Grid) -> Column:
    def approximate(vectors: pa.Array) -> pa.Array:
        packed = pa.py_buffer(
            grid.approximate(as_matrix(vectors, len(grid.marks))).tobytes()
        )
        return pa.Array.from_buffers(
            pa.binary(grid.n_bytes), len(vectors), [None, packed]
        ).cast(pa.binary())

    return F.arrow_udf(approximate, "binary")("vector")


def _assign_clusters(
    indexed: DataFrame, grid: Grid, centroids: np.ndarray
) -> DataFrame:
    """Add each vector's ``cluster`` and ``n_candidates``. Only the approximations leave the JVM."""
    # Deduplicate centroids: only the first can be chosen, and the rest would give nearby vectors multiple candidates.
    cluster_ids = np.sort(np.unique(centroids, axis=0, return_index=True)[1]).astype(
        np.int32
    )
    broadcast_filter = broadcast_model(
        indexed.sparkSession, CandidateFilter(grid, centroids[cluster_ids])
    )

    def find_candidates(cells: pa.Array) -> pa.Array:
        packed = np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(
            len(cells), grid.n_bytes
        )
        rows, centroid_indices = broadcast_filter.value.candidates(packed)
        return list_array(
            cluster_ids[centroid_indices],
            lengths_to_offsets(np.bincount(rows, minlength=len(cells))),
        )

    distances = F.transform(
        "candidates",
        lambda i: F.struct(_squared_distance(grid, centroids, i), i.alias("cluster")),
    )
    cluster = F.when(F.size("candidates") == 1, F.col("candidates")[0]).otherwise(
        F.array_min(distances)["cluster"]
    )
    with_candidates = indexed.withColumn(
        "candidates", F.arrow_udf(find_candidates, "array<int>")("cells")
    )
    return with_candidates.withColumns(
        {"cluster": cluster, "n_candidates": F.size("candidates")}
    )


def _squared_distance(grid: Grid, centroids: np.ndarray, cluster_id: Column) -> Column:
    """Compute the exact squared distance between the full ``vector`` and the centroid of ``cluster_id``."""
    centroid = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<bigint>>"
    )[cluster_id]
    diff_type, sum_type = (
        ("decimal(18, 0)", "decimal(38, 0)") if grid.is_wide else ("bigint", "bigint")
    )
    diffs = F.zip_with("vector", centroid, lambda x, c: (x - c).cast(diff_type))
    return F.aggregate(
        diffs, F.lit(0).cast(sum_type), lambda acc, diff: acc + diff * diff
    )


def _update_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    components = assigned.select(
        "cluster", F.posexplode("vector").alias("dimension", "x")
    )
    # Sum components in 20-bit chunks, which avoids overflow and is much faster than decimal arithmetic.
    chunk_sums = [
        F.expr(f"sum({chunk})")
        for chunk in ("x >> 40", "(x >> 20) & 1048575", "x & 1048575")
    ]
    sums = (
        components.groupBy("cluster", "dimension")
        .agg(*chunk_sums, F.count("*"))
        .toArrow()
    )
    cluster, dimension, high, middle, low, counts = (
        column.to_numpy() for column in sums.columns
    )
    means = centroids.copy()
    means[cluster, dimension] = (
        (((high.astype(object) << 20) + middle) << 20) + low
    ) // counts
    return means


def _int64_or_none(total: int) -> int | None:
    return total if total < 2**63 else None
