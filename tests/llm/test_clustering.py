import math
import pickle
from hashlib import sha256

import numpy as np
import pytest

from stargauge.llm import jobs
from stargauge.llm.clustering import cluster_embeddings, max_component_magnitude
from stargauge.llm.va_file import CandidateFilter, DistanceTables, Grid
from stargauge.sources.tables import read_table
from tests.llm.corpora import to_multiset, frame

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def as_long(number):
    return number if number < 2**63 else None


def reference_kmeans(rows, width, k, rounds, scale, seed, start=None):
    """Compute the first six report columns with a brute-force k-means over Python integers."""
    limit = max_component_magnitude(width)
    valid_rows = [
        (vec_id, [math.floor(max(-limit, min(limit, scale * x))) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == width
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    keyed_vectors = [
        (sha256(f"{seed}:{'' if vec_id is None else vec_id}".encode()).hexdigest(), v)
        for vec_id, v in valid_rows
    ]
    centroids = (
        [vector for _, vector in sorted(keyed_vectors)[:k]]
        if start is None
        else start.tolist()
    )

    def find_nearest_centroid(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in valid_rows:
            clusters[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    assignments = [find_nearest_centroid(vector) for _, vector in valid_rows]
    distance_sums = [
        sum(distance for distance, cluster in assignments if cluster == i)
        for i in range(len(centroids))
    ]
    *inertia, total_inertia = map(as_long, [*distance_sums, sum(distance_sums)])
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return [
        (row[0], i, as_long(distance), inertia[i], total_inertia, digests[i])
        for row, (distance, i) in zip(valid_rows, assignments)
    ]


def run_clustering(spark, rows, **settings):
    return cluster_embeddings(frame(spark, rows, SCHEMA), **settings).report()


def fit_grid(vectors, bits):
    return Grid.fit(
        vectors.min(axis=0),
        vectors.max(axis=0),
        vectors.mean(axis=0),
        vectors.std(axis=0),
        bits,
    )


def make_edge_case_vectors():
    """Return low-cardinality vectors to force ties, a third of them identical, plus every kind of invalid vector."""
    rows = list(
        enumerate((np.random.default_rng(0).integers(-3, 4, (200, 3)) / 2).tolist())
    )
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    duplicates = [(1000 + i, [0.5, -0.01, 0.0]) for i in range(100)]
    return [
        *rows,
        *rows[:5],
        (None, [9.0, 9.0, -9.0]),
        (7, [0.0] * 3),
        *enumerate(invalid_vectors, start=-10),
        *duplicates,
    ]


@pytest.mark.parametrize("bits", [1, 3, 6, 8])
def test_intervals_bound_distances_and_candidates_include_nearest_centroid(bits):
    rng = np.random.default_rng(bits)
    vectors = np.column_stack(
        [np.rint(rng.standard_t(2, (500, 4)) * 20), np.full(500, -7)]
    ).astype(np.int64)
    centroids = vectors[[0, 1, 2, 3, 3]]
    grid = fit_grid(vectors, bits)
    origin = centroids.sum(axis=0) // 5
    packed = grid.approximate(vectors)
    tables = DistanceTables(grid, centroids, origin)
    assert packed.shape == (500, math.ceil(5 * bits / 8))
    cells = grid.cells(packed).astype(int)
    dims = np.arange(5)
    assert (
        (grid.marks[dims, cells] <= vectors) & (vectors < grid.marks[dims, cells + 1])
    ).all()

    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    relative_distances = distances - np.square(vectors - origin).sum(
        axis=1, keepdims=True
    )
    lower, upper = tables.intervals(cells)
    assert ((lower <= relative_distances) & (relative_distances <= upper)).all()
    nearest = np.nonzero(distances == distances.min(axis=1, keepdims=True))
    assert set(zip(*nearest)) <= set(
        zip(*CandidateFilter(grid, centroids).candidates(packed))
    )


@pytest.mark.parametrize("spread", [50, 10**12], ids=["narrow", "wide"])
def test_candidates_are_independent_of_centroid_block_size(spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, (400, 6))
    grid = fit_grid(vectors, 3)
    centroids = vectors[:200]
    packed = grid.approximate(vectors)
    expected, *blockwise_results = (
        CandidateFilter(grid, centroids, n).candidates(packed) for n in (10**6, 400, 1)
    )
    assert len(vectors) < len(expected[0]) < len(vectors) * len(centroids) / 5
    assert all(np.array_equal(expected, actual) for actual in blockwise_results)
    assert [
        len(indices)
        for indices in CandidateFilter(grid, centroids).candidates(packed[:0])
    ] == [0, 0]


def test_large_candidate_filter_is_pickled_without_distance_tables():
    centroids = np.random.default_rng(2).integers(-99, 99, (512, 768))
    candidate_filter = CandidateFilter(fit_grid(centroids, 6), centroids)
    row_indices, centroid_indices = candidate_filter.candidates(
        candidate_filter.grid.approximate(centroids[::64])
    )
    assert np.array_equal(centroid_indices, 64 * row_indices) and len(row_indices) == 8
    assert len(pickle.dumps(candidate_filter)) < 1.2 * centroids.nbytes


def test_duplicate_initial_centroids_yield_a_single_candidate(spark):
    rows = [(i, [float(i % 3), 0.0]) for i in range(90)]
    settings = {"width": 2, "k": 12, "rounds": 1, "scale": 64, "seed": 1}
    assert to_multiset(run_clustering(spark, rows, **settings)) == to_multiset(
        (*row, 1) for row in reference_kmeans(rows, **settings)
    )


@pytest.mark.parametrize("bits", [1, 6])
def test_clustering_matches_reference_on_edge_cases_and_ties(any_spark, bits):
    settings = {"width": 3, "k": 9, "rounds": 2, "scale": 4, "seed": 3}
    result_df = run_clustering(
        any_spark, make_edge_case_vectors(), bits=bits, **settings
    )
    assert to_multiset(result_df.drop("n_candidates")) == to_multiset(
        reference_kmeans(make_edge_case_vectors(), **settings)
    )


def test_job_matches_reference_and_rarely_needs_full_vectors(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings")
    rows = embeddings_df.select("vec_id", "embedding").collect()
    assert to_multiset(jobs.embedding_clusters(spark, sample_dir)) == to_multiset(
        reference_kmeans(rows, 64, 16, 3, 64, 1)
    )
    coarse_df, fine_df = (
        cluster_embeddings(embeddings_df, 64, bits=bits).assigned.where(
            "n_candidates > 1"
        )
        for bits in (4, 6)
    )
    assert fine_df.count() < len(rows) / 10 < coarse_df.count()


def test_warm_start_runs_until_convergence(spark):
    settings = {"width": 3, "k": 4, "scale": 4, "seed": 3}
    initial_centroids = cluster_embeddings(
        frame(spark, make_edge_case_vectors(), SCHEMA), rounds=1, **settings
    ).centroids
    converged_df = run_clustering(
        spark,
        make_edge_case_vectors(),
        rounds=10**6,
        start=initial_centroids,
        **settings,
    )
    assert to_multiset(converged_df.drop("n_candidates")) == to_multiset(
        reference_kmeans(make_edge_case_vectors(), rounds=50, **settings)
    )


def test_assigns_vectors_to_given_centroids_at_any_distance(spark):
    initial_centroids = np.array(
        [[2**40, 0, 0], [1, 1, 1], [1, 1, 1], [-3, 0, 2], [2**32, 0, 0]]
    )
    settings = {"width": 3, "k": 16, "rounds": 0, "scale": 4, "seed": 1}
    result_df = run_clustering(
        spark, make_edge_case_vectors(), start=initial_centroids, **settings
    )
    assert to_multiset(result_df.drop("n_candidates")) == to_multiset(
        reference_kmeans(make_edge_case_vectors(), start=initial_centroids, **settings)
    )
    with pytest.raises(ValueError, match="start"):
        run_clustering(
            spark, make_edge_case_vectors(), start=initial_centroids[:, :2], **settings
        )


def test_distances_exceeding_int64_are_compared_exactly(spark):
    outliers = [
        [1e7, 0.0, 0.5],
        [1e15, -1e15, 0.25],
        [1e15, -1e15, 0.5],
        [-3e12, 1.0, 1.0],
    ]
    rows = [*make_edge_case_vectors()[:12], *enumerate(outliers, start=50)]
    settings = {"width": 3, "rounds": 2, "scale": 64, "seed": 1}
    for k in 2, 8:
        assert to_multiset(
            run_clustering(spark, rows, k=k, **settings).drop("n_candidates")
        ) == to_multiset(reference_kmeans(rows, k=k, **settings))


def test_clips_large_components_to_avoid_overflow(spark):
    rows = [(i, [sign * 1e300, sign * 1e30]) for i, sign in enumerate([1, -1] * 20)]
    settings = {"width": 2, "k": 1, "rounds": 1, "scale": 64, "seed": 1}
    result = to_multiset(run_clustering(spark, rows, **settings).drop("n_candidates"))
    assert result == to_multiset(reference_kmeans(rows, **settings)) and {
        row[4] for row in result
    } == {None}


def test_handles_fewer_vectors_than_clusters_and_no_valid_vectors(spark):
    rows = [(1, [0.5]), (1, [0.5]), (2, [-1.0])]
    settings = {"width": 1, "k": 16, "rounds": 1, "scale": 64, "seed": 1}
    assert to_multiset(
        run_clustering(spark, rows, **settings).drop("n_candidates")
    ) == to_multiset(reference_kmeans(rows, **settings))
    for invalid_rows in [], [(1, None)]:
        result_df = run_clustering(spark, invalid_rows, width=1)
        assert result_df.count() == 0 and len(result_df.columns) == 7
