import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stargauge.llm import jobs
from stargauge.llm.centred_buckets import bucket_entries
from stargauge.llm.cross_polytope import CrossPolytopeLSH, hadamard
from stargauge.llm.embedding_dedup import (
    candidate_tiles,
    find_similar_embeddings,
    with_directions,
)
from stargauge.operators.materialize import spool
from tests.llm.corpora import (
    to_multiset,
    find_connected_components,
    frame,
    min_non_null,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def make_vector_at_cosine(rng, vector, cosine):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def vectors():
    rng = np.random.default_rng(0)
    base_vectors = list(rng.normal(size=(60, 48)))
    near_threshold = [
        5 * make_vector_at_cosine(rng, vector, 0.9801 if i % 2 else 0.9799)
        for i, vector in enumerate(base_vectors)
    ]
    dense_cluster = [
        make_vector_at_cosine(rng, base_vectors[0], rng.uniform(0.985, 0.9999))
        for _ in range(90)
    ]
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.985))
    labelled = [
        (vector.tolist(), 1)
        for vector in [
            *base_vectors,
            *near_threshold,
            *dense_cluster,
            *chain,
            *[dense_cluster[0]] * 30,
        ]
    ]
    labelled += [(base_vectors[0].tolist(), label) for label in (2, 2, None, None)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    low_dim_vectors = [
        [1.0],
        [3.0],
        [-1.0],
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e299],
        [1e-300, 1e-301],
    ]
    labelled += [
        (vector, 1) for vector in [*invalid_vectors, *invalid_vectors, *low_dim_vectors]
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)) - 9, labelled)
    ]
    return [
        *rows,
        rows[5],
        (rows[7][0], *rows[9][1:]),
        (None, *rows[11][1:]),
        (None, [1.0, 5.0], 1),
        (None,) * 3,
    ]


def brute_force_dedup(rows, by_label):
    def to_unit_vector(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = [to_unit_vector(row[1]) for row in rows]

    def is_linked(i, j):
        if by_label and (rows[i][2] is None or rows[i][2] != rows[j][2]):
            return False
        a, b = unit_vectors[i], unit_vectors[j]
        return (
            i != j
            and a is not None
            and b is not None
            and len(a) == len(b)
            and bool(a @ b >= 0.98)
        )

    canonical_ids = [
        min_non_null(rows[i][0] for i in component)
        for component in find_connected_components(len(rows), is_linked)
    ]
    return [
        (
            row[0],
            sum(is_linked(i, j) for j in range(len(rows))),
            canonical_id,
            row[0] == canonical_id,
        )
        for i, (row, canonical_id) in enumerate(zip(rows, canonical_ids))
    ]


@pytest.mark.parametrize("within, block_rows", [("label", 16), (None, 256)])
def test_links_and_components_match_brute_force(any_spark, within, block_rows):
    rows = vectors()
    result_df = find_similar_embeddings(
        frame(any_spark, rows, SCHEMA), within=within, block_rows=block_rows
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(rows, within))


@pytest.mark.parametrize(
    "width, cosine, recall", [(64, 0.98, 0.999), (300, 0.98, 0.999), (64, 0.95, 0.95)]
)
def test_lsh_has_high_recall_and_low_false_positive_rate(width, cosine, recall):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(3000, width))
    codes, similar_codes = (
        np.stack(
            [
                CrossPolytopeLSH().table_codes(vectors, 21, table)
                for table in range(CrossPolytopeLSH.tables)
            ],
            axis=1,
        )
        for vectors in (
            base_vectors,
            np.array(
                [make_vector_at_cosine(rng, vector, cosine) for vector in base_vectors]
            ),
        )
    )

    def compute_collision_rate(other_codes):
        return (
            ((codes == other_codes[:, :, :1]) | (other_codes == codes[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert compute_collision_rate(similar_codes) >= recall
    assert compute_collision_rate(similar_codes[::-1]) < 0.002


def sample_cone_vectors(rng, n, mean_cosine):
    """Sample unit vectors around a random axis with a pairwise cosine similarity of about ``mean_cosine``."""
    axis = rng.normal(size=64)
    return np.array(
        [make_vector_at_cosine(rng, axis, math.sqrt(mean_cosine)) for _ in range(n)]
    )


def measure_dedup_cost(spark, vectors, crowd_rows=256):
    """Return the number of pairwise comparisons and the number of vectors shuffled to perform them."""
    embeddings_df = spark.createDataFrame(
        pa.table({"node": range(len(vectors)), "embedding": vectors.tolist()})
    ).coalesce(4)
    nodes_df = spool(
        with_directions(embeddings_df.selectExpr("*", "0 AS label", "1 AS copies"))
    )
    entries_df = bucket_entries(nodes_df, 0.98, CrossPolytopeLSH(), crowd_rows)
    n_comparisons = (
        entries_df.where("is_home")
        .selectExpr("sum(n - homes + (homes - 1) / 2)")
        .first()[0]
    )
    return np.array([n_comparisons, candidate_tiles(nodes_df, entries_df, 64).count()])


@pytest.mark.parametrize("mean_cosine", [0.5, 0.8])
def test_cost_is_near_linear_for_anisotropic_vectors(spark, mean_cosine):
    vectors = sample_cone_vectors(np.random.default_rng(2), 16_000, mean_cosine)
    quarter_cost = measure_dedup_cost(spark, vectors[:4000])
    full_cost = measure_dedup_cost(spark, vectors)
    assert (full_cost <= 5 * quarter_cost).all() and (
        full_cost < 2 * len(vectors)
    ).all()


def test_rehashing_oversized_buckets_avoids_most_comparisons(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([sample_cone_vectors(rng, 1000, 0.8) for _ in range(3)])
    assert (
        measure_dedup_cost(spark, vectors, crowd_rows=16)[0]
        < measure_dedup_cost(spark, vectors, crowd_rows=len(vectors))[0] / 3
    )


@pytest.mark.parametrize(
    "mean_cosines", [[0.5], [0.8], [0.93], [0.85] * 3, [0.0, 0.97]], ids=str
)
def test_finds_near_threshold_links_among_anisotropic_vectors(spark, mean_cosines):
    rng = np.random.default_rng(4)
    vectors = np.concatenate(
        [
            sample_cone_vectors(rng, 900 // len(mean_cosines), cosine)
            for cosine in mean_cosines
        ]
    )
    vectors = np.concatenate(
        [vectors, [make_vector_at_cosine(rng, vector, 0.9801) for vector in vectors]]
    )
    expected = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1
    embeddings_df = frame(
        spark, [(i, vector, 1) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    actual = np.array(
        [
            row.n_links
            for row in sorted(
                find_similar_embeddings(embeddings_df, block_rows=16).collect()
            )
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()


def test_job_links_vectors_within_label_at_cosine_threshold_098(spark, tmp_path):
    rows = vectors()
    pq.write_table(
        pa.table(list(zip(*rows)), ["vec_id", "embedding", "label"]),
        tmp_path / "embeddings.parquet",
    )
    assert to_multiset(jobs.embedding_duplicates(spark, str(tmp_path))) == to_multiset(
        brute_force_dedup(rows, by_label=True)
    )


def test_hadamard_transform_is_an_orthogonal_sign_matrix():
    matrix = hadamard(np.eye(16))
    assert set(matrix.ravel()) == {-1, 1} and np.array_equal(
        matrix @ matrix.T, 16 * np.eye(16)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_similar_embeddings(frame(spark, [], SCHEMA), within="label").count() == 0
    )
