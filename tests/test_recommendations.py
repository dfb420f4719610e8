import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.models import content
from stargauge.models.terms import ITEM, USER
from stargauge.operators.linear import solve
from stargauge.operators.recommend import recommend_top_unseen
from stargauge.sources.store import Table
from stargauge.sources.tables import create_local_dataframe, read_table
from tests.support import assert_rows, collect_sorted_rows


def create_vectors_df(spark, matrix):
    return create_local_dataframe(
        spark, enumerate(matrix.tolist()), "id BIGINT, vector ARRAY<DOUBLE>"
    )


def assert_top_k_scores(result, scores, k):
    """Assert that ``result`` ranks the top ``k`` targets for each query, allowing any tie-break.

    ``scores[query, target]`` is ``-inf`` for excluded pairs.
    """
    targets_by_query = defaultdict(list)
    for query, rank, target, score in collect_sorted_rows(result):
        assert (
            rank == len(targets_by_query[query]) + 1
            and target not in targets_by_query[query]
        )
        assert score == pytest.approx(scores[query, target], abs=1e-9)
        targets_by_query[query].append(target)
    for query, row in enumerate(scores):
        assert row[targets_by_query[query]] == pytest.approx(
            np.sort(row[np.isfinite(row)])[::-1][:k], abs=1e-9
        )


def collect_factor_tables(model):
    return [
        {
            key: (effect, np.array(vector))
            for key, _, effect, vector in model.biases.effects[term].frame.collect()
        }
        for term in (USER, ITEM)
    ]


@pytest.mark.parametrize(("n_items", "k"), [(5, 10), (64, 10), (300, 10), (300, 100)])
def test_recommend_top_unseen_finds_unrated_items_at_any_rank(any_spark, n_items, k):
    rated = {
        0: [None, -5],
        1: list(range(n_items)),
        2: [item for item in range(n_items) if item % 40],
        3: list(range(54)),
        4: list(range(55)),
        5: [0, 63, 64] * 200,
    }
    pairs = [(user, item) for user in rated for item in rated[user]]
    history_df = create_local_dataframe(any_spark, pairs, "user_id INT, item_id BIGINT")
    recommendations_df = recommend_top_unseen(
        any_spark.range(n_items).toDF("item_id"), [F.col("item_id")], history_df, k
    )
    unrated = {
        user: [item for item in range(n_items) if item not in rated[user]][:k]
        for user in rated
    }
    assert_rows(
        recommendations_df,
        [(user, i + 1, item) for user in rated for i, item in enumerate(unrated[user])],
    )


def test_weights_of_thousands_of_features_match_a_direct_solve(spark):
    rng, n_features = np.random.default_rng(8), 4200
    item_features = [
        [
            0,
            int(rng.integers(1, 12)),
            *(12 + rng.choice(n_features - 12, 3, False)).tolist(),
        ]
        for _ in range(9000)
    ]
    labels = rng.normal(3, 1, len(item_features))
    normal_matrix = np.diag([0] + [5.0] * (n_features - 1))
    rhs = np.zeros(n_features)
    for indices, label in zip(item_features, labels):
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += label
    feature_names = [content.INTERCEPT, *map(str, range(1, n_features))]
    expected = [
        (feature_names[i], weight)
        for i, weight in enumerate(np.linalg.solve(normal_matrix, rhs))
        if rhs[i]
    ]
    assert len(expected) > 4096

    rows = [
        ([feature_names[i] for i in indices], label)
        for indices, label in zip(item_features, labels)
    ]
    items_df = create_local_dataframe(
        spark, rows, "features ARRAY<STRING>, label DOUBLE"
    )
    assert_rows(content.fit_feature_weights(items_df, "label"), expected)


def test_solve_raises_if_not_converged_within_max_steps(spark):
    matrix_df = create_local_dataframe(
        spark, [(0, 0, 2.0)], "row BIGINT, column BIGINT, entry DOUBLE"
    )
    with pytest.raises(RuntimeError, match="not been solved"):
        solve(
            matrix_df,
            create_local_dataframe(spark, [(0, 1.0)], "row BIGINT, value DOUBLE"),
            max_steps=1,
        )


def test_estimates_with_constant_or_null_labels(spark):
    movies_df = create_local_dataframe(
        spark,
        [(1, "A (1990)", "Drama"), (2, None, None)],
        "item_id INT, title STRING, genres STRING",
    )
    items_df = content.with_item_features(movies_df).select("item_id", "features")
    for label in (4.0, None):
        weights_df = content.fit_feature_weights(
            items_df.withColumn("label", F.lit(label).cast("double")), "label"
        )
        assert_rows(
            content.estimate_from_features(items_df, weights_df),
            [(1, label), (2, label)],
        )
