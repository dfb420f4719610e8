from collections import Counter, defaultdict

import numpy as np
import pytest

from stargauge.operators import sketches
from stargauge.plans import estimates
from tests import brute_force
from tests.awkward import WEEK_SECONDS
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def large(spark):
    """Return a DataFrame with enough distinct IDs to saturate the sketches, missing weeks and nulls in every column."""
    return spark.range(150_000, numPartitions=1).selectExpr(
        "nullif(if(id % 97 = 0, -7, pmod(xxhash64(id), 60000)), 5) AS user_id",
        "nullif(if(id >= 148500, -3, bigint(pow(20000, id % 1009 / 1009))), 2) AS item_id",
        f"nullif(if(id % 9 < 4, id % 9, id % 9 + 2), 0) * {WEEK_SECONDS} AS ts",
    )


def close(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_matrix_estimates_are_within_tolerance_and_ignore_duplicates(large):
    rows = collect_sorted_rows(large)
    n_rows, *estimated, density = sketches.estimate_matrix_stats(large).first()
    users, items = ({row[column] for row in rows} - {None} for column in (0, 1))
    pairs = {row[:2] for row in rows if None not in row[:2]}
    assert n_rows == len(rows) and all(
        map(close, estimated, map(len, (users, items, pairs)))
    )
    assert density == pytest.approx(estimated[2] / (estimated[0] * estimated[1]))
    assert (
        list(
            sketches.estimate_matrix_stats(large.union(large).repartition(5)).first()[
                1:4
            ]
        )
        == estimated
    )


def test_weekly_user_estimates_are_within_tolerance_and_ignore_duplicates(large):
    users_by_week = defaultdict(list)
    for user, _, ts in collect_sorted_rows(large.dropna(subset=["user_id", "ts"])):
        users_by_week[brute_force.round_to_week(ts)].append(user)

    def count_distinct_users(start, end):
        return len(
            {
                user
                for week in users_by_week
                if start <= week <= end
                for user in users_by_week[week]
            }
        )

    result = collect_sorted_rows(sketches.estimate_weekly_users(large))
    assert [row[:2] for row in result] == sorted(
        (week, len(ids)) for week, ids in users_by_week.items()
    )
    for week, _, *estimated in result:
        assert all(
            map(
                close,
                estimated,
                [
                    count_distinct_users(start, week)
                    for start in (week, week - 3 * WEEK_SECONDS, 0)
                ],
            )
        )
    result_with_duplicates = sketches.estimate_weekly_users(
        large.union(large).repartition(5)
    ).drop("n")
    assert_rows(
        result_with_duplicates, [(week, *estimated) for week, _, *estimated in result]
    )


def test_heavy_hitters_include_trailing_key_at_threshold(large):
    rows = collect_sorted_rows(large)
    exact_counts = Counter(
        (kind, row[column])
        for row in rows
        for column, kind in enumerate(["user", "item"])
    )
    heavy_hitters_df = sketches.find_heavy_hitters(
        large, {"item": "item_id", "user": "user_id"}
    )
    estimated_counts = {(kind, key): n for kind, key, n in heavy_hitters_df.collect()}
    assert ("item", -3) in estimated_counts
    assert {
        key
        for key, n in exact_counts.items()
        if n * 100 >= len(rows) and key[1] is not None
    } <= set(estimated_counts)
    for key, n in estimated_counts.items():
        assert key[1] is not None and abs(n - exact_counts[key]) <= 0.0025 * len(rows)


def test_activity_quantiles_are_within_rank_error(spark, sample_dir):
    item_counts = Counter()
    ratings_by_user = defaultdict(list)
    for row in brute_force.load(sample_dir):
        item_counts[row.item] += 1
        ratings_by_user[row.user].append(row.rating)
    exact_values = {
        "item_count": sorted(item_counts.values()),
        "user_count": sorted(map(len, ratings_by_user.values())),
        "user_mean": sorted(map(np.mean, ratings_by_user.values())),
    }

    result = collect_sorted_rows(estimates.approx_activity_quantiles(spark, sample_dir))
    assert len(result) == 18
    for measure, p, n, value in result:
        ranks = np.flatnonzero(np.isclose(exact_values[measure], value, rtol=1e-12)) + 1
        assert (
            n == len(exact_values[measure])
            and np.abs(ranks - p * n).min() <= 0.001 * n + 1
        )


def test_estimates_on_empty_input(spark, empty_dir):
    assert_rows(
        estimates.approx_matrix_overview(spark, empty_dir), [(0, 0, 0, 0, None)]
    )
    for job in (
        estimates.approx_weekly_audience,
        estimates.approx_activity_quantiles,
        estimates.approx_heavy_keys,
    ):
        assert collect_sorted_rows(job(spark, empty_dir)) == []


def test_heavy_hitters_ignore_all_null_column(spark):
    df = spark.range(10).selectExpr("bigint(NULL) AS user_id", "1L AS item_id")
    assert_rows(
        sketches.find_heavy_hitters(df, {"item": "item_id", "user": "user_id"}),
        [("item", 1, 10)],
    )
