from collections import Counter

import pytest

from stargauge.operators import sampling, splits
from stargauge.operators.sampling import flag_stratified_sample
from stargauge.plans import holdouts
from stargauge.sources.store import Table
from stargauge.sources.tables import create_local_dataframe, read_table
from tests import brute_force
from tests.awkward import HOT_ITEM, HOT_USER, TURNOVER
from tests.support import assert_rows, collect_sorted_rows


def assert_exact_quotas(ratings, bands, sample_flags, sample_divisor):
    assert list(bands) == brute_force.assign_quartile_bands(ratings)
    sampled_counts = Counter(
        band for band, is_sampled in zip(bands, sample_flags) if is_sampled
    )
    assert sampled_counts == {
        band: -(-size // sample_divisor) for band, size in Counter(bands).items()
    }


def test_stratified_sample_meets_exact_quotas_and_keeps_all_rated_rows(
    any_spark, awkward_dir
):
    rows = collect_sorted_rows(holdouts.stratified_sample(any_spark, awkward_dir))
    assert_rows(
        read_table(any_spark, awkward_dir, "ratings").dropna(subset="rating"),
        [row[:4] for row in rows],
    )
    _, _, ratings, _, bands, sample_flags = zip(*rows)
    assert_exact_quotas(ratings, bands, sample_flags, 10)

    duplicate_row_flags = [
        row[-1] for row in rows if row[:4] == (HOT_USER, HOT_ITEM, 4.0, TURNOVER)
    ]
    assert 0.06 < sum(duplicate_row_flags) / len(duplicate_row_flags) < 0.14


def test_sample_depends_only_on_seed(spark, strained_spark, awkward_dir):
    ratings_df = read_table(spark, awkward_dir, "ratings")
    reordered_df = (
        read_table(strained_spark, awkward_dir, "ratings")
        .repartition(7)
        .sortWithinPartitions("ts")
    )
    baseline = collect_sorted_rows(flag_stratified_sample(ratings_df))
    assert baseline == collect_sorted_rows(flag_stratified_sample(reordered_df))
    assert baseline != collect_sorted_rows(flag_stratified_sample(ratings_df, seed=2))


@pytest.mark.parametrize(
    ("n_rows", "label"), [(1, "3D"), (30, "3D"), (3000, "sin(id)")]
)
def test_quotas_are_exact_with_inaccurate_initial_search_range(
    spark, monkeypatch, n_rows, label
):
    monkeypatch.setattr(sampling, "_BUCKETS", 16)
    monkeypatch.setattr(sampling, "_likely_range", lambda size, p: (2**60, 2**60 + 100))
    flagged_df = flag_stratified_sample(
        spark.range(n_rows).selectExpr("id", f"{label} AS rating")
    )
    _, ratings, bands, sample_flags = zip(*collect_sorted_rows(flagged_df))
    assert_exact_quotas(ratings, bands, sample_flags, 10)


def test_sample_is_unchanged_when_bands_are_computed_in_spark(
    spark, awkward_dir, monkeypatch
):
    ratings_df = read_table(spark, awkward_dir, "ratings")
    baseline = collect_sorted_rows(flag_stratified_sample(ratings_df))
    monkeypatch.setattr(sampling, "_FEW_LABELS", 2)
    assert baseline == collect_sorted_rows(flag_stratified_sample(ratings_df))


def test_out_of_range_sample_fraction_is_rejected(spark):
    with pytest.raises(ValueError, match="between"):
        flag_stratified_sample(spark.range(1), "id", p=10)


def test_train_test_split_drops_exactly_the_cold_start_rows(
    any_spark, awkward_dir, tmp_path
):
    rows = collect_sorted_rows(
        holdouts.train_test_split(any_spark, awkward_dir, str(tmp_path))
    )
    assert_rows(
        read_table(any_spark, awkward_dir, "ratings").dropna(subset="rating"),
        [row[:4] for row in rows],
    )
    _, _, ratings, _, bands, split_labels = zip(*rows)
    assert_exact_quotas(ratings, bands, [split != "train" for split in split_labels], 5)

    train_users, train_items = (
        {row[column] for row in rows if row[-1] == "train"} for column in (0, 1)
    )
    assert "dropped" in split_labels
    for user, item, *_, split in rows:
        assert (split == "dropped") == (
            user not in train_users or item not in train_items
        )
    assert Table(any_spark, str(tmp_path / "test")).count() == split_labels.count(
        "test"
    )


def test_holdout_split_keeps_all_rows_and_moves_cold_start_rows_to_dev(
    spark, awkward_dir
):
    rows = holdouts.holdout_split(spark, awkward_dir, p=0.5).collect()
    assert_rows(read_table(spark, awkward_dir, "ratings"), [row[:4] for row in rows])
    assert {(row.band, row.drawn, row.split) for row in rows if row.rating is None} == {
        (None, False, "dev")
    }
    known_users, known_items = (
        {row[column] for row in rows if not row.drawn and row.rating is not None}
        for column in (0, 1)
    )
    assert any(row.drawn and row.split == "dev" for row in rows)
    for row in rows:
        assert (row.split == "validation") == (
            row.drawn and row.user_id in known_users and row.item_id in known_items
        )


def test_train_test_split_on_empty_input(spark, empty_dir):
    assert holdouts.train_test_split(spark, empty_dir).count() == 0


def test_filter_known_keys_checks_each_key_independently(spark):
    train_df = create_local_dataframe(
        spark, [(1, 1), (3, 2), (None, 2)], "item_id INT, user_id INT"
    )
    holdout_df = create_local_dataframe(
        spark,
        [(3, 1), (3, 1), (9, 1), (1, 9), (None, 1), (1, None)],
        "item_id INT, user_id INT",
    )
    assert_rows(
        splits.filter_known_keys(holdout_df, train_df), [(3, 1), (3, 1), (None, 1)]
    )


def test_find_removed_rows_is_null_safe_and_ignores_duplicate_counts(spark):
    candidates_df = create_local_dataframe(
        spark, [(1, None), (1, None), (2, "x"), (2, "x")], "id INT, title STRING"
    )
    assert_rows(
        splits.find_removed_rows(candidates_df, candidates_df.where("id = 1").limit(1)),
        [(2, "x"), (2, "x")],
    )
