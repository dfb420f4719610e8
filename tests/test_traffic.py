"""Check that large tables are not reshuffled and that only the required data is sent to their partitions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stargauge.models.backfit import Backfitter
from stargauge.models.bias import BiasModel, merge_effects
from stargauge.models.terms import ITEM, USER, WEEK, YEAR
from stargauge.operators.blocks import BLOCK, BlockedRows, ColocatedTable
from stargauge.operators.drift import SplitRowCounts, with_small_splits
from stargauge.operators.joins import join_within
from stargauge.operators.lookup import Lookup
from stargauge.operators.materialize import materialize
from stargauge.operators.ordering import slice_and_repartition, running_totals
from stargauge.plans.effects import rating_residuals
from stargauge.plans.effects_sql import RATING_RESIDUALS
from stargauge.plans.inputs import Inputs
from stargauge.session import BROADCAST_BYTES, broadcast_bytes, clone_session
from stargauge.sources.tables import RATING_COLUMNS, create_local_dataframe
from tests import brute_force
from tests.support import (
    assert_rows,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_downstream_operators,
    write_tables,
)


def vectors(spark, rows):
    return create_local_dataframe(
        spark, enumerate(rows), "id BIGINT, vector ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize("hot", ["id % 500", "NULL"], ids=["even", "hot null"])
def test_sums_by_block_key_are_colocated_with_rows(spark, hot):
    df = spark.range(9000, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 500) AS user", "id % 7 AS item"
    )
    pair_counts = Counter(collect_sorted_rows(df))
    blocks = BlockedRows(df, "user")
    user_counts = Counter(user for user, _ in pair_counts.elements())
    counts = blocks.add_up(blocks.located(), {"n": F.lit(1)})
    assert_rows(counts.frame, user_counts.items())
    joined_df = blocks.attach(counts)
    assert_rows(
        joined_df,
        [(user, item, user_counts[user]) for user, item in pair_counts.elements()],
    )
    assert "hashpartitioning" not in get_physical_plan(
        joined_df
    ) and "Sort [" not in get_physical_plan(joined_df)
    regrouped = blocks.regrouped(blocks.located(), "item", F.count("*").alias("n"))
    assert_rows(regrouped.rows, [(*pair, n) for pair, n in pair_counts.items()])


def test_shuffle_precedes_broadcast_join(spark):
    sizes = {ITEM: 1, USER: broadcast_bytes(spark) + 1}
    tables = {
        term: create_local_dataframe(
            spark, [(1, 2, 0.5)], f"{term.key} BIGINT, n BIGINT, effect DOUBLE"
        )
        for term in sizes
    }
    model = BiasModel(
        spark,
        3.0,
        2,
        0.0,
        {term: Lookup(tables[term], (term.key,), sizes[term]) for term in sizes},
    )
    scored_df = model.predict(
        spark.range(2).selectExpr("id AS user_id", "id AS item_id")
    )
    (operators,) = get_downstream_operators(scored_df, "Range")
    assert operators.index("Exchange") < operators.index("BroadcastHashJoin")
    assert_rows(scored_df.select("user_id", "prediction"), [(0, None), (1, 4.0)])


def many_users_scenario(spark, data_dir):
    """Return small inputs in a session where only the user effects exceed the broadcast threshold."""
    ratings = [(i % 400, i % 3, 1 + i % 7 / 2, i % 2 * 10**6) for i in range(1000)]
    tables = {
        "ratings": ratings,
        "movies": [(0, "A (1990)", None), (1, "B (2000)", None)],
    }
    return Inputs(
        clone_session(spark, {BROADCAST_BYTES: "5000"}), write_tables(data_dir, tables)
    )


def test_user_effects_stay_colocated_across_backfitting_iterations(spark, tmp_path):
    inputs = many_users_scenario(spark, tmp_path)
    fitter = Backfitter(inputs.train, inputs.years)
    first_model = fitter.step(None)
    user_effects, *_ = merge_effects(
        {"first": first_model, "second": first_model.refit(fitter.sums, [USER])}
    )
    assert (
        user_effects.keys == (USER.key,) and user_effects.frame.dropna().count() == 400
    )
    assert "Exchange" not in get_physical_plan(fitter.sums.attach(user_effects))


def test_rebalanced_user_effects_stay_colocated(spark, tmp_path):
    inputs = many_users_scenario(spark, tmp_path)
    fitter = Backfitter(inputs.train, inputs.years)
    joined_df = fitter.sums.attach(
        fitter._rebalanced(fitter.step(None)).effects[USER].select("effect")
    )
    assert (
        "Exchange" not in get_physical_plan(joined_df)
        and joined_df.dropna(subset="effect").count() == 1000
    )


def test_backfitting_shuffles_ratings_before_joining_release_years(
    spark, tmp_path, monkeypatch
):
    inputs = many_users_scenario(spark, tmp_path)
    stored_dfs = []
    original_store = BlockedRows._store
    monkeypatch.setattr(
        BlockedRows,
        "_store",
        lambda blocks, df: stored_dfs.append(df) or original_store(blocks, df),
    )
    sums_df = Backfitter(inputs.train, inputs.years).sums.rows
    assert set(sums_df.columns) == {USER.key, ITEM.key, WEEK.key, YEAR.key, "total"}
    expected = [
        (i % 400, i % 3, [1990, 2000, None][i % 3], 1 + i % 7 / 2) for i in range(1000)
    ]
    assert_rows(sums_df.select(USER.key, ITEM.key, YEAR.key, "total"), expected)
    (operators,) = [
        operators
        for df in stored_dfs
        for operators in get_downstream_operators(df, r"FileScan .*\[user_id#")
    ]
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("BroadcastHashJoin")


def test_blocks_use_zstd_compression(spark):
    files = BlockedRows(spark.range(100), "id").rows.inputFiles()
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def long_tail_scenario(spark):
    """Return user-item pairs and their blocks, with hot items (null, -1 and 1) and 100 items that each occur once.

    The hot items appear in every block. A quarter of the items fit within the broadcast threshold.
    """
    session = clone_session(spark, {BROADCAST_BYTES: "1200"})
    pairs = [(user, item) for user in range(100) for item in (None, -1, 1, 10 + user)]
    return pairs, BlockedRows(
        create_local_dataframe(session, pairs, "user BIGINT, item BIGINT"), "user"
    )


def test_only_rare_keys_of_large_lookup_are_routed_to_blocks(
    strained_spark, monkeypatch
):
    (pairs, blocks), routed_keys = long_tail_scenario(strained_spark), []

    def join_within_spy(bucket, left, right, *args):
        if bucket == BLOCK:
            routed_keys.extend(collect_sorted_rows(right.select("item")))
        return join_within(bucket, left, right, *args)

    monkeypatch.setattr("stargauge.operators.blocks.join_within", join_within_spy)
    values = {None: (0.5, None), -1: (None, 2)} | {
        item: (item / 2, item) for item in range(11, 120)
    }
    lookup_df = create_local_dataframe(
        blocks.spark,
        [(item, *value) for item, value in values.items()],
        "item INT, x DOUBLE, y INT",
    )
    joined_df = blocks.attach(Lookup.stored(lookup_df, "item"))
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*pair, *values.get(pair[1], (None, None))) for pair in pairs
    )
    assert routed_keys == [(item,) for item in range(11, 110)]
    (operators,) = get_downstream_operators(joined_df, r"FileScan .*\[user#\d+L,item#")
    assert "Exchange" not in "".join(operators)


def test_hot_keys_are_routed_to_blocks_when_too_large_to_broadcast(strained_spark):
    pairs, blocks = long_tail_scenario(strained_spark)
    names = {item: "x" * (2000 if item == 1 else 1) for _, item in pairs}
    joined_df = blocks.attach(
        Lookup.stored(
            create_local_dataframe(
                blocks.spark, names.items(), "item BIGINT, name STRING"
            ),
            "item",
        )
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*pair, names[pair[1]]) for pair in pairs
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_ratings_avoid_shuffle_join_when_catalogue_is_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        "stargauge.operators.lookup._shuffle_join",
        lambda *_: pytest.fail("The log is shuffled."),
    )
    broadcast_threshold = (
        Lookup.stored(Inputs(spark, awkward_dir).years, ITEM.key).n_bytes - 1
    )
    inputs = Inputs(
        clone_session(spark, {BROADCAST_BYTES: str(broadcast_threshold)}), awkward_dir
    )
    sums_df = Backfitter(inputs.train, inputs.years).sums.rows.select(
        USER.key, ITEM.key, YEAR.key, "total"
    )
    reference_rows = brute_force.ReferenceBiasModel(brute_force.load(awkward_dir)).rows
    assert Counter(collect_sorted_rows(sums_df)) == Counter(
        (row.user, row.item, row.year, row.rating) for row in reference_rows
    )


def test_running_totals_do_not_reshuffle_materialized_slices(strained_spark):
    df = strained_spark.range(300).selectExpr("id", "nullif(id % 3, 0) AS key")
    first_pass_df = running_totals(
        slice_and_repartition(df, ["id"]), ["key"], ["id"], {"n": F.lit(1)}
    )
    second_pass_df = running_totals(
        materialize(first_pass_df), ["key"], ["id"], {"sum": F.col("id")}
    )
    assert "Exchange" not in get_downstream_operators(second_pass_df, "ExistingRDD")[0]
    expected = [(i, i // 3, sum(range(i % 3, i, 3))) for i in range(300)]
    assert_rows(second_pass_df.select("id", "n_before", "sum_before"), expected)


def test_fit_colocates_user_effects_too_large_to_broadcast(spark, tmp_path):
    inputs = many_users_scenario(spark, tmp_path)
    colocated_model = inputs.fit()
    broadcast_model = Inputs(spark, inputs.data_dir).fit()
    assert isinstance(colocated_model.effects[USER], ColocatedTable) and not isinstance(
        broadcast_model.effects[USER], ColocatedTable
    )
    assert_rows(
        colocated_model.listing(), collect_sorted_rows(broadcast_model.listing())
    )


def test_residuals_reuse_partitioning_from_fit(spark, tmp_path):
    inputs = many_users_scenario(spark, tmp_path)
    residuals_df = rating_residuals(inputs.spark, inputs.data_dir)
    assert "hashpartitioning" not in get_physical_plan(residuals_df)
    assert_same_rows(residuals_df, run_sql(RATING_RESIDUALS, inputs.data_dir))


def test_split_row_counts_preserve_input_parallelism(spark):
    session = with_small_splits(spark)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(8 << 20)
    df = (
        session.range(2000, numPartitions=10)
        .selectExpr("id", "id % 9", "3D", "id")
        .toDF(*RATING_COLUMNS)
    )
    split_counts = SplitRowCounts(
        df, df, create_local_dataframe(session, [], "item_id BIGINT, release_year INT")
    )
    assert (
        split_counts.train_sums.count() == 2000
        and len(split_counts.train_sums.inputFiles()) >= 20
    )
