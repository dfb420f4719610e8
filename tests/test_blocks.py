"""Test that ``BlockedRows`` joins match regular joins without reshuffling the rows on each training pass."""

import re
from collections import Counter

import pytest
from stargauge.operators.blocks import BlockedRows
from stargauge.operators.lookup import Lookup
from stargauge.session import BROADCAST_BYTES, with_settings
from stargauge.sources.tables import create_local_dataframe
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    get_downstream_operators,
)


@pytest.mark.parametrize(
    ("limit", "join"),
    [(0, "SortMergeJoin"), (2000, "ShuffledHashJoin"), (10**6, "Broadcast")],
)
def test_lookups_join_without_shuffling_blocked_rows(strained_spark, limit, join):
    key_pairs = [
        (user, item)
        for user in [None, -1, *range(100)]
        for item in [None, "a", "b"]
        if user != 5 or item == "a"
    ]
    df = create_local_dataframe(
        strained_spark, key_pairs + key_pairs[:7], "user BIGINT, item STRING"
    )
    df = with_settings(df, {BROADCAST_BYTES: str(limit)})
    user_values = {user: 7.0 * (user or 3) for user in [None, -1, *range(2, 101)]}
    item_values = {None: 1, "a": 2, "z": 3}
    joined_df = BlockedRows(df, "user").attach(
        Lookup.stored(
            create_local_dataframe(
                df.sparkSession, user_values.items(), "user INT, x DOUBLE"
            ),
            "user",
        ),
        Lookup.stored(
            create_local_dataframe(
                df.sparkSession, item_values.items(), "item STRING, y INT"
            ),
            "item",
        ),
    )
    expected = [
        (user, item, user_values.get(user), item_values.get(item))
        for user, item in df.collect()
    ]
    assert Counter(collect_sorted_rows(joined_df)) == Counter(expected)
    (operators,) = get_downstream_operators(joined_df, r"FileScan .*\[user#\d+L,item#")
    assert "Exchange" not in "".join(operators) and join in "".join(operators)


def test_blocked_rows_handles_empty_input(any_spark):
    empty_df = create_local_dataframe(any_spark, [], "key BIGINT, value DOUBLE")
    assert (
        BlockedRows(empty_df.drop("value"), "key")
        .attach(Lookup(empty_df, ("key",), 1))
        .count()
        == 0
    )


def test_with_settings_does_not_modify_original_session(spark):
    df = with_settings(
        spark.range(100),
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    )
    assert "hashpartitioning(id" in get_physical_plan(
        df.repartition("id")
    ) and ", 3)" in get_physical_plan(df.repartition("id"))
    assert df.count() == 100 and spark.conf.get("spark.sql.shuffle.partitions") == "8"
