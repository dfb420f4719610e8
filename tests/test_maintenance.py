"""Check that merges produce the same result when interrupted, rerun or applied incrementally."""

import pytest

from stargauge.plans import maintenance, maintenance_sql
from stargauge.sources.store import Table
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_rows,
    assert_same_rows,
    interrupt_commit,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            maintenance.upsert_latest_ratings,
            "current_ratings",
            maintenance_sql.LATEST_RATINGS,
        ),
        (
            maintenance.refresh_item_effects,
            "item_sums",
            maintenance_sql.REFRESHED_ITEM_EFFECTS,
        ),
    ],
    ids=["ratings", "effects"],
)
def test_feed_is_merged_exactly_once_without_rereading_ratings(
    spark, awkward_dir, tmp_path, job, table, sql
):
    feed = make_edge_case_tables()["rating_feed"]
    output_dir = str(tmp_path / "out")
    with interrupt_commit(f"{output_dir}/{table}", after=1):
        job(spark, awkward_dir, output_dir)

    job(
        spark,
        write_tables(tmp_path / "feed_only", {"rating_feed": feed[::2]}),
        output_dir,
    )
    result = job(
        spark, write_tables(tmp_path / "feed_only", {"rating_feed": feed}), output_dir
    )
    assert_same_rows(result, run_sql(sql, awkward_dir))


def test_repeated_catalogue_upsert_leaves_movies_unchanged(
    spark, awkward_dir, tmp_path
):
    first_run_rows = collect_sorted_rows(
        maintenance.upsert_movie_catalogue(spark, awkward_dir, str(tmp_path))
    )
    assert {action for *_, action in first_run_rows} == {
        "inserted",
        "updated",
        "same",
        "kept",
    }
    rerun_df = maintenance.upsert_movie_catalogue(spark, awkward_dir, str(tmp_path))
    assert_rows(
        rerun_df,
        [
            (*movie, "kept" if action == "kept" else "same")
            for *movie, action in first_run_rows
        ],
    )
    assert Table(spark, str(tmp_path / "quarantine")).count() == 4
