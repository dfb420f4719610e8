import re

import pytest

from stargauge.operators import summaries
from stargauge.operators.genres import genre_summary
from stargauge.plans import effects, exploration
from stargauge.plans.exploration_sql import GENRE_SUMMARY
from stargauge.sources.tables import create_local_dataframe, read_table
from tests.support import (
    assert_rows,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    write_tables,
)


def test_one_row_summaries_count_null_as_an_id(spark):
    ratings_df = create_local_dataframe(
        spark,
        [(1, 7, 2.0), (None, 7, 4.0), (1, 7, None)],
        "user_id INT, item_id INT, rating DOUBLE",
    )
    assert_rows(summaries.shape(ratings_df), [(3, 3)])
    assert_rows(summaries.distinct_counts(ratings_df), [(1, 2)])
    assert_rows(summaries.global_mean(ratings_df), [(3.0,)])


def test_rating_rate_at_release_year_boundaries(spark):
    titles_df = create_local_dataframe(
        spark,
        [(year, 50) for year in (None, 1992, 1993, 2018)],
        "release_year INT, n BIGINT",
    )
    assert_rows(
        summaries.rating_rate(titles_df), [(1993, 50, 25, 2.0), (2018, 50, 0, None)]
    )


def test_genre_summary_with_more_genres_than_fit_in_64_bit_mask(any_spark, tmp_path):
    movies = [(item, None, f"g{item}|g{item * 7 % 150}|all") for item in range(150)]
    ratings = [(i % 11, i * 13 % 160, i % 5 + 0.5, 0) for i in range(900)]
    data_dir = write_tables(tmp_path, {"movies": movies, "ratings": ratings})
    result = genre_summary(
        read_table(any_spark, data_dir, "ratings"),
        read_table(any_spark, data_dir, "movies"),
    )
    assert_same_rows(result, run_sql(GENRE_SUMMARY, data_dir))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (exploration.item_activity, {"item_id", "item_id,title"}),
        (exploration.release_year_counts, {"item_id", "item_id,title"}),
        (exploration.user_activity, {"user_id,rating"}),
        (exploration.weekly_mean, {"rating,ts"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, job, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(job(spark, sample_dir))
    )
    assert {re.sub(r":\w+", "", schema) for schema in schemas} == columns


def test_scoring_with_small_model_avoids_shuffles_and_python_udfs(spark, sample_dir):
    plan = get_physical_plan(effects.probe_predictions(spark, sample_dir))
    assert not re.search(r"\bExchange|Cartesian|NestedLoop|Python|Arrow", plan)
