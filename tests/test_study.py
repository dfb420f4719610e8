import re

import pytest
from stargauge.plans import study
from stargauge.plans.ingest_sql import PARSED_MOVIE_LINES, PARSED_RATING_LINES
from stargauge.sources.store import Table
from stargauge.sources.tables import read_table
from tests import brute_force
from tests.awkward import WEEK_SECONDS, make_edge_case_tables
from tests.support import assert_rows, collect_sorted_rows

JOINED_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, title, genres
FROM ({PARSED_RATING_LINES}) LEFT JOIN ({PARSED_MOVIE_LINES}) USING (item_id) WHERE status = 'ok'
"""


def write_archive(archive_dir, rating_lines, movie_lines):
    paths = [archive_dir / "ratings.txt", archive_dir / "movies.txt"]
    for path, lines in zip(paths, (rating_lines, movie_lines)):
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return list(map(str, paths))


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    tables = make_edge_case_tables()
    lines = (
        [line for _, line in tables[name]] for name in ("rating_lines", "movie_lines")
    )
    return write_archive(tmp_path_factory.mktemp("archive"), *lines)


def collect_keyed_ratings(ratings_df):
    return brute_force.to_keyed_ratings(
        collect_sorted_rows(
            ratings_df.select("user_id", "item_id", "rating", "ts", "title")
        )
    )


def test_study_selects_no_model_when_test_weeks_are_unseen(spark, tmp_path):
    paths = write_archive(
        tmp_path, [f"1::1::4::{week * WEEK_SECONDS}" for week in range(40)], []
    )
    assert_rows(
        study.rating_study(spark, *paths), [(40, 36, 4, 28, 8, None, 4.0, None)]
    )


def test_tuning_on_empty_input(spark, empty_dir):
    assert_rows(
        study.tune_refit_validate(spark, empty_dir), [(None, None, None, 0, None)]
    )


def test_retrain_keeps_current_model_on_empty_input(spark, empty_dir):
    expected = [
        ("current", 0, None, 0, 0, None, True),
        ("candidate", 0, None, 0, 0, None, False),
    ]
    assert_rows(study.retrain_and_promote(spark, empty_dir), expected)
