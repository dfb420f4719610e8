"""DuckDB reference queries for :mod:`stargauge.plans.exploration`."""

from stargauge.plans.shared_sql import TITLE_STATS, WEEK, features_sql

FIRST_RATINGS = """
SELECT (row_number() OVER (ORDER BY user_id, item_id, ts, rating))::INT AS position, ratings.*, title, genres
FROM ratings LEFT JOIN movies USING (item_id) QUALIFY position <= 5
"""

MATRIX_OVERVIEW = """
SELECT count(*) AS n_rows, 4 AS n_cols, count(DISTINCT [item_id]) AS n_items, count(DISTINCT [user_id]) AS n_users,
    n_items * n_users AS n_cells, n_rows / nullif(n_cells, 0) AS density, avg(rating) AS mu
FROM ratings
"""

TITLE_RANKING = f"SELECT item_id, title, n, row_number() OVER (ORDER BY n DESC, item_id) AS position FROM {TITLE_STATS}"

MOST_RATED = f"""
SELECT item_id, title, n, avg_rating, row_number() OVER (ORDER BY n DESC, item_id) AS position
FROM {TITLE_STATS} QUALIFY position <= 10
"""

CENTERED_RATINGS = "SELECT *, rating - avg(rating) OVER () AS centered FROM ratings"

RATING_FREQUENCY = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
    CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'whole' WHEN rating * 2 IN (1, 3, 5, 7, 9) THEN 'half'
        ELSE 'other' END AS kind
FROM ratings GROUP BY rating
"""

ITEM_ACTIVITY = f"SELECT item_id, n, release_year FROM {TITLE_STATS}"

USER_ACTIVITY = "SELECT user_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY user_id"

RELEASE_YEAR_COUNTS = f"SELECT release_year, count(*) AS n FROM {features_sql('ratings')} GROUP BY release_year"

RATING_RATE = f"""
SELECT item_id, title, n, 2018 - release_year AS years, avg_rating, n / nullif(years, 0) AS rate
FROM {TITLE_STATS} WHERE release_year >= 1993
"""

RATING_BY_RATE_DECILE = f"""
SELECT decile, count(*) AS n_items, min(rate) AS min_rate, max(rate) AS max_rate, avg(avg_rating) AS avg_rating
FROM (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY rate, item_id) - 1) // count(*) OVER ())::INT AS decile
    FROM ({RATING_RATE}) WHERE years > 0 AND avg_rating IS NOT NULL
)
GROUP BY decile
"""

WEEKLY_MEAN = f"SELECT {WEEK} AS week, count(rating) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY ALL"

GENRE_SUMMARY = """
WITH item_genres AS (
    SELECT DISTINCT item_id, lower(trim(unnest(string_split(genres, '|')), ' ')) AS genre FROM movies
)
SELECT genre, count(*) AS n, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users,
    avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating
FROM ratings LEFT JOIN (FROM item_genres WHERE genre != '') USING (item_id)
WHERE rating IS NOT NULL GROUP BY genre
"""

REPORT_MANIFEST = " UNION ALL ".join(
    f"""
    SELECT '{summary}' AS summary, count(*) AS n_groups, coalesce(sum(n), 0)::BIGINT AS n_ratings,
        max(n) AS max_n, avg(mean) AS mean_of_means
    FROM (SELECT count(*) AS n, avg(rating) AS mean FROM {features_sql("ratings")} {grouping})
    """
    for summary, grouping in {
        "titles": "GROUP BY item_id",
        "stars": "GROUP BY rating",
        "users": "GROUP BY user_id",
        "years": "GROUP BY release_year",
        "weeks": "GROUP BY week",
        "recent": "WHERE release_year >= 1993 GROUP BY item_id",
    }.items()
)
