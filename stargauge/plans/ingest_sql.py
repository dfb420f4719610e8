"""DuckDB reference queries for :mod:`stargauge.plans.ingest`."""

from stargauge.plans.shared_sql import CALENDAR_YEAR, RELEASE_YEAR, WEEK


def _parse_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]+ *') THEN try_cast({field} AS BIGINT) END"


PARSED_RATING_LINES = f"""
WITH split AS (
    SELECT line_no, string_split(line, '::') AS fields, CASE WHEN len(fields) = 4 THEN fields END AS f
    FROM rating_lines
)
SELECT line_no, {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS item_id,
    CASE WHEN regexp_full_match(f[3], ' *-?[0-9]+([.][0-9]+)? *')
        AND {_parse_integer_sql("split_part(f[3], '.', 1)")} IS NOT NULL THEN f[3]::DOUBLE END AS rating,
    {_parse_integer_sql("f[4]")} AS ts,
    CASE WHEN f IS NULL THEN 'bad_shape'
        WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_value'
        ELSE 'ok' END AS status
FROM split
"""

PARSED_MOVIE_LINES = f"""
SELECT line_no, {_parse_integer_sql("f[1]")} AS item_id, coalesce(f[2], '') AS title,
    coalesce(array_to_string(f[3:], '::'), '') AS genres, {RELEASE_YEAR} AS release_year
FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)
"""

RATINGS_WITH_FEATURES = f"""
SELECT ratings.*, title, genres, {RELEASE_YEAR} AS release_year,
    make_timestamp(ts * 1000000) AS rated_at, {WEEK} AS week
FROM ratings LEFT JOIN movies USING (item_id)
"""

RULE_VIOLATION_COUNTS = f"""
WITH checked AS (
    SELECT ratings.*, movies.item_id IS NOT NULL AS listed, {RELEASE_YEAR} AS release_year
    FROM ratings LEFT JOIN movies ON ratings.item_id = movies.item_id
), counts AS (
    SELECT count(*) AS total,
        total - count(user_id) AS null_user,
        total - count(item_id) AS null_item,
        total - count(rating) AS null_rating,
        total - count(ts) AS null_ts,
        count(*) FILTER (rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS off_scale,
        count(item_id) FILTER (NOT listed) AS unlisted_item,
        count(*) FILTER (listed AND release_year IS NULL) AS no_year,
        count(*) FILTER ({CALENDAR_YEAR} < release_year) AS before_release,
        total - count(DISTINCT (user_id, item_id, rating, ts)) AS repeated_row,
        count(item_id) FILTER (user_id IS NOT NULL)
            - count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL)
            AS repeated_pair
    FROM checked
)
SELECT rule, n, n / nullif(total, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME rule VALUE n)
"""
