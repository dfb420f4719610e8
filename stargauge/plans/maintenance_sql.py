"""DuckDB reference queries for :mod:`stargauge.plans.maintenance`."""

from stargauge.plans.ingest_sql import PARSED_MOVIE_LINES
from stargauge.plans.shared_sql import EVENTS

LATEST_RATINGS = """
SELECT user_id, item_id, rating, ts, source
FROM (SELECT *, 'log' AS source FROM ratings UNION ALL BY NAME SELECT *, 'feed' AS source FROM rating_feed)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, source, event_id DESC, rating DESC) = 1
"""

MERGED_CATALOGUE = f"""
WITH delivered AS (
    FROM ({PARSED_MOVIE_LINES}) WHERE item_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
)
SELECT coalesce(d.item_id, m.item_id) AS item_id,
    coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres,
    CASE WHEN m.item_id IS NULL THEN 'inserted' WHEN d.item_id IS NULL THEN 'kept'
        WHEN d.title = m.title AND d.genres = m.genres THEN 'same' ELSE 'updated' END AS action
FROM movies m FULL JOIN delivered d ON m.item_id = d.item_id
"""

REFRESHED_ITEM_EFFECTS = f"""
WITH rated AS (
    SELECT *, avg(rating) OVER () AS mu, avg(rating) FILTER (event_id IS NULL) OVER () AS mu_before
    FROM (FROM ratings UNION ALL BY NAME FROM {EVENTS}) WHERE rating IS NOT NULL
)
SELECT item_id, count(*) AS n,
    sum(rating - mu_before) FILTER (event_id IS NULL) / (n - count(event_id) + 5) AS effect_before,
    sum(rating - mu) / (n + 5) AS effect
FROM rated GROUP BY item_id
"""
