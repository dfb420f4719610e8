"""DuckDB reference queries for the jobs in :mod:`stargauge.plans.holdouts` that do not use random sampling."""

from stargauge.plans.shared_sql import features_sql

COLD_START_STATUS = """
SELECT user_id, item_id, rating, ts,
    CASE WHEN has_item AND has_user THEN 'known' WHEN has_user THEN 'new_item' WHEN has_item THEN 'new_user'
        ELSE 'new_both' END AS status
FROM (
    SELECT *, EXISTS (FROM ratings r WHERE r.item_id IS NOT DISTINCT FROM p.item_id) AS has_item,
        EXISTS (FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM p.user_id) AS has_user
    FROM probe_ratings p
)
"""

RESTORED_TRAINING_ROWS = f"""
SELECT *, false AS restored FROM ratings
UNION ALL
SELECT * EXCLUDE status, true FROM ({COLD_START_STATUS}) WHERE status != 'known'
"""

UNSCORED_PROBE_RATINGS = """
SELECT * FROM probe_ratings p
WHERE rating IS NULL
    OR NOT EXISTS (FROM ratings r WHERE r.rating IS NOT NULL AND r.item_id IS NOT DISTINCT FROM p.item_id)
    OR NOT EXISTS (FROM ratings r WHERE r.rating IS NOT NULL AND r.user_id IS NOT DISTINCT FROM p.user_id)
"""

_FACETS = {
    "rating": "rating",
    "item": "item_id",
    "user": "user_id",
    "year": "release_year",
    "week": "week",
    "pair": "user_id, item_id",
    "row": "user_id, item_id, rating, ts",
}
_TRAIN_AND_PROBE = "(SELECT *, 1 AS a, 0 AS b FROM ratings UNION ALL SELECT *, 0, 1 FROM probe_ratings)"

SET_DIFFERENCES = " UNION ALL ".join(f"""
    SELECT '{facet}' AS facet, (SELECT count(*) FROM ratings) AS n_train,
        (SELECT count(*) FROM probe_ratings) AS n_holdout,
        count(*) FILTER (a > 0) AS train_values, count(*) FILTER (b > 0) AS holdout_values,
        coalesce(sum(b) FILTER (a > 0), 0)::BIGINT AS n_seen, sum(abs(gap)) / 2 AS distance
    FROM (
        SELECT *, a / nullif(sum(a) OVER (), 0) - b / nullif(sum(b) OVER (), 0) AS gap
        FROM (SELECT sum(a) AS a, sum(b) AS b FROM {features_sql(_TRAIN_AND_PROBE)} GROUP BY {keys})
    )""" for facet, keys in _FACETS.items())
