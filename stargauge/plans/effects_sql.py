"""DuckDB reference queries for :mod:`stargauge.plans.effects`."""

from stargauge.plans.shared_sql import (
    FOUR_KEYS,
    ITEM_KEY,
    TWO_KEYS,
    train_test_sql,
    bias_model_ctes,
)

ITEM_EFFECTS = f"""
{bias_model_ctes(train_test_sql(None, lam="0"), ITEM_KEY)}
SELECT term_key AS item_id, n, effect FROM item_effects
"""

USER_EFFECTS = f"""
{bias_model_ctes(train_test_sql(None, lam="0"), TWO_KEYS)}
SELECT term_key AS user_id, n, effect FROM user_effects
"""

BEST_AND_WORST_ITEMS = f"""
{bias_model_ctes(train_test_sql(None, lam="unnest([0, 5])"), ITEM_KEY)}
SELECT lam, side,
    (row_number() OVER (PARTITION BY lam, side ORDER BY round(if(side = 'best', -effect, effect), 9), item_id))::INT
        AS position,
    item_id, title, n, effect
FROM (SELECT *, term_key AS item_id, unnest(['best', 'worst']) AS side FROM item_effects)
LEFT JOIN movies USING (item_id)
WHERE item_id IS NOT NULL QUALIFY position <= 10
"""

MODEL_LISTING = f"""
{bias_model_ctes(train_test_sql(None), FOUR_KEYS)}
SELECT 'mean' AS term, NULL::BIGINT AS term_key, count(rating) AS n, avg(rating) AS effect FROM ratings
UNION ALL SELECT 'item', term_key, n, effect FROM item_effects
UNION ALL SELECT 'user', term_key, n, effect FROM user_effects
UNION ALL SELECT 'year', term_key, n, effect FROM year_effects
UNION ALL SELECT 'week', epoch(term_key)::BIGINT, n, effect FROM week_effects
"""

REQUEST_PREDICTIONS = f"""
{bias_model_ctes(train_test_sql("score_requests"), FOUR_KEYS)}
SELECT request_id, prediction, fallback, n_missing FROM scored WHERE is_test
"""

RATING_RESIDUALS = f"""
{bias_model_ctes(train_test_sql(None), FOUR_KEYS)}
SELECT user_id, item_id, rating, ts, rating - mu AS centered, rating - prediction AS residual FROM scored
"""

PROBE_PREDICTIONS = f"""
{bias_model_ctes(train_test_sql(), FOUR_KEYS)}
SELECT user_id, item_id, rating, ts, item_effect, user_effect, year_effect, week_effect, prediction,
    pow(rating - prediction, 2) AS squared_error
FROM scored WHERE is_test
"""

_NUMBERED_PROBE = "(SELECT *, row_number() OVER (ORDER BY user_id, item_id, rating, ts) AS id FROM probe_ratings)"

PREDICTIONS_OF_SIX_MODELS = f"""
{bias_model_ctes(train_test_sql(_NUMBERED_PROBE, lam="unnest([0, 5])"), FOUR_KEYS)}
SELECT p.user_id, p.item_id, p.rating, p.ts,
    p.mu AS mean, mean + p.item_effect AS item, item + p.user_effect AS item_user,
    s.mu + s.item_effect + s.user_effect AS shrunk_item_user,
    shrunk_item_user + s.year_effect AS shrunk_item_user_year, s.prediction AS shrunk_item_user_year_week
FROM scored p JOIN scored s ON p.id = s.id AND p.lam = 0 AND s.lam = 5
"""

_ORDER_KEYS = ("l_partkey", "l_suppkey", "l_returnflag")
_ORDER_LINES = "(SELECT *, l_quantity AS rating, false AS is_test, 5 AS lam FROM lineitem WHERE isfinite(l_quantity))"

ORDER_QUANTITY_EFFECTS = f"""
{bias_model_ctes(_ORDER_LINES, dict(zip(_ORDER_KEYS, _ORDER_KEYS)))}
SELECT 'mean' AS term, NULL::VARCHAR AS term_key, count(*) AS n, avg(rating) AS effect FROM {_ORDER_LINES}
""" + "".join(
    f" UNION ALL SELECT '{key}', term_key::VARCHAR, n, effect FROM {key}_effects"
    for key in _ORDER_KEYS
)
