"""DuckDB reference queries for :mod:`stargauge.plans.tuning`."""

from stargauge.plans.shared_sql import (
    FOUR_KEYS,
    KNOWN_PAIR,
    KNOWN_WEEK,
    LAMBDA_GRID,
    THREE_KEYS,
    TWO_KEYS,
    train_test_sql,
    bias_model_ctes,
    is_best,
    rmse,
)

_LAMBDA_SWEEP_ROWS = train_test_sql(lam=LAMBDA_GRID)
_LAMBDA_GRID_TABLE = f"(SELECT {LAMBDA_GRID} AS lam)"
_PREDICTION_COMPONENTS = (
    "mu",
    "item_effect",
    "user_effect",
    "year_effect",
    "week_effect",
)

_ERRORS_BY_EFFECT_COUNT = f"""
{bias_model_ctes(_LAMBDA_SWEEP_ROWS, FOUR_KEYS)}
SELECT unnest([0, 1, 2, 3, 4]) AS n_effects, lam,
    unnest([{", ".join(rmse(" + ".join(_PREDICTION_COMPONENTS[: n_effects + 1]), KNOWN_PAIR) for n_effects in range(5))}]) AS rmse
FROM {_LAMBDA_GRID_TABLE} LEFT JOIN scored USING (lam) GROUP BY lam
"""


def _best_lam(predicate: str) -> str:
    return f"(SELECT lam FROM scored WHERE {predicate} GROUP BY lam ORDER BY round({rmse()}, 12), lam LIMIT 1)"


LAMBDA_CURVES = f"SELECT * FROM ({_ERRORS_BY_EFFECT_COUNT}) WHERE n_effects >= 2"

BEST_LAMBDAS = f"""
SELECT n_effects, CASE WHEN rmse IS NOT NULL THEN curves.lam END AS lam, rmse FROM ({LAMBDA_CURVES}) AS curves
QUALIFY row_number() OVER (PARTITION BY n_effects ORDER BY round(rmse, 12), curves.lam) = 1
"""

LEADERBOARD = f"""
SELECT *, {is_best("step")} AS is_best
FROM (
    SELECT step, CASE WHEN step <= 3 OR rmse IS NOT NULL THEN errors.lam END AS lam, rmse
    FROM (VALUES (1, 0), (2, 1), (3, 2), (4, 2), (5, 3), (6, 4)) AS steps(step, n_effects)
    JOIN ({_ERRORS_BY_EFFECT_COUNT}) AS errors USING (n_effects)
    WHERE step > 3 OR errors.lam = 0
    QUALIFY row_number() OVER (PARTITION BY step ORDER BY round(rmse, 12), errors.lam) = 1
)
"""

TUNED_ITEM_USER_EFFECTS = f"""
{bias_model_ctes(_LAMBDA_SWEEP_ROWS, TWO_KEYS)}
SELECT term, term_key, n, effect, lam
FROM (SELECT 'item' AS term, * FROM item_effects UNION ALL SELECT 'user', * FROM user_effects)
WHERE lam = {_best_lam(KNOWN_PAIR)}
"""

TUNED_YEAR_EFFECTS = f"""
{bias_model_ctes(_LAMBDA_SWEEP_ROWS, THREE_KEYS)}
SELECT term_key AS release_year, n, effect, lam FROM year_effects WHERE lam = {_best_lam(KNOWN_PAIR)}
"""

TUNED_WEEK_EFFECTS = f"""
{bias_model_ctes(_LAMBDA_SWEEP_ROWS, FOUR_KEYS)}
SELECT term_key AS week, n, effect, lam FROM week_effects WHERE lam = {_best_lam(KNOWN_WEEK)}
"""

SEPARATE_LAMBDA_ERRORS = f"""
{bias_model_ctes(train_test_sql(lam="unnest(range(11))"), TWO_KEYS)}, errors AS (
    SELECT lam AS item_lam, user_lam,
        {rmse("mu + item_effect + user_effect * (user_n + lam) / (user_n + user_lam)")} AS rmse
    FROM (
        SELECT *, unnest(range(11))::DOUBLE AS user_lam
        FROM (SELECT unnest(range(11))::DOUBLE AS lam) LEFT JOIN (FROM scored WHERE {KNOWN_PAIR}) USING (lam)
    )
    GROUP BY lam, user_lam
)
SELECT *, {is_best("item_lam", "user_lam")} AS is_best FROM errors
"""

_FOLDS = f"""(
    SELECT * REPLACE (coalesce((ts % 5 + 5) % 5, 0) = fold AS is_test)
    FROM (SELECT * EXCLUDE genres, unnest(range(5)) AS fold FROM {train_test_sql(None, LAMBDA_GRID)})
)"""

CROSS_VALIDATED_ERRORS = f"""
{bias_model_ctes(_FOLDS, FOUR_KEYS, by="fold")}
SELECT *, {is_best("lam")} AS is_best
FROM (
    SELECT lam, {rmse("fallback")} AS rmse FROM {_LAMBDA_GRID_TABLE} LEFT JOIN (FROM scored WHERE is_test) USING (lam) GROUP BY lam
)
"""
