"""DuckDB reference queries for :mod:`stargauge.plans.evaluation`."""

from functools import reduce

from stargauge.plans.shared_sql import (
    CALENDAR_YEAR,
    FOUR_KEYS,
    KNOWN_PAIR,
    KNOWN_WEEK,
    LAMBDA_GRID,
    THREE_KEYS,
    TWO_KEYS,
    train_test_sql,
    bias_model_ctes,
    rmse,
)

_SCORED_PROBE = bias_model_ctes(train_test_sql(), FOUR_KEYS)

FINAL_SCORE = f"""
{_SCORED_PROBE}
SELECT 5::DOUBLE AS lam, (SELECT avg(rating) FROM ratings) AS mu, count(*) AS n,
    count(*) - count(prediction) AS n_missing, {rmse()} AS rmse
FROM scored WHERE {KNOWN_PAIR}
"""

ERROR_BY_COVERAGE = f"""
{_SCORED_PROBE}
SELECT {", ".join(f"{term}_n IS NOT NULL AS {term}_seen" for term in FOUR_KEYS)},
    count(*) AS n, {rmse()} AS rmse, {rmse("fallback")} AS fallback_rmse
FROM scored WHERE is_test AND rating IS NOT NULL GROUP BY ALL
"""

ERROR_BY_SUPPORT = f"""
{bias_model_ctes(train_test_sql(lam="unnest([0, 5])"), TWO_KEYS)}
SELECT pow(10, floor(log10(item_n)))::BIGINT AS item_support, pow(10, floor(log10(user_n)))::BIGINT AS user_support,
    count(*) FILTER (lam = 0) AS n, {rmse(where="lam = 0")} AS plain_rmse, {rmse(where="lam = 5")} AS shrunk_rmse
FROM scored WHERE {KNOWN_PAIR} GROUP BY ALL
"""

CALIBRATION = f"""
{_SCORED_PROBE}
SELECT floor(prediction * 2 + 0.5) / 2 AS stars, count(*) AS n,
    avg(prediction) AS avg_prediction, avg(rating) AS avg_rating
FROM scored WHERE {KNOWN_WEEK} GROUP BY ALL
"""

_ABLATED_TERMS = "unnest(['none', 'item', 'user', 'year', 'week']) AS left_out"

ABLATION_ERRORS = f"""
{bias_model_ctes(f"(SELECT *, {_ABLATED_TERMS} FROM {train_test_sql()})", FOUR_KEYS, by="left_out", left_out="left_out")}
SELECT left_out, count(rating) AS n, {rmse()} AS rmse
FROM (SELECT {_ABLATED_TERMS}) LEFT JOIN (FROM scored WHERE {KNOWN_WEEK}) USING (left_out) GROUP BY left_out
"""

GENRE_EFFECT_GAIN = f"""
{bias_model_ctes(train_test_sql(lam=LAMBDA_GRID), FOUR_KEYS | {"genre": "genres"})}
SELECT lam, {rmse("prediction - genre_effect")} AS rmse_without, {rmse()} AS rmse_with
FROM (SELECT {LAMBDA_GRID} AS lam) LEFT JOIN (FROM scored WHERE {KNOWN_WEEK}) USING (lam) GROUP BY lam
"""

_RATINGS_WITH_YEAR = (
    f"(SELECT *, {CALENDAR_YEAR} AS rated_in FROM {train_test_sql(None)})"
)
_BACKTEST_SPLITS = f"""(
    SELECT * REPLACE (rated_in = test_year AS is_test)
    FROM {_RATINGS_WITH_YEAR} JOIN (SELECT DISTINCT rated_in AS test_year FROM {_RATINGS_WITH_YEAR}) ON rated_in <= test_year
)"""

YEARLY_BACKTEST = f"""
{bias_model_ctes(_BACKTEST_SPLITS, THREE_KEYS, by="test_year")}
SELECT test_year, n_train, count(*) AS n_test, count(*) - count(prediction) AS n_cold,
    {rmse("fallback")} AS rmse, {rmse("mu")} AS mean_rmse
FROM scored WHERE is_test AND n_train > 0 GROUP BY ALL
"""

_MEAN_AND_EFFECTS = ["mu", *(f"{term}_effect" for term in FOUR_KEYS)]


def _with_refitted_effect(rows: str, term: str) -> str:
    partial_prediction = " + ".join(
        name for name in _MEAN_AND_EFFECTS if name != f"{term}_effect"
    )
    train_window = f"FILTER (NOT is_test) OVER (PARTITION BY {FOUR_KEYS[term]})"
    effect = f"sum(rating - ({partial_prediction})) {train_window} / (count(*) {train_window} + lam)"
    return f"SELECT * REPLACE ({effect} AS {term}_effect) FROM ({rows})"


ERRORS_BY_BACKFIT_ROUND = f"""
WITH RECURSIVE rounds AS (
    ({_SCORED_PROBE} SELECT 1 AS round_no, * FROM scored WHERE NOT is_test OR ({KNOWN_WEEK}))
    UNION ALL
    SELECT * REPLACE (round_no + 1 AS round_no)
    FROM ({reduce(_with_refitted_effect, FOUR_KEYS, "FROM rounds WHERE round_no < 10")})
)
SELECT round_no, {rmse(" + ".join(_MEAN_AND_EFFECTS), "NOT is_test")} AS train_rmse,
    {rmse(" + ".join(_MEAN_AND_EFFECTS), "is_test")} AS test_rmse
FROM (SELECT unnest(range(1, 11))::INT AS round_no) LEFT JOIN rounds USING (round_no) GROUP BY round_no
"""
