"""DuckDB reference queries for the final output tables of :mod:`stargauge.plans.streams`."""

from functools import reduce

from stargauge.plans.effects_sql import REQUEST_PREDICTIONS
from stargauge.plans.ingest_sql import PARSED_RATING_LINES
from stargauge.plans.shared_sql import (
    EVENTS,
    FOUR_KEYS,
    ITEM_KEY,
    WEEK,
    train_test_sql,
    bias_model_ctes,
    rmse,
)

INGESTED_LINES = (
    f"SELECT * EXCLUDE status FROM ({PARSED_RATING_LINES}) WHERE status = 'ok'"
)

FEED_WEEKLY_MEAN = f"""
SELECT {WEEK} AS week, count(*) AS n, avg(rating) AS avg_rating
FROM {EVENTS} WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

WEEKLY_CHART = f"""
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY n DESC, item_id))::INT AS position, item_id, title, n
FROM (
    SELECT {WEEK} AS week, item_id, count(*) AS n FROM {EVENTS}
    WHERE item_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
) LEFT JOIN movies USING (item_id)
QUALIFY position <= 10
"""

CURRENT_ITEM_MEANS = """
SELECT item_id, count(*) AS n_users, avg(rating) AS avg_rating
FROM (
    FROM rating_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1
)
GROUP BY item_id
"""

UPDATED_USER_EFFECTS = f"""
{bias_model_ctes(train_test_sql(EVENTS), ITEM_KEY)}
SELECT user_id, count(*) AS n, sum(rating - fallback) / (count(*) + 5) AS effect
FROM scored WHERE rating IS NOT NULL GROUP BY user_id HAVING bool_or(is_test)
"""

SERVED_PREDICTIONS = (
    f"SELECT request_id, fallback AS prediction, n_missing FROM ({REQUEST_PREDICTIONS})"
)

WEEKLY_ERROR = f"""
{bias_model_ctes(train_test_sql(EVENTS), FOUR_KEYS)}
SELECT week, count(*) AS n, count(*) FILTER (n_missing > 0) AS n_cold, avg(rating - fallback) AS bias,
    {rmse("fallback")} AS rmse
FROM scored WHERE is_test AND rating IS NOT NULL AND ts IS NOT NULL GROUP BY week
"""

_PRECEDING_EVENTS_WINDOW = (
    "ORDER BY logged_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_EVENTS_WITH_RUNNING_MEAN = f"""
SELECT * REPLACE (
    (coalesce(mu * n_train, 0) + coalesce(sum(rating) OVER earlier, 0))
        / nullif(coalesce(n_train, 0) + count(*) OVER earlier, 0) AS prediction)
FROM scored WHERE is_test AND rating IS NOT NULL WINDOW earlier AS ({_PRECEDING_EVENTS_WINDOW})
"""


def _with_running_effect(events: str, term: str) -> str:
    window = f"(PARTITION BY {FOUR_KEYS[term]} {_PRECEDING_EVENTS_WINDOW})"
    residual_sum = f"coalesce({term}_effect * ({term}_n + lam), 0) + coalesce(sum(rating - prediction) OVER {window}, 0)"
    n = f"coalesce({term}_n, 0) + count(*) OVER {window}"
    return f"SELECT * REPLACE (prediction + ({residual_sum}) / ({n} + lam) AS prediction) FROM ({events})"


# The view has no file boundaries, so this assumes the feed is a single file or its files are ordered by ``logged_at``.
ONLINE_PREDICTIONS = f"""
{bias_model_ctes(train_test_sql(EVENTS), FOUR_KEYS)}
SELECT event_id, user_id, item_id, rating, ts, prediction
FROM ({reduce(_with_running_effect, FOUR_KEYS, _EVENTS_WITH_RUNNING_MEAN)})
"""

REQUEST_OUTCOMES = """
SELECT request_id, event_id, rating, e.ts - r.ts AS wait_seconds
FROM score_requests r JOIN rating_feed e USING (user_id, item_id)
WHERE rating IS NOT NULL AND e.ts - r.ts BETWEEN 0 AND 604800
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1
"""
