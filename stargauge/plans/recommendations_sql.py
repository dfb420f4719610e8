"""DuckDB reference queries for the jobs in :mod:`stargauge.plans.recommendations` that use no latent factors."""

from stargauge.plans.shared_sql import THREE_KEYS, train_test_sql, bias_model_ctes

TOP_TEN_RECOMMENDATIONS = f"""
{bias_model_ctes(train_test_sql(None), THREE_KEYS)}, candidates AS (
    SELECT *, row_number() OVER (ORDER BY round(appeal, 9) DESC, item_id) AS place
    FROM (SELECT DISTINCT item_id, item_effect + year_effect AS appeal FROM scored SEMI JOIN movies USING (item_id))
), users AS (
    SELECT DISTINCT user_id, user_n, mu + user_effect AS level FROM scored WHERE user_id IS NOT NULL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS position, item_id,
    level + appeal AS score
FROM users JOIN candidates ON place <= user_n + 10 ANTI JOIN scored USING (user_id, item_id)
QUALIFY position <= 10
"""

HIT_RATES = """
WITH history AS (
    SELECT *, avg(rating) OVER () AS mu FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
), ranking AS (
    SELECT method, item_id, row_number() OVER (PARTITION BY method ORDER BY score DESC, item_id) AS place
    FROM (
        SELECT item_id, unnest(['effect', 'popularity']) AS method,
            unnest([round(sum(rating - mu) / (count(*) + 5), 9), count(*)]) AS score
        FROM history GROUP BY item_id
    )
), lists AS (
    SELECT method, user_id, item_id, place
    FROM (SELECT user_id, count(*) AS n FROM history GROUP BY user_id) JOIN ranking ON place <= n + 10
    ANTI JOIN history USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY place) <= 10
), liked AS (
    SELECT DISTINCT unnest(['effect', 'popularity']) AS method, user_id, item_id
    FROM probe_ratings SEMI JOIN history USING (user_id) ANTI JOIN history AS rated USING (user_id, item_id)
    WHERE rating >= 4 AND item_id IS NOT NULL
), judged AS (
    SELECT method, user_id, count(place) / count(*) AS found
    FROM liked LEFT JOIN lists USING (method, user_id, item_id) GROUP BY ALL
)
SELECT method, count(found) AS n_users, avg((found > 0)::INT) AS hit_rate, avg(found) AS recall
FROM (SELECT unnest(['effect', 'popularity']) AS method) LEFT JOIN judged USING (method) GROUP BY method
"""
