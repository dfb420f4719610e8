"""DuckDB reference queries for :mod:`stargauge.plans.charts`."""

from stargauge.plans.shared_sql import (
    TITLE_STATS,
    TWO_KEYS,
    train_test_sql,
    bias_model_ctes,
)


def _histogram_sql(values_sql: str, bins: int, edge_template: str = "{}") -> str:
    return f"""(
    WITH spaced AS (
        SELECT x, min(x) OVER () AS x0, coalesce(nullif(max(x) OVER () - min(x) OVER (), 0) / {bins - 1}, 0.1) AS w
        FROM ({values_sql}) AS v(x) WHERE x IS NOT NULL
    ), binned AS (
        SELECT w, w / 2 + floor((x0 - w / 2) / w) * w AS origin, greatest(ceil((x - origin) / w - 1e-8) - 1, 0) AS bin
        FROM spaced
    ), every_bin AS (
        SELECT w, origin, unnest(range(max(bin)::INT + 1))::INT AS bin FROM binned GROUP BY w, origin
    )
    SELECT bin, {edge_template.format("origin + bin * w")} AS lo, {edge_template.format("origin + bin * w + w")} AS hi,
        (SELECT count(*) FROM binned WHERE binned.bin = every_bin.bin) AS n
    FROM every_bin
    )"""


ITEM_ACTIVITY_HISTOGRAM = _histogram_sql(
    "SELECT log10(count(*)) FROM ratings GROUP BY item_id", 40, "pow(10, {})"
)

USER_ACTIVITY_HISTOGRAM = _histogram_sql(
    "SELECT log10(count(*)) FROM ratings GROUP BY user_id", 40, "pow(10, {})"
)

USER_MEAN_HISTOGRAM = _histogram_sql(
    "SELECT avg(rating) FROM ratings GROUP BY user_id", 30
)

EFFECT_HISTOGRAMS = f"""
{bias_model_ctes(train_test_sql(None, lam="0"), TWO_KEYS)}
SELECT 'item' AS term, * FROM {_histogram_sql("SELECT effect FROM item_effects", 30)}
UNION ALL
SELECT 'user', * FROM {_histogram_sql("SELECT effect FROM user_effects", 30)}
"""

_ITEMS_WITH_IQR_FENCES = f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi
    FROM (
        SELECT *, quantile_cont(n, 0.25) OVER w AS q1, quantile_cont(n, 0.5) OVER w AS median,
            quantile_cont(n, 0.75) OVER w AS q3
        FROM {TITLE_STATS} WINDOW w AS (PARTITION BY release_year)
    )
)"""

RELEASE_YEAR_BOX_STATS = f"""
SELECT release_year, count(*) AS n_items, min(n) FILTER (n >= fence_lo) AS whisker_lo, q1, median, q3,
    max(n) FILTER (n <= fence_hi) AS whisker_hi, count(*) FILTER (n < fence_lo OR n > fence_hi) AS n_outliers
FROM {_ITEMS_WITH_IQR_FENCES} GROUP BY ALL
"""

RELEASE_YEAR_OUTLIERS = f"""
SELECT item_id, title, release_year, n,
    if(n > fence_hi, 'high', 'low') AS side, if(n > fence_hi, fence_hi, fence_lo) AS fence
FROM {_ITEMS_WITH_IQR_FENCES} WHERE n < fence_lo OR n > fence_hi
"""
