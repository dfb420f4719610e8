"""Shared SQL fragments for the DuckDB reference queries that define the jobs' expected results.

The SQL implements the definitions as directly as possible, is not optimised for scale, and shares no code with the
Spark jobs. Each input table must be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Mapping

RELEASE_YEAR = "CASE WHEN regexp_full_match(left(right(title, 5), -1), '[0-9]+') THEN left(right(title, 5), -1)::INT END"
WEEK = "make_timestamp((floor((ts + 648000) / 604800)::BIGINT * 604800 - 345600) * 1000000)"
CALENDAR_YEAR = "year(make_timestamp(ts * 1000000))::INT"
LAMBDA_GRID = "unnest(range(41)) / 4"

ITEM_KEY = {"item": "item_id"}
TWO_KEYS = ITEM_KEY | {"user": "user_id"}
THREE_KEYS = TWO_KEYS | {"year": "release_year"}
FOUR_KEYS = THREE_KEYS | {"week": "week"}

EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
KNOWN_PAIR = (
    "is_test AND rating IS NOT NULL AND item_n IS NOT NULL AND user_n IS NOT NULL"
)
KNOWN_WEEK = f"{KNOWN_PAIR} AND week_n IS NOT NULL"

TITLE_STATS = f"""(
    SELECT item_id, title, {RELEASE_YEAR} AS release_year, count(*) AS n, avg(rating) AS avg_rating
    FROM ratings LEFT JOIN movies USING (item_id) GROUP BY item_id, title
)"""


def features_sql(source: str) -> str:
    """Build a subquery that adds ``genres``, ``release_year`` and ``week`` to the ratings in ``source``."""
    return f"""(
        SELECT source.*, genres, {RELEASE_YEAR} AS release_year, {WEEK} AS week
        FROM {source} AS source LEFT JOIN movies USING (item_id)
    )"""


def train_test_sql(test: str | None = "probe_ratings", lam: str = "5") -> str:
    """Build a union of the labelled log rows and all ``test`` rows, flagged by ``is_test`` and repeated per ``lam``."""
    query = "SELECT *, false AS is_test FROM ratings WHERE rating IS NOT NULL"
    if test:
        query += f" UNION ALL BY NAME SELECT *, true AS is_test FROM {test}"
    return f"(SELECT *, ({lam})::DOUBLE AS lam FROM {features_sql(f'({query})')})"


def bias_model_ctes(
    source: str, keys: Mapping[str, str], by: str = "lam", left_out: str = "''"
) -> str:
    """Build the CTEs that fit the bias model on ``source``, separately for each ``lam`` and ``by`` value.

    ``means`` contains ``mu``, and ``<term>_effects`` contains ``term_key, n, effect``. ``scored`` contains all input
    rows plus ``<term>_n``, ``<term>_effect``, ``prediction``, ``fallback`` and ``n_missing``.
    """
    group_keys = ", ".join(dict.fromkeys(["lam", by]))
    ctes = [
        f"""means AS (
            SELECT {group_keys}, count(*) AS n_train, avg(rating) AS mu FROM {source} WHERE NOT is_test GROUP BY ALL
        )""",
        f"""scored_0 AS (
            SELECT *, mu AS prediction, mu AS fallback, 0 AS n_missing FROM {source} LEFT JOIN means USING ({group_keys})
        )""",
    ]
    for index, (term, key) in enumerate(keys.items()):
        ctes.append(f"""{term}_effects AS (
            SELECT {group_keys}, {key} AS term_key, count(*) AS n,
                if({left_out} = '{term}', 0, sum(rating - prediction) / (count(*) + lam)) AS effect
            FROM scored_{index} WHERE NOT is_test GROUP BY {group_keys}, {key}
        )""")
        ctes.append(f"""scored_{index + 1} AS (
            SELECT s.* REPLACE (
                    prediction + effect AS prediction,
                    fallback + coalesce(effect, 0) AS fallback,
                    n_missing + (effect IS NULL)::INT AS n_missing),
                n AS {term}_n, effect AS {term}_effect
            FROM scored_{index} s LEFT JOIN {term}_effects e
                ON s.lam = e.lam AND s.{by} = e.{by} AND {key} IS NOT DISTINCT FROM term_key
        )""")
    return f"WITH {', '.join(ctes)}, scored AS (FROM scored_{len(keys)})"


def rmse(prediction: str = "prediction", where: str = "true") -> str:
    """Build an RMSE expression over the rows matching ``where``. It is null if any of them has no prediction."""
    squared_error = f"pow(rating - ({prediction}), 2)"
    is_complete = f"count({squared_error}) FILTER ({where}) = count(*) FILTER ({where})"
    return (
        f"CASE WHEN {is_complete} THEN sqrt(avg({squared_error}) FILTER ({where})) END"
    )


def is_best(*tie_breakers: str) -> str:
    """Build a predicate that is true for the row with the lowest non-null ``rmse``."""
    return f"rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, {', '.join(tie_breakers)}) = 1"
