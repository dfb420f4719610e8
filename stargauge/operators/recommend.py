"""Per-user top-k recommendations from a global item ranking, and their hit rate and recall.

An additive model ranks items in the same order for every user, so recommendations differ only in which items each
user has already rated. A user with ``n`` ratings has at least ``k`` unrated items among the top ``n + k``, so the
cost scales with the number of ratings rather than with users times items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.copies import repeat_rows
from stargauge.operators.lookup import Lookup, attach, semi_join
from stargauge.operators.materialize import materialize_with
from stargauge.operators.ordering import top_k, with_position

# Number of top-ranked items (the head), chosen so that one 64-bit mask records which of them a user has rated.
_HEAD_SIZE = 64
# Scores are rounded to this many decimals so that floating-point error does not break ties.
SCORE_DECIMALS = 9


def score_order(score: Column | str) -> list[Column]:
    """Return the sort order for a ranking: descending score, with ties broken by ascending ``item_id``."""
    return [F.round(score, SCORE_DECIMALS).desc(), F.col("item_id")]


def recommend_top_unseen(
    items: DataFrame, order_by: Sequence[Column], history: DataFrame, k: int = 10
) -> DataFrame:
    """For each user in ``history``, return the top ``k`` items by ``order_by`` that are not in their history.

    ``history`` must have a non-null ``user_id`` and an ``item_id``. The result has ``user_id``, a 1-based
    ``position`` and the columns of ``items``.
    """
    ranking = with_position(items, order_by, "_rank")
    n_items = ranking.count()
    head = F.broadcast(ranking.where(F.col("_rank") <= _HEAD_SIZE))

    rated_mask = F.expr("coalesce(bit_or(shiftleft(1L, int(_rank) - 1)), 0) AS _rated")
    users = (
        history.join(head, "item_id", "left")
        .groupBy("user_id")
        .agg(rated_mask, F.count("*").alias("_n"))
    )
    users = users.withColumn("_depth", F.least(F.col("_n") + k, F.lit(n_items)))
    fits_in_head = F.lit(n_items <= _HEAD_SIZE) | (
        F.bit_count("_rated") <= _HEAD_SIZE - k
    )
    users, metrics = materialize_with(
        users, depth=F.max(F.when(~fits_in_head, F.col("_depth")))
    )

    unrated_ranks_sql = f"filter(sequence(1, least({_HEAD_SIZE}, bit_count(_rated) + {k})), rank -> getbit(_rated, rank - 1) = 0)"
    recommendations = (
        users.where(fits_in_head)
        .select(
            "user_id",
            F.posexplode(F.expr(f"slice({unrated_ranks_sql}, 1, {k})")).alias(
                "position", "_rank"
            ),
        )
        .withColumn("position", F.col("position") + 1)
        .join(head, "_rank")
    )
    if metrics["depth"]:
        heavy_users = users.where(~fits_in_head).select("user_id", "_depth")
        recommendations = recommendations.unionByName(
            _recommend_beyond_head(heavy_users, metrics["depth"], ranking, history, k)
        )
    return recommendations.select("user_id", "position", *items.columns)


def hit_rates(recommendations: DataFrame, relevant_items: DataFrame) -> DataFrame:
    """Return one row with ``n_users``, ``hit_rate`` and ``recall`` for the users in ``relevant_items``.

    ``relevant_items`` must have distinct ``user_id, item_id`` pairs. ``hit_rate`` is the fraction of users with at
    least one relevant recommendation, and ``recall`` is the mean fraction of a user's relevant items recommended.
    """
    recommended_items = recommendations.select("user_id", "item_id", "position")
    per_user = (
        relevant_items.join(recommended_items, ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg((F.count("position") / F.count("*")).alias("found"))
    )
    return per_user.agg(
        F.count("*").alias("n_users"),
        F.avg((F.col("found") > 0).cast("double")).alias("hit_rate"),
        F.avg("found").alias("recall"),
    )


def _recommend_beyond_head(
    users: DataFrame, max_depth: int, ranking: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Recommend from each user's top ``_depth`` ranks, for users with fewer than ``k`` unrated head items."""
    ranking = ranking.where(F.col("_rank") <= max_depth)
    rated_items = (
        semi_join(history, Lookup.stored(users, "user_id"))
        .select("user_id", "item_id")
        .distinct()
    )
    rated_ranks = attach(
        rated_items, Lookup.stored(ranking.select("item_id", "_rank"), "item_id")
    ).dropna(subset="_rank")
    unrated_ranks = repeat_rows(users, "_depth", max_depth, "_rank").join(
        rated_ranks, ["user_id", "_rank"], "left_anti"
    )
    recommendations = top_k(unrated_ranks.drop("_depth"), ["user_id"], ["_rank"], k)
    return attach(recommendations, Lookup.stored(ranking, "_rank"))
