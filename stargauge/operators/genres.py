"""Summaries by genre. A rating counts under each genre of its movie, or under a null genre if there is none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.text import genre_list
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import materialize


def genre_summary(ratings_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Aggregate by ``genre``: ``n`` ratings, distinct ``n_items`` and ``n_users``, ``avg_rating`` and ``sd_rating``."""
    rated_df = ratings_df.dropna(subset="rating")
    item_stats_df = rated_df.groupBy("item_id").agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean"),
        F.var_pop("rating").alias("variance"),
    )
    genre = F.explode_outer(genre_list(F.col("genres"))).alias("genre")
    item_genres_df = materialize(
        item_stats_df.join(items_df, "item_id", "left").select(
            genre, *item_stats_df.columns
        )
    )

    means_df = item_genres_df.groupBy("genre").agg(
        F.expr("sum(n * mean) / sum(n) AS avg_rating")
    )
    genre_lookup = Lookup.computed(
        means_df.withColumn("code", F.monotonically_increasing_id()), "genre"
    )
    item_genres_df = attach(item_genres_df, genre_lookup)
    summary_df = item_genres_df.groupBy("code", "genre", "avg_rating").agg(
        F.sum("n").alias("n"),
        F.count("item_id").alias("n_items"),
        F.expr(
            "sqrt(try_divide(sum(n * (variance + pow(mean - avg_rating, 2))), sum(n) - 1)) AS sd_rating"
        ),
    )
    summary_df = summary_df.join(
        _count_users_per_genre(rated_df, item_genres_df), "code"
    )
    return summary_df.select(
        "genre", "n", "n_items", "n_users", "avg_rating", "sd_rating"
    )


def _count_users_per_genre(
    ratings_df: DataFrame, item_genres_df: DataFrame
) -> DataFrame:
    """Return the exact distinct user count, ``n_users``, per genre ``code``.

    Genres are packed into 64-bit masks, so ratings are shuffled once per user rather than once per user and genre.
    """
    by_item_and_word = item_genres_df.groupBy("item_id", F.expr("code div 64 AS word"))
    mask_lookup = Lookup.computed(
        by_item_and_word.agg(F.expr("bit_or(shiftleft(1L, int(code % 64))) AS mask")),
        "item_id",
    )
    user_masks_df = (
        attach(ratings_df, mask_lookup)
        .groupBy("user_id", "word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    return (
        user_masks_df.groupBy("word", "mask")
        .agg(F.count("user_id").alias("n_users"))
        .withColumn("bit", F.explode(F.expr("sequence(0, 63)")))
        .where("getbit(mask, bit) = 1")
        .groupBy(F.expr("64 * word + bit AS code"))
        .agg(F.sum("n_users").alias("n_users"))
    )
