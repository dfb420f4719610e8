"""Summary statistics for a rating log.

Ratings are aggregated to one row per item before joining the catalogue. This makes the join one-to-one, so
popular movies do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import annual_rate, double_literal, or_zero, star_kind
from stargauge.operators.features import with_release_year, with_week
from stargauge.operators.materialize import materialize_with
from stargauge.operators.ordering import with_position

# Popularity is measured in ratings per year up to END_YEAR, for movies released in or after FIRST_RECENT_YEAR.
FIRST_RECENT_YEAR = 1993
END_YEAR = 2018


def shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_cols``."""
    return df.agg(*_shape_aggregates(df))


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact ``n_items`` and ``n_users``, counting null as a distinct value."""
    return ratings.agg(*_distinct_id_counts())


def global_mean(ratings: DataFrame, column: str = "rating") -> DataFrame:
    """Return one row with ``mu``, the mean of the non-null ratings."""
    return ratings.agg(F.avg(column).alias("mu"))


def center_ratings(ratings: DataFrame, column: str = "rating") -> DataFrame:
    """Add ``centered``, the rating minus the global mean."""
    return ratings.withColumn(
        "centered",
        F.col(column) - double_literal(global_mean(ratings, column).first()["mu"]),
    )


def matrix_density(ratings: DataFrame) -> DataFrame:
    """Return one row of user-item matrix stats: input shape, distinct IDs, ``n_cells``, ``density`` and ``mu``."""
    return ratings.agg(
        *_shape_aggregates(ratings), *_distinct_id_counts(), F.avg("rating").alias("mu")
    ).select(
        "n_rows",
        "n_cols",
        "n_items",
        "n_users",
        F.try_multiply("n_items", "n_users").alias("n_cells"),
        F.try_divide(
            "n_rows", F.col("n_items").cast("double") * F.col("n_users")
        ).alias("density"),
        "mu",
    )


def summarize_activity(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count ``n``, non-null rating count ``n_rated`` and ``avg_rating`` per group."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
    )


def roll_up(activity: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the output of :func:`summarize_activity` into coarser groups without rescanning the ratings."""
    weighted_mean = F.try_divide(
        F.sum(F.col("avg_rating") * F.col("n_rated")), F.sum("n_rated")
    )
    return activity.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("n_rated").alias("n_rated"),
        weighted_mean.alias("avg_rating"),
    )


def title_counts(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Run :func:`summarize_activity` per item and add each item's ``title`` and ``release_year``."""
    title_stats = summarize_activity(ratings, "item_id").join(
        items.select("item_id", "title"), "item_id", "left"
    )
    return with_release_year(title_stats)


def most_rated(title_stats: DataFrame, k: int | None = None) -> DataFrame:
    """Rank :func:`title_counts` output by descending ``n``, adding ``position``. Keep only the top ``k`` if given."""
    order_by = [F.desc("n"), F.asc_nulls_last("item_id")]
    return with_position(
        title_stats if k is None else title_stats.orderBy(*order_by).limit(k), order_by
    )


def rating_frequency(ratings: DataFrame) -> DataFrame:
    """Return the count ``n``, ``share`` of all rows and ``kind`` for each rating value."""
    counts, metrics = materialize_with(
        summarize_activity(ratings, "rating").select("rating", "n"), total=F.sum("n")
    )
    return counts.withColumns(
        {
            "share": F.col("n") / double_literal(metrics["total"]),
            "kind": star_kind(F.col("rating")),
        }
    )


def weekly_mean(ratings: DataFrame) -> DataFrame:
    """Compute the non-null rating count ``n`` and ``avg_rating``, grouped by nearest ``week``."""
    return summarize_activity(with_week(ratings), "week").select(
        "week", F.col("n_rated").alias("n"), "avg_rating"
    )


def released_since(df: DataFrame, min_year: int = FIRST_RECENT_YEAR) -> DataFrame:
    """Return the rows whose ``release_year`` is non-null and at least ``min_year``."""
    return df.where(F.col("release_year") >= min_year)


def rating_rate(
    title_stats: DataFrame, min_year: int = FIRST_RECENT_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Filter :func:`title_counts` output to recent movies, adding age (``years``) and ratings per year (``rate``)."""
    year = F.col("release_year")
    return released_since(title_stats, min_year).withColumns(
        {"years": end_year - year, "rate": annual_rate(F.col("n"), year, end_year)}
    )


def with_tile(
    df: DataFrame, order_by: Sequence[str], n_tiles: int, output_col: str
) -> DataFrame:
    """Assign rows to ``n_tiles`` equal-frequency buckets numbered from 1. ``order_by`` must define a total order."""
    numbered = with_position(df, order_by, output_col)
    return numbered.withColumn(
        output_col,
        F.expr(
            f"int(1 + {n_tiles} * (`{output_col}` - 1) div {max(numbered.count(), 1)})"
        ),
    )


def _shape_aggregates(df: DataFrame) -> list[Column]:
    return [F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols")]


def _distinct_id_counts() -> list[Column]:
    return [
        (F.count_distinct(key) + or_zero(F.max(F.col(key).isNull().cast("int")))).alias(
            name
        )
        for name, key in (("n_items", "item_id"), ("n_users", "user_id"))
    ]
