"""Jobs that compute approximate statistics on large ratings tables, at a fraction of the cost of exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators import sketches
from stargauge.operators.summaries import summarize_activity
from stargauge.sources.tables import read_table

REPORTED_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_matrix_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs, and the sparsity of the rating matrix."""
    return sketches.estimate_matrix_stats(read_table(spark, data_dir, "ratings"))


def approx_weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct user counts."""
    return sketches.estimate_weekly_users(read_table(spark, data_dir, "ratings"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating count per movie, rating count per user and mean rating per user."""
    ratings = read_table(spark, data_dir, "ratings").dropna(subset="rating")
    item_metrics = summarize_activity(ratings, "item_id").select(
        F.lit("item_count"), F.col("n").cast("double")
    )
    user_metrics = summarize_activity(ratings, "user_id").selectExpr(
        "stack(2, 'user_count', double(n), 'user_mean', avg_rating)"
    )
    metrics = item_metrics.union(user_metrics).toDF("measure", "value")
    return sketches.approximate_quantiles(
        metrics, "measure", "value", REPORTED_QUANTILES
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: movies and users that each account for a large share of the ratings."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "ratings"),
        {"item": "item_id", "user": "user_id"},
        share,
    )
