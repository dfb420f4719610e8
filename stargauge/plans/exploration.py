"""Jobs for exploratory analysis of the ratings. Duplicates and nulls are included unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import or_zero
from stargauge.operators import genres, summaries
from stargauge.operators.features import with_titles, with_week
from stargauge.operators.joins import union_with_label
from stargauge.operators.materialize import materialize
from stargauge.operators.ordering import preview
from stargauge.session import output_folder
from stargauge.sources.store import store_tables
from stargauge.sources.tables import RATING_COLUMNS, read_table


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating counts, mean rating, title and release year of each rated movie."""
    return summaries.title_counts(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def ratings_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` ratings with movie titles, ordered by user, movie, timestamp and rating."""
    first_rows = preview(
        read_table(spark, data_dir, "ratings"),
        ["user_id", "item_id", "ts", "rating"],
        n,
    )
    enriched = with_titles(first_rows, read_table(spark, data_dir, "movies"))
    return enriched.select("position", *RATING_COLUMNS, "title", "genres")


def matrix_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings table's size, distinct user and movie counts, matrix density and mean rating."""
    return summaries.matrix_density(read_table(spark, data_dir, "ratings"))


def title_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by rating count."""
    return summaries.most_rated(titles(spark, data_dir).select("item_id", "title", "n"))


def most_rated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by rating count with their mean ratings, avoiding a global sort."""
    top_items = summaries.most_rated(
        summaries.summarize_activity(read_table(spark, data_dir, "ratings"), "item_id"),
        k,
    )
    enriched = with_titles(top_items, read_table(spark, data_dir, "movies"))
    return enriched.select("item_id", "title", "n", "avg_rating", "position")


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's deviation from the global mean."""
    return summaries.center_ratings(read_table(spark, data_dir, "ratings"))


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, labelling whole-star and half-star values."""
    return summaries.rating_frequency(read_table(spark, data_dir, "ratings"))


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and release year of each movie."""
    return titles(spark, data_dir).select("item_id", "n", "release_year")


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating of each user."""
    return summaries.summarize_activity(
        read_table(spark, data_dir, "ratings"), "user_id"
    ).drop("n_rated")


def release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by movie release year."""
    return summaries.roll_up(titles(spark, data_dir), "release_year").select(
        "release_year", "n"
    )


def rating_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings per year since release and the mean rating of each recent movie."""
    return summaries.rating_rate(titles(spark, data_dir)).select(
        "item_id", "title", "n", "years", "avg_rating", "rate"
    )


def rating_by_rate_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean ratings of recent movies by ascending decile of ratings per year."""
    item_rates = summaries.rating_rate(titles(spark, data_dir)).where(
        "years > 0 AND n_rated > 0"
    )
    deciles = summaries.with_tile(
        item_rates.select("item_id", "rate", "avg_rating"),
        ["rate", "item_id"],
        10,
        "decile",
    )
    return deciles.groupBy("decile").agg(
        F.count("*").alias("n_items"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("avg_rating").alias("avg_rating"),
    )


def weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of non-null ratings per week."""
    return summaries.weekly_mean(read_table(spark, data_dir, "ratings"))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, movie and user counts per genre, with the rating mean and standard deviation."""
    return genres.genre_summary(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write six rating summary tables, each to its own directory, and return a manifest of the output."""
    ratings = read_table(spark, data_dir, "ratings")
    title_stats = materialize(titles(spark, data_dir))
    report = {
        "titles": title_stats,
        "stars": summaries.summarize_activity(ratings, "rating"),
        "users": summaries.summarize_activity(ratings, "user_id"),
        "years": summaries.roll_up(title_stats, "release_year"),
        "weeks": summaries.summarize_activity(with_week(ratings), "week"),
        "recent": summaries.rating_rate(title_stats),
    }
    tables = store_tables(
        report, output_folder(spark, output_dir, "exploration_report")
    )
    metrics = {
        "n_groups": F.count("*"),
        "n_ratings": or_zero(F.sum("n")),
        "max_n": F.max("n"),
        "mean_of_means": F.avg("avg_rating"),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    manifest = union_with_label(
        {name: table.read().agg(*agg_exprs) for name, table in tables.items()},
        "summary",
    )
    return manifest.select("summary", *metrics)
