"""Enrich ratings with catalogue and time columns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.dates import epoch_to_timestamp, nearest_week
from stargauge.functions.text import release_year
from stargauge.operators.lookup import Lookup, attach, semi_join


def enrich_ratings(ratings_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Left-join the catalogue to the ratings. Its columns are null for unmatched items."""
    return attach(ratings_df, Lookup.stored(items_df, "item_id"))


def with_titles(small: DataFrame, items_df: DataFrame) -> DataFrame:
    """Like :func:`enrich_ratings`, for a small input. Filter the catalogue to its items to avoid a full shuffle."""
    small = Lookup.computed(small, "item_id")
    matched_items_df = semi_join(
        items_df,
        replace(small, frame=small.frame.select("item_id").distinct()),
        skewed=False,
    )
    return small.frame.join(matched_items_df, "item_id", "left")


def with_release_year(df: DataFrame) -> DataFrame:
    """Add ``release_year``, parsed from the end of ``title``."""
    return df.withColumn("release_year", release_year(F.col("title")))


def with_week(df: DataFrame) -> DataFrame:
    """Add the ``week`` nearest to ``ts``."""
    return df.withColumn("week", nearest_week(F.col("ts")))


def with_times(df: DataFrame) -> DataFrame:
    """Add ``rated_at`` (``ts`` as a timestamp) and the nearest ``week``."""
    return with_week(df.withColumn("rated_at", epoch_to_timestamp(F.col("ts"))))


def with_features(df: DataFrame) -> DataFrame:
    """Add ``release_year``, ``rated_at`` and ``week`` to ratings that have a ``title`` column."""
    return with_times(with_release_year(df))


def release_years(items_df: DataFrame) -> DataFrame:
    """Return the ``item_id`` and ``release_year`` of each catalogue item."""
    return with_release_year(items_df).select("item_id", "release_year")
