"""Compute the upserts needed to merge incoming rows into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.lookup import Lookup
from stargauge.sources.store import Table
from stargauge.sources.tables import RATING_COLUMNS

PAIR_KEYS = ("user_id", "item_id")

_RECENCY_ORDER = ("ts", "event_id", "rating")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *other_columns)).alias("_last"))
        .select(*keys, "_last.*")
    )


def current_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the latest complete rating per user-item pair, with its ``event_id`` if it came from the feed.

    Ties on ``ts`` are broken by the highest ``event_id`` (nulls rank lowest), then by the highest rating.
    """
    if "event_id" not in ratings_df.columns:
        ratings_df = ratings_df.withColumn("event_id", F.lit(None).cast("bigint"))
    complete_df = ratings_df.select(*RATING_COLUMNS, "event_id").dropna(
        subset=RATING_COLUMNS
    )
    return latest_per_key(complete_df, PAIR_KEYS, _RECENCY_ORDER)


def superseding_ratings(target_table: Table, events_df: DataFrame) -> DataFrame:
    """Return the events to upsert into a table of :func:`current_ratings`, each with its ``replaced_rating`` if any."""
    incoming = Lookup.computed(current_ratings(events_df), *PAIR_KEYS)
    existing_df = _stored(target_table, incoming).select(
        *PAIR_KEYS, F.struct(*_RECENCY_ORDER).alias("_rival")
    )
    is_newer = F.col("_rival").isNull() | (F.struct(*_RECENCY_ORDER) > F.col("_rival"))
    upserts_df = incoming.frame.join(existing_df, list(PAIR_KEYS), "left").where(
        is_newer
    )
    return upserts_df.withColumn("replaced_rating", F.col("_rival.rating")).drop(
        "_rival"
    )


def increment_totals(totals_table: Table, deltas_df: DataFrame, key: str) -> DataFrame:
    """Return new totals for the keys in ``deltas_df``, summing its other columns. Both inputs have one row per key."""
    incoming = Lookup.computed(deltas_df, key)
    combined_df = _stored(totals_table, incoming).union(incoming.frame)
    return combined_df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in deltas_df.columns if name != key]
    )


def classify_catalogue_changes(
    catalogue_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return each item's last entry by ``line_no``, with its ``action``: ``inserted``, ``updated`` or ``same``."""
    attributes = F.struct("title", "genres")
    existing_df = catalogue_df.select("item_id", attributes.alias("_stored"))
    action = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(attributes == F.col("_stored"), "same")
        .otherwise("updated")
    )
    joined_df = latest_per_key(incoming_df, ["item_id"], ["line_no"]).join(
        existing_df, "item_id", "left"
    )
    return joined_df.select("item_id", "title", "genres", action.alias("action"))


def _stored(table: Table, incoming: Lookup) -> DataFrame:
    """Return the stored rows matching the incoming keys, or an empty DataFrame if the table does not exist yet."""
    return (
        table.matching(incoming).select(*incoming.frame.columns)
        if table.exists()
        else incoming.frame.limit(0)
    )
