"""Streaming aggregations of the rating feed. Results stay correct with late and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stargauge.operators.features import with_week
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import materialize
from stargauge.operators.merges import PAIR_KEYS
from stargauge.operators.ordering import top_k
from stargauge.operators.summaries import weekly_mean
from stargauge.sources.store import Table
from stargauge.sources.tables import RATING_COLUMNS
from stargauge.streaming.runner import (
    deduplicate_events,
    is_batch_uncommitted,
    track_max_increases,
    start_query,
    start_upserts,
)


def start_weekly_mean(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``weekly_mean`` table: ``week, n, avg_rating``."""
    table = Table(feed.sparkSession, f"{output_dir}/weekly_mean")
    events = deduplicate_events(feed.select("event_id", "rating", "ts").dropna())
    return start_upserts(weekly_mean(events), table, "week", every)


def start_weekly_chart(
    feed: DataFrame,
    items: DataFrame,
    output_dir: str,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the table ``chart`` of each week's ``k`` most rated titles: ``week, position, item_id, title, n``.

    Counts only grow, so an item can be on the new chart only if it was on the old one or has just changed.
    """
    table = Table(feed.sparkSession, f"{output_dir}/chart")
    titles = Lookup.stored(items.select("item_id", "title"), "item_id")

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        if not is_batch_uncommitted(table, batch_id):
            return
        if table.exists():
            candidates_df = table.read().select(*counts_df.columns).union(counts_df)
            counts_df = candidates_df.groupBy("week", "item_id").agg(
                F.max("n").alias("n")
            )
        chart_df = materialize(top_k(counts_df, ["week"], [F.desc("n"), "item_id"], k))
        chart_df = attach(chart_df, titles.restricted_to(chart_df))
        table.replace(
            chart_df.select("week", "position", "item_id", "title", "n"),
            batch_id=batch_id,
        )

    events = with_week(
        deduplicate_events(feed.select("event_id", "item_id", "ts").dropna())
    )
    return start_query(
        events.groupBy("week", "item_id").agg(F.count("*").alias("n")),
        table,
        process_batch,
        every,
    )


def start_current_item_means(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``item_means`` table from each user's latest rating: ``item_id, n_users, total, avg_rating``.

    Spark keeps state per user-item pair, so a superseded rating can be subtracted from the total.
    Each batch reads and writes only the state for its own pairs and items, regardless of the history size.
    """
    table = Table(feed.sparkSession, f"{output_dir}/item_means")
    events = feed.select("event_id", *RATING_COLUMNS).dropna()
    changes_df = track_max_increases(
        events, PAIR_KEYS, F.struct("ts", "event_id", "rating")
    )
    totals_df = changes_df.groupBy("item_id").agg(
        F.expr("count_if(old IS NULL) AS n_users"),
        F.expr("sum(new.rating - coalesce(old.rating, 0)) AS total"),
    )
    return start_upserts(
        totals_df.withColumn("avg_rating", F.expr("total / n_users")),
        table,
        "item_id",
        every,
    )
