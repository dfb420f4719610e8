"""Label served predictions with the ratings that followed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stargauge.functions.dates import WEEK_SECONDS
from stargauge.operators.joins import union_with_label
from stargauge.operators.lookup import Lookup, semi_join
from stargauge.operators.materialize import materialize
from stargauge.operators.merges import PAIR_KEYS
from stargauge.operators.outcomes import MATCH_COLUMNS, match_first_ratings, time_bucket
from stargauge.sources.store import Table
from stargauge.streaming.runner import is_batch_uncommitted, start_query


def start_request_outcomes(
    requests: DataFrame,
    feed: DataFrame,
    output_dir: str,
    window_seconds: int = WEEK_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``outcomes`` table: the earliest rating within ``window_seconds`` after each request.

    Either side can arrive arbitrarily late, and a late rating can replace an earlier match. A stream-stream join
    would need unbounded state and emit every matching pair. Instead, both sides are appended to a ``timeline``
    table partitioned by side and time bucket. Each batch scans only the request partitions that its ratings could
    match, then the rating partitions that its own requests or the retrieved ones could match.
    """
    spark = feed.sparkSession
    timeline = Table(spark, f"{output_dir}/timeline", "shelf")
    outcomes = Table(spark, f"{output_dir}/outcomes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(outcomes, batch_id):
            requests_df = batch_df.dropna(subset="request_id")
            ratings_df = batch_df.dropna(subset="event_id")
            if timeline.exists():
                requests_df = requests_df.unionByName(
                    _read_matching_rows(timeline, ratings_df, "request", [-1, 0])
                )
                ratings_df = ratings_df.unionByName(
                    _read_matching_rows(timeline, requests_df, "rating", [0, 1])
                )
            outcomes.upsert(
                match_first_ratings(requests_df, ratings_df, window_seconds),
                ["request_id"],
                batch_id=batch_id,
            )
        if is_batch_uncommitted(timeline, batch_id):
            timeline.append(batch_df.hint("rebalance", "shelf"), batch_id=batch_id)

    events = feed.select(*MATCH_COLUMNS, "event_id", "rating").dropna(subset="rating")
    combined_df = union_with_label(
        {"request": requests.select(*MATCH_COLUMNS, "request_id"), "rating": events},
        "side",
    ).dropna(subset=MATCH_COLUMNS)
    combined_df = combined_df.withColumn(
        "period", time_bucket(F.col("ts"), window_seconds)
    )
    return start_query(
        combined_df.withColumn("shelf", _shelf(F.col("side"), F.col("period"))),
        outcomes,
        process_batch,
        every,
    )


def _shelf(side: Column, period: Column) -> Column:
    return F.concat_ws("_", side, period)


def _read_matching_rows(
    timeline: Table, df: DataFrame, side: str, period_offsets: list[int]
) -> DataFrame:
    """Read the stored rows of ``side`` that match ``df`` on user and item, at the given time bucket offsets."""
    keys_df = df.withColumn("step", F.explode(F.lit(period_offsets)))
    keys_df = keys_df.select(
        *PAIR_KEYS, _shelf(F.lit(side), F.expr("period + step")).alias("shelf")
    )
    key_lookup = Lookup.computed(keys_df.distinct(), *PAIR_KEYS, "shelf")
    partition_values = key_lookup.frame.agg(F.collect_set("shelf")).first()[0]
    return materialize(semi_join(timeline.read_folders(partition_values), key_lookup))
