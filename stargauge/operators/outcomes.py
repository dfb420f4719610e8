"""Matching prediction requests with the ratings that followed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.dates import WEEK_SECONDS
from stargauge.operators.lookup import Lookup, attach

MATCH_COLUMNS = ("user_id", "item_id", "ts")


def time_bucket(ts: Column, max_wait_seconds: int) -> Column:
    """Return the index of the ``max_wait_seconds``-wide time bucket containing ``ts``.

    A matching rating falls in the same bucket as its request or in the next one.
    """
    return F.floor(ts / max_wait_seconds)


def match_first_ratings(
    requests: DataFrame, events: DataFrame, max_wait_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Match each request to its earliest rating within ``max_wait_seconds`` (a forward as-of join).

    Returns ``request_id, event_id, rating, wait_seconds``.

    A range join would pair every request with every rating of a hot user-item key. Instead, both are unioned and
    scanned once in reverse time order. Each window partition is limited by a time bucket and has at most one
    request and one rating per second, so its size is bounded regardless of data volume.
    """
    bucket = time_bucket(F.col("ts"), max_wait_seconds)
    ratings = (
        events.dropna(subset=[*MATCH_COLUMNS, "rating"])
        .groupBy(*MATCH_COLUMNS)
        .agg(
            F.min("event_id").alias("event_id"),
            F.min_by("rating", "event_id").alias("rating"),
        )
        .select(
            *MATCH_COLUMNS,
            F.explode(F.array(bucket, bucket - 1)).alias("period"),
            F.struct("ts", "event_id", "rating").alias("event"),
        )
    )
    requests = requests.select("request_id", *MATCH_COLUMNS).dropna(
        subset=MATCH_COLUMNS
    )
    request_keys = (
        requests.select(*MATCH_COLUMNS).distinct().withColumn("period", bucket)
    )

    reverse_time_window = (
        Window.partitionBy("user_id", "item_id", "period")
        .orderBy(F.desc("ts"), F.col("event").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        ratings.unionByName(request_keys, allowMissingColumns=True)
        .withColumn(
            "answer", F.last("event", ignorenulls=True).over(reverse_time_window)
        )
        .where(F.col("event").isNull())
        .selectExpr(
            *MATCH_COLUMNS,
            "answer.event_id",
            "answer.rating",
            "answer.ts - ts AS wait_seconds",
        )
        .where(F.col("wait_seconds") <= max_wait_seconds)
    )
    return (
        attach(requests, Lookup.computed(matches, *MATCH_COLUMNS))
        .dropna(subset="event_id")
        .drop(*MATCH_COLUMNS)
    )
