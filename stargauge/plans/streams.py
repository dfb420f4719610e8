"""Jobs that run a streaming query over all available input and return its output table.

A rerun with the same ``output_dir`` processes only new files. Different jobs may share an output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stargauge.models.bias import DEFAULT_LAM
from stargauge.models.terms import ITEM
from stargauge.operators.lookup import Lookup
from stargauge.plans.inputs import Inputs
from stargauge.session import output_folder
from stargauge.sources.store import Table
from stargauge.sources.tables import read_table, stream_table
from stargauge.streaming import ingest, outcomes, scoring, summaries
from stargauge.streaming.admission import FileStreamSource


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw rating lines into a typed table and quarantine malformed lines."""
    folder = output_folder(spark, output_dir, "stream_ingest_lines")
    query = ingest.start_ingest(stream_table(spark, data_dir, "rating_lines"), folder)
    return _finish(spark, query, f"{folder}/ratings")


def stream_weekly_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mean rating per week."""
    folder = output_folder(spark, output_dir, "stream_weekly_mean")
    query = summaries.start_weekly_mean(_read_rating_feed(spark, data_dir), folder)
    return _finish(spark, query, f"{folder}/weekly_mean")


def stream_most_rated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten titles per week by rating count."""
    folder = output_folder(spark, output_dir, "stream_most_rated")
    query = summaries.start_weekly_chart(
        _read_rating_feed(spark, data_dir),
        read_table(spark, data_dir, "movies"),
        folder,
    )
    return _finish(spark, query, f"{folder}/chart")


def stream_current_item_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mean rating per movie, using only each user's latest rating."""
    folder = output_folder(spark, output_dir, "stream_current_item_means")
    query = summaries.start_current_item_means(
        _read_rating_feed(spark, data_dir), folder
    )
    return _finish(spark, query, f"{folder}/item_means").drop("total")


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Update user effects from the feed with the global mean and movie effects fixed. Return the updated users."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir, "stream_user_effects")
    model = inputs.stored_model(f"{folder}/item_model", [ITEM], lam)
    query = scoring.start_user_effects(
        _read_rating_feed(spark, data_dir), inputs.train, model, folder
    )
    return (
        _finish(spark, query, f"{folder}/user_effects")
        .where("n_events > 0")
        .select("user_id", "n", "effect")
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Score incoming prediction requests with the stored model."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir, "stream_score_requests")
    model = inputs.stored_model(f"{folder}/model", lam=lam)
    query = scoring.start_scoring(
        stream_table(spark, data_dir, "score_requests"), model, _years(inputs), folder
    )
    return _finish(spark, query, f"{folder}/answers")


def stream_weekly_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Monitor a frozen model's weekly error on incoming ratings to detect when it needs retraining."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir, "stream_weekly_error")
    model = inputs.stored_model(f"{folder}/model", lam=lam)
    query = scoring.start_error_monitor(
        _read_rating_feed(spark, data_dir), model, _years(inputs), folder
    )
    return _finish(spark, query, f"{folder}/weekly_error").drop("total", "squares")


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each prediction request to the first rating for the same user and movie within the next seven days."""
    folder = output_folder(spark, output_dir, "stream_request_outcomes")
    requests = stream_table(spark, data_dir, "score_requests")
    query = outcomes.start_request_outcomes(
        requests, _read_rating_feed(spark, data_dir), folder
    )
    return _finish(spark, query, f"{folder}/outcomes")


def stream_online_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Predict each incoming rating with the current model, then use it to update the mean and all four effects."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir, "stream_online_model")
    model_path = inputs.publish_once(f"{folder}/online_model", lam=lam)
    feed = FileStreamSource.of_table(spark, data_dir, "rating_feed")
    query = scoring.start_online_model(feed, model_path, _years(inputs), folder)
    return _finish(spark, query, f"{folder}/online_predictions").drop(
        "logged_at", "batch_id"
    )


def _read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed")


def _years(inputs: Inputs) -> Lookup:
    return Lookup.computed(inputs.years, ITEM.key)


def _finish(spark: SparkSession, query: StreamingQuery, table_path: str) -> DataFrame:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Table(spark, table_path).read()
