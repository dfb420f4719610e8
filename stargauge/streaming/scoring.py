"""Model serving, monitoring and online updates over streams of requests and ratings.

Effects are looked up per micro-batch rather than with a stream-static join. This filters a large model down to the
batch's keys instead of shuffling it, and detects hot keys in each batch even if they were not seen during training.
``catalogue`` is a lookup of each item's ``release_year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stargauge.functions.dates import WEEK_SECONDS
from stargauge.functions.numeric import double_literal, root_mean
from stargauge.models.bias import BiasModel, filter_labelled, regularized_mean
from stargauge.models.online import OnlineModel, predict_and_update
from stargauge.operators.features import with_week
from stargauge.operators.lookup import Lookup, attach, semi_join
from stargauge.operators.materialize import materialize, materialize_with
from stargauge.operators.merges import increment_totals
from stargauge.operators.skew import HotKeys
from stargauge.sources.store import Table
from stargauge.sources.tables import RATING_COLUMNS
from stargauge.streaming.admission import FileStreamSource, start_ordered_query
from stargauge.streaming.runner import (
    deduplicate_events,
    is_batch_uncommitted,
    start_query,
    start_upserts,
)

_LOGGED_SECOND_EXPR = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', logged_at)"
_LOGGED_WEEK_EXPR = f"{_LOGGED_SECOND_EXPR} DIV {WEEK_SECONDS}"


def start_scoring(
    requests: DataFrame,
    model: BiasModel,
    catalogue: Lookup,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append ``request_id, prediction, n_missing`` to the ``answers`` table. Missing effects are treated as zero."""
    table = Table(requests.sparkSession, f"{output_dir}/answers")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(table, batch_id):
            scored_df = _predict(model, _with_model_keys(batch_df, catalogue))
            table.append(
                scored_df.selectExpr(
                    "request_id", "fallback AS prediction", "n_missing"
                ),
                batch_id=batch_id,
            )

    return start_query(requests, table, process_batch, every)


def start_error_monitor(
    feed: DataFrame,
    model: BiasModel,
    catalogue: Lookup,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``weekly_error`` table for a frozen model: ``week, n, n_cold, bias, rmse`` and running totals."""
    table = Table(feed.sparkSession, f"{output_dir}/weekly_error")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_uncommitted(table, batch_id):
            return
        error = F.col("rating") - F.col("fallback")
        n = F.col("n")
        scored_df = _predict(model, _with_model_keys(batch_df, catalogue))
        increments_df = scored_df.groupBy("week").agg(
            F.count("*").alias("n"),
            F.count_if(F.col("n_missing") > 0).alias("n_cold"),
            F.sum(error).alias("total"),
            F.sum(error * error).alias("squares"),
        )
        totals_df = increment_totals(table, increments_df, "week")
        metrics_df = totals_df.withColumns(
            {"bias": F.col("total") / n, "rmse": root_mean(F.col("squares"), n)}
        )
        table.upsert(metrics_df, ["week"], batch_id=batch_id)

    events = filter_labelled(feed.select("event_id", *RATING_COLUMNS)).dropna(
        subset="ts"
    )
    return start_query(deduplicate_events(events), table, process_batch, every)


def start_user_effects(
    feed: DataFrame,
    history: DataFrame,
    model: BiasModel,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``user_effects`` table on top of a frozen item ``model``: ``user_id, n, n_events, total, effect``.

    Per-user totals are kept in Spark's state store, so each batch reads and writes only its own users. Totals from
    ``history`` are persisted on the first run and seed the state through a second stream.
    """
    spark = feed.sparkSession
    effect = regularized_mean(F.col("total"), F.col("n"), double_literal(model.lam))
    table = Table(spark, f"{output_dir}/user_effects")
    history_table = Table(spark, f"{output_dir}/user_history")
    hot_keys = HotKeys(history)
    sum_aggs = [F.sum(name).alias(name) for name in ("n", "n_events", "total")]

    def compute_residuals(ratings: DataFrame, n_events: int) -> DataFrame:
        scored_df = model.predict(filter_labelled(ratings), hot_keys=hot_keys)
        return scored_df.selectExpr(
            "user_id",
            "1L AS n",
            f"{n_events}L AS n_events",
            "rating - fallback AS total",
        )

    if not history_table.exists():
        history_table.replace(
            compute_residuals(history, 0).groupBy("user_id").agg(*sum_aggs)
        )
    residuals_df = compute_residuals(
        deduplicate_events(feed.select("event_id", "user_id", "item_id", "rating")), 1
    )
    totals_df = (
        residuals_df.union(history_table.read_as_stream())
        .groupBy("user_id")
        .agg(*sum_aggs)
    )
    return start_upserts(
        totals_df.withColumn("effect", effect), table, "user_id", every
    )


def start_online_model(
    source: FileStreamSource,
    model_path: str,
    catalogue: Lookup,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Predict each rating from all preceding events, then use it to update the model at ``model_path``.

    Predictions are appended to the ``online_predictions`` table. Events are ordered by the modification time and path
    of the first file that contains them, then by ``logged_at`` and ``event_id``. Batches follow the same order, so the
    results do not depend on the batch size.
    """
    model = OnlineModel(source.spark, model_path)
    predictions = Table(
        source.spark, f"{output_dir}/online_predictions", _LOGGED_WEEK_EXPR, gather=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Predictions are computed from the stored model, so the model must be committed last.
        if not is_batch_uncommitted(model.table, batch_id):
            return
        record = F.struct("delivery", *batch_df.drop("delivery").columns)
        events = (
            filter_labelled(batch_df)
            .groupBy("event_id")
            .agg(F.min(record).alias("copy"))
            .select("copy.*")
        )
        events, metrics = materialize_with(
            events, latest=F.max(F.expr(_LOGGED_SECOND_EXPR))
        )
        latest_logged = model.table.properties.get("latest_logged")
        if latest_logged is not None:
            events = _filter_unprocessed_events(
                events, predictions, batch_id, latest_logged
            )

        events = _with_model_keys(events, catalogue)
        scored_df, updates = predict_and_update(
            model.part_for(events), events, ["delivery", "logged_at", "event_id"]
        )
        if is_batch_uncommitted(predictions, batch_id):
            scored_df = scored_df.select(
                "event_id", *RATING_COLUMNS, "prediction", "logged_at"
            )
            predictions.append(
                scored_df.withColumn("batch_id", F.lit(batch_id)), batch_id=batch_id
            )
        latest_logged = max(
            (ts for ts in (latest_logged, metrics["latest"]) if ts is not None),
            default=None,
        )
        model.update(updates, batch_id=batch_id, latest_logged=latest_logged)

    return start_ordered_query(source, predictions, process_batch, every)


def _filter_unprocessed_events(
    events: DataFrame, predictions: Table, batch_id: int, latest_logged: int
) -> DataFrame:
    """Drop events that were already processed in an earlier batch.

    Duplicates have the same ``logged_at``, so only events at or before the ``latest_logged`` high-water mark (in epoch
    seconds) can be duplicates. Only the prediction partitions for those events' weeks are scanned.
    """
    candidates_df = events.where(f"{_LOGGED_SECOND_EXPR} <= {latest_logged}")
    weeks = candidates_df.agg(
        F.collect_set(F.expr(_LOGGED_WEEK_EXPR).cast("string"))
    ).first()[0]
    if not weeks:
        return events
    processed_df = (
        predictions.read_folders(weeks)
        .where(F.col("batch_id") < batch_id)
        .select("event_id")
    )
    duplicates = semi_join(
        processed_df,
        Lookup.stored(candidates_df.select("event_id"), "event_id"),
        skewed=False,
    )
    duplicates = Lookup.computed(
        duplicates.withColumn("_is_copy", F.lit(True)), "event_id"
    )
    return materialize(
        attach(events, duplicates, skewed=False)
        .where("_is_copy IS NULL")
        .drop("_is_copy")
    )


def _with_model_keys(batch_df: DataFrame, catalogue: Lookup) -> DataFrame:
    return attach(with_week(batch_df), catalogue.restricted_to(batch_df))


def _predict(model: BiasModel, batch_df: DataFrame) -> DataFrame:
    return model.restricted_to(batch_df).predict(batch_df)
