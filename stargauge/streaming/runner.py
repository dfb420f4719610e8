"""Shared streaming query utilities: checkpointing, on-disk state and idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from stargauge.operators.materialize import materialize
from stargauge.sources.store import Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATEFUL_CORRECTNESS_CHECK_KEY = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)
_QUERY_START_LOCK = Lock()


def start_query(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The checkpoint is stored inside the target ``table``, so multiple queries can share an output directory. Spark may
    replay the last batch on restart, so ``process_batch`` must guard each write with :func:`is_batch_uncommitted`.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its state exactly once, no matter how often the handler reads it.
        # The union moves it out of the query's cloned session, where adaptive query execution is disabled.
        empty_df = spark.createDataFrame(
            to_arrow_schema(batch_df.schema).empty_table(), batch_df.schema
        )
        process_batch(empty_df.union(materialize(batch_df)), batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _state_config_defaults(spark):
        return writer.foreachBatch(on_batch).start()


def is_batch_uncommitted(table: Table, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to the table. Writers must commit ``batch_id`` with their data."""
    last_batch_id = table.properties.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream, whose saved progress must have been lost."
        )
    return last_batch_id < batch_id


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Duplicates can be arbitrarily late, so there is no watermark and state is unbounded.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas an aggregation combines them
    map-side. An event is new if its state holds no timestamp from an earlier batch.
    """
    value_aggs = [F.min(name).alias(name) for name in feed.drop("event_id").columns]
    grouped = feed.withColumn("_batch", F.current_timestamp()).groupBy("event_id")
    return (
        grouped.agg(*value_aggs, (F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def track_max_increases(
    feed: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Emit a key's ``new`` and ``old`` maximum ``value`` whenever a batch increases it. ``old`` is initially null.

    A streaming aggregation emits a key once per batch, but without its previous value. So a second aggregation counts
    those updates, and a third keeps the maxima of the odd and even updates, which are the last two values. All three
    keep one fixed-size state entry per key and share one shuffle, with hot keys combined map-side.
    """
    max_df = feed.groupBy(*keys).agg(F.max(value).alias("_value"))
    updates_df = max_df.groupBy(*keys).agg(
        F.max("_value").alias("_value"), (F.count("*") % 2).alias("_parity")
    )
    last_two_df = updates_df.groupBy(*keys).agg(
        F.expr("max(_value) FILTER (WHERE _parity = 1) AS _odd"),
        F.expr("max(_value) FILTER (WHERE _parity = 0) AS _even"),
    )
    old = F.when(F.isnotnull("_even"), F.least("_odd", "_even")).alias("old")
    return last_two_df.where("_odd IS DISTINCT FROM _even").select(
        *keys, F.greatest("_odd", "_even").alias("new"), old
    )


def start_upserts(
    stream_df: DataFrame, table: Table, key: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table. Spark holds the state, so batches need not read the table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(table, batch_id):
            table.upsert(batch_df, [key], batch_id=batch_id)

    return start_query(stream_df, table, process_batch, every)


@contextmanager
def _state_config_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults, which a query captures at start. Session settings take precedence."""
    # State grows with the number of events, so keep it on disk rather than on the executor heap.
    defaults = {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
    # Spark's correctness check rejects chained aggregations, but ours expect updates and never drop late rows.
    defaults[_STATEFUL_CORRECTNESS_CHECK_KEY] = "false"
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
