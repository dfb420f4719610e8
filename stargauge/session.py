"""SparkSession helpers and the session configuration used by the library."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.stargauge.broadcastBytes"
TASK_ROWS = "spark.stargauge.taskRows"

_CONCURRENT_JOBS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(app_name: str = "stargauge") -> SparkSession:
    """Get or create a SparkSession for the CLI. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Observed metrics arrive as listener events, which are dropped if a large job fills the queue.
        .config("spark.scheduler.listenerbus.eventqueue.capacity", "200000")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast.

    Defaults to 64 MiB, or to a nominal 64 KiB if automatic broadcast joins are disabled.
    """
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return int(
        spark.conf.get(
            BROADCAST_BYTES, str(64 << 10 if auto_broadcast_disabled else 64 << 20)
        )
    )


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may generate or hold before the group is split."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a clone of its session with the given SQL config overrides. The original session is unchanged.

    The overrides apply to DataFrames derived from the result, provided it is on the left side of any join or union.
    """
    return bind_to_session(df, clone_session(df.sparkSession, settings))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply the given SQL config overrides."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return a DataFrame with the same logical plan as ``df``, bound to ``spark`` and its configuration."""
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configuring it for ``DataFrame.checkpoint`` if needed.

    On a cluster it must be set in ``spark.checkpoint.dir``. A local session without that setting falls back to a
    temporary directory, which is removed on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    checkpoint_dir = sc.getCheckpointDir()
    if not folder:
        if checkpoint_dir:
            return posixpath.dirname(checkpoint_dir)
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="stargauge-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    # Spark checkpoints to a subdirectory of the path configured at startup and does not pick up later changes.
    if not checkpoint_dir or not posixpath.dirname(checkpoint_dir).endswith(
        posixpath.normpath(urlparse(folder).path)
    ):
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared directory."""
    return (
        output_dir
        or f"{shared_dir(spark).rstrip('/')}/stargauge/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so one job's last tasks overlap with the start of the next."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
