"""Materialize DataFrames to shared storage that survives executor loss."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from stargauge.session import shared_dir
from stargauge.sources.files import Folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory to truncate its lineage and avoid recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a temporary Parquet table that lasts until the application ends.

    This has more setup overhead, but is several times smaller and faster to read. Use it for rating-log-sized tables.
    """
    spark = df.sparkSession
    path = Folder(spark, shared_dir(spark)).new_scratch_folder()
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with(
    df: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` using ``keep``, and collect ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return keep(observed_df), observation.get
