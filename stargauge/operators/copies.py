"""Collapse duplicate rows into counts and expand them again, even when one row has billions of copies."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.materialize import materialize_with, spool
from stargauge.session import shuffle_partitions, task_rows

COPIES = "_copies"


def count_duplicates(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct rows with their counts in ``COPIES``, and the maximum count."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))
    counts_df, metrics = materialize_with(counts_df, spool, most=F.max(COPIES))
    return counts_df, metrics["most"] or 0


def repeat_rows(
    df: DataFrame, count_column: str, max_count: int, index_column: str
) -> DataFrame:
    """Repeat each row ``count_column`` times (1 to ``max_count``), numbering the copies in ``index_column``.

    Large counts are split into chunks, which are repartitioned across the cluster before they are exploded.
    """
    spark = df.sparkSession
    count = F.col(count_column)
    chunk_size = max(task_rows(spark), math.isqrt(max_count))
    unchunked_df = df.where(count <= chunk_size).withColumn(
        index_column, F.explode(F.sequence(F.lit(1), count))
    )
    if max_count <= chunk_size:
        return unchunked_df
    chunks_df = df.where(count > chunk_size).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size)))
    )
    indices = F.sequence("_first", F.least(F.col("_first") + (chunk_size - 1), count))
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(spark), *chunks_df.columns
    )
    return unchunked_df.unionByName(
        repartitioned_df.withColumn(index_column, F.explode(indices)).drop("_first")
    )


def expand_with_random_keys(
    counts_df: DataFrame,
    max_count: int,
    columns: Sequence[str],
    seed: int,
    key_column: str,
) -> DataFrame:
    """Expand the output of :func:`count_duplicates`, assigning each row a pseudo-random 64-bit key.

    The key depends on the seed, the row's ``columns`` and its copy index. Duplicates therefore get independent keys,
    and the result is deterministic regardless of row order, partitioning or task retries.
    """
    # xxhash64 skips nulls, so (null, 5) and (5, null) would collide without the null flags.
    hash_inputs = [f"`{column}`, `{column}` IS NULL" for column in columns]
    random_key = F.expr(
        f"xxhash64({int(seed)}L, {', '.join(hash_inputs)}, `{key_column}`)"
    )
    return (
        repeat_rows(counts_df, COPIES, max_count, key_column)
        .withColumn(key_column, random_key)
        .drop(COPIES)
    )
