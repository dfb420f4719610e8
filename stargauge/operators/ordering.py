"""Row numbering, running totals, quantiles and top-k selection without shuffling a whole group to one task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.numeric import array_literal, or_zero
from stargauge.operators.blocks import balanced_block_id
from stargauge.operators.joins import join_within
from stargauge.operators.materialize import materialize
from stargauge.session import with_settings

SLICE = "_slice"

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33
# Checkpointing an adaptive plan loses its partitioning, and by default joins ignore partitioning on a key subset.
_PRESERVE_PARTITIONING_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number. ``order_by`` must define a total order.

    Rows are range-partitioned and numbered locally, then offset by the row count of the preceding partitions.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    sliced = numbered.withColumn(
        SLICE, F.expr(f"int(shiftright(`{output_col}`, {_ROW_BITS}))")
    )
    with_offsets = _add_global_offsets(
        sliced, sliced.groupBy(SLICE).agg(F.count("*").alias("_rows"))
    )
    return with_offsets.select(
        *df.columns,
        F.expr(f"1 + _rows_before + (`{output_col}` & {2**_ROW_BITS - 1})").alias(
            output_col
        ),
    )


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (ascending, nulls last), with a 1-based ``position``."""
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    return (
        df.orderBy(*sort_cols)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*")
    )


def slice_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and store the partition ID in ``SLICE``, for use by :func:`running_totals`."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def slice_and_repartition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like :func:`slice_by_range`, with one extra shuffle so that :func:`running_totals` never reshuffles the rows.

    The partitioning survives checkpoints. The result uses a separate session with adaptive execution disabled.
    """
    sliced = slice_by_range(df, order_by)
    n_slices = max(sliced.rdd.getNumPartitions(), 1)
    sliced = sliced.withColumn(
        SLICE, balanced_block_id(df.sparkSession, F.col(SLICE), n_slices)
    )
    settings = _PRESERVE_PARTITIONING_SETTINGS | {
        "spark.sql.shuffle.partitions": str(n_slices)
    }
    return materialize(with_settings(sliced, settings).repartition(n_slices, SLICE))


def running_totals(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's sum over the group's preceding rows (``<name>_before``) and its group total (``<name>_all``).

    ``sliced`` must come from :func:`slice_by_range` with a matching order. The window runs within each slice of a
    group and is offset by the totals of earlier slices, so no task processes more than a slice's worth of rows.
    """
    totals = sliced.groupBy(*group_by, SLICE).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    with_offsets = (
        _add_group_offsets(sliced, totals, group_by)
        if group_by
        else _add_global_offsets(sliced, totals)
    )
    slice_window = (
        Window.partitionBy(*group_by, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{name}_before": or_zero(f"{name}_before")
        + or_zero(F.sum(value).over(slice_window))
        for name, value in values.items()
    }
    return with_offsets.withColumns(prefix_sums)


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values.

    Returns the ``group_by`` columns, ``n`` and a ``quantiles`` array. ``weight`` names an optional column of
    frequency weights. Values stay distributed, whereas Spark's built-in ``percentile`` holds all distinct values
    of a group in one task.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    value_counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(*group_by, column)
        .agg(row_count.alias("_rows"))
    )
    ranked = running_totals(
        slice_by_range(value_counts, [*group_by, column]),
        group_by,
        [column],
        {"_rows": F.col("_rows")},
    )

    def value_at_rank_sql(rank: str) -> str:
        return f"max(if(_rows_before <= {rank}, double(`{column}`), NULL))"

    def quantile_sql(probability: float) -> str:
        rank = f"{float(probability)!r}D * (_rows_all - 1)"
        lower = value_at_rank_sql(f"floor({rank})")
        upper = value_at_rank_sql(f"ceil({rank})")
        return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"

    return ranked.groupBy(*group_by).agg(
        or_zero(F.sum("_rows")).alias("n"),
        F.expr(f"array({', '.join(map(quantile_sql, probabilities))})").alias(
            "quantiles"
        ),
    )


def _add_global_offsets(sliced: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the sum of the preceding slices and the grand total to each row.

    ``totals`` has only one row per partition, so it is collected to the driver.
    """
    slice_rows, offset_cols = totals.collect(), {}
    for name, dtype in totals.drop(SLICE).dtypes:
        slice_totals = Counter({row[SLICE]: row[name] or 0 for row in slice_rows})
        *offsets, grand_total = accumulate(
            (slice_totals[i] for i in range(max(slice_totals, default=0) + 1)),
            initial=0,
        )
        offset_cols |= {
            f"{name}_before": array_literal(offsets, dtype)[F.col(SLICE)],
            f"{name}_all": F.lit(grand_total).cast(dtype),
        }
    return sliced.withColumns(offset_cols)


def _add_group_offsets(
    sliced: DataFrame, totals: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Add slice offsets and totals per group, using a join because the number of groups is unbounded."""
    group_window = Window.partitionBy(*group_by)
    frames = {
        "before": group_window.orderBy(SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "all": group_window,
    }
    value_cols = totals.drop(*group_by, SLICE).columns
    sums = [
        F.sum(name).over(frame).alias(f"{name}_{suffix}")
        for name in value_cols
        for suffix, frame in frames.items()
    ]
    return join_within(
        SLICE, sliced, totals.select(*group_by, SLICE, *sums), group_by, "inner"
    )
