"""Approximate aggregations using fixed-size sketches, avoiding the full shuffle of exact distinct counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stargauge.functions.dates import WEEK_SECONDS
from stargauge.functions.numeric import or_zero
from stargauge.operators.features import with_week

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def estimate_matrix_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with exact ``n_rows`` and estimated ``n_users``, ``n_items``, ``n_pairs`` and ``density``."""
    user, item = F.col("user_id"), F.col("item_id")
    sketch_inputs = {
        "n_users": user,
        "n_items": item,
        "n_pairs": F.when(user.isNotNull() & item.isNotNull(), F.xxhash64(user, item)),
    }
    partial = _group_for_partial_merge(ratings).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(value, _REGISTER_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    merged = partial.agg(
        or_zero(F.sum("n_rows")).alias("n_rows"),
        *[
            _estimate_cardinality(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ],
    )
    return merged.withColumn(
        "density", F.expr("try_divide(n_pairs, double(n_users) * n_items)")
    )


def estimate_weekly_users(ratings: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct users.

    Returns ``week``, the row count ``n``, ``users_week``, ``users_four_weeks`` and ``users_so_far``.
    One sketch is built per week, so the windows only merge about 52 sketches per year.
    """
    weekly_sketches = (
        with_week(ratings.dropna(subset=["ts", "user_id"]))
        .groupBy("week")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
        )
    )
    by_week = Window.orderBy(F.unix_seconds("week"))
    rolling_window = by_week.rangeBetween(-3 * WEEK_SECONDS, 0)
    cumulative_window = by_week.rangeBetween(Window.unboundedPreceding, 0)
    return weekly_sketches.select(
        "week",
        "n",
        _estimate_cardinality(F.col("users")).alias("users_week"),
        _estimate_cardinality(F.hll_union_agg("users").over(rolling_window)).alias(
            "users_four_weeks"
        ),
        _estimate_cardinality(F.hll_union_agg("users").over(cumulative_window)).alias(
            "users_so_far"
        ),
    )


def approximate_quantiles(
    df: DataFrame, group_by: str, column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return the approximate quantile ``value`` and exact non-null count ``n`` per group and probability ``p``."""
    probability_array = F.lit(list(probabilities))
    groups = df.groupBy(group_by).agg(
        F.count(column).alias("n"),
        F.percentile_approx(column, probability_array, _QUANTILE_ACCURACY).alias(
            "values"
        ),
    )
    exploded = groups.select(
        group_by, "n", F.posexplode("values").alias("index", "value")
    )
    return exploded.select(
        group_by, probability_array[F.col("index")].alias("p"), "n", "value"
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, str], min_support: float = 0.01
) -> DataFrame:
    """Return ``kind, id, n`` for each non-null value that occurs in at least a ``min_support`` fraction of rows.

    ``keys`` maps each kind to its column. Counts come from a frequent-items sketch and are overestimated by
    less than ``min_support / 4`` of the row count, so values slightly below the threshold may also be returned.
    """
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(16 / min_support)
    partial = _group_for_partial_merge(df).agg(
        F.count("*").alias("n_rows"),
        *[
            F.expr(f"approx_top_k_accumulate(`{key}`, {max_tracked})").alias(key)
            for key in keys.values()
        ],
    )
    estimates = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.expr(f"approx_top_k_estimate(`{key}`, {k})").alias("found"),
        )
        for kind, key in keys.items()
    ]
    # Group by a constant so that empty input produces no rows, since there would be no sketch to read.
    merged = partial.groupBy(F.lit("all")).agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            F.expr(f"approx_top_k_combine(`{key}`, {max_tracked})").alias(key)
            for key in keys.values()
        ],
    )
    per_kind = merged.select("n_rows", F.inline(F.array(*estimates)))
    counts = per_kind.select("kind", F.inline("found").alias("id", "n"), "n_rows")
    return counts.where(
        F.col("id").isNotNull() & (F.col("n") / F.col("n_rows") >= min_support)
    ).drop("n_rows")


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows for a two-stage merge, so that no task receives a sketch from every partition of a large scan."""
    return df.withColumn("_merger", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_merger"
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on input order. A self-union makes it order-independent.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
