"""Content-based rating estimates for cold-start movies, using only their catalogue metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.text import genre_list, release_year
from stargauge.operators.linear import solve
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import materialize
from stargauge.operators.ordering import with_position

INTERCEPT = "intercept"


def with_item_features(items: DataFrame) -> DataFrame:
    """Add a ``features`` array with the intercept, the release decade (or ``unknown``) and each genre."""
    decade = (F.floor(release_year(F.col("title")) / 10) * 10).cast("string")
    base_features = F.array(
        F.lit(INTERCEPT),
        F.concat(F.lit("decade:"), F.coalesce(decade, F.lit("unknown"))),
    )
    genre_features = F.transform(
        genre_list(F.col("genres")), lambda genre: F.concat(F.lit("genre:"), genre)
    )
    return items.withColumn("features", F.concat(base_features, genre_features))


def fit_feature_weights(
    items: DataFrame, label_col: str, penalty: float = 5.0
) -> DataFrame:
    """Fit a ridge regression with the given L2 ``penalty`` and return ``feature, weight``.

    Unlabelled items are dropped, and the intercept is not penalised. The result is empty if no item has a label.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, not {penalty}.")
    # Pre-aggregate items with identical features before building the normal equations.
    grouped_items = items.select("features", label_col).dropna().groupBy("features")
    exploded_df = grouped_items.agg(
        F.count("*").alias("n"), F.sum(label_col).alias("total")
    ).withColumn("feature", F.explode("features"))
    pairs = exploded_df.withColumn("other", F.explode("features")).groupBy(
        "feature", "other"
    )
    pairs = materialize(pairs.agg(F.sum("n").alias("n"), F.sum("total").alias("total")))

    # Sort by frequency: frequent features co-occur most, and the solver is fastest when they are adjacent.
    features = with_position(pairs.where("feature = other"), [F.desc("n"), "feature"])
    features = features.selectExpr("feature", "position - 1 AS row", "total AS value")
    row_lookup = Lookup.stored(features.drop("value"), "feature")
    column_lookup = Lookup(
        row_lookup.frame.toDF("other", "column"), ("other",), row_lookup.n_bytes
    )
    is_penalised = (F.col("feature") == F.col("other")) & (
        F.col("feature") != INTERCEPT
    )
    entry = (F.col("n") + F.when(is_penalised, float(penalty)).otherwise(0.0)).alias(
        "entry"
    )
    weights = solve(
        attach(pairs, row_lookup, column_lookup).select("row", "column", entry),
        features.select("row", "value"),
    )
    return (
        weights.toDF("row", "weight")
        .join(row_lookup.frame, "row")
        .select("feature", "weight")
    )


def estimate_from_features(items: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``features`` with ``estimate``, their total weight. Items must be distinct; unknown features are ignored."""
    group_columns = [name for name in items.columns if name != "features"]
    weighted_df = attach(
        items.select(*group_columns, F.explode("features").alias("feature")),
        Lookup.stored(weights, "feature"),
    )
    return weighted_df.groupBy(*group_columns).agg(F.sum("weight").alias("estimate"))
