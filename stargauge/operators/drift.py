"""Check for drift and leakage between a training set and its holdout before evaluating a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import double_literal, is_finite, or_zero
from stargauge.operators.features import with_release_year, with_week
from stargauge.operators.joins import union_with_label
from stargauge.operators.lookup import Lookup, semi_join
from stargauge.operators.materialize import materialize_with, spool
from stargauge.operators.merges import PAIR_KEYS
from stargauge.session import clone_session, shuffle_partitions, with_settings
from stargauge.sources.tables import RATING_COLUMNS

# Nearly all rows are distinct, and each is over ten times larger in a task's hash table than in a file or a shuffle.
_SPLIT_BYTES = 8 << 20


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session, capping splits at about a million ratings. Use it to read :class:`SplitRowCounts` inputs."""
    max_bytes = min(
        _SPLIT_BYTES,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_bytes,
    }
    return clone_session(spark, {name: str(size) for name, size in settings.items()})


class SplitRowCounts:
    """Counts of each distinct row in a training set (``a``) and its holdout (``b``).

    Each set is scanned once, and the two are shuffled together once. Everything else rolls up from the stored counts:
    pairs from rows, users and movies from pairs, and years from movies. All rows are counted, and null is treated as a
    regular value. ``years`` supplies each item's ``release_year``; if omitted, it is parsed from the sets' titles.

    Shuffles use at least as many partitions as there are input splits, so no task aggregates much more than one split.
    """

    def __init__(
        self, train: DataFrame, holdout: DataFrame, years: DataFrame | None = None
    ):
        self._holdout = holdout
        self._years = years
        extra_columns = []
        if years is None:
            train = with_release_year(train)
            holdout = with_release_year(holdout)
            extra_columns = ["release_year"]
        columns = [*RATING_COLUMNS, *extra_columns]
        combined_df = train.selectExpr(*columns, "1 AS a", "0 AS b").union(
            holdout.selectExpr(*columns, "0", "1")
        )
        n_splits = max(combined_df.rdd.getNumPartitions(), 1)
        n_partitions = max(n_splits, shuffle_partitions(combined_df.sparkSession))
        combined_df = with_settings(
            combined_df,
            {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                    n_partitions
                )
            },
        )
        totals = {"train": or_zero(F.sum("a")), "holdout": or_zero(F.sum("b"))}
        self._rows, self.sizes = materialize_with(
            _sum_split_counts(combined_df, *columns), spool, **totals
        )

        valid_count = F.when(is_finite(F.col("rating")), F.col("a"))
        sums = F.sum(valid_count).alias("n"), F.sum(
            valid_count * F.col("rating")
        ).alias("total")
        # Range partitioning keeps a user's pairs together, so small tasks do not each shuffle a sum for every user.
        n_ranges = max(
            n_splits, combined_df.sparkSession.sparkContext.defaultParallelism
        )
        self._pairs = spool(
            _sum_split_counts(
                self._rows.repartitionByRange(n_ranges, *PAIR_KEYS),
                *PAIR_KEYS,
                *extra_columns,
                further=sums,
            )
        )

    @property
    def train_sums(self) -> DataFrame:
        """The count and sum of training ratings per user-item pair, as ``user_id, item_id, n, total``."""
        return self._pairs.where("n > 0").select(*PAIR_KEYS, "n", "total")

    def compared(self) -> DataFrame:
        """Return one row per ``facet`` with each set's row and distinct counts, ``n_seen`` and ``distance``.

        ``n_seen`` counts the holdout rows whose value occurs in training. ``distance`` is the total variation distance
        between the two distributions, from 0 to 1, or null if either set is empty.
        """
        rows_df = self._rows
        pairs_df = self._pairs
        items_df = _sum_split_counts(self._pairs, "item_id")
        if self._years is None:
            # Rows that differ only in release year were counted separately, so re-aggregate them.
            with_year_df = pairs_df
            rows_df = _sum_split_counts(rows_df, *RATING_COLUMNS)
            pairs_df = _sum_split_counts(pairs_df, *PAIR_KEYS)
        else:
            with_year_df = items_df.join(self._years, "item_id", "left")
        counts_by_facet = {
            "rating": _sum_split_counts(self._rows, "rating"),
            "item": items_df,
            "user": _sum_split_counts(self._pairs, "user_id"),
            "year": _sum_split_counts(with_year_df, "release_year"),
            "week": _sum_split_counts(with_week(self._rows), "week"),
            "pair": pairs_df,
            "row": rows_df,
        }
        facets_df = union_with_label(
            {
                facet: self._summary(counts_df)
                for facet, counts_df in counts_by_facet.items()
            },
            "facet",
        )
        return facets_df.select("facet", *facets_df.drop("facet").columns)

    def leaked_rows(self) -> DataFrame:
        """Return the holdout rows whose user-item pair also occurs in training, which a model could memorize."""
        pairs_df = (
            _sum_split_counts(self._pairs, *PAIR_KEYS)
            if self._years is None
            else self._pairs
        )
        return semi_join(
            self._holdout,
            Lookup.computed(
                pairs_df.where("a > 0 AND b > 0").select(*PAIR_KEYS), *PAIR_KEYS
            ),
        )

    def _summary(self, counts_df: DataFrame) -> DataFrame:
        frequency_diff = F.try_divide(
            "a", double_literal(self.sizes["train"])
        ) - F.try_divide("b", double_literal(self.sizes["holdout"]))
        return counts_df.agg(
            *[
                F.lit(self.sizes[name]).cast("long").alias(f"n_{name}")
                for name in ("train", "holdout")
            ],
            F.expr("count_if(a > 0) AS train_values"),
            F.expr("count_if(b > 0) AS holdout_values"),
            or_zero(F.expr("sum(if(a > 0, b, 0))")).alias("n_seen"),
            (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
        )


def _sum_split_counts(
    df: DataFrame, *keys: str, further: tuple[Column, ...] = ()
) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("a").alias("a"), F.sum("b").alias("b"), *further)
