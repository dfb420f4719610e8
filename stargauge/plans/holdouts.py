"""Jobs that create holdout splits and handle cold-start users and movies (those unseen in training)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators import splits
from stargauge.operators.drift import SplitRowCounts, with_small_splits
from stargauge.operators.features import release_years
from stargauge.operators.joins import union_with_label
from stargauge.operators.ordering import preview
from stargauge.operators.sampling import split_by_flag, flag_stratified_sample
from stargauge.plans.charts import train_charts_of_sums
from stargauge.plans.ingest import check_adds_up
from stargauge.session import output_folder
from stargauge.sources.store import Table, store_tables
from stargauge.sources.tables import RATING_COLUMNS, create_local_dataframe, read_table


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    p: float = splits.VALIDATION_SHARE,
    seed: int = 1,
) -> DataFrame:
    """Flag an exact, reproducible fraction ``p`` of the rows in each rating stratum."""
    return flag_stratified_sample(
        read_table(spark, data_dir, "ratings"), p=p, seed=seed
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    p: float = splits.VALIDATION_SHARE,
    seed: int = 1,
) -> DataFrame:
    """Write a stratified ``dev``/``validation`` split of all ratings. Cold-start and unrated rows go to ``dev``."""
    ratings = read_table(spark, data_dir, "ratings")
    split_tables = store_tables(
        splits.holdout_split(ratings, p, seed),
        output_folder(spark, output_dir, "holdout_split"),
    )
    check_adds_up(list(split_tables.values()), ratings.count())
    return _union_splits(split_tables)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    p: float = splits.TEST_SHARE,
    seed: int = 2,
) -> DataFrame:
    """Write a stratified ``train``/``test`` split of the ratings. Cold-start test rows go to ``dropped``."""
    split_dfs = splits.train_test_split(read_table(spark, data_dir, "ratings"), p, seed)
    return _union_splits(
        store_tables(split_dfs, output_folder(spark, output_dir, "train_test_split"))
    )


def cold_start_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each probe rating by whether its user and movie appear in the training ratings."""
    flagged = splits.mark_unseen(
        read_table(spark, data_dir, "probe_ratings"),
        read_table(spark, data_dir, "ratings"),
    )
    is_new_item = F.col("new_item_id")
    is_new_user = F.col("new_user_id")
    status = (
        F.when(is_new_item & is_new_user, "new_both")
        .when(is_new_item, "new_item")
        .when(is_new_user, "new_user")
    )
    return flagged.select(*RATING_COLUMNS, status.otherwise("known").alias("status"))


def unscored_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows excluded from evaluation.

    A row is excluded if its rating is null, or if its user or movie has no non-null training rating.
    """
    ratings = read_table(spark, data_dir, "ratings")
    probe = read_table(spark, data_dir, "probe_ratings")
    return splits.find_removed_rows(
        probe,
        splits.filter_known_keys(
            probe.dropna(subset="rating"), ratings.dropna(subset="rating")
        ),
    )


def restore_cold_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move cold-start probe ratings to the training set, write both splits and return the training set."""
    ratings = read_table(spark, data_dir, "ratings")
    known_df, cold_start_df = split_by_flag(
        splits.mark_cold_start(read_table(spark, data_dir, "probe_ratings"), ratings),
        "is_cold",
    )
    split_dfs = {
        "train": splits.restore_rows(ratings, cold_start_df.drop("is_cold")),
        "holdout": known_df.drop("is_cold"),
    }
    return store_tables(
        split_dfs, output_folder(spark, output_dir, "restore_cold_rows")
    )["train"].read()


def holdout_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: str = "ratings",
    holdout: str = "probe_ratings",
) -> DataFrame:
    """Compare a holdout set with its training set on cardinality, overlap and distribution drift.

    ``train`` and ``holdout`` name input tables or saved results in ``data_dir``, such as a study's ``dev`` and
    ``validation``. Alongside the audit, the job writes each split's shape and first rows, the training set's
    histograms and the leaked ratings.
    """
    spark = with_small_splits(spark)
    split_dfs = {
        "train": _read_split(spark, data_dir, train),
        "holdout": _read_split(spark, data_dir, holdout),
    }
    has_titles = all("title" in df.columns for df in split_dfs.values())
    years = None if has_titles else release_years(read_table(spark, data_dir, "movies"))
    row_counts = SplitRowCounts(*split_dfs.values(), years)
    order_cols = ["user_id", "item_id", "ts", "rating"]
    shapes = [
        (row_counts.sizes[name], len(df.columns), name)
        for name, df in split_dfs.items()
    ]
    tables = {
        "audit": row_counts.compared(),
        "leaked": row_counts.leaked_rows(),
        "shapes": create_local_dataframe(
            spark, shapes, "n_rows BIGINT, n_cols INT, set STRING"
        ),
        "first_rows": union_with_label(
            {name: preview(df, order_cols) for name, df in split_dfs.items()}, "set"
        ),
        **train_charts_of_sums(row_counts.train_sums),
    }
    return store_tables(tables, output_folder(spark, output_dir, "holdout_audit"))[
        "audit"
    ].read()


def _read_split(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = Table(spark, f"{folder}/{name}")
    return table.read() if table.exists() else read_table(spark, folder, name)


def _union_splits(split_tables: dict[str, Table]) -> DataFrame:
    return union_with_label(
        {name: table.read() for name, table in split_tables.items()}, "split"
    )
