"""Holdout splits in which every user and item also appears in the training set.

A model has no information about unseen users or items. Holdout rows with such a *cold-start* key are either
moved back to the training set or returned separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import union_tables
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import spool
from stargauge.operators.sampling import split_by_flag, flag_stratified_sample
from stargauge.session import run_concurrently

COLD_START_KEYS = ("item_id", "user_id")

# Fraction of all rows held out for final validation, and fraction of the remainder held out for tuning.
VALIDATION_SHARE = 0.1
TEST_SHARE = 0.2


def mark_unseen(
    holdout: DataFrame,
    train: DataFrame,
    keys: Sequence[str] = COLD_START_KEYS,
    includes_holdout: bool = False,
) -> DataFrame:
    """Add a ``new_<key>`` flag per key, true if the row's value is absent from ``train``. Matching is null-safe.

    Set ``includes_holdout`` when ``train`` still contains the holdout rows, so that they are not counted as seen.
    """

    # There are few unseen values, so looking them up is much cheaper than looking up the known ones.
    def build_unseen_lookup(key: str) -> Lookup:
        holdout_keys = holdout.select(key, F.lit(-1 if includes_holdout else 0))
        counts = (
            train.select(key, F.lit(1).alias("n"))
            .union(holdout_keys)
            .groupBy(key)
            .agg(F.sum("n").alias("n"))
        )
        return Lookup.computed(
            counts.where("n = 0").select(key, F.lit(True).alias(f"new_{key}")), key
        )

    flagged = attach(
        holdout, *run_concurrently(holdout.sparkSession, build_unseen_lookup, keys)
    )
    return flagged.fillna({f"new_{key}": False for key in keys})


def mark_cold_start(
    holdout: DataFrame,
    train: DataFrame,
    keys: Sequence[str] = COLD_START_KEYS,
    includes_holdout: bool = False,
) -> DataFrame:
    """Add ``is_cold``, true if any of the row's keys is absent from ``train``. Keys are checked independently."""
    flagged = mark_unseen(holdout, train, keys, includes_holdout)
    flag_cols = [f"new_{key}" for key in keys]
    return flagged.withColumn("is_cold", reduce(or_, map(F.col, flag_cols))).drop(
        *flag_cols
    )


def filter_known_keys(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = COLD_START_KEYS
) -> DataFrame:
    """Return the holdout rows whose keys each occur in ``train``."""
    return (
        mark_cold_start(holdout, train, keys).where(~F.col("is_cold")).drop("is_cold")
    )


def find_removed_rows(candidates: DataFrame, retained: DataFrame) -> DataFrame:
    """Return the candidates absent from ``retained`` (a null-safe anti join on their common columns)."""
    join_keys = [name for name in candidates.columns if name in retained.columns]
    retained_lookup = Lookup.computed(
        retained.select(*join_keys).distinct().withColumn("_kept", F.lit(True)),
        *join_keys,
    )
    return (
        attach(candidates, retained_lookup).where(F.col("_kept").isNull()).drop("_kept")
    )


def restore_rows(train: DataFrame, removed: DataFrame) -> DataFrame:
    """Append rows removed from a holdout to the training set, flagging them as ``restored``."""
    return train.withColumn("restored", F.lit(False)).unionByName(
        removed.withColumn("restored", F.lit(True))
    )


def holdout_split(
    df: DataFrame, p: float = VALIDATION_SHARE, seed: int = 1
) -> dict[str, DataFrame]:
    """Split into ``dev`` and ``validation``, adding ``band`` and ``drawn``.

    All rows are preserved: sampled cold-start rows return to ``dev``, and unrated rows stay there with a null band.
    """
    unsampled, known, cold_start = _sample_holdout(df, p, seed)
    unrated = df.where(F.col("rating").isNull()).withColumn("drawn", F.lit(False))
    return {"dev": union_tables(unsampled, cold_start, unrated), "validation": known}


def train_test_split(
    df: DataFrame, p: float = TEST_SHARE, seed: int = 2
) -> dict[str, DataFrame]:
    """Split into ``train`` and ``test``, adding ``band``. Sampled cold-start rows are returned as ``dropped``."""
    splits = zip(("train", "test", "dropped"), _sample_holdout(df, p, seed))
    return {name: split_df.drop("drawn") for name, split_df in splits}


def _sample_holdout(
    df: DataFrame, p: float, seed: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the unsampled rows, the sampled rows whose keys occur in them, and the sampled cold-start rows."""
    flagged = flag_stratified_sample(df, p=p, seed=seed, flag="drawn")
    unsampled, sampled = split_by_flag(flagged, "drawn")
    known, cold_start = split_by_flag(
        mark_cold_start(spool(sampled), flagged, includes_holdout=True), "is_cold"
    )
    return unsampled, known.drop("is_cold"), cold_start.drop("is_cold")
