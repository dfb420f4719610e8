"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stargauge.session import shuffle_partitions

SALT = "_salt"

# Fraction of rows sampled to estimate key frequencies. The estimates affect only partitioning, never results.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
# A hot key is split into salt buckets this many times smaller than an average partition.
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class Salting:
    """Salting plan for a set of key columns. Hot keys are identified by their hash."""

    key_types: Mapping[str, str]
    hashes_by_pieces: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for a row's key: 1 unless the key is hot."""
        cases = [
            f"WHEN {_key_hash(self.key_types)} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {n_salts}"
            for n_salts, hashes in self.hashes_by_pieces.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a ``SALT`` column with each row's salt bucket.

        The salt is derived from the first non-key integer column and the input partition ID, which spreads even
        exact duplicates. Unlike a random salt, it is stable across task retries.
        """
        integer_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        hash_cols = [name for name in integer_cols if name not in self.key_types][:1]
        return df.withColumn(
            SALT,
            F.pmod(
                F.spark_partition_id() + F.hash(F.lit(0), *hash_cols) % 2**30,
                self.pieces,
            ),
        )

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of a join once per ``SALT`` value of its key."""
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), self.pieces - 1)))


class HotKeys:
    """A table's hot keys, detected lazily and cached for later joins on the same data."""

    def __init__(self, df: DataFrame):
        self._rows = df
        self._found: dict[tuple[str, ...], Salting] = {}

    def salting(
        self, keys: Sequence[str], joined_df: DataFrame | None = None
    ) -> Salting:
        """Return the salting plan for ``keys``, using ``joined_df`` if any key column was added by a join."""
        keys = tuple(keys)
        if keys not in self._found:
            use_base_table = joined_df is None or set(keys) <= set(self._rows.columns)
            df = self._rows if use_base_table else joined_df
            self._found[keys] = find_salting(
                df, keys, shuffle_partitions(df.sparkSession)
            )
        return self._found[keys]


def find_hot_key_salt_counts(
    df: DataFrame, key: str, n_partitions: int, n_rows: int
) -> DataFrame:
    """Like :func:`find_salting`, but return a ``key, pieces`` DataFrame, which scales to any ``n_partitions``."""
    samples_per_partition = max(n_rows, 1) * _SAMPLE_FRACTION / n_partitions
    counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    n_salts = F.least(
        F.ceil(F.col("count") / samples_per_partition * _SALTS_PER_PARTITION),
        F.lit(n_partitions),
    ).alias("pieces")
    is_hot = F.lit(n_partitions > 1) & (
        F.col("count") > max(_MIN_SAMPLED_ROWS - 1, samples_per_partition / 2)
    )
    return counts.where(is_hot).select(key, n_salts)


def find_salting(df: DataFrame, keys: Sequence[str], n_partitions: int) -> Salting:
    """Build a salting plan for keys that would fill more than half of an average partition.

    This threshold guarantees fewer than ``2 * n_partitions`` hot keys.
    """
    key_types = dict(df.select(*keys).dtypes)
    sampled_hashes = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{_key_hash(key_types)} AS hash")
    )
    frequent_hashes = (
        sampled_hashes.rollup("hash").count().where(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    counts = dict(frequent_hashes.orderBy(F.desc("count")).take(2 * n_partitions + 1))
    samples_per_partition = counts.pop(None, 0) / n_partitions

    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in counts.items():
        if count > samples_per_partition / 2:
            n_salts = 2 ** math.ceil(
                math.log2(count / samples_per_partition * _SALTS_PER_PARTITION)
            )
            hashes_by_salt_count[n_salts].append(key_hash)
    return Salting(key_types, dict(hashes_by_salt_count))


def _key_hash(key_types: Mapping[str, str]) -> str:
    # Hashes depend on the data type, so cast the keys to the same types on both sides of a join.
    return f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtype})' for key, dtype in key_types.items())})"
