"""Join lookup tables to a large, skewed table.

User and item tables grow with the rating log, so each lookup's size is estimated before the join. Small lookups are
broadcast. Larger ones use a shuffle join, with the hot keys of the large side salted across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from stargauge.operators.joins import null_safe_join
from stargauge.operators.materialize import materialize_with
from stargauge.operators.skew import SALT, HotKeys, Salting
from stargauge.session import broadcast_bytes, shuffle_partitions

_ROW_OVERHEAD_BYTES = 24
_MAX_COLLECTED_ROWS = 20_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join keys and estimated in-memory size."""

    frame: DataFrame
    keys: tuple[str, ...]
    n_bytes: int

    @classmethod
    def stored(cls, df: DataFrame, *keys: str) -> Lookup:
        """Estimate a table's size without materializing it. Use this for tables that are cheap to re-read."""
        return cls(df, keys, df.agg(size_in_bytes(df)).first()[0])

    @classmethod
    def computed(cls, df: DataFrame, *keys: str) -> Lookup:
        """Materialize a table and estimate its size in the same pass."""
        df, metrics = materialize_with(df, n_bytes=size_in_bytes(df))
        return cls(df, keys, metrics["n_bytes"])

    @classmethod
    def collected(cls, df: DataFrame, *keys: str) -> Lookup:
        """Collect a tiny table and embed it in the query plan, falling back to :meth:`computed` if it is too large."""
        arrow_table = df.limit(_MAX_COLLECTED_ROWS + 1).toArrow()
        if len(arrow_table) > _MAX_COLLECTED_ROWS:
            return cls.computed(df, *keys)
        n_bytes = arrow_table.nbytes + len(arrow_table) * (
            _ROW_OVERHEAD_BYTES + 8 * arrow_table.num_columns
        )
        return cls(
            df.sparkSession.createDataFrame(arrow_table, df.schema), keys, n_bytes
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.n_bytes <= broadcast_bytes(self.frame.sparkSession)

    def select(self, *values: Column | str) -> Lookup:
        """Select or rename value columns, keeping the join keys."""
        return replace(self, frame=self.frame.select(*self.keys, *values))

    def restricted_to(self, rows: DataFrame) -> Lookup:
        """Filter a large lookup to the keys in a small set of ``rows``, so that it is scanned but not shuffled."""
        if self.fits_broadcast:
            return self
        required_keys = Lookup.computed(rows.select(*self.keys).distinct(), *self.keys)
        return (
            Lookup.computed(semi_join(self.frame, required_keys), *self.keys)
            if required_keys.fits_broadcast
            else self
        )


def attach(
    rows: DataFrame,
    *lookups: Lookup,
    hot_keys: HotKeys | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Left-join each lookup to ``rows`` in order, using null-safe equality.

    Detecting hot keys costs a pass over the rows. Pass ``hot_keys`` to reuse the result across joins of the same
    rows, or ``skewed=False`` to skip detection when there are only a few rows per key.
    """
    hot_keys = hot_keys or HotKeys(rows)
    for lookup in lookups:
        if lookup.fits_broadcast:
            rows = null_safe_join(rows, F.broadcast(lookup.frame), lookup.keys, "left")
        else:
            rows = _shuffle_join(
                rows, lookup, hot_keys.salting(lookup.keys, rows) if skewed else None
            )
    return rows


def semi_join(rows: DataFrame, keys: Lookup, skewed: bool = True) -> DataFrame:
    """Return the rows whose key is in ``keys``, using a skew-aware semi join. ``keys`` must have no duplicates."""
    return (
        attach(rows, keys.select(F.lit(True).alias("_matched")), skewed=skewed)
        .where("_matched")
        .drop("_matched")
    )


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` in an in-memory hash table."""
    field_sizes = [
        _field_bytes(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return F.expr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(field_sizes)}), 0)"
    )


def _field_bytes(name: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({name}), 0)"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"24 + 4 * coalesce(octet_length(to_json({name})), 0)"
    return "8"


def _shuffle_join(
    rows: DataFrame, lookup: Lookup, salting: Salting | None
) -> DataFrame:
    spark = rows.sparkSession
    # A shuffle hash join avoids sorting the rows but cannot spill, so each partition's build side must be small.
    strategy = (
        "shuffle_hash"
        if lookup.n_bytes / shuffle_partitions(spark) <= broadcast_bytes(spark)
        else "merge"
    )
    if not salting:
        return null_safe_join(rows, lookup.frame.hint(strategy), lookup.keys, "left")
    replicated_df = salting.replicated(lookup.frame).hint(strategy)
    return null_safe_join(
        salting.salted(rows), replicated_df, [*lookup.keys, SALT], "left"
    ).drop(SALT)
