"""Item effects that are updated incrementally from new batches of ratings, without rereading earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import double_literal
from stargauge.models.bias import DEFAULT_LAM, filter_labelled, regularized_mean
from stargauge.operators.materialize import materialize_with
from stargauge.sources.store import Table


def item_sums(ratings: DataFrame, *group_columns: str) -> DataFrame:
    """Compute each item's rating count ``n`` and sum ``total``, the sufficient statistics for its effect."""
    return (
        filter_labelled(ratings)
        .groupBy(*group_columns, "item_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )


class ItemSumsTable:
    """A stored table of :func:`item_sums` results, keyed by batch name and item.

    Rows are upserted, so a batch that is merged again is not double-counted, even if it has grown
    in the meantime. Batches can be merged in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    @property
    def batches(self) -> list[str]:
        """The names of the batches merged so far."""
        return self._table.properties.get("batches", [])

    def merge(self, batch: str, sums: DataFrame) -> None:
        """Upsert the output of :func:`item_sums` for one batch."""
        batch_sums = sums.select(F.lit(batch).alias("batch"), "item_id", "n", "total")
        self._table.upsert(
            batch_sums, ["batch", "item_id"], batches=sorted({*self.batches, batch})
        )

    def effects(self, lam: float = DEFAULT_LAM, batch: str | None = None) -> DataFrame:
        """Return ``item_id, n, effect`` for one batch or all batches, matching a fit from scratch."""
        batch_sums = self._table.read()
        if batch is not None:
            batch_sums = batch_sums.where(F.col("batch") == batch)
        sums = batch_sums.groupBy("item_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        sums, stats = materialize_with(
            sums, mu=F.try_divide(F.sum("total"), F.sum("n"))
        )
        effect = regularized_mean(
            F.col("total") - F.col("n") * double_literal(stats["mu"]),
            F.col("n"),
            double_literal(lam),
        )
        return sums.select("item_id", "n", effect.alias("effect"))
