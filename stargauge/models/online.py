"""Online learning: update the model one rating at a time, without a refit.

Each rating is first predicted from all earlier ratings. It then updates the mean, and updates each of its effects
with the residual left by the mean and the earlier effects. Each step is a running sum per key, so a whole batch
is processed in parallel with exactly the same result as sequential processing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import or_zero
from stargauge.models.bias import BiasModel, filter_labelled, model_table
from stargauge.models.terms import Term
from stargauge.operators.joins import union_with_label
from stargauge.operators.lookup import Lookup, size_in_bytes
from stargauge.operators.materialize import materialize, materialize_with
from stargauge.operators.ordering import slice_and_repartition, running_totals
from stargauge.session import bind_to_session, task_rows
from stargauge.sources.store import Table

_MAX_BUCKETS = 4096
_RUNNING_TOTAL_COLUMNS = ("_n_before", "_n_all", "_sum_before", "_sum_all")


class OnlineModel:
    """A saved model that is read and updated a few keys at a time. :meth:`BiasModel.load` still loads it in full.

    When it is first opened, its keys are hash-partitioned into buckets sized for about one task each. A batch then
    reads only the buckets that contain its keys, and writes only the keys that it changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        saved_table = model_table(spark, path)
        metadata = saved_table.properties
        self._terms = [Term(*fields) for fields in metadata["terms"]]
        self._keys = ["term", *(term.key for term in self._terms)]
        self._folders = metadata.get("folders") or min(
            math.ceil(saved_table.count() / task_rows(spark)), _MAX_BUCKETS
        )
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self._keys)})"
        self.table = Table(
            spark, path, folders_by=f"pmod({key_hash}, {self._folders})", gather=True
        )
        if "folders" not in metadata:
            self.table.replace(saved_table.read(), folders=self._folders, **metadata)

    def part_for(self, events: DataFrame) -> BiasModel:
        """Load a partial model with the mean and the effects for the keys in ``events``."""
        metadata = self.table.properties
        if metadata.get("folders") != self._folders:
            raise RuntimeError(
                f"Another job has replaced the model at {self.table.path}; open it again."
            )
        event_keys = union_with_label(
            {term.name: events.select(term.key) for term in self._terms}, "term"
        ).distinct()
        model_df = self.table.matching(Lookup.computed(event_keys, *self._keys))
        count_exprs = {
            f"n_{i}": F.count_if(F.col("term") == term.name)
            for i, term in enumerate(self._terms)
        }
        model_df, stats = materialize_with(
            model_df, size=size_in_bytes(model_df), n=F.count("*"), **count_exprs
        )
        # Size each term separately, so that a large term (users) does not force a shuffle join for a small one (weeks).
        row_bytes = math.ceil(stats["size"] / max(stats["n"], 1))
        sizes = {
            term.name: row_bytes * stats[name]
            for term, name in zip(self._terms, count_exprs)
        }
        return BiasModel.from_frame(model_df, metadata | {"sizes": sizes})

    def update(self, changes: BiasModel, **properties: Any) -> None:
        """Atomically upsert the mean and effects from ``changes``, leaving all other keys unchanged."""
        self.table.upsert(
            changes.to_frame(),
            self._keys,
            folders=self._folders,
            **changes.described(),
            **properties,
        )


def predict_and_update(
    model: BiasModel, events: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, BiasModel]:
    """Predict each rated event, then learn from it. ``order_by`` must define a total order.

    Returns the events with the ``prediction`` made just before each, and a model with the new mean and the
    changed keys, for :meth:`OnlineModel.update`. An unseen key starts with an effect of zero.
    """
    df = slice_and_repartition(model.attach_effects(filter_labelled(events)), order_by)
    prior_total = model.n * (model.mu or 0.0)
    running_mean = F.try_divide(
        prior_total + F.col("_sum_before"), model.n + F.col("_n_before")
    )
    df = (
        _with_running_totals(df, [], order_by, F.col("rating"))
        .withColumn("prediction", running_mean)
        .drop(*_RUNNING_TOTAL_COLUMNS)
    )
    for term in model.terms:
        df = _update_term(materialize(df), term, order_by, model.lam)

    df, batch_stats = materialize_with(
        df, n=F.count("*"), total=or_zero(F.sum("rating")), size=size_in_bytes(df)
    )
    df = bind_to_session(df, events.sparkSession)
    updated_effects = {
        term: Lookup(
            df.groupBy(term.key).agg(
                F.max(term.support).alias("n"), F.max(term.effect).alias("effect")
            ),
            (term.key,),
            batch_stats["size"],
        )
        for term in model.terms
    }
    n = model.n + batch_stats["n"]
    changes = replace(
        model,
        n=n,
        mu=(prior_total + batch_stats["total"]) / n if n else None,
        effects=updated_effects,
    )
    return df.select(*events.columns, "prediction"), changes


def _update_term(
    df: DataFrame, term: Term, order_by: Sequence[str], lam: float
) -> DataFrame:
    """Add the term's point-in-time effect to each row's ``prediction``, and store the final effect and support."""
    prior_n = or_zero(term.support)
    prior_total = or_zero(term.effect) * (prior_n + lam)

    def compute_effect(window_suffix: str) -> Column:
        total = prior_total + or_zero(f"_sum_{window_suffix}")
        n = prior_n + F.col(f"_n_{window_suffix}")
        return or_zero(F.try_divide(total, n + lam))

    updated_columns = {
        "prediction": F.col("prediction") + compute_effect("before"),
        term.effect: compute_effect("all"),
        term.support: prior_n + F.col("_n_all"),
    }
    return (
        _with_running_totals(
            df, [term.key], order_by, F.col("rating") - F.col("prediction")
        )
        .withColumns(updated_columns)
        .drop(*_RUNNING_TOTAL_COLUMNS)
    )


def _with_running_totals(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    return running_totals(df, partition_by, order_by, {"_n": F.lit(1), "_sum": value})
