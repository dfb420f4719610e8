"""The additive bias model: ``prediction = mu + one effect per term``.

Terms are fitted once each, in order. A key's effect is the sum of its residuals (ratings minus the mean and earlier
effects), divided by its row count plus ``lam``. So ``lam`` shrinks effects with low support towards zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import chain, groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import add_up, double_literal, is_finite, or_zero
from stargauge.models.terms import FOUR_TERMS, Term
from stargauge.operators.blocks import BlockedRows, ColocatedTable
from stargauge.operators.joins import union_tables, union_with_label
from stargauge.operators.lookup import Lookup, attach, size_in_bytes
from stargauge.operators.materialize import materialize_with
from stargauge.operators.skew import HotKeys
from stargauge.session import (
    broadcast_bytes,
    bind_to_session,
    run_concurrently,
    task_rows,
)
from stargauge.sources.store import Table
from stargauge.sources.tables import create_local_dataframe

DEFAULT_LAM = 5.0

# Size of one lookup entry: a numeric key, its count and its effect.
_ENTRY_BYTES = 48


@dataclass(frozen=True)
class BiasModel:
    """The mean ``mu`` of ``n`` ratings and, per term, a distributed table of ``key, n, effect``."""

    spark: SparkSession
    mu: float | None
    n: int
    lam: float | None
    effects: Mapping[Term, Lookup]

    @property
    def terms(self) -> tuple[Term, ...]:
        """The terms, in the order they were fitted."""
        return tuple(self.effects)

    def first_terms(self, count: int) -> BiasModel:
        """Return the model equivalent to fitting only the first ``count`` terms."""
        return replace(
            self, effects={term: self.effects[term] for term in self.terms[:count]}
        )

    def restricted_to(self, df: DataFrame) -> BiasModel:
        """Return a model that scores a small DataFrame identically, without shuffling the large effect tables."""
        return replace(
            self,
            effects={
                term: table.restricted_to(df) for term, table in self.effects.items()
            },
        )

    def attach_effects(
        self,
        rows: DataFrame | BlockedRows,
        catalogue: DataFrame | None = None,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Join each term's effect and support to the rows. Both are null for keys unseen in training.

        ``catalogue`` supplies missing key columns, as in :func:`fit_bias_model`. Blocked rows keep their location.
        """
        lookups = [
            _prefix_value_columns(term, table) for term, table in self.effects.items()
        ]
        if catalogue is not None and lookups:
            key = self.terms[0].key
            lookups[0] = Lookup.computed(
                lookups[0].frame.join(catalogue, key, "full"), key
            )
        if isinstance(rows, BlockedRows):
            return rows.located(*lookups)
        # Join large tables first, so that their shuffles do not include the columns of the small ones.
        lookups.sort(
            key=lambda lookup: lookup.fits_broadcast
            or not set(lookup.keys) <= set(rows.columns)
        )
        return attach(rows, *lookups, hot_keys=hot_keys)

    def predict(
        self,
        rows: DataFrame | BlockedRows,
        catalogue: DataFrame | None = None,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Join the effects and add them to the mean, without clipping or rounding.

        ``prediction`` is null if an effect is missing, ``fallback`` treats missing effects as zero, and
        ``n_missing`` counts them.
        """
        mu = double_literal(self.mu)
        effects = [F.col(term.effect) for term in self.terms]
        return self.attach_effects(rows, catalogue, hot_keys).withColumns(
            {
                "prediction": add_up([mu, *effects]),
                "fallback": add_up([mu, *map(or_zero, effects)]),
                "n_missing": add_up(effect.isNull().cast("int") for effect in effects),
            }
        )

    def refit(self, sums: DataFrame | BlockedRows, terms: Sequence[Term]) -> BiasModel:
        """Refit each of the ``terms`` against the latest effects of all the others, holding the mean fixed.

        Each row of ``sums`` aggregates ``n`` training ratings that sum to ``total``. A missing ``n`` column means 1.
        """
        blocks = sums if isinstance(sums, BlockedRows) else None
        n = _ratings_per_row(blocks.rows if blocks else sums)
        residual_columns = {
            "_n": n,
            "_residual": F.col("total") - n * double_literal(self.mu),
        }

        def join_lookups(keys: Sequence[str], lookups: Sequence[Lookup]) -> DataFrame:
            return (
                blocks.to_sum_by(keys, *lookups) if blocks else attach(sums, *lookups)
            ).withColumns(residual_columns)

        return replace(
            self,
            effects=_fit_terms(join_lookups, terms, self.effects, self.lam, blocks),
        )

    def to_frame(self) -> DataFrame:
        """Return the model as one DataFrame: ``term, n, effect`` and a column per key. Term ``mean`` holds ``mu``."""
        mean_df = create_local_dataframe(
            self.spark,
            [("mean", self.n, self.mu)],
            "term STRING, n BIGINT, effect DOUBLE",
        )
        effect_dfs = [
            table.frame.withColumn("term", F.lit(term.name))
            for term, table in self.effects.items()
        ]
        return union_tables(mean_df, *effect_dfs)

    def listing(self, key_type: str = "bigint") -> DataFrame:
        """Return ``term, term_key, n, effect``, with keys cast to ``key_type``. Numeric weeks are in Unix seconds."""
        keys = [F.col(term.key).cast(key_type) for term in self.terms]
        term_key = F.coalesce(*keys, F.lit(None).cast(key_type))
        return self.to_frame().select("term", term_key.alias("term_key"), "n", "effect")

    def save(self, path: str, **properties: Any) -> None:
        """Save the model atomically. Readers see the previous version until the write completes."""
        sizes = {term.name: table.n_bytes for term, table in self.effects.items()}
        model_table(self.spark, path).replace(
            self.to_frame(), sizes=sizes, **self.described(), **properties
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BiasModel:
        """Load the latest model saved at ``path``."""
        return cls.from_frame(*model_table(spark, path).snapshot())

    @classmethod
    def from_frame(cls, model_df: DataFrame, metadata: Mapping[str, Any]) -> BiasModel:
        """Rebuild a model from the output of :meth:`to_frame` and the metadata from :meth:`described`."""
        terms = [Term(*fields) for fields in metadata["terms"]]
        value_columns = model_df.drop("term", *[term.key for term in terms]).columns
        effects, sizes = {}, metadata.get("sizes")
        for term in terms:
            term_df = model_df.where(F.col("term") == term.name).select(
                term.key, *value_columns
            )
            effects[term] = (
                Lookup(term_df, (term.key,), sizes[term.name])
                if sizes
                else Lookup.stored(term_df, term.key)
            )
        return cls(
            model_df.sparkSession,
            metadata["mu"],
            metadata["n"],
            metadata["lam"],
            effects,
        )

    def described(self) -> dict[str, Any]:
        """Return the model metadata (everything except the effects) as JSON-serializable values."""
        return {
            "mu": self.mu,
            "n": self.n,
            "lam": self.lam,
            "terms": [astuple(term) for term in self.terms],
        }


def fit_bias_model(
    rows: DataFrame | BlockedRows,
    terms: Sequence[Term] = FOUR_TERMS,
    lam: float | None = DEFAULT_LAM,
    label_col: str = "rating",
    catalogue: DataFrame | None = None,
) -> BiasModel:
    """Fit the mean and the ``terms`` to the rows with a finite ``label_col``. Null is treated as a regular key.

    ``catalogue`` has one row per value of the first key, and holds later keys that are attributes of it, such
    as a movie's release year. They are joined along with the first effect, which saves a join on the rating log.

    ``lam=None`` means that no regularization strength could be selected. Keys are counted and all effects are null.

    Blocked rows must already have passed :func:`filter_labelled`, and are not reshuffled. Other input is partitioned
    into blocks if later terms depend on a second term that is too large to broadcast, so it is shuffled only once.
    """
    if lam is not None and lam < 0:
        raise ValueError(f"lam must not be negative, got {lam}.")
    blocks, rows = (
        (rows, rows.rows)
        if isinstance(rows, BlockedRows)
        else (None, filter_labelled(rows, label_col))
    )
    spark = rows.sparkSession
    if not terms:
        n, mu = rows.agg(F.count("*"), F.avg(label_col)).first()
        return BiasModel(spark, mu, n, lam, {})

    # Derive the mean from the first term's sums to avoid a separate pass.
    first_term, *later_terms = terms
    input_df = blocks.to_sum_by([first_term.key]) if blocks else rows
    sums = input_df.groupBy(first_term.key).agg(
        F.count("*").alias("n"), F.sum(label_col).alias("_sum")
    )
    if catalogue is not None:
        sums = sums.join(catalogue, first_term.key, "left")
    sums, stats = materialize_with(
        sums, n=or_zero(F.sum("n")), total=F.sum("_sum"), size=size_in_bytes(sums)
    )
    mu = stats["total"] / stats["n"] if stats["n"] else None
    effect = regularized_mean(
        F.col("_sum") - F.col("n") * double_literal(mu), F.col("n"), double_literal(lam)
    )
    first_lookup = Lookup(
        bind_to_session(sums, spark).withColumn("effect", effect).drop("_sum"),
        (first_term.key,),
        stats["size"],
    )

    effects = {first_term: first_lookup.select("n", "effect")}
    residual_columns = {
        "_n": F.lit(1),
        "_residual": F.col(label_col) - double_literal(mu) - F.col(first_term.effect),
    }
    hot_keys = HotKeys(rows)
    if (
        not blocks
        and len(later_terms) > 1
        and exceeds_broadcast_limit(rows, later_terms[0], stats["n"])
    ):
        input_keys = dict.fromkeys(
            term.key
            for term in terms
            if term == first_term or term.key not in sums.columns
        )
        blocks = BlockedRows(rows.select(*input_keys, label_col), later_terms[0].key)

    def join_lookups(keys: Sequence[str], lookups: Sequence[Lookup]) -> DataFrame:
        if blocks:
            return blocks.to_sum_by(
                keys, _prefix_value_columns(first_term, first_lookup), *lookups
            ).withColumns(residual_columns)
        residuals = attach(
            rows, _prefix_value_columns(first_term, first_lookup), hot_keys=hot_keys
        ).withColumns(residual_columns)
        return attach(residuals, *lookups, hot_keys=hot_keys)

    effects |= _fit_terms(join_lookups, later_terms, {}, lam, blocks)
    return BiasModel(spark, mu, stats["n"], lam, effects)


def exceeds_broadcast_limit(
    df: DataFrame, term: Term, n_rows: int | None = None
) -> bool:
    """Estimate whether a term has too many distinct keys to broadcast. Affects join strategy only, never results."""
    max_keys = broadcast_bytes(df.sparkSession) / _ENTRY_BYTES
    if (
        term.coarse
        or term.key not in df.columns
        or (n_rows is not None and n_rows <= max_keys)
    ):
        return False
    return df.agg(F.approx_count_distinct(term.key)).first()[0] > max_keys


def fit_mean_from_sums(sums: DataFrame, lam: float) -> BiasModel:
    """Fit a mean-only model as the starting point for :meth:`BiasModel.refit` on the same ``n`` and ``total``."""
    count = F.sum(_ratings_per_row(sums))
    n, mu = sums.agg(or_zero(count), F.sum("total") / count).first()
    return BiasModel(sums.sparkSession, mu, n, lam, {})


def predict_with_models(models: Mapping[str, BiasModel], df: DataFrame) -> DataFrame:
    """Add one prediction column per named model, and each term's support."""
    return sum_effects_per_model(models, attach(df, *merge_effects(models)))


def merge_effects(models: Mapping[str, BiasModel]) -> list[Lookup]:
    """Merge the effects of all models into one lookup per term, so that each term needs only one join."""

    def merge_term(term: Term) -> Lookup:
        tables = {
            name: model.effects[term]
            for name, model in models.items()
            if term in model.effects
        }
        first_table = next(iter(tables.values()))
        if all(
            isinstance(table, ColocatedTable) and table.blocks is first_table.blocks
            for table in tables.values()
        ):
            aliased_tables = [
                table.select(F.col("effect").alias(f"_{name}_{term.effect}"))
                for name, table in tables.items()
            ]
            return first_table.select(F.col("n").alias(term.support)).beside(
                *aliased_tables
            )
        effects = [
            F.expr(
                f"max(if(_model = '{name}', effect, NULL)) AS `_{name}_{term.effect}`"
            )
            for name in tables
        ]
        unioned_df = union_with_label(
            {name: table.frame for name, table in tables.items()}, "_model"
        )
        pivoted_df = unioned_df.groupBy(term.key).agg(
            F.max("n").alias(term.support), *effects
        )
        return Lookup.computed(pivoted_df, term.key)

    terms = dict.fromkeys(term for model in models.values() for term in model.terms)
    lookups = run_concurrently(next(iter(models.values())).spark, merge_term, terms)
    # Join large tables first, so that their shuffles do not include the many columns of the small ones.
    return sorted(lookups, key=lambda lookup: lookup.fits_broadcast)


def sum_effects_per_model(
    models: Mapping[str, BiasModel], joined_df: DataFrame
) -> DataFrame:
    """Replace the effect columns joined from :func:`merge_effects` with one prediction column per model."""
    effect_columns = {
        name: [f"_{name}_{term.effect}" for term in model.terms]
        for name, model in models.items()
    }
    predictions = {
        name: add_up([double_literal(model.mu), *map(F.col, effect_columns[name])])
        for name, model in models.items()
    }
    return joined_df.withColumns(predictions).drop(
        *chain.from_iterable(effect_columns.values())
    )


def model_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores a model, partitioned by term."""
    return Table(spark, path, folders_by="term")


def fit_effect(
    df: DataFrame,
    key: str,
    residual: Column,
    lam: float | None = 0.0,
    count_col: str | None = None,
) -> DataFrame:
    """Fit one term and return ``key, n, effect``. For pre-aggregated input, ``count_col`` holds the row counts."""
    count = F.sum(count_col) if count_col else F.count("*")
    return df.groupBy(key).agg(
        count.alias("n"),
        regularized_mean(F.sum(residual), count, double_literal(lam)).alias("effect"),
    )


def regularized_mean(total: Column, n: Column, lam: Column) -> Column:
    """Return the mean of ``n`` residuals, shrunk towards zero by a pseudo-count of ``lam``."""
    return total / (n + lam)


def filter_labelled(df: DataFrame, label_col: str = "rating") -> DataFrame:
    """Cast the label to double and keep the rows where it is finite."""
    return df.withColumn(label_col, F.col(label_col).cast("double")).where(
        is_finite(F.col(label_col))
    )


def _ratings_per_row(sums: DataFrame) -> Column:
    return F.col("n") if "n" in sums.columns else F.lit(1)


def _fit_terms(
    join_lookups: Callable[[Sequence[str], Sequence[Lookup]], DataFrame],
    terms: Sequence[Term],
    initial_effects: Mapping[Term, Lookup],
    lam: float | None,
    blocks: BlockedRows | None = None,
) -> dict[Term, Lookup]:
    """Fit each term in turn to ``_residual`` (a sum over ``_n`` ratings) minus the latest effects of the others.

    ``join_lookups`` takes grouping keys and lookups, and returns the joined training rows ready for aggregation.
    If the rows are partitioned into ``blocks``, the effects for the block key stay colocated with them.
    """
    effects = dict(initial_effects)

    def get_lookups(fitted_terms: Sequence[Term]) -> list[Lookup]:
        return [_prefix_value_columns(term, effects[term]) for term in fitted_terms]

    def subtract_effects(
        joined_df: DataFrame, fitted_terms: Sequence[Term]
    ) -> DataFrame:
        effect_sum_sql = " + ".join(f"`{term.effect}`" for term in fitted_terms)
        return (
            joined_df.withColumn(
                "_residual", F.expr(f"_residual - _n * ({effect_sum_sql})")
            )
            if fitted_terms
            else joined_df
        )

    for term_group in _group_terms_by_pass(terms):
        other_terms = [term for term in effects if term not in term_group]
        keys = [term.key for term in term_group]
        sums = subtract_effects(
            join_lookups(keys, get_lookups(other_terms)), other_terms
        )
        if blocks and keys == [blocks.key]:
            totals = blocks.add_up(
                sums, {"n": F.col("_n"), "_total": F.col("_residual")}
            )
            effect = regularized_mean(F.col("_total"), F.col("n"), double_literal(lam))
            effects[term_group[0]] = totals.select("n", effect.alias("effect"))
            continue
        if len(term_group) > 1:
            sums = _aggregate_by_keys(sums, term_group)
        for term in term_group:
            other_terms = [
                other for other in term_group if other != term and other in effects
            ]
            residuals = subtract_effects(
                attach(sums, *get_lookups(other_terms)), other_terms
            )
            build_lookup = Lookup.collected if term.coarse else Lookup.computed
            effects[term] = build_lookup(
                fit_effect(residuals, term.key, F.col("_residual"), lam, "_n"), term.key
            )
    return effects


def _aggregate_by_keys(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Sum counts and residuals by the terms' keys. Coalesce a small result to one partition to avoid later shuffles."""
    sum_exprs = [F.sum(name).alias(name) for name in ("_n", "_residual")]
    aggregated_df, stats = materialize_with(
        df.groupBy(*[term.key for term in terms]).agg(*sum_exprs), n=F.count("*")
    )
    return (
        aggregated_df.coalesce(1)
        if stats["n"] <= task_rows(df.sparkSession)
        else aggregated_df
    )


def _group_terms_by_pass(terms: Sequence[Term]) -> Iterator[list[Term]]:
    """Yield the terms to fit in each pass over the ratings. Consecutive coarse terms share a pass."""
    for coarse, group in groupby(terms, key=lambda term: term.coarse):
        yield from [list(group)] if coarse else ([term] for term in group)


def _prefix_value_columns(term: Term, table: Lookup) -> Lookup:
    """Prefix the ``n``, ``effect`` and ``vector`` columns with the term's name."""
    aliases = {name: f"{term.name}_{name}" for name in ("n", "effect", "vector")}
    value_columns = table.frame.drop(*table.keys).columns
    return table.select(
        *[F.col(f"`{name}`").alias(aliases.get(name, name)) for name in value_columns]
    )
