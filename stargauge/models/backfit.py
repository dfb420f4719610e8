"""Backfitting: iteratively refit each of the four effects on the others' residuals until convergence.

A single pass attributes to the first term variation that later terms would have explained. Repeating the pass is
block coordinate descent on the squared error with an L2 penalty of ``lam`` on the effects, and converges to the
joint minimum.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.models.bias import (
    DEFAULT_LAM,
    BiasModel,
    sum_effects_per_model,
    filter_labelled,
    fit_mean_from_sums,
    merge_effects,
    model_table,
)
from stargauge.models.terms import FOUR_TERMS, ITEM, USER, WEEK, YEAR, Term
from stargauge.operators.blocks import BlockedRows
from stargauge.operators.joins import null_safe_join, union_with_label
from stargauge.operators.lookup import Lookup, attach

log = logging.getLogger(__name__)


class Backfitter:
    """Runs backfitting rounds on ratings partitioned once by user, so no round shuffles ratings or user effects.

    ``years`` maps each item to its ``release_year``.
    """

    def __init__(self, ratings: DataFrame, years: DataFrame, lam: float = DEFAULT_LAM):
        self.years = Lookup.computed(years, ITEM.key)
        ratings = _as_rating_sums(ratings).select(USER.key, ITEM.key, WEEK.key, "total")
        if self.years.fits_broadcast:
            self.sums = BlockedRows(ratings, USER.key, small=self.years)
        else:
            self.sums = BlockedRows(ratings, USER.key).extended(self.years)
        self._mean_only = fit_mean_from_sums(self.sums.rows, lam)
        self.is_empty = self._mean_only.n == 0

    def step(self, model: BiasModel | None) -> BiasModel:
        """Run one round and return the updated model. If ``model`` is None, this is the standard single-pass fit."""
        return (model or self._mean_only).refit(self.sums, FOUR_TERMS)

    def fast_step(self, model: BiasModel, tolerance: float) -> tuple[BiasModel, bool]:
        """Rebalance, run a round, and return the model and whether each effect is within ``tolerance`` of optimal."""
        rebalanced = self._rebalanced(model)
        model = self.step(rebalanced)
        # Each effect was optimal when fitted, and its optimum shifts by at most the total change in later terms.
        # That bounds all but the item effects, which need an extra pass to check.
        if (
            _max_effect_change(rebalanced, model, YEAR)
            + _max_effect_change(rebalanced, model, WEEK)
            >= tolerance
        ):
            return model, False
        return (
            model,
            _max_effect_change(model, model.refit(self.sums, [ITEM]), ITEM) < tolerance,
        )

    def _rebalanced(self, model: BiasModel) -> BiasModel:
        """Redistribute effects between terms to minimize the L2 penalty without changing predictions.

        A year effect can absorb the component common to its movies, and a constant can shift between any two terms.
        Plain backfitting converges slowly in these directions and needs dozens of passes over the ratings, while this
        needs none. Item effects are not adjusted, since the next round refits them first.
        """
        item_effects = attach(model.effects[ITEM].frame, self.years, skewed=False)
        year_stats = item_effects.groupBy(YEAR.key).agg(
            F.count("*").alias("movies"), F.sum("effect").alias("shared")
        )
        year_effects = Lookup.collected(
            null_safe_join(
                model.effects[YEAR].frame, year_stats, [YEAR.key]
            ).selectExpr(
                "*",
                "(shared - effect) / (movies + 1) AS taken",
                "movies / (movies + 1) AS share",
            ),
            YEAR.key,
        )

        # A year and its movies now act as one effect with weight ``share``. Solve for offsets that equalize the three sums.
        term_dfs = {
            term.name: model.effects[term].frame.selectExpr("effect", "1D AS share")
            for term in (USER, WEEK)
        }
        term_dfs[YEAR.name] = year_effects.frame.selectExpr(
            "effect + taken AS effect", "share"
        )
        sums = (
            union_with_label(term_dfs, "term")
            .groupBy("term")
            .agg(F.sum("effect"), F.sum("share"))
            .collect()
        )
        target_sum = sum(total / weight for _, total, weight in sums) / sum(
            1 / weight for *_, weight in sums
        )
        offsets = {name: (target_sum - total) / weight for name, total, weight in sums}

        adjusted_effect = (
            F.col("effect") + F.col("taken") + F.col("share") * offsets[YEAR.name]
        )
        effects = {
            **model.effects,
            YEAR: year_effects.select("n", adjusted_effect.alias("effect")),
        }
        for term in (USER, WEEK):
            effects[term] = effects[term].select(
                "n", (F.col("effect") + offsets[term.name]).alias("effect")
            )
        return replace(model, effects=effects)


def errors_by_round(fitter: Backfitter, test_df: DataFrame, n_rounds: int) -> DataFrame:
    """Return ``round_no, train_rmse, test_rmse`` for rounds 1 to ``n_rounds``, skipping test rows with unseen keys."""
    model, models = None, {}
    for round_no in range(1, n_rounds + 1):
        model = models[f"round_{round_no}"] = fitter.step(model)

    test_df = _as_rating_sums(test_df)
    effects = merge_effects(models)
    splits = {
        "train": fitter.sums.attach(*effects),
        "test": attach(test_df, fitter.years, *effects),
    }
    scored = sum_effects_per_model(models, union_with_label(splits, "part")).dropna(
        subset=list(models)
    )

    def rmse(prediction_col: str, split: str) -> Column:
        return F.expr(
            f"sqrt(avg(pow(total - {prediction_col}, 2)) FILTER (WHERE part = '{split}')) AS {split}_rmse"
        )

    round_metrics = [
        F.struct(
            F.lit(round_no).alias("round_no"),
            *[rmse(prediction_col, split) for split in splits],
        )
        for round_no, prediction_col in enumerate(models, start=1)
    ]
    return scored.agg(F.array(*round_metrics).alias("errors")).select(
        F.inline("errors")
    )


def fit_jointly(
    ratings: DataFrame,
    years: DataFrame,
    path: str,
    fingerprint: str,
    lam: float = DEFAULT_LAM,
    tolerance: float = 0.005,
    max_rounds: int = 200,
) -> BiasModel:
    """Backfit until no effect would change by more than ``tolerance`` with the others held fixed.

    The model is checkpointed to ``path`` after every round, and a run with the same ``fingerprint`` resumes from it.
    """
    spark = ratings.sparkSession
    saved_properties = model_table(spark, path).properties
    model = (
        BiasModel.load(spark, path)
        if saved_properties.get("fingerprint") == fingerprint
        else None
    )
    if model and saved_properties["converged"]:
        return model

    fitter = Backfitter(ratings, years, lam)
    for round_no in range(1, max_rounds + 1):
        model, converged = (
            fitter.fast_step(model, tolerance)
            if model
            else (fitter.step(None), fitter.is_empty)
        )
        log.info(
            "Round %d: the effects %s",
            round_no,
            "have settled" if converged else "are still moving",
        )
        model.save(path, fingerprint=fingerprint, converged=converged)
        if converged:
            return model
    raise RuntimeError(
        f"The effects have not settled after {max_rounds} rounds; run again to continue from {path}."
    )


def _as_rating_sums(ratings: DataFrame) -> DataFrame:
    """Return labelled rows with ``rating`` copied to ``total``. Each row is one rating, so no count is needed."""
    return filter_labelled(ratings).withColumn("total", F.col("rating"))


def _max_effect_change(before: BiasModel, after: BiasModel, term: Term) -> float:
    old_effects = before.effects[term].select(F.col("effect").alias("old"))
    return (
        attach(after.effects[term].frame, old_effects, skewed=False)
        .selectExpr("max(abs(effect - old))")
        .first()[0]
    )
