"""Jobs for bias model evaluation and error analysis."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import double_literal
from stargauge.models import evaluation, tuning
from stargauge.models.backfit import Backfitter, errors_by_round
from stargauge.models.bias import DEFAULT_LAM, filter_labelled, predict_with_models
from stargauge.models.evaluation import measurable, rmse_of
from stargauge.models.terms import FOUR_TERMS, GENRE, ITEM_USER
from stargauge.operators.copies import count_duplicates, expand_with_random_keys
from stargauge.operators.features import with_release_year
from stargauge.plans.inputs import Inputs
from stargauge.session import run_concurrently
from stargauge.sources.tables import RATING_COLUMNS


def final_evaluation(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Fit the four-effect model on all ratings and evaluate it once on probe ratings of known users and movies."""
    inputs = Inputs(spark, data_dir)
    model = inputs.fit(lam=lam)
    return evaluation.final_score(model, measurable(inputs.scored_probe(model)))


def error_by_coverage(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Report probe row counts, RMSE and fallback RMSE, grouped by which keys were seen in training."""
    inputs = Inputs(spark, data_dir)
    return evaluation.coverage_errors(
        filter_labelled(inputs.scored_probe(inputs.fit(lam=lam))), FOUR_TERMS
    )


def error_by_support(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compare RMSE with and without regularization, bucketed by movie and user rating counts."""
    inputs = Inputs(spark, data_dir)
    lam_by_model = {"plain": 0.0, "shrunk": lam}
    models = run_concurrently(
        spark, lambda model_lam: inputs.fit(ITEM_USER, model_lam), lam_by_model.values()
    )
    scored = measurable(
        predict_with_models(dict(zip(lam_by_model, models)), inputs.probe)
    )
    support_buckets = [
        _floor_power_of_ten(term.support).alias(f"{term.name}_support")
        for term in ITEM_USER
    ]
    rmse_exprs = [
        rmse_of(prediction=name).alias(f"{name}_rmse") for name in lam_by_model
    ]
    return scored.groupBy(*support_buckets).agg(F.count("*").alias("n"), *rmse_exprs)


def prediction_calibration(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compare predicted and actual ratings within half-star prediction bins."""
    inputs = Inputs(spark, data_dir)
    return evaluation.calibration(
        measurable(inputs.scored_probe(inputs.fit(lam=lam)), FOUR_TERMS)
    )


def effect_blend_weights(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Fit blend weights for the four effects on the probe ratings."""
    inputs = Inputs(spark, data_dir)
    return evaluation.blend_weights(
        measurable(inputs.scored_probe(inputs.fit(lam=lam)), FOUR_TERMS), FOUR_TERMS
    )


def rmse_confidence_interval(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM, seed: int = 1
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the test RMSE of the mean-only, item and item-user models."""
    inputs = Inputs(spark, data_dir)
    model = inputs.fit(ITEM_USER, lam)
    deduplicated, max_copies = count_duplicates(inputs.table("probe_ratings"))
    scored = expand_with_random_keys(
        measurable(model.predict(deduplicated)),
        max_copies,
        RATING_COLUMNS,
        seed,
        "ticket",
    )
    components = [double_literal(model.mu), *(F.col(term.effect) for term in ITEM_USER)]
    predictions = list(accumulate(components))
    return evaluation.bootstrap_rmse(scored, predictions, "ticket").withColumnRenamed(
        "model", "n_effects"
    )


def effect_ablation(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Measure each effect's contribution by refitting the model without it."""
    inputs = Inputs(spark, data_dir)
    return tuning.ablate(
        inputs.train, inputs.probe_in_known_weeks(), lam=lam, catalogue=inputs.years
    )


def genre_effect_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without a fifth effect for genre combination, at each regularization strength."""
    inputs = Inputs(spark, data_dir)
    catalogue = with_release_year(inputs.table("movies")).drop("title")
    sweep = tuning.lambda_sweep(
        inputs.train,
        inputs.probe_in_known_weeks(),
        (*FOUR_TERMS, GENRE),
        catalogue=catalogue,
    )
    rmse_by_lam = (
        sweep.curves.groupBy("lam").pivot("n_effects", [4, 5]).agg(F.first("rmse"))
    )
    return rmse_by_lam.toDF("lam", "rmse_without", "rmse_with")


def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Run a walk-forward backtest that mirrors production use: predict each calendar year from all prior years."""
    inputs = Inputs(spark, data_dir)
    return tuning.backtest_by_year(inputs.train, lam=lam, catalogue=inputs.years)


def backfit_rounds(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM, rounds: int = 10
) -> DataFrame:
    """Backfit the four effects and report RMSE per round to measure the improvement over a single pass."""
    inputs = Inputs(spark, data_dir)
    return errors_by_round(
        Backfitter(inputs.train, inputs.years, lam), inputs.probe, rounds
    )


def _floor_power_of_ten(count: str) -> Column:
    """Round a positive integer column down to a power of ten by right-padding "1" with zeros to the same length."""
    return F.rpad(F.lit("1"), F.length(F.col(count).cast("string")), "0").cast("bigint")
