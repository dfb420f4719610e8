"""Jobs that fit the bias model, save it and generate predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import double_literal, squared_error
from stargauge.models.backfit import fit_jointly
from stargauge.models.bias import (
    DEFAULT_LAM,
    BiasModel,
    fit_bias_model,
    filter_labelled,
    exceeds_broadcast_limit,
    predict_with_models,
    regularized_mean,
)
from stargauge.models.terms import FOUR_TERMS, ITEM, ITEM_USER, USER, Term
from stargauge.models.tuning import fit_candidates
from stargauge.operators.blocks import BlockedRows
from stargauge.operators.features import enrich_ratings, with_titles, with_week
from stargauge.operators.ordering import top_k
from stargauge.operators.recommend import score_order
from stargauge.plans.inputs import Inputs
from stargauge.session import output_folder
from stargauge.sources.stages import fingerprint
from stargauge.sources.store import Table
from stargauge.sources.tables import RATING_COLUMNS, read_table


def item_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate each movie's rating bias relative to the global mean."""
    return Inputs(spark, data_dir).fit([ITEM], lam).effects[ITEM].frame


def user_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate each user's rating bias after subtracting the item effects."""
    return Inputs(spark, data_dir).fit(ITEM_USER, lam).effects[USER].frame


def best_and_worst_items(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` movies by item effect, with and without regularization.

    Regularization pushes movies with few ratings out of both rankings.
    """
    effects = (
        item_effects(spark, data_dir)
        .dropna(subset="item_id")
        .withColumn("lam", F.explode(F.lit(sorted({0.0, float(lam)}))))
        .withColumn(
            "effect",
            regularized_mean(F.col("effect") * F.col("n"), F.col("n"), F.col("lam")),
        )
        .selectExpr(
            "*", "stack(2, 'best', effect, 'worst', -effect) AS (side, extremity)"
        )
    )
    ranked = top_k(effects, ["lam", "side"], score_order("extremity"), k)
    enriched = with_titles(ranked, read_table(spark, data_dir, "movies"))
    return enriched.select("lam", "side", "position", "item_id", "title", "n", "effect")


def publish_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Fit the four-effect model on all ratings, save it for downstream jobs and return the saved parameters."""
    path = f"{output_folder(spark, output_dir, 'publish_final_model')}/model"
    Inputs(spark, data_dir).fit(lam=lam).save(path)
    return BiasModel.load(spark, path).listing()


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Score all requests with the saved model and write the predictions."""
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, output_dir, "score_with_saved_model")
    model = inputs.stored_model(f"{output_path}/model", lam=lam)
    scored = model.predict(with_week(inputs.table("score_requests")), inputs.years)
    predictions = scored.select("request_id", "prediction", "fallback", "n_missing")
    return Table(spark, f"{output_path}/predictions").replace(predictions).read()


def rating_residuals(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute each rating's mean-centered value and its residual under the four-effect model."""
    inputs = Inputs(spark, data_dir)
    ratings = filter_labelled(inputs.train)
    if exceeds_broadcast_limit(ratings, USER):
        # Partition by user so that fitting and prediction share a single shuffle.
        ratings = BlockedRows(ratings, USER.key)
    model = fit_bias_model(ratings, FOUR_TERMS, lam, catalogue=inputs.years)
    rating = F.col("rating")
    return model.predict(ratings, inputs.years).select(
        *RATING_COLUMNS,
        (rating - double_literal(model.mu)).alias("centered"),
        (rating - F.col("prediction")).alias("residual"),
    )


def probe_predictions(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return the prediction, per-effect contributions and squared error for each probe rating."""
    inputs = Inputs(spark, data_dir)
    return inputs.scored_probe(inputs.fit(lam=lam)).select(
        *RATING_COLUMNS,
        *[term.effect for term in FOUR_TERMS],
        "prediction",
        squared_error(F.col("rating"), F.col("prediction")).alias("squared_error"),
    )


def model_predictions(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Score the probe set with all six candidate models, returning one column per model for comparison."""
    inputs = Inputs(spark, data_dir)
    models = fit_candidates(inputs.train, lam, inputs.years)
    return predict_with_models(
        models, enrich_ratings(inputs.probe, inputs.years)
    ).select(*RATING_COLUMNS, *models)


def converged_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit the four effects jointly until convergence. Rerunning the job resumes an interrupted fit."""
    inputs = Inputs(spark, data_dir)
    path = f"{output_folder(spark, output_dir, 'converged_effects')}/model"
    input_fingerprint = fingerprint(
        spark, inputs.paths("ratings", "movies"), lam=lam, tolerance=tolerance
    )
    model = fit_jointly(
        inputs.train, inputs.years, path, input_fingerprint, lam, tolerance
    )
    return model.listing().where(F.col("term") != "mean")


def effects_on_any_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    label: str = "l_quantity",
    keys: Sequence[str] = ("l_partkey", "l_suppkey", "l_returnflag"),
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Fit the bias model on arbitrary label and ordered key columns. Defaults to line item quantities."""
    df = read_table(spark, data_dir, table).select(label, *keys)
    return fit_bias_model(df, [Term(key, key) for key in keys], lam, label).listing(
        "string"
    )
