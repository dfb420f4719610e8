"""End-to-end pipelines: split, tune, refit, validate and promote.

Each stage persists its output and reads only the persisted outputs of earlier stages. A rerun with the same output
directory skips completed stages unless the input files or the seed have changed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numeric import double_literal
from stargauge.models.bias import DEFAULT_LAM, BiasModel, fit_bias_model
from stargauge.models.evaluation import (
    challenge,
    final_score,
    measurable,
    select_predictions,
)
from stargauge.models.tuning import best_lambda, compare_models, lambda_sweep
from stargauge.operators.distributions import box_stats, log_histogram
from stargauge.operators.features import with_features, with_week
from stargauge.operators.materialize import spool
from stargauge.operators.ordering import preview
from stargauge.operators.splits import holdout_split, train_test_split
from stargauge.operators.summaries import (
    summarize_activity,
    matrix_density,
    rating_rate,
    weekly_mean,
)
from stargauge.operators.trends import local_trend, spline_trend
from stargauge.plans.charts import TRAIN_CHARTS
from stargauge.plans.ingest import (
    ARCHIVE_TABLES,
    check_adds_up,
    load_archive,
    with_text,
)
from stargauge.plans.inputs import Inputs
from stargauge.session import output_folder, run_concurrently
from stargauge.sources.stages import StagedRun
from stargauge.sources.tables import RATING_COLUMNS

_SPLIT_NAMES = ("dev", "validation", "train", "test")
_JOINED_COLUMNS = (*RATING_COLUMNS, "title", "genres")

SUMMARIES = {
    "exploration/overview": lambda dev: matrix_density(dev.select(*_JOINED_COLUMNS)),
    "exploration/preview": lambda dev: preview(
        dev.select(*_JOINED_COLUMNS), _JOINED_COLUMNS
    ),
    "exploration/titles": lambda dev: summarize_activity(dev, "item_id", "title"),
    "exploration/stars": lambda dev: summarize_activity(dev, "rating"),
    "exploration/users": lambda dev: summarize_activity(dev, "user_id"),
    "exploration/years": lambda dev: summarize_activity(dev, "release_year"),
    "exploration/weeks": weekly_mean,
}

DEV_CHARTS = {
    "charts/item_activity": lambda dev: log_histogram(
        summarize_activity(dev, "item_id"), "n"
    ),
    "charts/user_activity": lambda dev: log_histogram(
        summarize_activity(dev, "user_id"), "n"
    ),
    "charts/release_years": lambda dev: box_stats(
        _title_activity(dev), "release_year", "n"
    ),
    "charts/popularity_trend": lambda dev: spline_trend(
        rating_rate(_title_activity(dev)), "rate", "avg_rating"
    ),
    "charts/weekly_trend": lambda dev: local_trend(
        weekly_mean(dev), "week", "avg_rating"
    ),
}


def rating_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
    seed: int = 1,
    charts: bool = False,
) -> DataFrame:
    """Train and validate a model from an archive's raw ratings and movies files.

    10% of the ratings are held out as ``validation``. The rest, ``dev``, is summarised and split into
    ``train`` and ``test`` to tune and compare the six models. The four-effect model is refitted on all of
    ``dev`` and evaluated once. Returns one row with the split sizes, ``lam``, ``mu`` and ``rmse``.

    If ``charts`` is true, histograms, box plots and trend lines are also stored. Charts of effects and user
    means use ``train``, which the models are fitted on; the others use ``dev``.
    """
    run = StagedRun(
        spark,
        output_folder(spark, output_dir, "rating_study"),
        [ratings_path, movies_path],
        seed=seed,
    )
    ratings, catalogue, *_ = run.stage(
        ARCHIVE_TABLES, lambda: load_archive(spark, ratings_path, movies_path)
    )
    dev, validation = run.stage(
        ["dev", "validation"],
        lambda: _enrich_splits(holdout_split(ratings, seed=seed), catalogue),
    )
    check_adds_up(
        [run.table("dev"), run.table("validation")], run.table("ratings").count()
    )

    def run_exploration() -> None:
        run.independent_stages(dev, SUMMARIES | DEV_CHARTS if charts else SUMMARIES)

    def run_tuning() -> float | None:
        # Use a different seed, or this split would sample only the rows just past the holdout split's threshold.
        split = partial(train_test_split, dev.select(*ratings.columns), seed=seed + 1)
        train, test = run.stage(
            ["train", "test"], lambda: _enrich_splits(split(), catalogue)
        )
        run.independent_stages(train, TRAIN_CHARTS if charts else {})
        return _tune(run, train, test)["lam"]

    _, lam = run_concurrently(spark, call, [run_exploration, run_tuning])
    model = _refit(run, lambda: fit_bias_model(dev, lam=lam))
    (predictions,) = run.stage(
        ["predictions"],
        lambda: {"predictions": select_predictions(model.predict(validation))},
    )

    tables_by_alias = {
        "n_rows": "ratings",
        **{f"n_{name}": name for name in _SPLIT_NAMES},
    }
    counts = [
        F.lit(run.table(table).count()).cast("bigint").alias(name)
        for name, table in tables_by_alias.items()
    ]
    return final_score(model, predictions).select(*counts, "lam", "mu", "rmse")


def tune_refit_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 2
) -> DataFrame:
    """Tune the four-effect model on a split of the log, refit on the full log, and evaluate once on the probe set."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir, "tune_refit_validate")
    run = StagedRun(spark, folder, inputs.paths("ratings", "movies"), seed=seed)
    train, test = run.stage(
        ["train", "test"], lambda: train_test_split(inputs.table("ratings"), seed=seed)
    )
    best = _tune(run, with_week(train), with_week(test), inputs.years)
    model = _refit(run, lambda: inputs.fit(lam=best["lam"]))
    score = final_score(model, measurable(inputs.scored_probe(model)))
    return score.select(
        "lam", double_literal(best["rmse"]).alias("test_rmse"), "mu", "n", "rmse"
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Retrain with the feed's new ratings, and promote the new model only if it performs better on the probe set.

    The model trained on the log is saved as ``models/current``, and the one trained on the log and feed as
    ``models/candidate``. The live model, which the scoring jobs load, is saved as ``model`` and replaced atomically.
    Missing effects default to zero.

    If the live model is neither of these (e.g. it was promoted on an earlier feed), it is also evaluated, as ``live``,
    and kept unless outperformed. A live model with different terms or a different ``lam`` belongs to another job
    and raises ``ValueError``.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, output_dir, "retrain_and_promote")
    run = StagedRun(
        spark,
        folder,
        inputs.paths("ratings", "rating_feed", "probe_ratings", "movies"),
        lam=lam,
    )
    live_table = run.table("model")
    models = {"current": _refit(run, lambda: inputs.fit(lam=lam), "models/current")}
    if not live_table.exists():
        models["current"].save(live_table.path, origin=[run.fingerprint, "current"])
    live_model = inputs.stored_model(live_table.path, lam=lam)
    if live_table.properties.get("origin", [None])[
        0
    ] != run.fingerprint and not _is_same_fit(live_model, models["current"]):
        models = {"live": live_model} | models

    def retrain() -> BiasModel:
        events = spool(
            inputs.table("rating_feed")
            .select("event_id", *RATING_COLUMNS)
            .distinct()
            .drop("event_id")
        )
        return fit_bias_model(
            inputs.train.union(with_week(events)), lam=lam, catalogue=inputs.years
        )

    models["candidate"] = _refit(run, retrain, "models/candidate")

    if "live" in models or not run.finished("comparison"):
        run.table("comparison").replace(
            challenge(models, inputs.probe, inputs.years), fingerprint=run.fingerprint
        )
    comparison = run.table("comparison").read()
    best_name = comparison.where("is_live").first()["model"]
    if best_name != "live" and live_table.properties.get("origin") != [
        run.fingerprint,
        best_name,
    ]:
        models[best_name].save(live_table.path, origin=[run.fingerprint, best_name])
    return comparison


def _is_same_fit(left: BiasModel, right: BiasModel) -> bool:
    """Check whether two models have the same keys and counts, and equal effects within floating-point tolerance."""
    if left.n != right.n:
        return False
    grouped = left.listing().union(right.listing()).groupBy("term", "term_key", "n")
    return (
        grouped.agg(
            F.expr("count(*) = 1 OR max(effect) - min(effect) > 1e-9 AS differs")
        )
        .where("differs")
        .isEmpty()
    )


def _enrich_splits(
    splits: dict[str, DataFrame], catalogue: DataFrame
) -> dict[str, DataFrame]:
    return {
        name: with_features(df) for name, df in with_text(splits, catalogue).items()
    }


def _title_activity(dev: DataFrame) -> DataFrame:
    return summarize_activity(dev, "item_id", "title", "release_year")


def _tune(
    run: StagedRun,
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame | None = None,
) -> Row:
    """Persist the error curves and leaderboard, and return the four-effect model's best ``lam`` and ``rmse``."""

    def build_tuning_tables() -> dict[str, DataFrame]:
        sweep = lambda_sweep(train, test, catalogue=catalogue)
        best = best_lambda(sweep.curves.where("n_effects = 4"))
        return {
            "chosen_lam": best,
            "curves": sweep.curves,
            "leaderboard": compare_models(sweep),
        }

    best, *_ = run.stage(["chosen_lam", "curves", "leaderboard"], build_tuning_tables)
    return best.first()


def _refit(
    run: StagedRun, fit: Callable[[], BiasModel], name: str = "model"
) -> BiasModel:
    path = run.table(name).path
    if not run.finished(name):
        fit().save(path, fingerprint=run.fingerprint)
    return BiasModel.load(run.spark, path)
