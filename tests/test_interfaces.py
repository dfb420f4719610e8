"""Tests for the CLI, the ``pyspark.ml`` pipeline stage and executor dependencies."""

import subprocess
import sys

import pytest
from pyspark.ml import Pipeline, PipelineModel

from stargauge import cli
from stargauge.models.estimator import BiasEstimator
from stargauge.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import assert_rows


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        ["effects_on_any_columns", "--data-dir", "in", "--keys", "a", "b", "--lam", "2"]
    )
    assert (options.keys, options.lam, options.table) == (["a", "b"], 2.0, "lineitem")
    assert parse_args(
        ["rating_study", "--ratings-path", "r", "--movies-path", "m", "--charts"]
    ).charts


def test_cli_prints_or_exports_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(["most_rated", "--data-dir", awkward_dir, "--k", "1"])
    assert "2317" in capsys.readouterr().out

    cli.main(
        [
            "item_effects",
            "--data-dir",
            awkward_dir,
            "--lam",
            "3",
            "--export",
            str(tmp_path),
        ]
    )
    expected = (
        brute_force.ReferenceBiasModel(brute_force.load(awkward_dir), 3, ["item"])
        .fit_round()
        .effects["item"]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "item_effects")).drop("n"), expected.items()
    )


def test_estimator_works_in_saved_pipeline(spark, tmp_path):
    train_df = create_local_dataframe(
        spark, [("a", 1), ("a", 3), ("b", 5)], "shop STRING, stars INT"
    )
    unlabeled_df = create_local_dataframe(
        spark, [("a", None), ("c", None)], "shop STRING, stars INT"
    )
    unregularized = BiasEstimator(inputCols=["shop"], labelCol="stars", lam=0)
    regularized = BiasEstimator(
        inputCols=["shop"],
        labelCol="stars",
        lam=2,
        onMissing="zero",
        predictionCol="shrunk",
    )

    Pipeline(stages=[unregularized, regularized]).fit(train_df).save(
        str(tmp_path / "fitted")
    )
    predictions_df = PipelineModel.load(str(tmp_path / "fitted")).transform(
        unlabeled_df
    )
    assert predictions_df.columns == ["shop", "stars", "prediction", "shrunk"]
    assert_rows(predictions_df, [("a", None, 2.0, 2.5), ("c", None, None, 3.0)])
    with pytest.raises(ValueError, match="onMissing"):
        unregularized.fit(train_df, {unregularized.onMissing: "skip"})
