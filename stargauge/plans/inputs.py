"""Input tables shared by the modelling jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stargauge.models.bias import (
    DEFAULT_LAM,
    BiasModel,
    fit_bias_model,
    filter_labelled,
    model_table,
)
from stargauge.models.terms import FOUR_TERMS, WEEK, YEAR, Term
from stargauge.operators.features import release_years, with_week
from stargauge.operators.splits import filter_known_keys
from stargauge.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Inputs:
    """Access to the rating log, separately collected probe ratings and catalogue in a data directory."""

    spark: SparkSession
    data_dir: str

    @property
    def train(self) -> DataFrame:
        """The rating log with a ``week`` column added."""
        return with_week(self.table("ratings"))

    @property
    def probe(self) -> DataFrame:
        """The probe ratings with a ``week`` column added."""
        return with_week(self.table("probe_ratings"))

    @property
    def years(self) -> DataFrame:
        """The ``release_year`` of each movie in the catalogue."""
        return release_years(self.table("movies"))

    def table(self, name: str) -> DataFrame:
        """Read the named table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the named tables."""
        return [table_path(self.data_dir, name) for name in names]

    def probe_in_known_weeks(self) -> DataFrame:
        """Filter the probe ratings to weeks that have at least one labelled training row."""
        return filter_known_keys(self.probe, filter_labelled(self.train), [WEEK.key])

    def fit(
        self, terms: Sequence[Term] = FOUR_TERMS, lam: float | None = DEFAULT_LAM
    ) -> BiasModel:
        """Fit the bias model on the full rating log."""
        return fit_bias_model(
            self.train, terms, lam, catalogue=self.years if YEAR in terms else None
        )

    def publish_once(
        self, path: str, terms: Sequence[Term] = FOUR_TERMS, lam: float = DEFAULT_LAM
    ) -> str:
        """Fit and save a model if none exists at ``path``, and return the path.

        Raises ``ValueError`` if the existing model has different terms or a different ``lam``.
        """
        properties = model_table(self.spark, path).properties
        if not properties:
            self.fit(terms, lam).save(path)
        elif (
            stored_terms := [Term(*fields) for fields in properties["terms"]]
        ) != list(terms) or properties["lam"] != lam:
            raise ValueError(
                f"{path} holds a model of {[term.name for term in stored_terms]} with lam {properties['lam']},"
                f" but this job needs {[term.name for term in terms]} with lam {lam}."
            )
        return path

    def stored_model(
        self, path: str, terms: Sequence[Term] = FOUR_TERMS, lam: float = DEFAULT_LAM
    ) -> BiasModel:
        """Load the model at ``path``, first creating or validating it with :meth:`publish_once`."""
        return BiasModel.load(self.spark, self.publish_once(path, terms, lam))

    def scored_probe(self, model: BiasModel) -> DataFrame:
        """Return all probe rows with the model's effects and predictions added."""
        return model.predict(self.probe, self.years if YEAR in model.terms else None)
