"""The bias model as a ``pyspark.ml`` stage, for use in a ``Pipeline`` or with Spark's built-in evaluators."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.models.bias import DEFAULT_LAM, BiasModel, fit_bias_model
from stargauge.models.terms import FOUR_TERMS, Term

_PREDICTION_BY_POLICY = {"null": "prediction", "zero": "fallback"}


class _BiasParams(HasInputCols, HasLabelCol, HasPredictionCol):
    lam = Param(
        Params._dummy(),
        "lam",
        "shrinkage of all effects, 0 or more",
        TypeConverters.toFloat,
    )
    onMissing = Param(
        Params._dummy(),
        "onMissing",
        "effect of an unseen key: null or zero",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__()
        keys = [term.key for term in FOUR_TERMS]
        self._setDefault(
            inputCols=keys, labelCol="rating", lam=DEFAULT_LAM, onMissing="null"
        )
        self._set(**params)


class BiasEstimator(
    _BiasParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits one effect for each of the ``inputCols``, in order.

    Keyword parameters: ``inputCols``, ``labelCol``, ``predictionCol``, ``lam`` and ``onMissing``.
    """

    def _fit(self, dataset: DataFrame) -> BiasTransformer:
        if self.getOrDefault(self.onMissing) not in _PREDICTION_BY_POLICY:
            raise ValueError(f"onMissing must be one of {list(_PREDICTION_BY_POLICY)}.")
        default_terms = {term.key: term for term in FOUR_TERMS}
        terms = [default_terms.get(key, Term(key, key)) for key in self.getInputCols()]
        model = fit_bias_model(
            dataset, terms, self.getOrDefault(self.lam), self.getLabelCol()
        )
        return self._copyValues(BiasTransformer(model))


class BiasTransformer(_BiasParams, Model, MLReadable, MLWritable):
    """Adds the ``predictionCol`` from a fitted ``model``."""

    def __init__(self, model: BiasModel | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Pack the input into a struct to avoid name collisions with the columns that scoring adds.
        scored_df = self.model.predict(
            dataset.select(*self.getInputCols(), F.struct("*").alias("_input"))
        )
        prediction = F.col(_PREDICTION_BY_POLICY[self.getOrDefault(self.onMissing)])
        return scored_df.select("_input.*", prediction.alias(self.getPredictionCol()))

    def write(self) -> DefaultParamsWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.model.save(f"{path}/effects")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> BiasTransformer:
        transformer = super().load(path)
        transformer.model = BiasModel.load(self.sparkSession, f"{path}/effects")
        return transformer
