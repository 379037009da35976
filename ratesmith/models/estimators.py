"""The three models as ``pyspark.ml`` estimators, for use in a ``Pipeline`` or with Spark's built-in validators."""

from dataclasses import asdict, is_dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasWeightCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from ratesmith.models.boosting.binning import NUMERIC_BINS
from ratesmith.models.boosting.settings import BoostingSettings
from ratesmith.models.boosting.training import (
    STANDARD_ROUNDS,
    BoostedModel,
    fit_boosted_trees,
)
from ratesmith.models.least_squares import fit_least_squares
from ratesmith.models.linear import LinearModel
from ratesmith.models.tweedie_glm import GLM_POWER, fit_tweedie_glm
from ratesmith.schema import EXPOSURE, RATING_FACTORS, TARGET, Factors
from ratesmith.sources.storage import exists, join_path

_MODEL_FOLDERS = {LinearModel: "regression", BoostedModel: "trees"}


def _as_plain_value(value):
    return asdict(value) if is_dataclass(value) else value


def _param(name: str, doc: str) -> Param:
    """Create a ``Param`` that stores dataclass values as dictionaries, because Spark saves parameters as JSON."""
    return Param(Params._dummy(), name, doc, _as_plain_value)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model = self.instance.model
        model.save(self.sparkSession, join_path(path, _MODEL_FOLDERS[type(model)]))


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "PricingModel":
        stage = super().load(path)
        for model_class, folder in _MODEL_FOLDERS.items():
            if exists(self.sparkSession, join_path(path, folder)):
                stage.model = model_class.load(
                    self.sparkSession, join_path(path, folder)
                )
                return stage
        raise FileNotFoundError(f"there is no saved model in {path}")


class PricingModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted stage that is saved and loaded with its pipeline. ``model`` is the underlying ratesmith model."""

    def __init__(self, model: LinearModel | BoostedModel | None = None):
        super().__init__()
        self.model = model

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset, self.getPredictionCol())


class _PricingEstimator(
    Estimator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    factors = _param("factors", "the text and numeric rating factors")

    def __init__(self, **params):
        super().__init__()
        self._setDefault(labelCol=TARGET, factors=RATING_FACTORS)
        self._set(**params)

    def _inputs(self) -> dict:
        return {
            "factors": Factors(**self.getOrDefault(self.factors)),
            "target": self.getLabelCol(),
        }


class LeastSquares(_PricingEstimator):
    """See ``fit_least_squares``."""

    def _fit(self, dataset: DataFrame) -> PricingModel:
        return self._copyValues(
            PricingModel(fit_least_squares(dataset, **self._inputs()).model)
        )


class TweedieRegression(_PricingEstimator, HasWeightCol):
    """See ``fit_tweedie_glm``. Unweighted unless ``weightCol`` is set."""

    power = _param("power", "the Tweedie variance power")

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(power=GLM_POWER, weightCol=None)

    def _fit(self, dataset: DataFrame) -> PricingModel:
        power = self.getOrDefault(self.power)
        weight = self.getWeightCol()
        fit = fit_tweedie_glm(dataset, power=power, weight=weight, **self._inputs())
        return self._copyValues(PricingModel(fit.model))


class TweedieBoosting(_PricingEstimator, HasWeightCol):
    """See ``fit_boosted_trees``."""

    settings = _param("settings", "the BoostingSettings")
    rounds = _param("rounds", "the number of trees")
    numericBins = _param("numericBins", "the bins of a numeric factor")

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(
            settings=BoostingSettings(), rounds=STANDARD_ROUNDS, weightCol=EXPOSURE
        )
        self._setDefault(numericBins=NUMERIC_BINS)

    def _fit(self, dataset: DataFrame) -> PricingModel:
        settings = BoostingSettings(**self.getOrDefault(self.settings))
        rounds = self.getOrDefault(self.rounds)
        options = {
            "weight": self.getWeightCol(),
            "numeric_bins": self.getOrDefault(self.numericBins),
        }
        model = fit_boosted_trees(
            dataset, settings, rounds, **options, **self._inputs()
        )
        return self._copyValues(PricingModel(model))
