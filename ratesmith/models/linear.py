"""Linear models stored as rating tables and scored with native column expressions."""

import io
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, get, isnotnull, isnull, lit, when

from ratesmith.functions.columns import constant_array, level_code, stack_rows
from ratesmith.functions.parsing import finite_or_null
from ratesmith.models.design import INTERCEPT, Design
from ratesmith.operators.features import numeric_value
from ratesmith.schema import POLICY_KEY, require_columns
from ratesmith.sources.storage import (
    join_path,
    read_bytes,
    read_json,
    write_bytes,
    write_json,
)
from ratesmith.sources.tables import create_small_table

_FILE_NAME = "model.json"
_FIT_FILE_NAME = "fit.npz"

Fit = TypeVar("Fit")


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept, an effect per known level (0 for baselines) and a slope per numeric factor."""

    intercept: float
    effects: Mapping[str, Mapping[str, float]]
    slopes: Mapping[str, float]
    log_link: bool

    @classmethod
    def from_coefficients(
        cls, design: Design, coefficients: np.ndarray, log_link: bool
    ) -> Self:
        values = iter(coefficients.tolist())
        intercept = next(values)
        effects = {
            name: {level: next(values) if i else 0.0 for i, level in enumerate(levels)}
            for name, levels in design.levels.items()
        }
        return cls(
            intercept, effects, dict(zip(design.numeric, values, strict=True)), log_link
        )

    def prediction(self, df: DataFrame) -> Column:
        """Return the predicted mean, which is null for a null or invalid factor, an unseen level, or on overflow."""
        return predict_with_selected_model([self], lit(0), df)

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction column. Supports streaming DataFrames."""
        return df.withColumn(name, self.prediction(df))

    def unscorable(self, df: DataFrame, key: str = POLICY_KEY) -> DataFrame:
        """Return one row per factor that prevents a record from being scored, with its ``value`` and ``reason``."""
        checks = {
            name: (level_code(name, list(levels)), "unseen_level")
            for name, levels in self.effects.items()
        }
        checks |= {
            name: (numeric_value(df, name), "not_a_number") for name in self.slopes
        }
        check_results = stack_rows(
            {
                "factor": lit(name),
                "value": col(name).cast("string"),
                "reason": when(isnull(name), "null").when(isnull(encoded_col), reason),
            }
            for name, (encoded_col, reason) in checks.items()
        )
        return df.select(key, check_results).filter(isnotnull("reason"))

    def relativities(self, baselines: bool = True) -> Iterator[tuple[str, float]]:
        """Return each term's multiplier under the log link. Multipliers for numeric factors are per unit."""
        if not self.log_link:
            raise ValueError("only a model with a log link is multiplicative")
        level_effects = (
            (f"{name}={level}", effect)
            for name, factor_effects in self.effects.items()
            for level, effect in list(factor_effects.items())[0 if baselines else 1 :]
        )
        terms, coefficients = zip(
            (INTERCEPT, self.intercept), *level_effects, *self.slopes.items()
        )
        with np.errstate(over="ignore"):
            return zip(terms, np.exp(coefficients).tolist())

    def rating_table(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark, self.relativities(), "term string, relativity double"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, join_path(folder, _FILE_NAME), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        saved = read_json(spark, join_path(folder, _FILE_NAME))
        if saved is None:
            raise FileNotFoundError(f"there is no saved regression in {folder}")
        return cls(**saved)


def save_fit(spark: SparkSession, fit, folder: str) -> None:
    """Save a fitted model along with the state needed for statistical tests and diagnostics."""
    fields, buffer = asdict(fit), io.BytesIO()
    arrays = {
        name: fields.pop(name)
        for name, value in vars(fit).items()
        if isinstance(value, np.ndarray | np.generic)
    }
    np.savez_compressed(buffer, details=json.dumps(fields), **arrays)
    write_bytes(spark, join_path(folder, _FIT_FILE_NAME), buffer.getvalue())
    fit.model.save(spark, folder)


def load_fit(spark: SparkSession, fit_class: type[Fit], folder: str) -> Fit:
    """Load a ``LeastSquaresFit`` or ``TweedieFit`` written by ``save_fit``."""
    content = read_bytes(spark, join_path(folder, _FIT_FILE_NAME))
    if content is None:
        raise FileNotFoundError(f"there is no saved fit in {folder}")
    arrays = {name: values[()] for name, values in np.load(io.BytesIO(content)).items()}
    fields = json.loads(arrays.pop("details"))
    return fit_class(design=Design(**fields.pop("design")), **fields, **arrays)


def predict_with_selected_model(
    models: Sequence[LinearModel], model_index: Column, df: DataFrame
) -> Column:
    """Score each row with ``models[model_index]``. All models must use the same factors and link function."""
    first_model = models[0]
    require_columns(df, *first_model.effects, *first_model.slopes)

    def select_for_model(values: Iterable, element_type: str = "double") -> Column:
        return get(constant_array(values, element_type), model_index)

    linear_predictor = select_for_model(model.intercept for model in models)
    for name in first_model.effects:
        levels = sorted({level for model in models for level in model.effects[name]})
        effects = (
            [model.effects[name].get(level) for level in levels] for model in models
        )
        linear_predictor += get(
            select_for_model(effects, "array<double>"), level_code(name, levels)
        )
    for name in first_model.slopes:
        linear_predictor += numeric_value(df, name) * select_for_model(
            model.slopes[name] for model in models
        )
    return finite_or_null(
        exp(linear_predictor) if first_model.log_link else linear_predictor
    )
