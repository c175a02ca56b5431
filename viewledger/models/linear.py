"""Helpers for fitting linear models with Spark ML and scoring them as plain SQL."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector that Spark ML trains on."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def linear_model_sql(
    features: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> str:
    """Render the model as a SQL expression, so that scoring stays in whole-stage codegen.

    Weights are rounded to eight significant digits. This removes floating-point noise caused
    by task completion order and makes reruns reproducible.
    """
    terms = [
        f"{weight:.7e} * {name}" for name, weight in zip(features, weights, strict=True)
    ]
    return f"({intercept:.7e} + {' + '.join(terms)})"
