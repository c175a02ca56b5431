"""Result type for models evaluated on held-out data."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ModelResult(NamedTuple):
    """One prediction per contract, and a single row of evaluation metrics."""

    predictions: DataFrame
    quality: DataFrame
