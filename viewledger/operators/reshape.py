"""Reshaping between wide format (one column per category) and long format (one row per category)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewledger.schema import DURATION_COLUMN_BY_CATEGORY, DURATION_COLUMNS


def to_long(
    wide_df: DataFrame, id_columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Unpivot each row into five rows of ``category`` and ``total_duration``, keeping nulls.

    ``suffix`` is appended to the category names.
    """
    values = [
        expr(f"{column} AS `{name}{suffix}`")
        for name, column in DURATION_COLUMN_BY_CATEGORY.items()
    ]
    return wide_df.unpivot(list(id_columns), values, "category", "total_duration")


def fill_null_durations(wide_df: DataFrame) -> DataFrame:
    """Fill the null durations of unwatched categories with zero. Other columns keep their nulls."""
    return wide_df.na.fill(0, list(DURATION_COLUMNS))
