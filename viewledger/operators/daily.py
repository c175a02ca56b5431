"""Aggregate usable records into seconds watched per contract, day and category.

Sums that are negative or exceed one day are implausible and are dropped. The range check applies
to sums, never to individual records, and dropping a sum does not affect the contract's other
categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from viewledger.functions.aggregates import safe_sum
from viewledger.functions.categories import has_any_viewing
from viewledger.schema import (
    DURATION_COLUMN_BY_CATEGORY,
    DURATION_COLUMNS,
    SECONDS_PER_DAY,
)

DAY_KEY = ("contract", "log_date")
PLAUSIBLE_SECONDS_RANGE = (0, SECONDS_PER_DAY)


def is_plausible(
    column: str, limits: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE
) -> Column:
    """Return whether a daily sum is within the inclusive limits, or null if the sum is null."""
    lower_bound, upper_bound = limits
    return expr(f"{column} >= {lower_bound} AND {column} <= {upper_bound}")


def build_daily_long(
    records: DataFrame, limits: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE
) -> DataFrame:
    """Return one row per contract, day and category with a plausible ``total_duration``."""
    return (
        records.groupBy(*DAY_KEY, "category")
        .agg(safe_sum("total_duration").alias("total_duration"))
        .filter(is_plausible("total_duration", limits))
    )


def sum_by_category(records: DataFrame) -> DataFrame:
    """Return one row per contract and day with the unvalidated sum of each category.

    Conditional aggregation needs a single shuffle, unlike aggregating and then pivoting, and
    produces all five columns regardless of which categories are present.
    """
    category_sums = [
        safe_sum(f"if(category = '{category}', total_duration, NULL)").alias(column)
        for category, column in DURATION_COLUMN_BY_CATEGORY.items()
    ]
    return records.groupBy(*DAY_KEY).agg(*category_sums)


def nullify_implausible(
    daily_totals: DataFrame, limits: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE
) -> DataFrame:
    """Set the category sums outside the limits to null."""
    return daily_totals.withColumns(
        {
            column: when(is_plausible(column, limits), col(column))
            for column in DURATION_COLUMNS
        }
    )


def build_daily_wide(
    records: DataFrame, limits: tuple[int, int] = PLAUSIBLE_SECONDS_RANGE
) -> DataFrame:
    """Build the daily table: one row per contract and day with at least one plausible sum."""
    return nullify_implausible(sum_by_category(records), limits).filter(
        has_any_viewing()
    )
