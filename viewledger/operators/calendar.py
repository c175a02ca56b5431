"""Helpers for date ranges, date spines and date filters."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, last_day, lit, sequence

from viewledger.workspace import materialize


def latest_date(df: DataFrame) -> Column:
    """Return the maximum ``log_date`` as a scalar subquery that scans only that column."""
    return df.agg(F.max("log_date")).scalar()


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per day from the minimum to the maximum ``log_date``, inclusive."""
    date_range = df.agg(sequence(F.min("log_date"), F.max("log_date")).alias("dates"))
    return date_range.select(explode("dates").alias("log_date"))


def fill_missing_days(daily_metrics: DataFrame) -> DataFrame:
    """Add a zero-filled row for each date missing from a table of daily metrics."""
    daily_metrics = materialize(daily_metrics)
    return (
        build_date_spine(daily_metrics)
        .join(daily_metrics, "log_date", "left")
        .na.fill(0)
    )


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect the distinct dates as sorted ISO strings. The date range bounds the result size."""
    return sorted(
        day.isoformat() for (day,) in df.select("log_date").distinct().collect()
    )


def get_month_labels(days: Iterable[str]) -> list[str]:
    """Return the sorted, distinct ``yyyy-MM`` labels of the given days."""
    return sorted({day.rpartition("-")[0] for day in days})


def is_on_days(days: Iterable[str]) -> Column:
    """Return whether ``log_date`` is one of the ``yyyy-MM-dd`` days. Allows predicate pushdown."""
    return col("log_date").isin(
        [expr(f"DATE '{date.fromisoformat(day)}'") for day in days]
    )


def is_file_for_days(days: Iterable[str]) -> Column:
    """Like ``is_on_days``, but for log records, whose date is encoded in ``file_name``."""
    return col("file_name").isin([f"{day.replace('-', '')}.json" for day in days])


def filter_by_months(df: DataFrame, months: Iterable[str]) -> DataFrame:
    """Filter to the given months using date ranges that push down to Parquet or a database."""
    predicate = lit(False)
    for month in months:
        month_start = lit(date.fromisoformat(f"{month}-01"))
        predicate |= (col("log_date") >= month_start) & (
            col("log_date") <= last_day(month_start)
        )
    return df.filter(predicate)
