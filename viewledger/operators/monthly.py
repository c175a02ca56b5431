"""Totals, tastes and most-watched categories, per month or over a contract's whole history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    day,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    row_number,
    size,
    trunc,
)

from viewledger.functions.aggregates import count_distinct_small, exact_sum
from viewledger.functions.categories import (
    top_categories,
    taste,
    taste_bitmask,
    decode_taste_bitmask,
)
from viewledger.functions.dates import month_label
from viewledger.operators.ranking import magnitude_bucket, with_ranks
from viewledger.operators.reshape import to_long
from viewledger.schema import DURATION_COLUMNS
from viewledger.workspace import materialize

MONTH_KEY = ("month", "contract")


def _category_totals(wide: bool = False) -> list[Column]:
    return [
        (exact_sum(column) if wide else F.sum(column)).alias(column)
        for column in DURATION_COLUMNS
    ]


def _aggregate_by_month(daily: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by truncated date and contract, so the month is formatted only once per group."""
    grouped = daily.groupBy(trunc("log_date", "month").alias("month"), "contract")
    return grouped.agg(*aggregates).withColumn("month", month_label("month"))


def compute_monthly_totals(daily: DataFrame, wide: bool = False) -> DataFrame:
    """Sum each category per month and contract, for batch or streaming input.

    With ``wide``, totals are decimals that cannot overflow, for callers that only compare them.
    """
    return _aggregate_by_month(daily, *_category_totals(wide))


def lifetime_totals(daily: DataFrame, wide: bool = False) -> DataFrame:
    """Sum each category per contract over all dates."""
    return daily.groupBy("contract").agg(*_category_totals(wide))


def build_monthly_baskets(daily: DataFrame) -> DataFrame:
    """Return the categories ``watched`` per month and contract, encoded as a ``taste_bitmask``."""
    return _aggregate_by_month(daily, bit_or(taste_bitmask()).alias("watched"))


def contract_months(daily: DataFrame, wide: bool = False) -> DataFrame:
    """Compute all metrics for the monthly analyses per month and contract, in one shuffle.

    Returns the category totals, the first and last active date, ``recency`` (days from the
    last active date to month end), ``frequency`` (distinct active dates) and ``monetary``
    (total seconds, null if there are no durations). Scores use ``wide_monetary``, which, like
    ``wide`` totals, cannot overflow. Spark prunes the aggregates that a caller does not select.
    """
    return _aggregate_by_month(
        daily,
        *_category_totals(wide),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        expr("datediff(last_day(max(log_date)), max(log_date)) AS recency"),
        count_distinct_small(day("log_date")).alias("frequency"),
        exact_sum(*DURATION_COLUMNS).alias("wide_monetary"),
    ).withColumn("monetary", col("wide_monetary").cast("bigint"))


def compute_monthly_statistics(totals: DataFrame) -> DataFrame:
    """Add ``taste`` and ``most_watch`` to monthly totals, without a join or a shuffle.

    Categories tied for most watched produce one row each, so such a contract counts several
    times in the rankings and quartiles built on these rows.
    """
    return totals.select(
        *MONTH_KEY,
        *DURATION_COLUMNS,
        taste().alias("taste"),
        explode(top_categories()).alias("most_watch"),
    )


def compute_tastes(daily: DataFrame) -> DataFrame:
    """Return each contract's ``taste`` over all dates and the number of ``categories`` in it."""
    baskets = daily.groupBy("contract").agg(bit_or(taste_bitmask()).alias("watched"))
    category_count = bit_count("watched").alias("categories")
    return baskets.select(
        "contract", decode_taste_bitmask("watched").alias("taste"), category_count
    )


def find_most_watched(totals: DataFrame) -> DataFrame:
    """Replace the five totals with one row per most-watched category; ``tied`` counts those rows."""
    key_columns = [name for name in totals.columns if name not in DURATION_COLUMNS]
    return totals.withColumn("leaders", top_categories()).select(
        *key_columns,
        explode_outer("leaders").alias("most_watch"),
        greatest(*DURATION_COLUMNS).alias("total_duration"),
        size("leaders").alias("tied"),
    )


def _rank_by_count(statistics: DataFrame, column: str, count_alias: str) -> DataFrame:
    """Rank the values of a low-cardinality ``column`` by row count within each month."""
    rank = row_number().over(
        Window.partitionBy("month").orderBy(desc(count_alias), column)
    )
    counts = statistics.groupBy("month", column).agg(count("*").alias(count_alias))
    return counts.withColumn("place", rank)


def top_tastes(statistics: DataFrame, places: int = 5) -> DataFrame:
    """Return the most common tastes of each month, breaking ties alphabetically."""
    ranked = _rank_by_count(statistics, "taste", "row_count")
    return ranked.filter(col("place") <= places).select(
        "month", "place", "taste", "row_count"
    )


def most_watch_counts(statistics: DataFrame) -> DataFrame:
    """Rank each month's categories by the number of contracts that watch them most."""
    return _rank_by_count(statistics, "most_watch", "contracts")


def find_top_contracts(totals: DataFrame, places: int = 100) -> DataFrame:
    """Return the top contracts by viewing time per month and category, breaking ties by contract.

    Only buckets that overlap the top ``places`` ranks are sorted, each independently.
    """
    long_totals = (
        to_long(materialize(totals), MONTH_KEY)
        .filter("total_duration IS NOT NULL")
        .selectExpr("*", "~total_duration AS inverted", "1 AS copies")
    )
    group = ("month", "category")
    order_by = ("inverted", "contract")
    ranked = with_ranks(
        long_totals, group, magnitude_bucket("inverted"), order_by, f"ahead < {places}"
    )
    return ranked.selectExpr(
        *group, "int(ahead + 1) AS place", "contract", "total_duration"
    )
