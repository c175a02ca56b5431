"""Per-month segment reports, built on the output of ``rfm.with_segment``."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    shiftright,
    try_divide,
    xxhash64,
)

from viewledger.operators.monthly import MONTH_KEY
from viewledger.operators.ranking import with_ranks
from viewledger.operators.reshape import to_long
from viewledger.operators.rfm import SCORE_COLUMNS, format_rfm_table
from viewledger.schema import (
    CATEGORIES,
    DURATION_COLUMN_BY_CATEGORY,
    DURATION_COLUMNS,
    SEGMENTS,
)
from viewledger.workspace import materialize

_STRATUM_KEY = ("month", "segment")
_SEGMENT_SIZE_COLUMNS = {
    segment: f"{segment.lower()}_contracts" for segment in SEGMENTS
}
_HASH_BUCKET_BITS = 12


def _segment_sizes() -> list[Column]:
    return [
        expr(f"count_if(segment = '{name}') AS {column}")
        for name, column in _SEGMENT_SIZE_COLUMNS.items()
    ]


def segment_counts(segments: DataFrame) -> DataFrame:
    """Count each month's Low, Mid and High contracts, in that order, including empty segments."""
    stack_rows = [
        f"'{name}', {order}, {_SEGMENT_SIZE_COLUMNS[name]}"
        for order, name in enumerate(SEGMENTS, 1)
    ]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (segment, segment_order, contracts)"
    return (
        segments.groupBy("month")
        .agg(*_segment_sizes())
        .selectExpr("month", stack_sql)
        .orderBy("month", "segment_order")
    )


def score_means(segments: DataFrame) -> DataFrame:
    """Return the mean of each score per month and segment."""
    return segments.groupBy(*_STRATUM_KEY).agg(
        *[avg(name).alias(f"mean_{name}") for name in SCORE_COLUMNS]
    )


def summarize_months(segments: DataFrame) -> DataFrame:
    """Return each month's contract count, statistics row count, top category and segment sizes."""
    most_watched_counts = [
        expr(f"count_if({column} <=> largest) AS {name}")
        for name, column in DURATION_COLUMN_BY_CATEGORY.items()
    ]
    max_count_sql = f"greatest({', '.join(CATEGORIES)})"
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in CATEGORIES)
    return (
        segments.withColumn("largest", greatest(*DURATION_COLUMNS))
        .groupBy("month")
        .agg(count("*").alias("contracts"), *most_watched_counts, *_segment_sizes())
        .selectExpr(
            "month",
            "contracts",
            f"{' + '.join(CATEGORIES)} AS statistics_rows",
            f"CASE {max_count_sql} {when_clauses} END AS top_category",
            *_SEGMENT_SIZE_COLUMNS.values(),
        )
    )


def summarize_rfm_cells(segments: DataFrame) -> DataFrame:
    """Return the contract count, share of contracts and total seconds per month and RFM cell."""
    contract_share = col("contracts") / F.sum("contracts").over(
        Window.partitionBy("month")
    )
    cell_key = ("month", "rfm_cell", "segment")
    return (
        format_rfm_table(segments)
        .groupBy(*cell_key)
        .agg(
            count("*").alias("contracts"),
            expr("coalesce(sum(monetary), 0) AS total_seconds"),
        )
        .select(
            *cell_key,
            "contracts",
            contract_share.alias("contract_share"),
            "total_seconds",
        )
    )


def compute_category_mix(segments: DataFrame) -> DataFrame:
    """Return viewers, favourites and share of viewing time per month, segment and category."""
    segment_seconds = F.sum("total_seconds").over(Window.partitionBy(*_STRATUM_KEY))
    return (
        to_long(
            segments.withColumn("largest", greatest(*DURATION_COLUMNS)),
            [*_STRATUM_KEY, "largest"],
        )
        .groupBy(*_STRATUM_KEY, "category")
        .agg(
            count("total_duration").alias("viewers"),
            expr("count_if(total_duration = largest) AS favourites"),
            expr("coalesce(sum(total_duration), 0) AS total_seconds"),
        )
        .withColumn("time_share", try_divide("total_seconds", segment_seconds))
    )


def draw_stratified_sample(
    segments: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(fraction * size)`` contracts from each month and segment.

    The contracts with the lowest seeded hashes are selected, so the sample is unbiased and does
    not depend on row order. Bucketing by the hash's leading bits spreads the ranking over tasks.
    """
    hashed = materialize(
        segments.select(
            *MONTH_KEY,
            "segment",
            xxhash64(lit(seed), *MONTH_KEY).alias("lot"),
            lit(1).alias("copies"),
        )
    )
    sampled = with_ranks(
        hashed,
        _STRATUM_KEY,
        shiftright("lot", 64 - _HASH_BUCKET_BITS),
        ["lot", "contract"],
        wanted=f"ahead * {fraction.denominator} < n * {fraction.numerator}",
    )
    return sampled.selectExpr(*MONTH_KEY, "segment", "n AS segment_size")
