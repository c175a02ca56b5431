"""Approximate aggregates from fixed-size sketches, which are built per task and then merged."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
)

from viewledger.functions.dates import month_label
from viewledger.schema import ALL

_RECORD_QUANTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75, "p95": 0.95}
_MERGE_GROUPS = 256
_KLL_ERROR_FACTOR = 3


def estimate_quantiles(
    df: DataFrame,
    group: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return the exact count ``n`` and one estimate column per named quantile for each group.

    Each estimate is an observed value, from a KLL sketch of 64-bit integers. With 99% confidence
    its rank is within ``rank_error * n`` of the true rank; larger errors become rapidly less likely.
    """
    sketch = kll_sketch_agg_bigint(column, ceil(_KLL_ERROR_FACTOR / rank_error))
    estimates = kll_sketch_get_quantile_bigint(sketch, lit(list(quantiles.values())))
    quantile_columns = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    ]
    return (
        df.groupBy(*group)
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .selectExpr(*group, "n", *quantile_columns)
    )


def estimate_duration_quantiles(
    records: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and 95th percentile of record durations per day and app."""
    group = ("log_date", "app_name")
    return estimate_quantiles(
        records, group, "total_duration", _RECORD_QUANTILES, rank_error
    )


def reach_sketches(records: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build one HyperLogLog sketch of the contracts per day and category.

    With 14 bits a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return records.groupBy("log_date", "category").agg(
        count("*").alias("records"),
        hll_sketch_agg("contract", precision_bits).alias("sketch"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct contracts per day, per month and overall."""
    periods = array(col("log_date").cast("string"), month_label("log_date"), lit(ALL))
    return (
        sketches.withColumn("period", explode(periods))
        .withColumn("category", explode(array("category", lit(ALL))))
        .groupBy("period", "category")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_contracts"),
        )
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the contract values that account for at least ``min_share`` of the log's rows.

    Each task builds a frequent-items sketch, and only the sketches are shuffled. They are merged
    in two stages so that no task receives all of them. A sketch that tracks ``k`` items has an
    error below ``3.5 / k`` of all rows, here a quarter of ``min_share``. Filtering at three quarters
    of ``min_share`` therefore misses no heavy hitter and reports no value below half of it.
    """
    max_items_tracked = ceil(14 / min_share)
    partial_sketches = (
        log.filter("contract IS NOT NULL")
        .select(
            "contract", pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(contract, {max_items_tracked}) AS sketch"),
            count("*").alias("records"),
        )
    )
    # Spark cannot merge zero sketches. Group by a constant so that an empty partition emits no group.
    merged = partial_sketches.groupBy(lit(ALL)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("records").alias("all_records"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))", "all_records"
        )
        .selectExpr("item AS contract", "count AS approx_records", "all_records")
        .filter(f"approx_records >= 0.75 * {min_share} * all_records")
    )
