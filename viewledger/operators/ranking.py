"""Exact ranks and quantiles within a few groups, such as months, each too large for one task.

A window or ``percentile`` over a month would send all its contracts to one task. Instead, rows
are partitioned into ordered buckets. The bucket sizes, a few thousand per group, give each
bucket's starting offset, so rows only need to be sorted within their own bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def magnitude_bucket(column: str, resolution: int = 64) -> Column:
    """Return a log-scale bucket number that is monotonic in the value of ``column``.

    A bucket's relative width is about ``1 / resolution``, and all 64-bit integers fit into
    ``88 * resolution`` buckets, so no pass over the data is needed to choose the boundaries.
    """
    as_double = f"cast({column} AS double)"
    return expr(f"floor(signum({as_double}) * log1p(abs({as_double})) * {resolution})")


def count_values(df: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Count occurrences (``copies``) of each ``value`` per group, to avoid skew from common values."""
    return df.groupBy(*group, col(column).alias("value")).agg(
        count("*").alias("copies")
    )


def with_ranks(
    df: DataFrame,
    group: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    wanted: str = "true",
) -> DataFrame:
    """Add the group size ``n`` and each row's zero-based rank ``ahead``, weighted by ``copies``.

    A row represents ``copies`` equal entries and so covers the positions from ``ahead`` up to,
    but excluding, ``ahead + copies``. ``bucket`` must be non-decreasing in ``order_by``.
    ``wanted`` is a SQL predicate on these three columns that selects the position ranges to
    keep; whole buckets that fail it are pruned without being sorted.
    """
    group_window = Window.partitionBy(*group)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_buckets = group_window.orderBy("bucket").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy(*group, "bucket")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    bucketed = df.withColumn("bucket", bucket)
    bucket_offsets = (
        bucketed.groupBy(*group, "bucket")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "ahead": coalesce(F.sum("copies").over(preceding_buckets), lit(0)),
                "n": F.sum("copies").over(group_window),
            }
        )
        .filter(wanted)
        .drop("copies")
    )
    offset_in_bucket = coalesce(F.sum("copies").over(preceding_rows), lit(0))
    # Safe to broadcast: there are few groups, each with at most a few thousand buckets.
    return (
        bucketed.join(broadcast(bucket_offsets), [*group, "bucket"])
        .withColumn("ahead", col("ahead") + offset_in_bucket)
        .filter(wanted)
        .drop("bucket")
    )


def _get_values_at_positions(
    counts: DataFrame, group: Sequence[str], positions: dict[str, str]
) -> DataFrame:
    """Return one row per group with ``n`` and the value at each zero-based position, given as SQL."""
    predicates = {
        name: f"(ahead <= {pos} AND {pos} < ahead + copies)"
        for name, pos in positions.items()
    }
    covers_any_position = " OR ".join(predicates.values())
    ranked = with_ranks(
        counts, group, magnitude_bucket("value"), ["value"], covers_any_position
    )
    values = [
        expr(f"max(if({predicate}, value, NULL)) AS {name}")
        for name, predicate in predicates.items()
    ]
    return ranked.groupBy(*group).agg(F.max("n").alias("n"), *values)


def discrete_quartiles(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``q2`` and ``q3`` from value counts, as the values at rank ``ceil(p * n)``."""
    positions = {name: f"ceil({p}D * n) - 1" for name, p in QUARTILES.items()}
    return _get_values_at_positions(counts, group, positions)


def interpolated_quartiles(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``q2`` and ``q3`` from value counts, interpolated at position ``p * (n - 1)``."""
    positions, quartiles = {}, []
    for name, p in QUARTILES.items():
        pos = f"({p}D * (n - 1))"
        lower = f"{name}_below"
        upper = f"{name}_above"
        positions |= {lower: f"floor({pos})", upper: f"ceil({pos})"}
        quartiles.append(
            f"{lower} + ({pos} - floor({pos})) * (double({upper}) - {lower}) AS {name}"
        )
    return _get_values_at_positions(counts, group, positions).selectExpr(
        *group, "n", *quartiles
    )
