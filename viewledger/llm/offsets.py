"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

_ROWS_PER_BUCKET = 200_000
_MIN_BUCKET_BITS = 8


def hash_bucket(hash_col: Column, group_size: int) -> Column:
    """Bucket a 64-bit hash by its leading bits, using enough to split ``group_size`` rows.

    Buckets preserve hash order, so running totals do not depend on the number of buckets.
    """
    bits = max(_MIN_BUCKET_BITS, (group_size // _ROWS_PER_BUCKET).bit_length())
    return shiftright(hash_col, 64 - bits)


def with_offset(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_key: Column,
    buckets: Sequence[Column],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each ``group_key``.

    Rows are ordered by ``buckets``, coarsest first, and then by ``order_by``. Each window sorts
    either the rows of one finest-level bucket or the totals of one bucket's children, never a whole
    group. Null keys form a regular group, and tied rows are still accumulated one at a time.
    """
    levels = [f"level{i}" for i in range(len(buckets))]
    bucket_cols = (bucket.alias(level) for bucket, level in zip(buckets, levels))
    bucketed = df.withColumn("_cell", struct(group_key.alias("group"), *bucket_cols))
    window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum(amount).over(window) - amount
    if buckets:
        totals = bucketed.groupBy(col("_cell").alias("key")).agg(
            F.sum(amount).alias("total")
        )
        *outer, finest = (col(f"key.{level}") for level in levels)
        base_offsets = with_offset(
            totals, "base", col("total"), col("key.group"), outer, [finest]
        )
        bucketed = bucketed.join(
            base_offsets.selectExpr("key AS _cell", "base AS _base"), "_cell"
        )
        offset += col("_base")
    return bucketed.withColumn(output_col, offset).drop("_cell", "_base")
