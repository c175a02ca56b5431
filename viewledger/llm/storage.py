"""Helpers for fault-tolerant intermediate tables and size-limited broadcasts and Arrow batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from viewledger.workspace import generate_staging_path

BROADCAST_BYTES = 16 << 20
ARROW_BATCH_BYTES = 4 << 20


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared staging directory as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning in downstream reads.
    """
    spark = df.sparkSession
    staging_path = generate_staging_path(spark, purpose)
    df.write.parquet(staging_path, compression="zstd")
    return spark.read.schema(df.schema).parquet(staging_path)


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialised table if its estimated size fits ``BROADCAST_BYTES``.

    The estimate is the sum of ``row_bytes``. Larger tables fall back to a shuffle join, where
    adaptive query execution handles skewed keys.
    """
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``ARROW_BATCH_BYTES`` unless the session already sets a limit.

    Several copies of each batch are held off-heap, and the default limit is 64 MB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)
