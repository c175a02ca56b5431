"""Replay a stored table through a streaming job to backfill the job's tables.

The table is split into batches of roughly equal size, in arrival order. The job is started once
per batch and resumes from its checkpoint each time, as it would under a scheduler.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from viewledger.sources import log_folder
from viewledger.sources.file_stream import create_file_stream_reader
from viewledger.sources.filesystem import FileSystem
from viewledger.streaming.runner import StreamRunner
from viewledger.workspace import generate_staging_path, session_settings

StreamJob = Callable[[DataFrame, StreamRunner], StreamingQuery]

# Only some tasks write each batch; small row groups let all tasks read it in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 200_000}
# Spark sorts a task's rows by output partition unless this limit exceeds the partition count.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_BYTES_PER_PARTITION = 16 * 2**20
_QUANTILE_ACCURACY = 100


def _create_runner(spark: SparkSession, source_dir: str) -> StreamRunner:
    """Create a runner with a new checkpoint and a partition limit based on the input size."""
    partitions_by_size = ceil(
        FileSystem(spark, source_dir).size(source_dir) / _BYTES_PER_PARTITION
    )
    max_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    return StreamRunner(
        generate_staging_path(spark, "checkpoint"), max_partitions=max_partitions
    )


def _assign_batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a zero-based batch number based on the quantiles of ``arrival_col``.

    A row that could belong to several batches, because its arrival value is null or equals a
    boundary, is assigned to one of them by hash. This splits even a bulk-loaded table into batches.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(
        percentile_approx(arrival_col, quantiles, _QUANTILE_ACCURACY)
    ).scalar()
    indices = range(len(quantiles))
    min_batch = sum(
        when(col(arrival_col) > boundaries[i], 1).otherwise(0) for i in indices
    )
    max_batch = sum(
        when(col(arrival_col) < boundaries[i], 0).otherwise(1) for i in indices
    )
    return (min_batch + pmod(xxhash64("*"), lit(max_batch - min_batch + 1))).alias(
        "delivery"
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    job: StreamJob,
    drop_cols: Sequence[str] = (),
    num_batches: int = 3,
) -> None:
    """Run ``job`` over ``df`` in batches ordered by the timestamp column ``arrival_col``.

    ``drop_cols`` are excluded from the batches. Each row is written directly to its batch's file,
    so a task buffers one row group per batch regardless of how many rows it reads.
    """
    spark = df.sparkSession
    staging_dir = generate_staging_path(spark, "replay")
    pruned_df = df.drop(*(name for name in drop_cols if name != arrival_col))
    batched_df = pruned_df.select(
        "*", _assign_batch_number(pruned_df, arrival_col, num_batches)
    ).drop(*drop_cols)
    writer = batched_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy(
        "delivery"
    )
    with session_settings(spark, {_MAX_FILE_WRITERS_KEY: num_batches + 1}):
        writer.parquet(f"{staging_dir}/waiting")
    fs = FileSystem(spark, staging_dir)
    runner = _create_runner(spark, staging_dir)
    for batch_number in range(num_batches):
        if fs.exists(pending_dir := f"{staging_dir}/waiting/delivery={batch_number}"):
            fs.move(pending_dir, f"{staging_dir}/inbox/{batch_number}")
            stream_df = (
                create_file_stream_reader(spark)
                .schema(df.drop(*drop_cols).schema)
                .parquet(f"{staging_dir}/inbox/*")
            )
            job(stream_df, runner).awaitTermination()


def replay_lines(lines_df: DataFrame, job: StreamJob, num_batches: int = 3) -> None:
    """Run ``job`` over archived log lines, replayed into a log directory in ingestion order."""
    spark = lines_df.sparkSession
    staging_dir = generate_staging_path(spark, "replay")
    batch_col = _assign_batch_number(lines_df, "line_id", num_batches)
    log_folder.write_lines(
        lines_df.select("*", batch_col), f"{staging_dir}/waiting", "delivery"
    )
    runner = _create_runner(spark, staging_dir)
    for batch_number in range(num_batches):
        log_folder.move_into_folder(
            spark,
            f"{staging_dir}/waiting/delivery={batch_number}",
            f"{staging_dir}/inbox",
        )
        stream_df = log_folder.stream_daily_files(spark, f"{staging_dir}/inbox")
        job(stream_df, runner).awaitTermination()
