"""Scratch storage shared by all executors, and scoped config overrides for job steps."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Held while config overrides are active, so one thread cannot restore another thread's values.
settings_lock = RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="viewledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_id() -> str:
    """Return an ID that is unique across runs."""
    return uuid.uuid4().hex


def generate_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/viewledger/{prefix}-{generate_unique_id()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation in plans that reuse them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Partitions lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, wanted: Mapping[str, str | int]
) -> Iterator[None]:
    """Override the session config within the block and restore the original values on exit."""
    conf = spark.conf
    with settings_lock:
        original_values = {key: conf.get(key, None) for key in wanted}
        try:
            for key, value in wanted.items():
                conf.set(key, value)
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers within the block and for streams started in it.

    This avoids sorting each task's rows by output partition, though Spark still falls back to
    sorting if there are many partitions. Each open file buffers one small row group, regardless
    of how many rows the task writes.
    """
    wanted = {
        "spark.sql.maxConcurrentOutputFileWriters": 32,
        "parquet.block.row.count.limit": 200_000,
    }
    with session_settings(spark, wanted):
        yield


@contextmanager
def bounded_tasks(rows: DataFrame, rows_per_task: int) -> Iterator[None]:
    """Size scans and shuffles within the block to about one task per ``rows_per_task`` rows.

    Spark sizes tasks by compressed bytes. For narrow rows, that means millions of rows per task,
    which expand to many times their compressed size when grouped or sorted.
    """
    spark = rows.sparkSession
    num_tasks = max(
        ceil(rows.count() / rows_per_task), spark.sparkContext.defaultParallelism
    )
    wanted = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, wanted):
        yield
