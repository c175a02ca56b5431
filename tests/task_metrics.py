"""Helpers for collecting per-task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    folder.mkdir()
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    tasks.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def rows_read(task: dict) -> int:
    """Return the number of rows a task read from input files and shuffles."""
    shuffle_rows = task["Shuffle Read Metrics"]["Total Records Read"]
    return task["Input Metrics"]["Records Read"] + shuffle_rows


def count_shuffled_rows(tasks: list[dict]) -> int:
    """Return the total number of shuffle records written by the given tasks."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
