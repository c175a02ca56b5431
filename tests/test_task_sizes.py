"""Tests that task count scales with input size while rows per task stay bounded."""

from datetime import date

import pytest

from tests.comparison import assert_rows_equal
from tests.task_metrics import recorded_tasks, rows_read
from viewledger.operators import activity
from viewledger.schema import DURATION_COLUMNS
from viewledger.workspace import bounded_tasks

DAYS_PER_TASK = 1_500


@pytest.mark.parametrize("tasks_per_core", [1, 4])
def test_rolling_segment_counts_bounds_rows_per_task(
    spark, tmp_path, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(activity, "_DAYS_PER_TASK", DAYS_PER_TASK, raising=False)
    num_rows = DAYS_PER_TASK * tasks_per_core * spark.sparkContext.defaultParallelism
    spark.range(0, num_rows, 1, 1).selectExpr(
        "string(id div 3) AS contract",
        "date_add(DATE '2022-04-01', int(id % 3) * 15) AS log_date",
        *[f"1L AS {name}" for name in DURATION_COLUMNS],
    ).write.option("maxRecordsPerFile", DAYS_PER_TASK).parquet(f"{tmp_path}/daily")
    daily_df = spark.read.parquet(f"{tmp_path}/daily")
    conf_before = spark.conf.getAll
    with recorded_tasks(spark, tmp_path / "events") as tasks:
        counts_df = activity.rolling_segment_counts(daily_df)
    # Every contract has RFM scores 2,1,1 after 14 inactive days, and 3,1,1 once active again.
    expected = [
        (date(2022, 4, 30), "Low", num_rows // 3),
        (date(2022, 5, 1), "Mid", num_rows // 3),
    ]
    assert_rows_equal(counts_df, expected)
    buffering_tasks = [task for task in tasks if task["Peak Execution Memory"]]
    assert max(map(rows_read, buffering_tasks)) <= 2 * DAYS_PER_TASK
    assert spark.conf.getAll == conf_before


def test_bounded_tasks_restores_session_config_on_error(spark):
    conf_before = spark.conf.getAll
    with pytest.raises(OSError), bounded_tasks(spark.range(1_000), 1):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
        raise OSError
    assert spark.conf.getAll == conf_before
